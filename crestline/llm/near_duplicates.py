"""Near-duplicate document detection using the Jaccard similarity of word shingles.

1. Compute a b-bit MinHash signature (Li and König, 2010) with b = 8 for each document.
   Documents with identical shingle sets are deduplicated to one representative.
2. Cluster signatures within a Hamming radius into candidate groups using a multi-index join. The
   radius is chosen so that the false negative rate is below 0.1% for pairs exactly at the
   threshold, and much lower for more similar pairs.
3. Prune members of large groups that have too many unique shingles to match any other member.
   This keeps the cost linear for pages that only share a template.
4. Within each group, verify the pairs inside the radius against their full shingle sets.
"""

from collections.abc import Callable
from functools import partial
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
)

from crestline.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    build_list_array,
    mix64,
    lengths_to_offsets,
    binary_array_from_offsets,
    expand_runs,
)
from crestline.llm.frames import (
    deduplicate_documents,
    deduplicate_by_id,
    columns_except,
    make_text_udf,
    text_slices,
    expand_struct,
)
from crestline.llm.hamming import MultiIndex, find_hamming_components
from crestline.llm.linking import find_connected_components
from crestline.llm.words import SPLIT_ON_WHITESPACE, Words, hash_ngrams
from crestline.operators.skew import broadcast_or_salted_join
from crestline.storage.scratch import materialize, materialize_with_cleanup

MAX_SYMBOLS = 128
MAX_MISS_RATE = 1e-3
# When sizing comparison blocks, this many shingles count as one unit of a document's load.
_SHINGLES_PER_POSITION = 1024
# MinHash scans the shingles once per symbol, so each batch should fit in the CPU cache.
_SIGNATURE_BATCH_BYTES = 1 << 18
_PARITY_BITS = 2048


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_rows: int = 256,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    produces one shingle. Returns one row per document: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` in its connected component) and ``kept`` (whether
    ``component_id`` equals ``doc_id``).

    Texts that are null or contain no words have no shingles and never match. Rows with a null
    ``doc_id`` are ignored, and duplicate ids keep the greatest text. ``block_rows`` sizes the tasks
    that compare large candidate groups and does not affect the result.
    """
    index = choose_index(threshold)
    schema = "n_shingles long, fingerprint binary, signature binary"
    signature_udf = make_text_udf(
        partial(_compute_signatures, index.symbols, shingle_words),
        schema,
        _SIGNATURE_BATCH_BYTES,
    )

    def run_pipeline() -> DataFrame:
        texts = deduplicate_documents(docs)
        signatures = materialize(
            expand_struct(texts, signature_udf("text")).drop("text")
        )
        representatives = materialize(_deduplicate_by_fingerprint(signatures))
        candidate_groups = find_hamming_components(
            representatives.select("doc_id", "signature"), index, 8 * block_rows
        )
        candidates = materialize(
            _get_candidate_texts(texts, representatives, candidate_groups)
        )
        candidates = prune_unmatchable_members(
            candidates, threshold, shingle_words, 4 * block_rows
        )
        components = find_connected_components(
            candidates.select("group", "doc_id", "load"),
            candidates.select("doc_id", "text"),
            partial(_make_set_comparer, index, shingle_words, threshold),
            block_rows,
        )
        return _with_components(signatures, representatives, components)

    return materialize_with_cleanup(docs.sparkSession, run_pipeline)


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with all columns, one per ``doc_id``."""
    unique_docs = deduplicate_by_id(docs, "doc_id", by="text")
    duplicate_ids = (
        find_near_duplicates(unique_docs, threshold)
        .filter(~col("kept"))
        .select("doc_id")
    )
    deduplicated = broadcast_or_salted_join(
        unique_docs, materialize(duplicate_ids), ["doc_id"], how="left_anti"
    )
    return deduplicated.select(columns_except(docs, []))


def choose_index(threshold: float) -> MultiIndex:
    """Return the most selective index whose miss rate at ``threshold`` is within the limit."""
    if 0 < threshold <= 1:
        for width in range(8, 1, -1):
            index = MultiIndex(MAX_SYMBOLS // width, width)
            if index.miss_rate(1 - threshold) <= MAX_MISS_RATE:
                return index
    raise ValueError(f"no index finds pairs with a similarity of {threshold}")


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes."""
    words = Words.of(texts, SPLIT_ON_WHITESPACE)
    counts = words.counts()
    padding = shingle_words - 1
    # Zero-pad each text so that a short one still produces a full shingle.
    padded = np.insert(words.hashes(), np.repeat(words.first[1:], padding), 0)
    sizes = np.maximum(counts - padding, counts > 0)
    text_idx, position = expand_runs(sizes)
    shingles = hash_ngrams(
        padded, lengths_to_offsets(counts + padding)[text_idx] + position, shingle_words
    )
    sorted_shingles = map(np.sort, np.split(shingles, lengths_to_offsets(sizes)[1:-1]))
    return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], symbols: int
) -> np.ndarray:
    """Return a one-byte hash of each set's minimum under each of ``symbols`` permutations."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    values = np.concatenate(shingle_sets).astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    multipliers = (
        mix64(np.arange(1, symbols + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
            np.uint32
        )
        | 1
    )
    min_hashes = [
        np.minimum.reduceat(values * multiplier, starts) for multiplier in multipliers
    ]
    signatures = np.zeros((len(shingle_sets), symbols), np.uint8)
    signatures[sizes > 0] = mix64(
        np.stack(min_hashes, axis=1).astype(np.uint64)
    ).astype(np.uint8)
    return signatures


def prune_unmatchable_members(
    members: DataFrame, threshold: float, shingle_words: int, min_load: int
) -> DataFrame:
    """Drop members that cannot match within their ``group``, if its load exceeds ``min_load``.

    ``members`` must be materialized, with columns ``group, doc_id, text, n_shingles, load``. A
    member's best possible match contains all its non-unique shingles, and as few others as the
    group's smallest set allows. Members whose upper bound is below ``threshold`` are dropped.
    """
    min_set_size = F.min("n_shingles").alias("smallest")
    total_load = F.sum("load").alias("load")
    group_stats = members.groupBy("group").agg(min_set_size, total_load)
    large_groups = materialize(group_stats.filter(col("load") > min_load).drop("load"))
    if large_groups.isEmpty():
        return members
    large_group_members = broadcast_or_salted_join(members, large_groups, ["group"])
    shingle_struct = make_text_udf(
        partial(_listed, shingle_words), "shingles array<long>"
    )("text")
    doc_shingles = large_group_members.select(
        "group", "doc_id", explode(shingle_struct.shingles).alias("shingle")
    )
    doc_frequencies = doc_shingles.groupBy("group", "shingle").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    )
    unique_counts = (
        doc_frequencies.filter(col("holders") == 1).groupBy("doc_id").count()
    )
    n_shared = col("n_shingles") - col("count")
    max_similarity = n_shared / (col("count") + greatest("smallest", n_shared))
    unmatchable_ids = materialize(
        large_group_members.join(unique_counts, "doc_id")
        .filter(max_similarity < threshold)
        .select("doc_id")
    )
    return broadcast_or_salted_join(
        members, unmatchable_ids, ["doc_id"], how="left_anti"
    )


def _listed(shingle_words: int, texts: pa.Array) -> dict:
    shingle_sets = compute_shingle_sets(texts, shingle_words)
    return {
        "shingles": build_list_array(
            np.concatenate(shingle_sets).view(np.int64), list(map(len, shingle_sets))
        )
    }


def _compute_signatures(symbols: int, shingle_words: int, texts: pa.Array) -> dict:
    shingle_sets = compute_shingle_sets(texts, shingle_words)
    signatures = compute_minhash_signatures(shingle_sets, symbols).ravel()
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "fingerprint": [
            blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets
        ],
        "signature": binary_array_from_offsets(
            signatures, np.arange(len(shingle_sets) + 1) * symbols
        ),
    }


def _deduplicate_by_fingerprint(signatures: DataFrame) -> DataFrame:
    """Return the smallest ``doc_id`` and the document count for each non-empty shingle set."""
    by_fingerprint = signatures.filter("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles", "signature"
    )
    return by_fingerprint.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("count")
    )


def _get_candidate_texts(
    texts: DataFrame, representatives: DataFrame, candidate_groups: DataFrame
) -> DataFrame:
    """Join the members of each candidate group to their texts."""
    roots = candidate_groups.select(col("root").alias("node"), "root").distinct()
    members = (
        candidate_groups.unionByName(roots)
        .toDF("doc_id", "group")
        .join(representatives, "doc_id")
    )
    load = ceil(col("n_shingles") / _SHINGLES_PER_POSITION).alias("load")
    members = materialize(members.select("doc_id", "group", "n_shingles", load))
    return broadcast_or_salted_join(texts, members, ["doc_id"])


def _compute_parity_bits(members: np.ndarray) -> np.ndarray:
    """Bucket a set's members and return the parity of each bucket's count as packed bits."""
    counts = np.bincount(
        (members % _PARITY_BITS).astype(np.intp), minlength=_PARITY_BITS
    )
    return np.packbits(counts & 1).view(np.uint64)


def _make_set_comparer(
    index: MultiIndex, shingle_words: int, threshold: float, rows: pa.RecordBatch
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    slices = text_slices(rows["text"], _SIGNATURE_BATCH_BYTES)
    sets_by_slice = [
        compute_shingle_sets(rows["text"][row_slice], shingle_words)
        for row_slice in slices
    ]
    signatures = np.vstack(
        [
            compute_minhash_signatures(slice_sets, index.symbols)
            for slice_sets in sets_by_slice
        ]
    )
    shingle_sets = list(chain.from_iterable(sets_by_slice))
    sizes = np.array(list(map(len, shingle_sets)))
    parities = np.array(list(map(_compute_parity_bits, shingle_sets)))

    def is_similar(a: np.ndarray, b: np.ndarray) -> bool:
        n_shared = np.count_nonzero(b.take(b.searchsorted(a), mode="clip") == a)
        return n_shared / (len(a) + len(b) - n_shared) >= threshold

    def match_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = index.within_radius(signatures, left, right)
        # The Hamming distance between parities is a lower bound on the symmetric difference. This
        # rejects most near misses at about 1% of the cost of an exact comparison.
        left_idx = left[is_match]
        right_idx = right[is_match]
        min_difference = np.bitwise_count(parities[left_idx] ^ parities[right_idx]).sum(
            axis=1, dtype=np.int64
        )
        total_size = sizes[left_idx] + sizes[right_idx]
        is_match[is_match] = (total_size - min_difference) / (
            total_size + min_difference
        ) >= threshold
        pairs = zip(left[is_match].tolist(), right[is_match].tolist())
        is_match[is_match] = [
            is_similar(shingle_sets[a], shingle_sets[b]) for a, b in pairs
        ]
        return is_match

    return match_pairs


def _with_components(
    signatures: DataFrame, representatives: DataFrame, components: DataFrame
) -> DataFrame:
    with_roots = representatives.join(components, col("doc_id") == col("node"), "left")
    duplicated = with_roots.filter((col("count") > 1) | isnotnull("root"))
    roots = materialize(
        duplicated.select("fingerprint", coalesce("root", "doc_id").alias("root"))
    )
    component_id = coalesce("root", "doc_id")
    return broadcast_or_salted_join(
        signatures.drop("signature"), roots, ["fingerprint"], how="left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )
