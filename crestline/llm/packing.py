"""Pack documents into training sequences using best-fit vector bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths). In descending length order, each piece is assigned to the sequence that
satisfies all three limits and minimises the weighted norm of residual capacity (Panigrahy et al.,
"Heuristics for Vector Bin Packing", 2011).
"""

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from crestline.llm.arrays import build_list_array, lengths_to_offsets, expand_runs
from crestline.llm.frames import deduplicate_documents, slice_batches
from crestline.llm.token_ids import (
    Encoder,
    CachedWordEncoder,
    splits_by_byte_level_pattern,
)
from crestline.storage.scratch import materialize_with_cleanup

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits, and weights for the three residual fractions in the best-fit score.

    ``attention`` is a fraction of the cost of one full-length piece. A piece that exceeds it gets
    its own sequence. Tokens have by far the highest weight, since unused tokens are the real waste.
    """

    tokens: int = 1024
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)

    def __post_init__(self) -> None:
        if min(self.tokens, self.documents, self.attention) <= 0:
            raise ValueError("capacities must be positive")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    end_id: int = 2,
    capacity: Capacity = Capacity(),
    with_ids: bool = False,
    shard_pieces: int = 50_000,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and assign each piece a sequence and offset.

    Documents over the token capacity are split into full-length pieces, with the remainder first.
    Returns one row per piece: ``doc_id``, ``piece``, ``start`` and ``length`` within the document's
    token ids, ``ids_crc32`` of its little-endian 32-bit ids, ``ids`` if ``with_ids`` is set,
    ``sequence_id`` and ``offset``.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, which are packed
    independently. The tokenizer defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    A null or empty text produces only ``end_id``. Rows with a null ``doc_id`` are ignored, and
    duplicate ids keep the greatest text. Pieces of equal length are packed in id order.
    """
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    encoder_type = (
        CachedWordEncoder if splits_by_byte_level_pattern(tokenizer_json) else Encoder
    )
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    encoder_cache = docs.sparkSession.sparkContext.broadcast([])

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threading because each task has only one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if not encoder_cache.value:
            encoder_cache.value.append(encoder_type(tokenizer_json))
        encode = encoder_cache.value[0].encode
        for batch in slice_batches(batches):
            pieces = _split_into_pieces(
                batch["doc_id"], *encode(batch["text"]), end_id, capacity.tokens
            )
            yield pieces if with_ids else pieces.drop_columns("ids")

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        shard = shard.sort_by(sort_keys)
        sequence, offset = pack_best_fit(shard["length"].to_numpy(), capacity)
        sequence_id = pa.array(shard["shard"].to_numpy() << 32 | sequence)
        packed = shard.drop_columns("shard").append_column("sequence_id", sequence_id)
        return packed.append_column("offset", pa.array(offset))

    schema = f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA
    texts = deduplicate_documents(docs).withColumn("text", make_valid_utf8("text"))
    pieces = materialize_with_cleanup(
        docs.sparkSession, lambda: texts.mapInArrow(tokenize_and_split, schema)
    )
    shard_id = pmod(
        xxhash64("doc_id", "piece"), lit(pieces.count() // shard_pieces + 1)
    )
    shards = pieces.drop("ids").withColumn("shard", shard_id).groupBy("shard")
    packed = shards.applyInArrow(
        pack_shard, f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    )
    if with_ids:
        return packed.join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])
    return packed


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces packed ``with_ids`` into ``sequence_id, input_ids, doc_ids, lengths``.

    Each group is one sequence, so its size is bounded by the sequence capacity.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("input_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    end_id: int,
    max_tokens: int,
) -> pa.RecordBatch:
    ids, doc_lengths = (
        np.insert(ids, offsets[1:], end_id).astype("<i4"),
        np.diff(offsets) + 1,
    )
    row, piece = expand_runs((doc_lengths + max_tokens - 1) // max_tokens)
    end = ((doc_lengths - 1) % max_tokens + 1)[row] + piece * max_tokens
    length = np.minimum(end, max_tokens)
    checksums = [
        zlib.crc32(token_ids)
        for token_ids in np.split(ids, lengths_to_offsets(length)[1:-1])
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row),
            "piece": piece.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids_crc32": pa.array(checksums, pa.int64()),
            "ids": build_list_array(ids, length),
        }
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: Capacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence index and offset, given ``lengths`` in descending order.

    Ties are broken by the lowest sequence index.
    """
    limits = np.array(
        [capacity.tokens, capacity.documents, capacity.attention * capacity.tokens**2]
    )
    scale = np.array(capacity.weights) / limits**2
    demands = np.column_stack(
        [lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]
    )
    sequence = np.arange(len(lengths))
    offset = np.zeros(len(lengths), np.int64)

    # Pieces over half the token capacity each open a sequence. Full sequences are not searched.
    n_opened = np.count_nonzero(2 * lengths > capacity.tokens)
    n_full = np.count_nonzero(lengths == capacity.tokens)
    residual = np.asfortranarray(limits - demands)
    for piece in range(n_opened, len(lengths)):
        candidates = n_full + np.flatnonzero(
            residual[n_full:n_opened, 0] >= lengths[piece]
        )
        remaining = residual[candidates] - demands[piece]
        norms = np.where(
            (remaining[:, 1] >= 0) & (remaining[:, 2] >= 0),
            (remaining * remaining) @ scale,
            np.inf,
        )
        if len(candidates) and norms[best := norms.argmin()] < np.inf:
            chosen = candidates[best]
        else:
            chosen, n_opened = n_opened, n_opened + 1
            residual[chosen] = limits
        sequence[piece], offset[piece] = chosen, capacity.tokens - residual[chosen, 0]
        residual[chosen] -= demands[piece]
    return sequence, offset
