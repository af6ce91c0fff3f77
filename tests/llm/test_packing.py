"""Test token IDs against the reference tokenizer and sequence packing against a naive best fit."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crestline.llm import packing
from crestline.llm.packing import Capacity
from crestline.llm.token_ids import (
    Encoder,
    CachedWordEncoder,
    splits_by_byte_level_pattern,
)
from tests.compare import records, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_conflicting_columns,
    documents,
    generate_text,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no tokenizer files"
)

FRAGMENTS = [*" \n\t\r.,'s1é漢 \u0085 　\x1c😀", "  ", "the", "'ll", "<|endoftext|>"]


def read_tokenizer_definition(name: str = packing.DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def make_reference_encoder(name: str = packing.DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def check_pieces(rows: list[dict], texts: dict, max_length: int) -> int:
    """Assert pieces match the tokenized texts and pack contiguously; return the sequence count."""
    encode = make_reference_encoder()
    expected = []
    sequence_lengths = defaultdict(int)
    for doc_id, text in sorted(texts.items()):
        token_ids = np.array([*encode(text), 2], "<u4")
        ends = sorted(range(len(token_ids), 0, -max_length))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(token_ids[start:end]))
            )
    assert sorted(tuple(row.values())[:5] for row in rows) == expected
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= max_length
    return len(sequence_lengths)


@pytest.fixture(scope="module", params=[packing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    supports_word_cache = splits_by_byte_level_pattern(
        read_tokenizer_definition(request.param)
    )
    assert supports_word_cache == (request.param == packing.DEFAULT_TOKENIZER)
    definition = read_tokenizer_definition(request.param)
    with pytest.MonkeyPatch.context() as patch:
        # Shrink the word cache to force frequent evictions.
        patch.setattr("crestline.llm.token_ids._PLACES", 16)
        yield (
            CachedWordEncoder(definition)
            if supports_word_cache
            else Encoder(definition)
        ), make_reference_encoder(request.param)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@example(texts=["\n\n", "."])
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference_encode = encoders
    token_ids, offsets = encoder.encode(pa.array(texts))
    assert [tokens.tolist() for tokens in np.split(token_ids, offsets[1:-1])] == list(
        map(reference_encode, texts)
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 16)),
    st.sampled_from([1, 2, 8]),
    st.sampled_from([0.25, 0.5, 1]),
)
def test_best_fit_selects_feasible_sequence_with_smallest_residual(
    lengths, max_pieces, attention_budget
):
    lengths.sort(reverse=True)
    capacity, bins, expected = (
        Capacity(16, max_pieces, attention_budget, (1, 0.5, 2)),
        [],
        [],
    )

    def compute_residuals(pieces):
        attention_cost = sum(length**2 for length in pieces)
        return (
            1 - sum(pieces) / 16,
            1 - len(pieces) / max_pieces,
            1 - attention_cost / (256 * attention_budget),
        )

    for length in lengths:
        residuals = {
            bin_id: compute_residuals([*pieces, length])
            for bin_id, pieces in enumerate(bins)
        }
        feasible_bins = [bin_id for bin_id in residuals if min(residuals[bin_id]) >= 0]
        norms = {
            bin_id: np.square(residuals[bin_id]) @ capacity.weights
            for bin_id in feasible_bins
        }
        best_bin = min(norms, key=norms.get, default=len(bins))
        bins += [[]] * (best_bin == len(bins))
        expected.append((best_bin, sum(bins[best_bin])))
        bins[best_bin].append(length)
    assert (
        list(zip(*packing.pack_best_fit(np.array(lengths, int), capacity))) == expected
    )


def test_packing_is_near_optimal_and_preserves_token_ids(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * size for size in (126, 127, 128, 255)),
        generate_text(20_000),
    ]
    texts += [generate_text(1 + seed % 70, seed) for seed in range(600)]
    docs_df = documents(
        spark, texts, **make_conflicting_columns(len(texts), "piece", "length", "shard")
    )
    packed_df = packing.pack_documents(
        docs_df, capacity=Capacity(128), with_ids=True, shard_pieces=800
    )
    rows = records(packed_df)
    num_sequences = check_pieces(rows, dict(enumerate(texts)), 128)
    assert num_sequences <= 1.02 * sum(row["length"] for row in rows) / 128

    sequences = collect_by_id(packing.assemble_sequences(packed_df), "sequence_id")
    for row in rows:
        token_ids = sequences[row["sequence_id"]]["input_ids"][row["offset"] :][
            : row["length"]
        ]
        assert zlib.crc32(np.array(token_ids, "<u4")) == row["ids_crc32"]


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    docs_df = documents(spark, ["a", "a", "a", "a", "b c"], [1, 1, None, 2, 2])
    packed_df = packing.pack_documents(docs_df)
    assert collect_sorted_tuples(packed_df, "doc_id", "length", "offset") == [
        (1, 2, 3),
        (2, 3, 0),
    ]
    assert packing.pack_documents(documents(spark, [])).isEmpty()
