"""Find strongly correlated pairs across the market using locality-sensitive hashing (LSH).

The smaller the angle between two return vectors, the more likely they fall on the same side of a
random hyperplane (Charikar, 2002). Symbols are compared only if a band of these bits matches, a
longer signature filters out chance collisions, and the remaining candidates are verified exactly.
Only signatures are replicated per band; full return series are joined only to the candidates.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, posexplode, size

from crestline.operators.skew import salted_join, get_rows_per_task
from crestline.operators.tiles import compare_in_tiles, to_matrix
from crestline.plans.return_series import (
    MAX_SERIES_DAYS,
    correlate,
    to_dense_returns,
    build_return_series,
    to_unit_vectors,
)
from crestline.storage.scratch import materialize

_SEED = 52
_SIGNATURE_BITS = 512
# Probability that a pair at the similarity threshold shares no bucket. It is much lower for more
# strongly correlated pairs.
_MISS_RATE = 0.03
# Number of standard errors by which signature agreement may fall below that of a threshold pair.
_SIGNATURE_SLACK = 2.0


def choose_lsh_bands(
    num_symbols: int, bucket_size: int, bit_agreement: float
) -> tuple[int, int]:
    """Return the bits per band for ``bucket_size`` and the band count for the target recall."""
    bits_per_band = max(1, math.ceil(math.log2(max(num_symbols, 1) / bucket_size)))
    collision_prob = min(bit_agreement**bits_per_band, 1 - _MISS_RATE)
    return bits_per_band, math.ceil(math.log(_MISS_RATE) / math.log1p(-collision_prob))


def _assign_buckets(
    series: DataFrame, key_cols: list[str], bits_per_band: int, num_bands: int
) -> DataFrame:
    """Return one row per symbol and band with its LSH ``bucket`` and ``signature``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = (MAX_SERIES_DAYS, _SIGNATURE_BITS + num_bands * bits_per_band)
        hyperplanes = np.random.default_rng(_SEED).standard_normal(shape)
        for batch in batches:
            bits = to_unit_vectors(batch["ages"], batch["returns"]) @ hyperplanes > 0
            signatures = np.packbits(bits[:, :_SIGNATURE_BITS], axis=1).view(np.int64)
            buckets = bits[:, _SIGNATURE_BITS:].reshape(
                -1, num_bands, bits_per_band
            ) @ (1 << np.arange(bits_per_band))
            hash_cols = {"signature": list(signatures), "buckets": list(buckets)}
            yield pa.record_batch({name: batch[name] for name in key_cols} | hash_cols)

    schema = f"{series.select(key_cols).schema.toDDL()}, signature array<long>, buckets array<long>"
    return materialize(series.mapInArrow(hash_batches, schema)).select(
        *key_cols, "signature", posexplode("buckets").alias("band", "bucket")
    )


def _find_candidate_pairs(
    bucketed_df: DataFrame,
    bucket_cols: list[str],
    bit_agreement: float,
    block_size: int,
) -> DataFrame:
    """Return the distinct pairs that share a bucket and have similar signatures."""
    standard_error = math.sqrt(bit_agreement * (1 - bit_agreement) / _SIGNATURE_BITS)
    min_agreement = bit_agreement - _SIGNATURE_SLACK * standard_error

    def unpack_signs(block: pa.Table) -> np.ndarray:
        bits = np.unpackbits(to_matrix(block["signature"]).view(np.uint8), axis=1)
        return bits.astype(np.float32) * 2 - 1

    def match_tile(left: pa.Table, right: pa.Table, same_block: bool) -> pa.Table:
        is_similar = (
            unpack_signs(left) @ unpack_signs(right).T
            >= (2 * min_agreement - 1) * _SIGNATURE_BITS
        )
        a, b = np.nonzero(np.triu(is_similar, 1) if same_block else is_similar)
        return pa.table({"a": left["symbol"].take(a), "b": right["symbol"].take(b)})

    matches = compare_in_tiles(
        bucketed_df, bucket_cols, match_tile, "a string, b string", block_size
    )
    pairs = matches.select(
        least("a", "b").alias("symbol_a"), greatest("a", "b").alias("symbol_b")
    )
    return pairs.distinct()


def _verify_pairs(
    pairs: DataFrame, series: DataFrame, min_correlation: float, min_common_days: int
) -> DataFrame:
    """Keep pairs with enough common days and an exact correlation at or above the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            returns = (
                to_dense_returns(batch[f"ages_{suffix}"], batch[f"returns_{suffix}"])
                for suffix in "ab"
            )
            common_days, correlation = correlate(*returns, np.vecdot)
            yield (
                batch.select(["symbol_a", "symbol_b"])
                .append_column("common_days", pa.array(common_days.astype(np.int64)))
                .append_column("correlation", pa.array(correlation))
                .filter(
                    (common_days >= min_common_days) & (correlation >= min_correlation)
                )
            )

    joined_df = pairs = materialize(pairs)
    # A symbol with many candidates would skew the join by sending all their returns to one task.
    may_have_hot_keys = pairs.count() > get_rows_per_task(pairs.sparkSession)
    for side in "ab":
        renamed_cols = (
            col(name).alias(f"{name}_{side}") for name in ("symbol", "ages", "returns")
        )
        lookup_df = series.select(*renamed_cols)
        join_keys = [f"symbol_{side}"]
        if may_have_hot_keys:
            joined_df = salted_join(
                joined_df, lookup_df, join_keys, counts=pairs.groupBy(join_keys).count()
            )
        else:
            joined_df = joined_df.join(lookup_df, join_keys)
    schema = "symbol_a string, symbol_b string, common_days bigint, correlation double"
    return joined_df.mapInArrow(verify_batches, schema)


def find_lsh_pairs(
    series: DataFrame,
    min_correlation: float,
    min_common_days: int,
    within: Sequence[str] = (),
    bucket_size: int = 256,
) -> DataFrame:
    """Find correlated pairs of materialized return series that match on the ``within`` columns.

    The search is approximate and may miss a few pairs.
    """
    num_symbols, max_length = series.agg(count("*"), F.max(size("ages"))).first()
    # Days on which only one symbol traded reduce the cosine similarity of the hashed vectors.
    min_cosine = min_correlation * math.sqrt(
        min_common_days / (max_length or min_common_days)
    )
    bit_agreement = 1 - math.acos(min_cosine) / math.pi

    bucketed_df = _assign_buckets(
        series,
        ["symbol", *within],
        *choose_lsh_bands(num_symbols, bucket_size, bit_agreement),
    )
    candidates = _find_candidate_pairs(
        bucketed_df, [*within, "band", "bucket"], bit_agreement, 8 * bucket_size
    )
    return _verify_pairs(candidates, series, min_correlation, min_common_days)


def find_correlated_pairs(
    bars: DataFrame, min_correlation: float = 0.8, min_common_days: int = 200
) -> DataFrame:
    """Find pairs whose daily returns over the last year are correlated.

    The search may miss a few pairs but returns no false positives.
    """
    series = materialize(build_return_series(bars, min_common_days))
    return find_lsh_pairs(series, min_correlation, min_common_days)
