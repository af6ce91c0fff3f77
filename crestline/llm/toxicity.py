"""A toxicity classifier trained on positive and unlabelled examples, with no labelled negatives.

The features are *terms*: words, and the stems of longer words. Spark computes their document
frequencies and selects every term that is overrepresented in the confirmed toxic documents. The
unlabelled documents are then hash-partitioned into shards. Each shard fits a classifier against the
confirmed examples by minimizing non-negative positive-unlabelled risk, and the weights are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, log, pmod, xxhash64

from crestline.llm.arrays import (
    run_start_mask,
    build_list_array,
    factorize,
    expand_runs,
)
from crestline.llm.frames import (
    slice_batches,
    make_text_udf,
    sample_documents,
    expand_struct,
)
from crestline.llm.positive_unlabelled import Examples, fit_weights
from crestline.llm.words import SPLIT_ON_PUNCTUATION, Words, hash_ranges
from crestline.storage.scratch import materialize

_STEM_BYTES = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Term hashes in ascending order, and one weight per term followed by the bias."""

    terms: np.ndarray
    weights: np.ndarray


def fit_toxicity(
    confirmed_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    max_confirmed: int = 50_000,
    shard_rows: int = 100_000,
) -> ToxicityModel:
    """Fit a model on confirmed toxic documents and unlabelled ones whose toxic fraction is ``prior``.

    The model uses every term that occurs in multiple confirmed documents, and in at least twice as
    many as expected. All unlabelled documents are used, in shards of about ``shard_rows``. Each
    shard gets a sample of at most ``max_confirmed`` confirmed documents, as lists of those terms.

    Null text is treated as empty, and rows are not deduplicated. If either input is empty, or the
    prior is 0 or 1, every text scores approximately the prior.
    """
    prior, row_counts = min(max(prior, 1e-6), 1 - 1e-6), (
        confirmed_df.count(),
        unlabelled_df.count(),
    )
    if not all(row_counts):
        return ToxicityModel(np.zeros(0, np.uint64), np.log([prior / (1 - prior)]))
    terms, log_ratios = _select_discriminative_terms(
        confirmed_df, unlabelled_df, row_counts[0] / row_counts[1]
    )
    # Regularize terms that may be overrepresented by chance heavily, and significant ones barely.
    penalties = np.exp(-log_ratios / 2)

    def extract_features(texts: pa.Array) -> dict:
        row_indices, feature_indices = _match_terms(texts, terms)
        return {
            "features": build_list_array(
                feature_indices, np.bincount(row_indices, minlength=len(texts))
            )
        }

    features = make_text_udf(extract_features, "features array<int>")(
        "text"
    ).features.alias("features")
    doc_hash = xxhash64("doc_id").alias("lot")
    candidates_df = sample_documents(confirmed_df, max_confirmed).select(
        doc_hash, features
    )
    sample_df = candidates_df.orderBy("lot", "features").limit(max_confirmed)
    positives = _build_examples(sample_df.withColumn("count", lit(1)).toArrow())

    def fit_shard(shard: pa.Table) -> pa.Table:
        weights = fit_weights(
            positives, _build_examples(shard.sort_by("order")), prior, penalties
        )
        return pa.table({"feature": np.arange(len(weights)), "weight": weights})

    shard_id = pmod(doc_hash, lit(row_counts[1] // shard_rows + 1)).alias("shard")
    counts_df = (
        unlabelled_df.select(shard_id, features).groupBy("shard", "features").count()
    )
    shards = counts_df.withColumn("order", xxhash64("features")).groupBy("shard")
    shard_weights_df = shards.applyInArrow(fit_shard, "feature long, weight double")
    mean_weights = (
        shard_weights_df.groupBy("feature").agg(avg("weight").alias("weight")).toArrow()
    )
    return ToxicityModel(terms, mean_weights.sort_by("feature")["weight"].to_numpy())


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1, computed solely from the full ``text``.

    Null or empty text scores the same as text with none of the model's terms. Every row is scored,
    including duplicates and rows without an id.
    """

    def score_batch(texts: pa.Array) -> dict:
        examples = Examples(*_match_terms(texts, model.terms), np.ones(len(texts)))
        return {"score": examples.probabilities(model.weights)}

    return expand_struct(docs_df, make_text_udf(score_batch, "score double")("text"))


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the row index and hash of every word and stem."""
    words = Words.of(texts, SPLIT_ON_PUNCTUATION)
    row_indices = np.repeat(np.arange(len(texts)), words.counts())
    is_long = words.end - words.start > _STEM_BYTES
    stem_hashes = ~hash_ranges(
        words.folded, words.start[is_long], words.start[is_long] + _STEM_BYTES
    )
    return np.concatenate([row_indices, row_indices[is_long]]), pa.array(
        np.concatenate([words.hashes(), stem_hashes])
    )


def _deduplicate_text_terms(
    row_indices: np.ndarray, term_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(row_indices << 32 | term_indices)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs.astype(np.int32)


def _match_terms(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row index, term index) pairs for the terms found in a sorted vocabulary."""
    row_indices, terms = _extract_terms(texts)
    term_codes, unique_terms = factorize(terms)
    vocab_indices = np.searchsorted(vocabulary, unique_terms.to_numpy())
    in_vocab = vocab_indices < len(vocabulary)
    in_vocab[in_vocab] = (
        vocabulary[vocab_indices[in_vocab]] == unique_terms.to_numpy()[in_vocab]
    )
    is_match = in_vocab[term_codes]
    return _deduplicate_text_terms(
        row_indices[is_match], vocab_indices[term_codes[is_match]]
    )


def _compute_document_frequencies(docs_df: DataFrame, output_col: str) -> DataFrame:
    """Return every ``term`` with its document frequency in ``output_col``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            row_indices, terms = _extract_terms(batch["text"])
            term_codes, unique_terms = factorize(terms)
            counts = np.bincount(_deduplicate_text_terms(row_indices, term_codes)[1])
            yield pa.record_batch(
                {"term": unique_terms.view(pa.int64()), "count": counts}
            )

    partial_counts_df = docs_df.select("text").mapInArrow(
        count_terms, "term long, count long"
    )
    return partial_counts_df.groupBy("term").agg(F.sum("count").alias(output_col))


def _select_discriminative_terms(
    confirmed_df: DataFrame, unlabelled_df: DataFrame, size_ratio: float
) -> tuple:
    """Return terms observed at least twice as often as expected, and their log-likelihood ratios."""
    confirmed_counts_df = _compute_document_frequencies(confirmed_df, "seen").filter(
        "seen > 1"
    )
    counts_df = confirmed_counts_df.join(
        _compute_document_frequencies(unlabelled_df, "usual"), "term", "left"
    )
    observed = col("seen")
    expected = (coalesce("usual", lit(0)) + 1) * size_ratio
    log_ratio = (observed * log(observed / expected) - (observed - expected)).alias(
        "surprise"
    )
    selected = (
        counts_df.filter(observed >= 2 * expected).select("term", log_ratio).toArrow()
    )
    terms = selected["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    return terms[order], selected["surprise"].to_numpy()[order]


def _build_examples(table: pa.Table) -> Examples:
    features = table["features"].combine_chunks()
    row_indices, _ = expand_runs(features.value_lengths().to_numpy())
    return Examples(
        row_indices, features.flatten().to_numpy(), table["count"].to_numpy()
    )
