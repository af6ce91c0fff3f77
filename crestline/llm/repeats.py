"""Exact substring deduplication: remove passages that already occur in an earlier document.

A single suffix array over the corpus would not fit in memory. However, only suffixes that start
with the same window need to be co-located, and those share an anchor (see ``anchors``):

1. Shuffle only the anchors, to find candidate passages whose anchors occur more than once.
2. Split those passages into segments and shuffle them by anchor into buckets of bounded size.
3. Build a suffix array for each bucket. A suffix whose longest previous factor spans a full window
   is a duplicate.
4. Group the duplicate spans by document and remove them from the text.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
)

from crestline.llm import arrays, parcels
from crestline.llm.anchors import split_into_segments
from crestline.llm.frames import deduplicate_documents, slice_batches
from crestline.llm.suffixes import longest_previous_factors
from crestline.operators.skew import broadcast_or_salted_join
from crestline.storage.scratch import materialize, materialize_with_cleanup

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
# In-memory size of a record, excluding its text.
_RECORD_BYTES = 28


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, bucket_bytes: int = parcels.BUCKET_BYTES
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs under a smaller ``doc_id``.

    Returns one row per document: ``doc_id``; ``n_bytes``, the size of its UTF-8 text; ``removed``,
    the maximal removed byte spans; and ``kept``, the remaining bytes, stored as binary because a
    span may end inside a character. Matches are computed on the original input and never cross a
    document boundary. Repeats within a single document are preserved.

    Null text is treated as empty. Rows with a null ``doc_id`` are ignored, and rows that share a
    ``doc_id`` are deduplicated by keeping the greatest text. ``bucket_bytes`` controls task size
    and does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = deduplicate_documents(docs)
    find_passages = partial(_find_candidate_passages, texts, window, bucket_bytes)

    def find_duplicates() -> DataFrame:
        passages = materialize_with_cleanup(docs.sparkSession, find_passages)
        segments, buckets = _shuffle_segments_by_anchor(
            texts, passages, window, bucket_bytes
        )
        segments, buckets = _without_crowded_buckets(
            segments, buckets, window, bucket_bytes
        )
        return _collect_spans_by_document(
            segments, partial(_find_duplicate_spans, window), buckets
        )

    with_spans_df = texts.join(
        materialize_with_cleanup(docs.sparkSession, find_duplicates), "doc_id", "left"
    )
    return with_spans_df.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        coalesce("spans", array().cast(_SPANS_SCHEMA)).alias("removed"),
        arrow_udf(_remove_spans, "binary")(col("text").cast("binary"), "spans").alias(
            "kept"
        ),
    )


def _anchor_length(window: int) -> int:
    """Return the anchor length for a window size.

    Longer anchors produce fewer chance matches but more segments.
    """
    return max(1, (window - 1) // 2)


def _segments_per_byte(window: int) -> float:
    return 2 / (window - _anchor_length(window) + 2)


def _build_segment_records(
    batches: Iterable[pa.RecordBatch], window: int, anchor_length: int, with_text: bool
) -> Iterator[pa.Table]:
    """Split batches of passages, given as ``doc_id, start, text``, into segment records."""
    for batch in batches:
        data, offsets = arrays.get_bytes_and_offsets(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        offset_deltas = batch["start"].to_numpy() - offsets[:-1]
        for segments in split_into_segments(data, offsets, window, anchor_length):
            columns = {
                "key": segments.key,
                "doc_id": doc_ids[segments.text],
                "start": (segments.start + offset_deltas[segments.text]).astype(
                    np.int32
                ),
                "size": segments.size.astype(np.min_scalar_type(2 * window)),
            }
            if with_text:
                columns["text"] = arrays.substrings(data, segments.start, segments.size)
            yield pa.table(columns)


def _get_segment_bounds(records: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start = records["start"].to_numpy()
    return records["doc_id"].to_numpy(), start, start + records["size"].to_numpy()


def _collect_spans_by_document(
    sent: DataFrame, find_spans: Callable, buckets: int
) -> DataFrame:
    """Apply ``find_spans`` to each bucket and merge the results into ``doc_id, spans`` rows.

    ``find_spans`` returns arrays of document IDs, start offsets and end offsets.
    """

    def bucket_spans_by_document(records: pa.Table) -> pa.Table:
        doc_id, start, end = arrays.merge_spans(*find_spans(records))
        spans = pa.table({"doc_id": doc_id, "start": start, "size": end - start})
        return parcels.with_bucket(spans, parcels.hash_to_bucket(doc_id, buckets))

    def merge_document_spans(spans: pa.Table) -> pa.Table:
        doc_id, start, end = arrays.merge_spans(*_get_segment_bounds(spans))
        doc_ids, counts = np.unique(doc_id, return_counts=True)
        return pa.table(
            {"doc_id": doc_ids, "spans": arrays.build_span_array(start, end, counts)}
        )

    shuffled_spans_df = parcels.forward(sent, bucket_spans_by_document, buckets)
    return parcels.map_buckets(
        shuffled_spans_df, merge_document_spans, f"doc_id long, spans {_SPANS_SCHEMA}"
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Return spans covering every window that may occur more than once."""
    text_bytes = texts.select(F.sum(octet_length("text"))).first()[0] or 0
    estimated_bytes = text_bytes * _segments_per_byte(window) * _RECORD_BYTES
    buckets = parcels.compute_bucket_count(estimated_bytes, bucket_bytes)

    def bucket_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        anchor_length = _anchor_length(window)
        records = _build_segment_records(
            slice_batches(batches), window, anchor_length, with_text=False
        )
        return (
            parcels.assign_buckets_by_key(table, buckets)
            for table in parcels.coalesce_tables(records)
        )

    full_texts_df = texts.withColumn("start", lit(0)).sortWithinPartitions("doc_id")
    shuffled_df = parcels.shuffle_to_buckets(full_texts_df, bucket_anchors, buckets)
    return _collect_spans_by_document(
        shuffled_df,
        lambda bucket: _get_segment_bounds(parcels.repeated(bucket)),
        buckets,
    )


def _extract_passages(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Explode each document's ``spans`` into ``doc_id, start, text`` rows."""
    data, offsets = arrays.get_bytes_and_offsets(batch["text"])
    row_indices, _ = arrays.expand_runs(batch["spans"].value_lengths().to_numpy())
    start, end = (field.to_numpy() for field in batch["spans"].flatten().flatten())
    boundaries = np.column_stack(
        [offsets[row_indices] + start, offsets[row_indices] + end]
    ).ravel()
    text = arrays.binary_array_from_offsets(data, boundaries)[::2]
    return pa.record_batch(
        {"doc_id": batch["doc_id"].take(row_indices), "start": start, "text": text}
    )


def _assign_segment_buckets(segments: pa.Table, buckets: int) -> pa.Table:
    """Bucket a batch of segments by anchor, keeping duplicate text only for its first document.

    A segment that also occurs under a smaller ``doc_id`` in the batch is a known duplicate. Its
    text is dropped and it is bucketed by ``doc_id``, so frequently repeated passages cause no skew.
    """
    doc_id = segments["doc_id"].to_numpy()
    codes, unique_texts = arrays.factorize(segments["text"].combine_chunks())
    is_duplicate = doc_id > arrays.min_by_group(codes, doc_id, len(unique_texts))[codes]
    shuffle_key = np.where(
        is_duplicate, doc_id.astype(np.uint64), segments["key"].to_numpy()
    )
    text = pc.if_else(is_duplicate, pa.scalar(b"", pa.large_binary()), segments["text"])
    records = segments.select(["doc_id", "start", "size"]).append_column("text", text)
    return parcels.with_bucket(records, parcels.hash_to_bucket(shuffle_key, buckets))


def _build_bucketed_segments(
    batches: Iterable[pa.RecordBatch], window: int, anchor_length: int, buckets: int
) -> Iterator[pa.Table]:
    records = _build_segment_records(batches, window, anchor_length, with_text=True)
    return (
        _assign_segment_buckets(table, buckets)
        for table in parcels.coalesce_tables(records)
    )


def _shuffle_segments_by_anchor(
    texts: DataFrame, passages: DataFrame, window: int, bucket_bytes: int
) -> tuple[DataFrame, int]:
    """Return segments shuffled so that identical windows share a bucket, and the bucket count."""
    spans = passages.select(inline("spans"))
    passage_bytes = spans.select(F.sum(col("end") - col("start"))).first()[0] or 0
    estimated_bytes = passage_bytes * (
        1 + _segments_per_byte(window) * (window + _RECORD_BYTES)
    )
    buckets = parcels.compute_bucket_count(estimated_bytes, bucket_bytes)

    def bucket_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        passage_batches = map(_extract_passages, slice_batches(batches))
        return _build_bucketed_segments(
            passage_batches, window, _anchor_length(window), buckets
        )

    with_spans_df = texts.join(passages, "doc_id").sortWithinPartitions("doc_id")
    return (
        materialize(
            parcels.shuffle_to_buckets(with_spans_df, bucket_segments, buckets)
        ),
        buckets,
    )


def _without_crowded_buckets(
    sent: DataFrame, buckets: int, window: int, bucket_bytes: int
) -> tuple[DataFrame, int]:
    """Repartition skewed buckets into additional buckets, keyed by individual window.

    A common phrase in many different contexts is a hot key: one anchor with an unbounded number
    of distinct segments.
    """
    bucket_sizes_df = sent.groupBy("bucket").agg(F.sum("size").alias("load"))
    skewed_df = materialize(bucket_sizes_df.filter(col("load") > 2 * bucket_bytes))
    skewed_bytes = skewed_df.select(F.sum("load")).first()[0]
    if not skewed_bytes:
        return sent, buckets
    extra_buckets = parcels.compute_bucket_count(
        skewed_bytes * 2 / _segments_per_byte(window), bucket_bytes
    )

    def rebucket_by_window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for segments in parcels.coalesce_tables(parcels.unpack(batches)):
            yield from _build_bucketed_segments(
                segments.to_batches(), window, window, extra_buckets
            )
            duplicates = segments.filter(pc.field("text") == b"").drop_columns("bucket")
            bucket_ids = parcels.hash_to_bucket(
                duplicates["doc_id"].to_numpy(), extra_buckets
            )
            yield parcels.with_bucket(duplicates, bucket_ids)

    rebucketed_df = parcels.shuffle_to_buckets(
        broadcast_or_salted_join(sent, skewed_df, ["bucket"], how="left_semi"),
        rebucket_by_window,
        extra_buckets,
    )
    rebucketed_df = rebucketed_df.withColumn("bucket", col("bucket") + buckets)
    non_skewed_df = broadcast_or_salted_join(
        sent, skewed_df, ["bucket"], how="left_anti"
    )
    return non_skewed_df.unionByName(rebucketed_df), buckets + extra_buckets


def _find_duplicate_spans(
    window: int, segments: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the spans in a bucket whose windows also occur under a smaller ``doc_id``."""
    doc_id, start, end = _get_segment_bounds(segments)
    # Index identical segments only once in the suffix array, under their smallest doc_id.
    codes, unique_texts = arrays.factorize(segments["text"].combine_chunks())
    min_doc_id = arrays.min_by_group(codes, doc_id, len(unique_texts))
    data, offsets = arrays.get_bytes_and_offsets(unique_texts)
    sizes = np.diff(offsets)
    segment_ids, positions = arrays.expand_runs(np.maximum(sizes - window + 1, 0))
    match_lengths = longest_previous_factors(
        np.pad(data, (0, window)),
        offsets[segment_ids] + positions,
        min_doc_id[segment_ids],
        window,
        window,
    )
    segment_ids = segment_ids[match_lengths == window]
    positions = positions[match_lengths == window]

    # All windows in a segment overlap, so its duplicate windows form a single span.
    is_duplicate = (doc_id > min_doc_id[codes]) | (sizes[codes] == 0)
    has_match = is_duplicate | np.isin(codes, segment_ids, kind="table")
    match_start = arrays.min_by_group(segment_ids, positions, len(unique_texts))[codes]
    match_end = (
        window - arrays.min_by_group(segment_ids, -positions, len(unique_texts))[codes]
    )
    start, end = np.where(is_duplicate, start, start + match_start), np.where(
        is_duplicate, end, start + match_end
    )
    return doc_id[has_match], start[has_match], end[has_match]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(offset for span in text_spans for offset in span.values()),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    cleaned_texts = (
        remove_from_text(text.as_py(), text_spans.as_py() or [])
        for text, text_spans in zip(texts, spans)
    )
    return pa.array(cleaned_texts, pa.binary(), size=len(texts))
