"""WARC captures: the request, response and metadata of a single fetch.

An archive stores them as separate records, possibly in different files, linked by
``WARC-Concurrent-To`` headers. The direction of the links varies between crawlers.
"""

from base64 import b32encode

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    md5,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sha1,
    struct,
    transform,
    unix_micros,
    when,
)

from crestline.llm.frames import deduplicate_by_id
from crestline.operators.skew import broadcast_or_salted_join, salted_join
from crestline.storage.scratch import materialize, materialize_with_cleanup

# Record types that represent the fetched content.
RESPONSE_TYPES = ("response", "revisit", "resource")

_FETCH_COLUMNS = (
    "page_id",
    "url",
    "fetched_at",
    "request_head",
    "response_head",
    "payload",
)
_PART_COLUMNS = ("date", "record_id", "type", "target_uri", "refers_to", "http_head")
_PAYLOAD_COLUMNS = ("payload_bytes", "payload_digest", "payload")


def build_capture_records(fetches_df: DataFrame) -> DataFrame:
    """Build a request, a response and a metadata record per fetch, ready for ``write_archives``.

    ``fetches_df`` has ``page_id, url, fetched_at, request_head, response_head, payload``; the heads
    are HTTP headers without the trailing blank line. Payloads are deduplicated: only the copy with
    the smallest ``page_id`` is stored, and the others become revisit records that refer to it. The
    metadata record holds the ``page-id``.

    A null payload or head is treated as empty. Rows without a ``page_id`` are dropped, and rows
    that share one are deduplicated by keeping the greatest row.
    """
    fetches_df = deduplicate_by_id(fetches_df.select(*_FETCH_COLUMNS), "page_id")
    fetches_df = fetches_df.withColumn("sha1", sha1(coalesce("payload", lit(b""))))
    first_fetch = F.min(struct("page_id", "url", "fetched_at")).alias("first")
    duplicates_df = (
        fetches_df.groupBy("sha1")
        .agg(first_fetch, count("*").alias("count"))
        .filter("count > 1")
    )
    originals_df = duplicates_df.select("sha1", "first.*").select(
        "sha1",
        col("page_id").alias("original"),
        _record_id("response").alias("original_record"),
        arrow_udf(_format_sha1_digests, "string")("sha1").alias("digest"),
    )
    joined_df = broadcast_or_salted_join(
        fetches_df, materialize(originals_df), ["sha1"], how="left"
    )

    is_revisit = col("original") != col("page_id")
    response_id = col("response_id")
    records = array(
        _build_record(
            "request", concurrent_to=array(response_id), **_build_http_fields("request")
        ),
        _build_record(
            "response",
            record_id=response_id,
            type=when(is_revisit, "revisit").otherwise("response"),
            refers_to=when(is_revisit, col("original_record")),
            payload_digest=col("digest"),
            payload=when(is_revisit, None).otherwise(col("payload")),
            **_build_http_fields("response"),
        ),
        _build_record(
            "metadata",
            concurrent_to=array(response_id),
            content_type=lit("application/warc-fields"),
            payload=concat(lit("page-id: "), "page_id", lit("\r\n")).cast("binary"),
        ),
    )
    return joined_df.withColumn("response_id", _record_id("response")).select(
        inline(records)
    )


def assemble_captures(records_df: DataFrame) -> DataFrame:
    """Group the records returned by ``read_archives`` into one nested row per capture.

    A request is matched to a response by a link in either direction. A metadata record may also be
    linked through a request. Each row has ``capture_id`` (the response's record id), ``target_uri``,
    ``date``, the structs ``request``, ``response`` and ``metadata``, the metadata's ``fields`` as
    a map, and the counts ``n_requests`` and ``n_metadata``.

    To keep rows small, only the earliest request and metadata record are nested, with ties broken
    by the smaller id; ``with_capture_ids`` lists them all. A record linked to multiple captures is
    assigned to the one with the smallest id. A record with no link to a response starts a capture
    with a null response. Records are deduplicated; those without an id or of other types are dropped.
    """
    return materialize_with_cleanup(
        records_df.sparkSession,
        lambda: _nest_capture_records(with_capture_ids(records_df)),
    )


def _nest_capture_records(records_df: DataFrame) -> DataFrame:
    type_filters = {kind: col("type") == kind for kind in ("request", "metadata")}
    type_filters["response"] = col("type").isin(*RESPONSE_TYPES)
    record_struct = struct(*_PART_COLUMNS, *_PAYLOAD_COLUMNS)
    captures_df = records_df.groupBy("capture_id").agg(
        *(
            F.min(when(type_filters[kind], record_struct)).alias(kind)
            for kind in type_filters
        ),
        count_if(type_filters["request"]).alias("n_requests"),
        count_if(type_filters["metadata"]).alias("n_metadata"),
    )

    def coalesce_field(name: str) -> Column:
        return coalesce(
            f"response.{name}", f"request.{name}", f"metadata.{name}"
        ).alias(name)

    return captures_df.select(
        "capture_id",
        coalesce_field("target_uri"),
        coalesce_field("date"),
        "request",
        "response",
        "metadata",
        _parse_named_fields(col("metadata.payload").cast("string")).alias("fields"),
        "n_requests",
        "n_metadata",
    )


def with_capture_ids(records_df: DataFrame) -> DataFrame:
    """Deduplicate the request, response and metadata records and add their ``capture_id``."""
    filtered_df = records_df.filter(
        col("type").isin("request", "metadata", *RESPONSE_TYPES)
    )
    materialized_df = materialize(
        filtered_df.select(*_PART_COLUMNS, *_PAYLOAD_COLUMNS, "concurrent_to")
    )
    deduplicated_df = deduplicate_by_id(materialized_df, "record_id")
    directed_links_df = deduplicated_df.select(
        "record_id", explode("concurrent_to").alias("partner")
    )
    links_df = directed_links_df.union(directed_links_df.select("partner", "record_id"))

    def propagate_capture_ids(assigned_df: DataFrame) -> DataFrame:
        # A heavily referenced record is a skewed join key, which adaptive query execution splits.
        linked_df = links_df.join(assigned_df.toDF("partner", "capture_id"), "partner")
        return linked_df.groupBy("record_id").agg(
            F.min("capture_id").alias("capture_id")
        )

    def assign_capture_ids(kind: str, capture_ids_df: DataFrame) -> DataFrame:
        joined_df = deduplicated_df.filter(col("type") == kind).join(
            capture_ids_df, "record_id", "left"
        )
        return joined_df.withColumn("capture_id", coalesce("capture_id", "record_id"))

    responses_df = deduplicated_df.filter(col("type").isin(*RESPONSE_TYPES))
    responses_df = responses_df.withColumn("capture_id", col("record_id"))
    id_cols = ("record_id", "capture_id")
    requests_df = materialize(
        assign_capture_ids(
            "request", propagate_capture_ids(responses_df.select(*id_cols))
        )
    )
    exchanges_df = responses_df.unionByName(requests_df)
    return exchanges_df.unionByName(
        assign_capture_ids(
            "metadata", propagate_capture_ids(exchanges_df.select(*id_cols))
        )
    )


def with_originals(captures_df: DataFrame) -> DataFrame:
    """Add ``original``: the ``response`` and ``fields`` of the capture that a revisit refers to.

    It is null for other captures, and for revisits whose original is not in ``captures_df``.
    """
    is_revisit = col("response.type").eqNullSafe("revisit")
    revisits_df = captures_df.filter(is_revisit).withColumn(
        "referred", col("response.refers_to")
    )
    originals_df = captures_df.select(
        col("capture_id").alias("referred"),
        struct("response", "fields").alias("original"),
    )
    key_counts_df = materialize(revisits_df.groupBy("referred").count())
    referenced_df = broadcast_or_salted_join(
        originals_df, key_counts_df, ["referred"], how="left_semi"
    )
    # Originals can have arbitrarily large payloads, so they are never broadcast.
    resolved_df = salted_join(
        revisits_df, referenced_df, ["referred"], "left", counts=key_counts_df
    )
    return captures_df.filter(~is_revisit).unionByName(
        resolved_df.drop("referred"), True
    )


def _record_id(kind: str) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same ids."""
    hex_digest = md5(
        concat_ws(" ", lit(kind), "page_id", unix_micros("fetched_at"), "url")
    )
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_http_fields(kind: str) -> dict[str, Column]:
    head = rtrim(coalesce(f"{kind}_head", lit("")), lit("\r\n"))
    return {
        "content_type": lit(f"application/http; msgtype={kind}"),
        "http_head": concat(head, lit("\r\n\r\n")),
    }


def _build_record(kind: str, **overrides: Column) -> Column:
    null_string = lit(None).cast("string")
    defaults = {
        "record_id": _record_id(kind),
        "type": lit(kind),
        "target_uri": col("url"),
        "date": col("fetched_at"),
        "concurrent_to": array().cast("array<string>"),
        **dict.fromkeys(
            ["refers_to", "content_type", "payload_digest", "http_head"], null_string
        ),
        "payload": lit(None).cast("binary"),
    }
    return struct(
        *(value.alias(name) for name, value in (defaults | overrides).items())
    )


def _format_sha1_digests(hexadecimal: pa.Array) -> pa.Array:
    digests = (
        b32encode(bytes.fromhex(hex_digest)).decode()
        for hex_digest in hexadecimal.to_pylist()
    )
    return pa.array([f"sha1:{digest}" for digest in digests], pa.string())


def _parse_named_fields(block: Column) -> Column:
    """Parse ``name: value`` lines into a map, keeping the first value of a duplicate name."""
    line_pattern = lit(r"(?m)^([^:\s]+):[ \t]*(.*)$")
    names, values = (regexp_extract_all(block, line_pattern, group) for group in (1, 2))

    def build_field_map(matches: Column) -> Column:
        keys = array_distinct(matches.names)
        positions = transform(
            keys, lambda key: array_position(matches.names, key).cast("int")
        )
        return map_from_arrays(
            keys, transform(positions, lambda position: matches["values"][position - 1])
        )

    matches = struct(names.alias("names"), values.alias("values"))
    return transform(array(matches), build_field_map)[0]
