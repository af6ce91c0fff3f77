"""Build and parse quote feed messages: JSON lines of type SCHEMA, RECORD and STATE."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_size,
    coalesce,
    col,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    map_keys,
    struct,
    to_json,
    when,
    xxhash64,
)

from crestline.functions import json_text
from crestline.functions.columns import all_matching_labels, evaluate_once
from crestline.functions.dates import parse_iso_timestamp
from crestline.sources import schemas
from crestline.sources.landed import read_landed, read_lines

STREAM_NAME = "quotes"

# Quote record fields and their JSON types. All are nullable; additional fields are not allowed.
RECORD_FIELDS = {
    "timestamp": "string",
    "company": "string",
    "symbol": "string",
    "ltp": "number",
    "yearlyhigh": "number",
}

_ENVELOPE_SCHEMA = "type: variant, stream: variant"
_TYPE_CHECKS = {"string": json_text.is_string, "number": json_text.is_number}
_TYPE_PARSERS = {"string": json_text.as_string, "number": json_text.as_number}


def build_schema_message() -> str:
    """Build the SCHEMA message, keyed by symbol and disallowing additional properties."""
    properties = {
        name: {"type": ["null", json_type]} for name, json_type in RECORD_FIELDS.items()
    }
    properties["timestamp"]["format"] = "date-time"
    schema = {
        "type": ["null", "object"],
        "additionalProperties": False,
        "properties": properties,
    }
    return json.dumps(
        {
            "type": "SCHEMA",
            "stream": STREAM_NAME,
            "key_properties": ["symbol"],
            "schema": schema,
        }
    )


def build_record_message(timestamp: Column) -> Column:
    """Build a RECORD message from ``timestamp`` and the remaining ``RECORD_FIELDS`` columns."""
    fields = (
        timestamp.alias(name) if name == "timestamp" else name for name in RECORD_FIELDS
    )
    message = struct(
        lit("RECORD").alias("type"),
        lit(STREAM_NAME).alias("stream"),
        struct(*fields).alias("record"),
    )
    return to_json(message, {"ignoreNullFields": "false"})


def build_state_message(bookmark: Column) -> Column:
    """Build the STATE message that ends a sync, bookmarking the latest record timestamp sent."""
    value = struct(bookmark.alias(STREAM_NAME)).alias("value")
    return to_json(
        struct(lit("STATE").alias("type"), value), {"ignoreNullFields": "false"}
    )


def read_feed_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read feed lines as ``sync_file, message_id, sync_id, json_line``.

    A location ending in ``.jsonl`` or ``.txt`` (a file, folder or glob) contains raw lines, one
    file per sync. Message order is defined by file path and line number, independent of which
    other files are read. Any other location is read as an archive of numbered lines, with an
    empty ``sync_file``.
    """
    if not location.lower().endswith((".jsonl", ".txt")):
        archive_df = read_landed(spark, location, schemas.FEED_MESSAGES)
        return archive_df.select(lit("").alias("sync_file"), "*")
    return read_lines(spark, location).select(
        col("path").alias("sync_file"),
        col("line_no").cast("long").alias("message_id"),
        xxhash64("path").alias("sync_id"),
        col("line_text").alias("json_line"),
    )


def _is_quote() -> Column:
    message_type, stream = (
        json_text.as_string(col("envelope")[key]) for key in ("type", "stream")
    )
    return (message_type == "RECORD") & (stream == STREAM_NAME)


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add the parsed ``envelope``, the quote ``record``, and raw and typed columns per field."""
    message = json_text.parse_object(
        "json_line", f"{_ENVELOPE_SCHEMA}, record: map<string, variant>"
    )
    # Reparse only the lines that failed: if the envelope alone parses, the record is malformed.
    envelope = coalesce(
        col("whole").dropFields("record"),
        json_text.parse_object("json_line", _ENVELOPE_SCHEMA),
    )
    raw_cols = {
        f"raw_{name}": json_text.get_field(col("record"), name)
        for name in RECORD_FIELDS
    }
    typed_cols = {
        name: _TYPE_PARSERS[json_type](col(f"raw_{name}"))
        for name, json_type in RECORD_FIELDS.items()
    }
    return (
        lines.withColumn("whole", evaluate_once(message))
        .withColumn("envelope", envelope)
        .withColumn("record", when(_is_quote(), col("whole.record")))
        .withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn("quoted_at", parse_iso_timestamp("timestamp"))
    )


def _schema_violations() -> Column:
    type_checks = (
        is_variant_null(f"raw_{name}") | _TYPE_CHECKS[json_type](col(f"raw_{name}"))
        for name, json_type in RECORD_FIELDS.items()
    )
    unknown_keys = array_except(map_keys("record"), lit(list(RECORD_FIELDS)))
    return all_matching_labels(
        {
            "not_json": isnull("envelope"),
            "bad_record": isnull("whole") & _is_quote(),
            "unknown_field": array_size(unknown_keys) > 0,
            "wrong_type": array_contains(array(*type_checks), False),
            "bad_time": isnotnull("timestamp") & isnull("quoted_at"),
        }
    )


def parse_messages(lines: DataFrame) -> DataFrame:
    """Parse and validate each ``json_line`` of a batch or streaming DataFrame.

    Adds ``violations``, an array that is empty for a valid line; ``is_accepted``, true for a valid
    quote record; and the record's ``quoted_at``, ``company``, ``symbol``, ``ltp``, ``yearlyhigh``.
    The raw text is kept for invalid lines only.
    """
    parse_result = struct(
        _schema_violations().alias("violations"),
        isnotnull("record").alias("has_record"),
        "quoted_at",
        "company",
        "symbol",
        "ltp",
        "yearlyhigh",
    )
    is_valid = array_size("violations") == 0
    return (
        _with_fields(lines)
        .select(*lines.columns, evaluate_once(parse_result).alias("outcome"))
        .select(*lines.columns, "outcome.*")
        .withColumn("is_accepted", col("has_record") & is_valid)
        .withColumn("json_line", when(~is_valid, col("json_line")))
        .drop("has_record")
    )


def accepted_records(messages: DataFrame) -> DataFrame:
    """Return the valid, typed quote records from parsed messages."""
    return messages.filter("is_accepted").drop("json_line", "violations", "is_accepted")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the parsed messages that failed validation, with their raw text and violations."""
    invalid_df = messages.filter(array_size("violations") > 0)
    return invalid_df.drop("quoted_at", *RECORD_FIELDS, "is_accepted")
