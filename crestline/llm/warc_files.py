"""Read and write WARC archives (ISO 28500) on any file system that Spark supports."""

import zlib
from base64 import b32encode
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import sha1
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    replace,
    transform,
    try_to_timestamp,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crestline.functions.dates import format_iso_utc
from crestline.storage.files import Folder

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_RECORD_SCHEMA = (
    "record_id string, type string, target_uri string, date string, concurrent_to array<string>, "
    "refers_to string, content_type string, payload_digest string, http_head string, "
    "payload binary, payload_bytes long, error string, archive string"
)
_VERSION_PREFIX = "WARC/"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31
_INFLATE_BYTES = 8 << 10
_BATCH_BYTES = 8 << 20

# An archive's path and its decompressed chunks, in order.
_Archive = tuple[str, Iterator[bytes]]


def payload_digest(payload: bytes) -> str:
    """Return the conventional WARC payload digest: ``sha1:`` followed by the Base32 hash."""
    return "sha1:" + b32encode(sha1(payload).digest()).decode()


def write_archives(
    records_df: DataFrame, location: str, records_per_archive: int = 30_000
) -> None:
    """Write records to ``*.warc.gz`` files in a new directory, compressing each record separately.

    The columns are those of ``read_archives`` from ``record_id`` to ``payload``. Null headers are
    omitted, a null payload is treated as empty, and line breaks in a header are percent-encoded.
    Payload digests are computed for responses. Spark commits the files, so a retried task leaves no
    extra ones.
    """
    block = concat(*(_as_binary(name) for name in ("http_head", "payload")))
    gzip_members = arrow_udf(_build_gzip_members, "binary")(
        _build_header(octet_length(block)),
        _as_binary("http_head"),
        _as_binary("payload"),
        col("type").eqNullSafe("response"),
    )
    # Spark's text writer passes bytes through unchanged and appends the separator to each row.
    writer = records_df.select(gzip_members.cast("string")).write
    writer.option("maxRecordsPerFile", records_per_archive).text(
        location, "none", lineSep="\0"
    )
    folder = Folder(records_df.sparkSession, location)
    for name in folder.names():
        folder.rename(name, f"{name.partition('.')[0]}.warc.gz")


def read_archives(
    spark: SparkSession, location: str, with_payloads: bool = True
) -> DataFrame:
    """Read plain or gzipped archives, each under 2 GB, into one row per record.

    An HTTP message is split into ``http_head`` and ``payload``. ``payload_bytes`` and a response's
    ``payload_digest`` are computed from the data. If ``with_payloads`` is false, only metadata
    records keep their payloads. ``error`` flags a response that does not match its declared digest.
    A truncated or corrupt archive yields the records read so far, followed by a row with only
    ``archive`` and ``error``.

    Each task loads one whole archive into memory at a time. Use ``stream_archives`` for large ones.
    """
    files_df = spark.read.format("binaryFile").load(location).select("path", "content")
    return _read_records(files_df, _iter_archives, with_payloads)


def stream_archives(
    spark: SparkSession, location: str, with_payloads: bool = True
) -> DataFrame:
    """Read ``*.gz`` archives of any size like ``read_archives``, buffering one batch of records.

    Spark handles decompression, so a corrupt gzip stream fails the read, as it does for any
    gzipped input. Malformed records are reported in ``error``.
    """
    chunks_df = spark.read.text(location, lineSep=_VERSION_PREFIX)
    if not all(path.endswith(".gz") for path in chunks_df.inputFiles()):
        raise ValueError(
            "only *.gz archives can be streamed; others would be split inside records"
        )
    path = col("_metadata.file_path")
    content = col("value").cast("binary")
    return _read_records(
        chunks_df.select(path, content), _reassemble_archives, with_payloads
    )


def _read_records(
    contents_df: DataFrame, archives_in: Callable, with_payloads: bool
) -> DataFrame:
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    parse = partial(
        _parse_archives, to_arrow_schema(schema), archives_in, with_payloads
    )
    records_df = contents_df.toDF("path", "content").mapInArrow(parse, schema)
    return records_df.withColumn("date", try_to_timestamp("date"))


def _as_binary(name: str) -> Column:
    return coalesce(col(name).cast("binary"), lit(b""))


def _build_header(content_length: Column) -> Column:
    def format_field(name: str, value: Column | str) -> Column:
        escaped = replace(replace(value, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
        return concat(lit(f"{name}: "), escaped)

    lines = [
        lit("WARC/1.1"),
        format_field("WARC-Type", "type"),
        format_field("WARC-Record-ID", "record_id"),
        format_field(
            "WARC-Date", replace(format_iso_utc("date"), lit("+00:00"), lit("Z"))
        ),
        format_field("WARC-Target-URI", "target_uri"),
        transform(
            "concurrent_to",
            lambda record_id: format_field("WARC-Concurrent-To", record_id),
        ),
        format_field("WARC-Refers-To", "refers_to"),
        format_field(
            "WARC-Profile", when(col("type") == "revisit", IDENTICAL_PAYLOAD_PROFILE)
        ),
        format_field(
            "WARC-Payload-Digest",
            when(col("type") != "response", col("payload_digest")),
        ),
        format_field("Content-Type", "content_type"),
        concat(lit("Content-Length: "), content_length),
    ]
    return concat_ws("\r\n", *lines).cast("binary")


def _gzip(data: bytes) -> bytes:
    return zlib.compress(data, zlib.Z_BEST_SPEED, _GZIP_WBITS)


def _build_gzip_members(*columns: pa.Array) -> pa.Array:
    """Compress each record as a gzip member, omitting the final zero byte that the writer appends."""

    def compress_record(
        header: bytes, http_head: bytes, payload: bytes, is_response: bool
    ) -> bytes:
        if is_response:
            header += b"\r\nWARC-Payload-Digest: " + payload_digest(payload).encode()
        record = b"".join([header, _BLANK_LINE, http_head, payload, _BLANK_LINE])
        compressed = _gzip(record)
        # A member ends with the high byte of its uncompressed size, which is nonzero from 16 MB up.
        # In that case, append an empty member so that the last byte is still 0.
        return (compressed + _gzip(b"") if compressed[-1] else compressed)[:-1]

    return pa.array(
        list(map(compress_record, *(column.to_numpy(False) for column in columns))),
        pa.binary(),
    )


def _iter_decompressed_chunks(content: memoryview) -> Iterator[bytes]:
    is_gzipped = content[:2] == _GZIP_MAGIC
    decompressor = None
    for start in range(0, len(content), _INFLATE_BYTES):
        remaining = content[start : start + _INFLATE_BYTES]
        while is_gzipped and remaining:
            decompressor = decompressor or zlib.decompressobj(_GZIP_WBITS)
            yield decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
        yield remaining
    if decompressor:
        raise ValueError("the archive ends inside a gzip member")


def _parse_header_fields(header: str) -> dict:
    version, *lines = (
        header.lstrip().replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    )
    if not version.startswith(_VERSION_PREFIX):
        raise ValueError("a record does not start with a WARC version")
    fields = {"warc-concurrent-to": []}
    for line in lines:
        name, _, value = line.partition(":")
        if (name := name.lower()) == "warc-concurrent-to":
            fields[name].append(value.strip())
        else:
            fields[name] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid length")
    return fields


def _split_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict, bytes]]:
    """Yield the header fields and content block of each record."""
    buffer, fields = bytearray(), None
    for chunk in chunks:
        buffer += chunk
        while fields or (header_end := buffer.find(_BLANK_LINE, len(_BLANK_LINE))) >= 0:
            if not fields:
                fields = _parse_header_fields(
                    buffer[:header_end].decode(errors="replace")
                )
                del buffer[: header_end + len(_BLANK_LINE)]
            if len(buffer) < (content_length := int(fields["content-length"])):
                break
            yield fields, bytes(buffer[:content_length])
            del buffer[:content_length]
            fields = None
    if fields or buffer.strip():
        raise ValueError("the archive ends inside a record")


def _record_to_row(fields: dict, block: bytes, with_payloads: bool) -> dict:
    record_type = fields.get("warc-type")
    content_type = fields.get("content-type")
    http_head, payload = None, block
    if content_type and content_type.startswith("application/http"):
        head, blank_line, payload = block.partition(_BLANK_LINE)
        http_head = (head + blank_line).decode(errors="replace")
    declared_digest = fields.get("warc-payload-digest")
    digest = payload_digest(payload) if record_type == "response" else declared_digest
    is_comparable = (
        declared_digest
        and len(declared_digest) == len(digest)
        and declared_digest.startswith("sha1:")
    )
    return {
        "record_id": fields.get("warc-record-id"),
        "type": record_type,
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "concurrent_to": fields["warc-concurrent-to"],
        "refers_to": fields.get("warc-refers-to"),
        "content_type": content_type,
        "payload_digest": digest,
        "http_head": http_head,
        "payload": payload if with_payloads or record_type == "metadata" else None,
        "payload_bytes": len(payload),
        "error": (
            "wrong payload digest"
            if is_comparable and declared_digest != digest
            else None
        ),
    }


def _iter_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[_Archive]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            yield path, _iter_decompressed_chunks(
                memoryview(content.as_buffer()).cast("B")
            )


def _reassemble_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[_Archive]:
    """Restore the separators that Spark split each file on, since payloads may contain them too."""
    separator = _VERSION_PREFIX.encode()
    rows = (
        zip(*(column.to_numpy(False) for column in batch.columns)) for batch in batches
    )
    for path, chunks in groupby(chain.from_iterable(rows), itemgetter(0)):
        yield path, (
            separator + chunk if index else chunk
            for index, (_, chunk) in enumerate(chunks)
        )


def _iter_archive_rows(
    path: str, chunks: Iterator[bytes], with_payloads: bool
) -> Iterator[dict]:
    try:
        for fields, block in _split_records(chunks):
            yield _record_to_row(fields, block, with_payloads) | {"archive": path}
    except (ValueError, zlib.error) as error:
        yield {"archive": path, "error": str(error)}


def _parse_archives(
    schema: pa.Schema, archives_in: Callable, with_payloads: bool, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, chunks in archives_in(batches):
        for row in _iter_archive_rows(path, chunks, with_payloads):
            rows.append(row)
            buffered_bytes += len(row.get("payload") or b"") + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
