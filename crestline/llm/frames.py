"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from crestline.functions.columns import quoted
from crestline.llm.arrays import slice_by_size
from crestline.operators.skew import broadcast_or_salted_join
from crestline.storage.scratch import materialize

# Bytes of text a task processes at a time. Keeps its arrays small regardless of batch size.
SLICE_BYTES = 1 << 20


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``slice_bytes`` bytes each, without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, slice_bytes
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        pa.default_memory_pool().release_unused()
        yield from (batch[row_slice] for row_slice in text_slices(batch["text"]))


def make_text_udf(
    compute: Callable[[pa.Array], Mapping],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that maps a text column to a struct.

    ``compute`` takes an array of texts and returns a mapping of field names to columns. Invalid
    UTF-8 bytes are converted to replacement characters before it is called.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def to_struct(columns: Mapping) -> pa.StructArray:
        arrays = [pa.array(columns[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @arrow_udf(schema)
    def text_udf(texts: pa.Array) -> pa.Array:
        slices = text_slices(texts, slice_bytes)
        return pa.concat_arrays(
            [to_struct(compute(texts[row_slice])) for row_slice in slices]
        )

    return lambda text: text_udf(make_valid_utf8(text))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the quoted column names that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [quoted(name) for name in df.columns if name.lower() not in excluded]


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once regardless of downstream filters."""
    fields = inline(array(struct))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def deduplicate_by_id(df: DataFrame, id_col: str, by: str = "*") -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``by`` value for each id.

    Only the ids and the rows with duplicate ids are shuffled.
    """
    df = df.where(isnotnull(id_col))
    duplicate_ids = materialize(
        df.groupBy(id_col).count().where(col("count") > 1).select(id_col)
    )
    if duplicate_ids.isEmpty():
        return df
    duplicates_df = broadcast_or_salted_join(
        df, duplicate_ids, [id_col], how="left_semi"
    )
    max_row = max_by(F.struct("*"), F.struct(by)).alias("row")
    deduped_df = duplicates_df.groupBy(id_col).agg(max_row).select("row.*")
    return broadcast_or_salted_join(
        df, duplicate_ids, [id_col], how="left_anti"
    ).unionByName(deduped_df)


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (empty if null), then apply ``deduplicate_by_id``."""
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    return deduplicate_by_id(texts, "doc_id")


def sample_documents(docs: DataFrame, target_rows: int) -> DataFrame:
    """Deterministically sample about one to two times ``target_rows`` documents, or all if fewer.

    Use this before limiting to a training sample, because a plain limit would collect that many
    rows from every task.
    """
    modulus = max(docs.count() // target_rows, 1)
    return docs.where(pmod(xxhash64("doc_id", lit("sample")), lit(modulus)) == 0)
