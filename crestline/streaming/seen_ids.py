"""Bitmaps of processed record IDs for deduplication, one per bucket of 32,768 IDs.

IDs increase in arrival order, so a batch touches few buckets. A billion IDs take about 125 MB.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_or_agg,
    col,
    conv,
    getbit,
    shiftright,
    substring,
)


def build_id_bitmaps(records: DataFrame) -> DataFrame:
    """Aggregate ``record_id`` values into ``id_range, bitmap`` rows."""
    buckets = records.groupBy(bitmap_bucket_number("record_id").alias("id_range"))
    return buckets.agg(
        bitmap_construct_agg(bitmap_bit_position("record_id")).alias("bitmap")
    )


def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Merge the bitmaps in each ID bucket with a bitwise OR."""
    return bitmaps.groupBy("id_range").agg(bitmap_or_agg("bitmap").alias("bitmap"))


def filter_unseen_records(records: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return the records whose ID is not set in any bitmap."""
    bucketed_records = records.withColumn("id_range", bitmap_bucket_number("record_id"))
    min_bucket, max_bucket = bucketed_records.agg(
        F.min("id_range"), F.max("id_range")
    ).first()
    pruned_bitmaps = merge_bitmaps(
        bitmaps.filter(col("id_range").between(min_bucket, max_bucket))
    )
    bit_position = bitmap_bit_position("record_id").cast("int")
    byte = conv(F.hex(substring("bitmap", shiftright(bit_position, 3) + 1, 1)), 16, 10)
    is_set = getbit(byte.cast("int"), bit_position % 8).eqNullSafe(1)
    return (
        bucketed_records.join(pruned_bitmaps, "id_range", "left")
        .filter(~is_set)
        .select(records.columns)
    )
