"""Index membership intervals, stale prices and attribute history from the snapshot archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, max_by, row_number

from crestline.operators.calendar import build_calendar, join_calendar
from crestline.operators.holdings import spell
from crestline.operators.merge import deduplicate_series
from crestline.operators.versions import merge_scd2_history


def _find_consecutive_runs(
    df: DataFrame, snapshots: DataFrame, keys: list[str]
) -> DataFrame:
    """Return one row per key and run of consecutive snapshot dates in ``df`` (gaps and islands)."""
    histories = deduplicate_series(df.select(*keys, "updatedat"))
    return (
        join_calendar(histories, build_calendar(snapshots, "updatedat"), "updatedat")
        .withColumn("spell", spell(keys))
        .groupBy(*keys, "spell")
        .agg(
            F.min("updatedat").alias("first_date"),
            F.max("updatedat").alias("last_date"),
            max_by("next_date", "period").alias("next_date"),
            count("*").alias("snapshot_count"),
        )
    )


def get_membership_intervals(snapshots: DataFrame) -> DataFrame:
    """Return when each stock joined and left the index; ``left_on`` is null for current members."""
    spell_no = row_number().over(Window.partitionBy("symbol").orderBy("first_date"))
    return _find_consecutive_runs(snapshots, snapshots, ["symbol"]).select(
        "symbol",
        spell_no.cast("long").alias("spell_no"),
        col("first_date").alias("joined_on"),
        col("last_date").alias("last_seen_on"),
        col("next_date").alias("left_on"),
        "snapshot_count",
    )


def find_stale_prices(snapshots: DataFrame, min_snapshots: int = 3) -> DataFrame:
    """Find runs of at least ``min_snapshots`` consecutive snapshots with an unchanged price."""
    runs = _find_consecutive_runs(
        snapshots.filter(isnotnull("ltp")), snapshots, ["symbol", "ltp"]
    )
    return runs.filter(col("snapshot_count") >= min_snapshots).select(
        "symbol",
        "first_date",
        "last_date",
        "snapshot_count",
        "ltp",
        isnull("next_date").alias("is_ongoing"),
    )


def extend_attribute_history(
    history: DataFrame | None, snapshots: DataFrame
) -> DataFrame:
    """Extend the SCD Type 2 history of company names and industries. A null is not a change."""
    attributes = ["company", "industry"]
    observations = deduplicate_series(
        snapshots.select("symbol", *attributes, col("updatedat").alias("valid_from"))
    )
    version_no = row_number().over(Window.partitionBy("symbol").orderBy("valid_from"))
    return merge_scd2_history(
        history, observations, attributes, null_is_unknown=True
    ).select(
        "symbol",
        version_no.cast("long").alias("version_no"),
        *attributes,
        "valid_from",
        "valid_to"
    )
