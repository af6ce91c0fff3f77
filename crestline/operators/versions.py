"""SCD Type 2 history: one row per version of a symbol, with its validity interval."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, lead, lit, struct, when


def merge_scd2_history(
    history: DataFrame | None,
    updates: DataFrame,
    tracked_cols: Sequence[str],
    null_is_unknown: bool = False,
) -> DataFrame:
    """Merge updates, unique by ``symbol`` and ``valid_from``, into an SCD Type 2 history.

    An update creates a version if it is later than the symbol's current version and differs in any
    of ``tracked_cols``. The merge is therefore idempotent, and versions of symbols without updates
    stay open. With ``null_is_unknown``, nulls are forward-filled from the last known value.
    """
    df = updates.withColumn("_stored", lit(False))
    if history is not None:
        existing_df = history.select(updates.columns).withColumn("_stored", lit(True))
        current_valid_from = F.max(when(col("_stored"), col("valid_from")))
        is_newer = col("_open_since").isNull() | (
            col("valid_from") > col("_open_since")
        )
        df = (
            df.unionByName(existing_df)
            .withColumn(
                "_open_since", current_valid_from.over(Window.partitionBy("symbol"))
            )
            .filter(col("_stored") | is_newer)
        )

    version_window = Window.partitionBy("symbol").orderBy("valid_from")
    if null_is_unknown:
        df = df.withColumns(
            {
                name: last(name, ignorenulls=True).over(version_window)
                for name in tracked_cols
            }
        )
    state = struct(*tracked_cols)
    return (
        df.withColumn("_unchanged", state.eqNullSafe(lag(state).over(version_window)))
        .filter(~col("_unchanged"))
        .select(
            *updates.columns, lead("valid_from").over(version_window).alias("valid_to")
        )
    )
