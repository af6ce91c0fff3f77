"""Top-k selection and ranking within large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from crestline.functions.columns import ColumnLike, as_column
from crestline.operators.ordered import with_row_number
from crestline.operators.skew import broadcast_or_salted_join
from crestline.storage.scratch import materialize

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnLike],
    k: int,
    output_col: str = "list_position",
) -> DataFrame:
    """Return the first ``k`` rows per group, numbered from 1. The ordering must have no ties.

    Spark's window group limit keeps ``k`` rows per group in each input partition before the
    shuffle, so no task has to sort a whole large group. If ``k`` exceeds the threshold for that
    optimization, rows are numbered in slices by ``with_row_number`` instead.
    """
    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        return with_row_number(df, group_cols, order_by, output_col).filter(
            col(output_col) <= k
        )
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_df = df.withColumn(output_col, row_number).filter(col(output_col) <= k)
    return top_df.withColumn(output_col, col(output_col).cast("long"))


def with_population_rank(
    subset: DataFrame,
    population: DataFrame,
    group_cols: Sequence[str],
    value: ColumnLike,
    output_col: str,
) -> DataFrame:
    """Rank each row of a small subset within its group of the full population.

    The rank is 1 plus the number of smaller values, or null for a null value. Population rows are
    counted against the subset's few distinct values, which avoids sorting the population.
    """
    keys = [*group_cols, "_value"]
    subset_values = materialize(subset.withColumn("_value", as_column(value)))
    population_values = population.select(*group_cols, as_column(value).alias("_other"))
    joined_df = broadcast_or_salted_join(
        population_values, subset_values.select(keys).distinct(), group_cols
    )
    smaller_values = joined_df.filter(col("_other") < col("_value"))
    smaller_counts = smaller_values.groupBy(keys).agg(count("*").alias("_ahead"))
    rank = when(col("_value").isNotNull(), zeroifnull("_ahead") + 1)
    return subset_values.join(smaller_counts, keys, "left").select(
        *subset.columns, rank.alias(output_col)
    )
