"""Event study of stock returns versus the market after a breakout to a new 52-week high."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lead,
    lit,
    row_number,
    trunc,
    when,
)

from crestline.functions.money import safe_divide
from crestline.operators.calendar import join_calendar
from crestline.operators.folds import highest
from crestline.operators.ordered import exact_median
from crestline.operators.trailing import trailing_before
from crestline.plans.bars import bar_window
from crestline.plans.ranges import compact_bars
from crestline.rules import DAYS_IN_52_WEEKS
from crestline.storage.scratch import materialize


def run_event_study(
    bars: DataFrame,
    horizons: Sequence[int] = (5, 20, 60),
    min_earlier_bars: int = 250,
    quiet_bars: int = 20,
) -> DataFrame:
    """Compare breakout and same-day market forward returns by month and horizon (in bars).

    A breakout is a new 52-week closing high with at least ``min_earlier_bars`` bars of history and
    no other new high in the preceding ``quiet_bars`` bars.
    """
    close = col("close_price")
    bars_with_high = trailing_before(
        compact_bars(bars, "close_price"),
        "trade_date",
        DAYS_IN_52_WEEKS,
        highest=highest(close),
    )
    numbered_bars = bars_with_high.withColumn("number", row_number().over(bar_window()))
    high_row_number = when(close > col("highest"), col("number"))
    last_high_row_number = F.max(high_row_number).over(
        bar_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    no_recent_high = coalesce(
        col("number") - last_high_row_number > quiet_bars, lit(True)
    )
    forward_returns = [
        safe_divide(lead(close, horizon).over(bar_window()), close) - 1
        for horizon in horizons
    ]
    returns_df = materialize(
        numbered_bars.select(
            "trade_date",
            ((high_row_number > min_earlier_bars) & no_recent_high).alias("is_event"),
            array(*forward_returns).alias("own"),
        )
    )

    mean_returns = (avg(col("own")[i]) for i in range(len(horizons)))
    market_returns = returns_df.groupBy("trade_date").agg(
        array(*mean_returns).alias("market")
    )
    keys = ["event_month", "horizon"]
    events = materialize(
        join_calendar(returns_df.filter("is_event"), market_returns, "trade_date")
        .withColumn("horizon", lit(list(horizons)))
        .select(
            trunc("trade_date", "month").alias("event_month"),
            inline(arrays_zip("horizon", "own", "market")),
        )
        .filter(isnotnull("own"))
    )
    event_stats = events.groupBy(keys).agg(
        count("*").alias("event_count"),
        count_if(col("own") > 0).alias("gainers"),
        avg("own").alias("mean_return"),
        avg("market").alias("mean_market_return"),
    )
    return event_stats.join(
        exact_median(events, keys, "own", "median_return"), keys
    ).select(
        *keys,
        "event_count",
        "gainers",
        "mean_return",
        "median_return",
        "mean_market_return"
    )
