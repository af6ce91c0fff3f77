"""Jobs that maintain the price history, daily scores and momentum portfolios."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day, lit, trunc

from crestline.jobs.warehouse import Warehouse
from crestline.operators.calendar import filter_by_date
from crestline.plans import momentum, monthly, price_cleaning
from crestline.plans.bars import (
    BAR_KEY,
    to_stored_bars,
    to_stored_updates,
    get_closes,
    settle_updates,
)
from crestline.plans.orders import Account, build_rebalance_orders
from crestline.rules import NAIVE, MomentumRules
from crestline.sources import schemas
from crestline.sources.exchange import parse_payloads
from crestline.sources.landed import read_landed
from crestline.sources.members import parse_members, read_member_lines
from crestline.storage.scratch import materialize, scratch_scope


def _read_members_and_payloads(
    spark: SparkSession, members: str, exchange_quotes: str, run_date: date | None
) -> tuple[DataFrame, DataFrame]:
    member_lines = read_member_lines(spark, members, run_date)
    quotes = read_landed(spark, exchange_quotes, schemas.EXCHANGE_QUOTES)
    return (
        parse_members(filter_by_date(member_lines, "run_date", run_date)),
        parse_payloads(filter_by_date(quotes, "run_date", run_date)),
    )


def list_by_rise_from_low(
    spark: SparkSession,
    members: str,
    exchange_quotes: str,
    size: int = 20,
    run_date: date | None = None,
) -> DataFrame:
    """Return the top members by gain from their 52-week low, for one or all run dates."""
    inputs = _read_members_and_payloads(spark, members, exchange_quotes, run_date)
    return momentum.top_by_rise_from_low(*inputs, size)


def list_by_rise_per_volatility(
    spark: SparkSession,
    members: str,
    exchange_quotes: str,
    bars: str,
    size: int = 30,
    run_date: date | None = None,
) -> DataFrame:
    """Return the top members by volatility-adjusted gain from their 52-week low."""
    inputs = _read_members_and_payloads(spark, members, exchange_quotes, run_date)
    history = read_landed(spark, bars, schemas.DAILY_BARS)
    return momentum.top_by_rise_per_volatility(*inputs, history, size)


@scratch_scope()
def rebalance_monthly(
    spark: SparkSession,
    bars: str,
    output: str,
    month: date | None = None,
    rules: MomentumRules = NAIVE,
) -> DataFrame:
    """Write the portfolio for the month containing the given date, or for all months if omitted."""
    strategy = "vol_adjusted" if rules.vol_adjusted else "naive"
    variant = "_split_adjusted" if rules.split_adjusted else ""
    table = Warehouse(spark, output)[f"{strategy}{variant}_portfolios"]
    history = read_landed(spark, bars, schemas.DAILY_BARS)
    if month is None:
        table.replace(monthly.rebalance(history, rules))
    else:
        month_start = month.replace(day=1)
        as_of_history = history.filter(col("trade_date") <= last_day(lit(month_start)))
        trades = monthly.rebalance(as_of_history, rules)
        table.replace_periods(
            trades.filter(col("rebalance_date") >= month_start), [month_start]
        )
    return table.read()


@scratch_scope()
def place_orders(
    spark: SparkSession,
    bars: str,
    output: str,
    account: Account = Account(),
    rules: MomentumRules = NAIVE,
) -> DataFrame:
    """Overwrite the orders table with an account's monthly portfolio rebalancing orders."""
    table = Warehouse(spark, output)["orders"]
    table.replace(
        build_rebalance_orders(
            read_landed(spark, bars, schemas.DAILY_BARS), account, rules
        )
    )
    return table.read()


@scratch_scope()
def clean_prices(
    spark: SparkSession, bars: str, updates: str, records: str, output: str
) -> DataFrame:
    """Publish corrected, despiked, forward-filled and split-adjusted closes; quarantine rejects."""
    warehouse = Warehouse(spark, output)
    raw_bars = read_landed(spark, bars, schemas.DAILY_BARS)
    corrections = read_landed(spark, updates, schemas.BAR_UPDATES)
    quotes = read_landed(spark, records, schemas.QUOTE_RECORDS)
    history = materialize(price_cleaning.merged_history(raw_bars, corrections))
    observations = materialize(price_cleaning.build_price_observations(history, quotes))
    warehouse["rejected_closes"].replace(price_cleaning.rejected_closes(observations))
    table = warehouse["clean_history"]
    table.replace(
        price_cleaning.forward_fill_closes(
            observations, price_cleaning.trading_days(history)
        )
    )
    return table.read()


@scratch_scope()
def merge_bar_updates(
    spark: SparkSession, updates: str, output: str, initial_bars: str | None = None
) -> DataFrame:
    """Upsert new bars and corrections into the price history, rewriting only affected months.

    If the table does not exist, it is seeded from ``initial_bars``. Each bar records its source
    update, so a late-arriving older update cannot overwrite a newer one.
    """
    table = Warehouse(spark, output)["bars"]
    if initial_bars and not table.exists():
        table.replace(
            to_stored_bars(read_landed(spark, initial_bars, schemas.DAILY_BARS))
        )
    changes = to_stored_updates(read_landed(spark, updates, schemas.BAR_UPDATES))
    table.upsert(changes, BAR_KEY, combine=settle_updates)
    return table.read().drop("issued_at", "update_id")


def build_scores(
    spark: SparkSession, bars: str, output: str, lookback: int = NAIVE.lookback
) -> DataFrame:
    """Rebuild the daily score table from the full price history."""
    table = Warehouse(spark, output)["daily_scores"]
    table.replace(
        momentum.daily_scores(read_landed(spark, bars, schemas.DAILY_BARS), lookback)
    )
    return table.read()


@scratch_scope()
def refresh_scores(
    spark: SparkSession,
    bars: str,
    updates: str,
    output: str,
    lookback: int = NAIVE.lookback,
) -> DataFrame:
    """Merge ``updates`` into the price history, seeded from ``bars``, and refresh the scores.

    Only updated symbols are rescored, and months before the earliest update are not rewritten.
    """
    warehouse = Warehouse(spark, output)
    table = warehouse["daily_scores"]
    raw_updates = read_landed(spark, updates, schemas.BAR_UPDATES)
    change_dates = materialize(momentum.get_first_change_dates(raw_updates))
    earliest_month = change_dates.agg(trunc(F.min("changed_from"), "month")).first()[0]
    if earliest_month is not None:
        months = [month for month in table.periods() if month >= earliest_month]
        merged_bars = merge_bar_updates(spark, updates, output, bars)
        history = get_closes(merged_bars, warehouse["bars"].row_count())
        unaffected_scores = momentum.filter_unaffected_scores(
            table.read(months), change_dates
        )
        table.replace_periods(
            momentum.recompute_scores(history, change_dates, lookback),
            months,
            keeping=unaffected_scores,
        )
    return table.read()
