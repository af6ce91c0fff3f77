"""The stored weekly list: one row per position entry, marked ``buy`` until the stock exits.

Two behaviours are easy to miss. A week with too few qualifying stocks is filled with rows from
earlier weeks. A sell updates the existing row: its side changes, but not its date, prices or rank.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    when,
)

from crestline.functions import prices
from crestline.functions.columns import explode_literals
from crestline.operators.calendar import (
    filter_date_range,
    join_calendar,
    filter_latest_date,
)
from crestline.operators.holdings import spell
from crestline.operators.merge import upsert
from crestline.operators.versions import merge_scd2_history
from crestline.plans.screen import RANK_COLUMNS, filter_qualifying, with_diff_rank
from crestline.plans.snapshot import SNAPSHOT_KEY
from crestline.rules import NEAR_HIGH, ScreenRules
from crestline.storage.scratch import materialize

LIST_COLUMNS = (*RANK_COLUMNS, "buyorsell")
_TRACKED_COLUMNS = ("updatedat", "buyorsell")


def tag_side(df: DataFrame, side: str) -> DataFrame:
    """Project ranked rows to the list schema, setting ``buyorsell`` to ``side``."""
    return df.select(*RANK_COLUMNS, lit(side).alias("buyorsell"))


def build_current_list(
    snapshots: DataFrame, rules: ScreenRules = NEAR_HIGH, latest_only: bool = False
) -> DataFrame:
    """Build the current list from the latest date's top rows, falling back to earlier dates.

    Earlier dates are read only if too few rows qualify on the latest, and never with ``latest_only``.
    """
    latest_snapshot = filter_latest_date(snapshots, "updatedat")
    if latest_only or filter_qualifying(latest_snapshot, rules).count() >= rules.size:
        snapshots = latest_snapshot
    sorted_candidates = filter_qualifying(snapshots, rules).orderBy(
        desc("updatedat"), prices.gap(), "symbol"
    )
    return tag_side(
        with_diff_rank(sorted_candidates.limit(rules.size), snapshots, rules), "buy"
    )


def get_exit_signals(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return sell signals for stored rows whose symbol is not in the current list."""
    return tag_side(stored.join(current, "symbol", "left_anti"), "sell")


def get_entry_signals(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return buy signals for current rows whose symbol has no open position."""
    open_positions = stored.filter(col("buyorsell") == "buy")
    return tag_side(current.join(open_positions, "symbol", "left_anti"), "buy")


def get_list_signals(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return the sell and buy signals that sync the stored list with the current one."""
    return get_exit_signals(stored, current).unionByName(
        get_entry_signals(stored, current)
    )


def advance_list(stored: DataFrame | None, current: DataFrame) -> DataFrame:
    """Upsert one run's signals into the stored list, or return ``current`` on the initial load."""
    if stored is None:
        return current
    return upsert(stored, get_list_signals(stored, current), SNAPSHOT_KEY)


def _build_lists_per_run(
    picks: DataFrame, runs: DataFrame, size: int, after: date | None
) -> DataFrame:
    """Build the list for each run later than ``after``, numbering those runs from 1 in ``period``.

    Picks are indexed by date, then from worst to best rank. A run's list is the last ``size``
    picks as of its date, so it can be built with an equi-join on that index.
    """
    date_window = Window.orderBy("updatedat")
    cumulative_counts = (
        picks.select("updatedat", "list_position")
        .unionByName(runs.select("updatedat").distinct(), allowMissingColumns=True)
        .groupBy("updatedat")
        .agg(F.sum(count("list_position")).over(date_window).alias("queued"))
    )
    indexed_picks = join_calendar(picks, cumulative_counts, "updatedat").select(
        *RANK_COLUMNS, (col("queued") - col("list_position") + 1).alias("place")
    )
    pending_runs = filter_date_range(cumulative_counts, "updatedat", after).select(
        col("updatedat").alias("run_date"),
        row_number().over(date_window).alias("period"),
        lead("updatedat").over(date_window).alias("next_date"),
        sequence(col("queued") - size + 1, "queued").alias("place"),
    )
    return pending_runs.withColumn("place", explode("place")).join(
        indexed_picks, "place"
    )


def compute_list_entries(
    picks: DataFrame,
    runs: DataFrame,
    size: int = NEAR_HIGH.size,
    after: date | None = None,
) -> DataFrame:
    """Return one row for each time a symbol enters the list, covering all runs in a single plan.

    ``picks`` holds the ranked list for each date and ``runs`` holds the run dates as ``updatedat``.
    ``exit_date`` is the first run without the symbol, or null if it is still listed.
    ``in_first_run`` flags the rows of the first run later than ``after``.
    """
    run_lists = _build_lists_per_run(materialize(picks), runs, size, after)
    holding_window = Window.partitionBy("symbol", "spell")
    return (
        run_lists.withColumn("spell", spell(["symbol"]))
        .withColumn("is_entry", col("period") == F.min("period").over(holding_window))
        .withColumn("exit_date", max_by("next_date", "period").over(holding_window))
        .filter("is_entry")
        .select(*RANK_COLUMNS, "exit_date", (col("period") == 1).alias("in_first_run"))
    )


def replay_list(stored: DataFrame | None, entries: DataFrame) -> DataFrame:
    """Apply all runs in ``entries`` at once, equivalent to calling ``advance_list`` per run."""
    side = when(isnull("exit_date"), "buy").otherwise("sell").alias("buyorsell")
    if stored is None:
        return entries.select(*RANK_COLUMNS, side)
    entries = materialize(entries)
    continuously_held = entries.filter(col("in_first_run") & isnull("exit_date"))
    open_positions = stored.filter(col("buyorsell") == "buy").withColumn(
        "in_first_run", lit(True)
    )
    new_entries = entries.join(
        open_positions, ["symbol", "in_first_run"], "left_anti"
    ).select(*RANK_COLUMNS, side)
    after_sells = upsert(
        stored, get_exit_signals(stored, continuously_held), SNAPSHOT_KEY
    )
    return upsert(after_sells, new_entries, SNAPSHOT_KEY)


def extend_history_by_entry_date(
    history: DataFrame | None, stored: DataFrame
) -> DataFrame:
    """Extend an SCD Type 2 history, adding a version only when the entry date advances.

    Sells do not change the entry date, so they are not captured.
    """
    updates = stored.select(*LIST_COLUMNS, col("updatedat").alias("valid_from"))
    return merge_scd2_history(history, updates, _TRACKED_COLUMNS)


def extend_history_with_exits(
    history: DataFrame | None, entries: DataFrame
) -> DataFrame:
    """Extend an SCD Type 2 history with one version per entry and one per exit."""
    valid_from = when(col("buyorsell") == "buy", col("updatedat")).otherwise(
        col("exit_date")
    )
    updates = (
        entries.withColumn("buyorsell", explode_literals(["buy", "sell"]))
        .select(*LIST_COLUMNS, valid_from.alias("valid_from"))
        .filter(isnotnull("valid_from"))
    )
    return merge_scd2_history(history, updates, _TRACKED_COLUMNS)
