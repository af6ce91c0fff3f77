"""Jobs that maintain the signal table for the ten-stock strategy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from crestline.jobs.ingest import publish_snapshots
from crestline.jobs.warehouse import Warehouse
from crestline.operators.calendar import (
    filter_date_range,
    collect_distinct_dates,
    get_latest_date,
)
from crestline.plans.ten_stock import (
    holdings_before,
    holdings_on,
    signals_from_log,
    ten_stock_signals,
)
from crestline.rules import TEN_STOCK, ScreenRules
from crestline.sources import schemas
from crestline.sources.landed import read_landed
from crestline.sources.members import read_member_lines
from crestline.sources.pages import read_pages
from crestline.storage.scratch import scratch_scope


def _store_signals(
    warehouse: Warehouse,
    snapshots: DataFrame,
    dates: list[date],
    initial_log: str | None,
    rules: ScreenRules,
) -> DataFrame:
    """Compute and overwrite the signals for ``dates``, and return the full table."""
    table = warehouse["signals"]
    is_target_date = col("updatedat").isin(dates)
    if table.exists() and not dates:
        return table.read()

    pending = snapshots.filter(is_target_date)
    start_date = min(dates, default=None)
    watermark = table.marker()
    holdings = None
    retained_signals = None
    if table.exists():
        # Resume from this job's last run, even if the initial log contained later dates.
        existing = table.read()
        is_incremental = watermark is not None and watermark < start_date
        holdings = (
            holdings_on(existing, watermark)
            if is_incremental
            else holdings_before(existing, start_date)
        )
        retained_signals = table.read(table.periods_of(pending)).filter(~is_target_date)
    elif initial_log:
        seed_signals = signals_from_log(
            read_landed(warehouse.spark, initial_log, schemas.SIGNAL_LOG)
        )
        holdings = holdings_before(seed_signals, start_date)
        retained_signals = seed_signals.filter(~is_target_date)

    new_watermark = max(filter(None, [watermark, *dates]), default=None)
    signals = ten_stock_signals(pending, holdings, rules)
    table.replace_periods(signals, marker=new_watermark, keeping=retained_signals)
    return table.read()


@scratch_scope()
def update_signals(
    spark: SparkSession,
    snapshots: str,
    output: str,
    initial_log: str | None = None,
    through: date | None = None,
    rules: ScreenRules = TEN_STOCK,
) -> DataFrame:
    """Write and return the signals for the latest snapshot up to ``through``.

    If the table does not exist, it is seeded with the signals from ``initial_log``.
    """
    archive = read_landed(spark, snapshots, schemas.COMPANY_SNAPSHOTS)
    latest_date = get_latest_date(
        filter_date_range(archive, "updatedat", through=through), "updatedat"
    )
    dates = [latest_date] if latest_date else []
    signals = _store_signals(
        Warehouse(spark, output), archive, dates, initial_log, rules
    )
    return signals.filter(col("updatedat").isin(dates))


@scratch_scope()
def replay_signals(
    spark: SparkSession,
    snapshots: str,
    output: str,
    through: date | None = None,
    rules: ScreenRules = TEN_STOCK,
) -> DataFrame:
    """Backfill signals for every archived week after the table's watermark, up to ``through``."""
    warehouse = Warehouse(spark, output)
    archive = read_landed(spark, snapshots, schemas.COMPANY_SNAPSHOTS)
    pending = filter_date_range(
        archive, "updatedat", warehouse["signals"].marker(), through
    )
    return _store_signals(
        warehouse, archive, collect_distinct_dates(pending, "updatedat"), None, rules
    )


@scratch_scope()
def run_ten_stock_weekend(
    spark: SparkSession,
    members: str,
    pages: str,
    output: str,
    initial_log: str | None = None,
    through: date | None = None,
    rules: ScreenRules = TEN_STOCK,
) -> DataFrame:
    """Process member lists and pages for all pending runs, and return all job-generated signals.

    Runs without members are skipped. Signals are written last, together with the watermark, so an
    interrupted job can be safely restarted. Raw downloads use ``through`` as their run date.
    """
    warehouse = Warehouse(spark, output)
    watermark = warehouse["signals"].marker()
    member_lines = filter_date_range(
        read_member_lines(spark, members, through), "run_date", watermark, through
    )
    raw_pages = read_pages(spark, pages, through)
    run_dates = collect_distinct_dates(member_lines, "run_date")
    snapshots = publish_snapshots(warehouse, member_lines, raw_pages, run_dates)
    snapshot_dates = [
        day for day in warehouse["snapshot_history"].periods() if day in run_dates
    ]
    signals = _store_signals(warehouse, snapshots, snapshot_dates, initial_log, rules)
    return signals.filter(isnotnull("reason"))
