"""Registry of the tables that jobs store under an output location."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from crestline.sources.table import Table

# Date column or expression that partitions each table. None marks an unpartitioned table.
PERIOD_COLUMN_BY_TABLE = {
    "malformed_lines": "run_date",
    "rejected_lines": "run_date",
    "page_quotes": "run_date",
    "bad_pages": "run_date",
    "unpriced_members": "run_date",
    "snapshot": None,
    "snapshot_history": "updatedat",
    "oversized_snapshots": None,
    "company_history": None,
    "rank_history": "updatedat",
    "weekly_list": None,
    "list_history": None,
    "list_flip_history": None,
    "signals": "trunc(updatedat, 'quarter')",
    "test_failures": None,
    "bars": "trunc(trade_date, 'month')",
    "daily_scores": "trunc(trade_date, 'month')",
    "naive_portfolios": "trunc(rebalance_date, 'month')",
    "vol_adjusted_portfolios": "trunc(rebalance_date, 'month')",
    "naive_split_adjusted_portfolios": "trunc(rebalance_date, 'month')",
    "vol_adjusted_split_adjusted_portfolios": "trunc(rebalance_date, 'month')",
    "orders": None,
    "clean_history": "trunc(trade_date, 'month')",
    "rejected_closes": None,
    "feed_schemas": "run_date",
    "feed_lines": "run_date",
    "feed_states": "run_date",
    "feed_runs": None,
    "rejected_messages": None,
    "current_quotes": None,
    "feed_snapshots": "updatedat",
    "feed_ranks": "updatedat",
    "feed_lists": "updatedat",
    "synced_records": "sync_date",
    "sync_log": None,
    "exit_scores": None,
    "exit_model_quality": None,
    "return_coefficients": None,
    "style_centres": None,
    "factor_values": None,
    "normal_drift_by_hour": None,
    "liveliness_by_symbol": None,
}
# Tables written as plain text for downstream consumers, mapped to the column holding their lines.
TEXT_COLUMN_BY_TABLE = {
    "feed_schemas": "json_line",
    "feed_lines": "json_line",
    "feed_states": "state_line",
}


class Warehouse:
    """Access the tables under an output location by name, e.g. ``warehouse["rank_history"]``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        if not location:
            raise ValueError("an output location is required")
        self.spark = spark
        self.location = str(location).rstrip("/")

    def __getitem__(self, name: str) -> Table:
        period = (
            expr(PERIOD_COLUMN_BY_TABLE[name]) if PERIOD_COLUMN_BY_TABLE[name] else None
        )
        return Table(
            self.spark,
            f"{self.location}/{name}",
            period,
            TEXT_COLUMN_BY_TABLE.get(name),
        )
