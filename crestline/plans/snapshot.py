"""Build the snapshot table of index members and their prices for each run date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from crestline.functions.columns import all_matching_labels
from crestline.functions.labels import QUOTE_PAGE_BASE_URL, page_url, provider_symbol
from crestline.operators.calendar import filter_latest_date
from crestline.operators.merge import get_latest_by_key
from crestline.operators.skew import salted_join
from crestline.sources.members import (
    broken_constraints,
    listed_symbols,
    rejection_reason,
)
from crestline.sources.pages import get_latest_valid_pages
from crestline.sources.records import (
    QUOTE_ORDER,
    filter_complete_quotes,
    round_prices_to_cents,
)

SNAPSHOT_COLUMNS = ("company", "industry", "symbol", "ltp", "yearlyhigh", "updatedat")
SNAPSHOT_KEY = ("symbol", "updatedat")


def deduplicate_prices(snapshots: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate the archive to one row per symbol and date, with prices and ``extra_cols``.

    Unlike dropping duplicates by key, ``distinct`` allows predicate pushdown on the price columns.
    """
    return snapshots.select(*SNAPSHOT_KEY, "ltp", "yearlyhigh", *extra_cols).distinct()


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the distinct rows for the latest date in the archive."""
    return filter_latest_date(snapshots, "updatedat").distinct()


def build_snapshots(members: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each run's parsed members to the prices extracted from its quote pages.

    The last valid line per run and symbol is used. Members without a valid page get null prices.
    """
    valid_members = members.filter(rejection_reason().isNull()).select(
        "run_date", "symbol", "line_id", "company", "industry"
    )
    return (
        get_latest_by_key(valid_members, ["run_date", "symbol"], ["line_id"])
        .withColumn("provider_symbol", provider_symbol())
        .join(get_latest_valid_pages(quotes), ["run_date", "provider_symbol"], "left")
        .withColumnRenamed("run_date", "updatedat")
        .select(*SNAPSHOT_COLUMNS)
    )


def rejected_lines(members: DataFrame) -> DataFrame:
    """Return the parsed lines that ``build_snapshots`` rejects, with their raw text and reason."""
    lines = members.select(
        "line_id", "run_date", "line_text", rejection_reason().alias("reason")
    )
    return lines.filter(isnotnull("reason"))


def find_constraint_violations(members: DataFrame) -> DataFrame:
    """Return one row for each snapshot key or length constraint a well-formed line violates."""
    well_formed = members.filter(~col("is_malformed"))
    duplicate_keys = (
        well_formed.groupBy("run_date", "symbol").count().filter(col("count") > 1)
    )
    violations = all_matching_labels(
        {**broken_constraints(), "symbol_repeated": isnotnull("count")}
    )
    return salted_join(
        well_formed, duplicate_keys, ["run_date", "symbol"], "left", duplicate_keys
    ).select("line_id", "run_date", "symbol", explode(violations).alias("violation"))


def unpriced_members(
    members: DataFrame, quotes: DataFrame, base_url: str = QUOTE_PAGE_BASE_URL
) -> DataFrame:
    """Return members with no valid quote page in their run, along with the URL to retry."""
    fetch_stats = quotes.groupBy("run_date", "provider_symbol").agg(
        count("*").alias("attempts"),
        count("error").alias("failures"),
        max_by("error", struct("fetched_at", "page_id")).alias("last_error"),
    )
    return (
        listed_symbols(members)
        .withColumn("provider_symbol", provider_symbol())
        .join(fetch_stats, ["run_date", "provider_symbol"], "left")
        .filter(col("failures").eqNullSafe(col("attempts")))
        .select(
            "run_date",
            "symbol",
            "provider_symbol",
            page_url(base_url).alias("page_url"),
            zeroifnull("attempts").alias("attempts"),
            coalesce("last_error", lit("not_fetched")).alias("reason"),
        )
    )


def update_prices(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """Update each row from its symbol's latest complete feed quote. No row is added or removed."""
    complete_quotes = filter_complete_quotes(records).select(
        "symbol", *QUOTE_ORDER, "ltp", "yearlyhigh"
    )
    latest_quotes = round_prices_to_cents(
        get_latest_by_key(complete_quotes, ["symbol"], QUOTE_ORDER)
    ).select("symbol", struct("ltp", "yearlyhigh").alias("quote"))
    has_quote = isnotnull("quote")
    prices = {
        name: when(has_quote, col("quote")[name]).otherwise(col(name))
        for name in ("ltp", "yearlyhigh")
    }
    updated = snapshot.join(latest_quotes, "symbol", "left").withColumns(prices)
    return updated.select(*SNAPSHOT_COLUMNS, has_quote.alias("was_updated"))
