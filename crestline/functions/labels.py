"""Identifiers and display text built from a row's columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, lit

# The quote provider's exchange suffix and the base URL of its quote pages.
EXCHANGE_SUFFIX = ".NS"
QUOTE_PAGE_BASE_URL = "https://quotes.example/quote/"


def provider_symbol(suffix: str = EXCHANGE_SUFFIX) -> Column:
    """Build the quote provider's ticker by appending the exchange suffix to ``symbol``."""
    return concat("symbol", lit(suffix))


def page_url(base_url: str = QUOTE_PAGE_BASE_URL) -> Column:
    """Build the quote page URL for ``provider_symbol``."""
    return concat(lit(base_url), "provider_symbol")


def row_key() -> Column:
    """Concatenate ``symbol`` and ``updatedat`` into a composite string key."""
    return concat_ws("", "symbol", col("updatedat").cast("string"))


def signal_label() -> Column:
    """Format a label as ``company - (symbol) - (side)``; return null if any part is null."""
    return concat("company", lit(" - ("), "symbol", lit(") - ("), "buyorsell", lit(")"))
