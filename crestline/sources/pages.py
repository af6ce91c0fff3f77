"""Read the provider's stored HTML quote pages and extract their prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    replace,
    url_decode,
    when,
    xxhash64,
)

from crestline.functions.columns import first_matching_label, evaluate_once
from crestline.functions.html_text import extract_html_fields
from crestline.functions.money import parse_price, parse_range_high
from crestline.operators.merge import get_latest_by_key
from crestline.sources import schemas
from crestline.sources.landed import read_landed

# XPaths of the last price and the 52-week range on the provider's page.
PAGE_XPATHS = {
    "price": ".//*[@id='quote-header-info']/div[3]/div[1]/div/span[1]",
    "range": ".//*[@id='quote-summary']/div[1]/table/tbody/tr[6]/td[2]",
}


def read_pages(
    spark: SparkSession, location: str, run_date: date | None = None
) -> DataFrame:
    """Read stored quote pages.

    A location ending in ``.html`` (a file, folder or glob) contains the downloads of one run, each
    named after its provider symbol. These pages are assigned ``run_date``, which defaults to
    today. Any other location is read as an archive of dated pages.
    """
    if not location.lower().endswith(".html"):
        return read_landed(spark, location, schemas.QUOTE_PAGES)
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return spark.read.text(location, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("page_id"),
        regexp_replace(file_name, r"(?i)\.html$", "").alias("provider_symbol"),
        lit(run_date or date.today()).alias("run_date"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("html"),
    )


def extract_quotes(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the extracted ``ltp``, ``yearlyhigh`` and ``error`` columns.

    If either price cannot be extracted, both are null and ``error`` holds the reason. Supports
    batch and streaming DataFrames.
    """
    passthrough_cols = [name for name in pages.columns if name != "html"]
    extracted_df = pages.select(
        *passthrough_cols,
        isnull("html").alias("is_missing"),
        evaluate_once(extract_html_fields("html", PAGE_XPATHS)).alias("text"),
    )
    parsed_df = extracted_df.withColumns(
        {"ltp": parse_price("text.price"), "yearlyhigh": parse_range_high("text.range")}
    )
    error = first_matching_label(
        {
            "no_page": col("is_missing"),
            "no_price": isnull("text.price"),
            "bad_price": isnull("ltp"),
            "no_range": isnull("text.range"),
            "bad_range": isnull("yearlyhigh"),
        }
    )
    price_cols = (
        when(isnull("error"), col(name)).alias(name) for name in ("ltp", "yearlyhigh")
    )
    return parsed_df.withColumn("error", error).select(
        *passthrough_cols, *price_cols, "error"
    )


def bad_pages(quotes: DataFrame) -> DataFrame:
    """Return the pages that failed extraction, with the error reason."""
    failed_df = quotes.filter(isnotnull("error"))
    return failed_df.select("page_id", "provider_symbol", "run_date", "error")


def get_latest_valid_pages(quotes: DataFrame) -> DataFrame:
    """Return the latest successfully extracted page per ``run_date`` and ``provider_symbol``."""
    valid_df = quotes.filter(isnull("error")).drop("error")
    return get_latest_by_key(
        valid_df, ["run_date", "provider_symbol"], ["fetched_at", "page_id"]
    )
