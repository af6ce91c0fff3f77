"""Parse prices from stored exchange quote JSON payloads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from crestline.functions.columns import first_matching_label, evaluate_once
from crestline.functions.json_text import literal_as_number, parse_literals
from crestline.functions.money import safe_divide

# Maps payload keys to output column names.
PAYLOAD_FIELDS = {"dayHigh": "day_high", "low52": "low52", "lastPrice": "last_price"}


def parse_payloads(quotes: DataFrame) -> DataFrame:
    """Replace ``payload`` with its parsed prices and the return from the 52-week low.

    Supports batch and streaming input. A price is null unless it is a top-level JSON number.
    ``error`` gives the reason when ``return_from_low`` cannot be computed.
    """
    body = col("body")
    price_columns = {
        name: literal_as_number(body[key]) for key, name in PAYLOAD_FIELDS.items()
    }
    error = first_matching_label(
        {
            "bad_payload": body.isNull(),
            "missing_field": isnull("day_high") | isnull("low52"),
            "bad_low": col("low52") <= 0,
        }
    )
    return_from_low = safe_divide(col("day_high") - col("low52"), "low52")
    return (
        quotes.withColumn(
            "body", evaluate_once(parse_literals("payload", PAYLOAD_FIELDS))
        )
        .withColumns(price_columns)
        .withColumns(
            {"return_from_low": when(error.isNull(), return_from_low), "error": error}
        )
        .drop("payload", "body")
    )
