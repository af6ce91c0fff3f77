"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    length,
    lit,
    next_day,
    pmod,
    rpad,
    struct,
    substring,
    timestamp_micros,
    to_csv,
    unix_date,
    unix_micros,
    when,
)

from crestline.functions.columns import ColumnLike, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MINUTES_PER_DAY = 24 * 60

# An ISO 8601 timestamp with optional fractional seconds and a required UTC offset.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(?:\.[0-9]++)?(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])\z"
)


def time_slot(timestamp: ColumnLike, minutes: int) -> Column:
    """Return a timestamp's bucket index, counting buckets of ``minutes`` from the Unix epoch."""
    micros = unix_micros(timestamp)
    bucket_micros = lit(minutes * MICROS_PER_MINUTE)
    return call_function("div", micros - pmod(micros, bucket_micros), bucket_micros)


def utc_date(timestamp: ColumnLike) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(time_slot(timestamp, MINUTES_PER_DAY).cast("int"))


def utc_midnight(day: ColumnLike) -> Column:
    """Return the timestamp at the start of a date in UTC."""
    return timestamp_micros(
        unix_date(day).cast("long") * MINUTES_PER_DAY * MICROS_PER_MINUTE
    )


def saturday_after(day: ColumnLike) -> Column:
    """Return the first Saturday strictly after a date."""
    return next_day(day, "Sat")


def week_ending(day: ColumnLike) -> Column:
    """Return the first Saturday on or after a date."""
    return saturday_after(date_sub(day, 1))


def format_iso_utc(timestamp: ColumnLike) -> Column:
    """Format a timestamp as ISO 8601 in UTC, such as ``2024-06-01T05:04:19.047900+00:00``."""
    # Unlike date_format, the CSV writer takes its time zone as an option.
    csv_options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
        "timeZone": "UTC",
    }
    return to_csv(struct(timestamp), csv_options)


def parse_iso_timestamp(text: ColumnLike) -> Column:
    """Parse an ISO 8601 timestamp with an explicit offset; return null for any other input."""
    text = as_column(text)

    def parse_part(start: int) -> Column:
        return substring(text, start, 2).try_cast("long")

    # Parse manually because Spark's cast rejects offsets beyond 18 hours.
    is_utc = text.endswith("Z")
    sign = when(substring(text, -6, 1) == "-", -1).otherwise(1)
    offset_minutes = when(is_utc, 0).otherwise(
        sign * (parse_part(-5) * 60 + parse_part(-2))
    )
    seconds = (parse_part(12) * 60 + parse_part(15) - offset_minutes) * 60 + parse_part(
        18
    )
    fraction = substring(text, 21, length(text) - when(is_utc, 21).otherwise(26))
    micros = seconds * MICROS_PER_SECOND + rpad(fraction, 6, "0").try_cast("long")
    midnight_micros = unix_micros(utc_midnight(substring(text, 1, 10).try_cast("date")))
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), timestamp_micros(midnight_micros + micros)
    )
