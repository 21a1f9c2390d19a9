"""Calendar periods in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    date_sub,
    floor,
    unix_seconds,
    weekday,
)

SECONDS_PER_DAY = 86_400


def to_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_week_start(date: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return date_sub(date, weekday(date))


def to_year_month(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")
