"""UTC date functions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    month,
    trunc,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month. Group by this and format it afterwards."""
    return trunc(utc_date(timestamp), "month")


def month_label(date: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return format_string("%04d-%02d", year(date), month(date))
