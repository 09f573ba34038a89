"""UTC date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def utc_week_start(instant: Column) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_date(instant), "week")


def utc_month_start(instant: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")
