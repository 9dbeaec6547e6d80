"""Date arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit, month, rint, trunc, year

from tallyhouse.functions.arithmetic import ColumnOrName, as_column


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a date or `timestamp_ntz` column to a date."""
    return as_column(timestamp).cast("date")


def truncate_date(unit: str, timestamp: ColumnOrName) -> Column:
    """Truncate `timestamp` to the start date of its day, week (Monday), month, quarter or year."""
    return (
        to_calendar_date(timestamp)
        if unit == "day"
        else trunc(to_calendar_date(timestamp), unit)
    )


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(to_calendar_date(end), to_calendar_date(start)).cast("bigint")


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential month index in which consecutive months differ by one."""
    return (year(date_col) * 12 + month(date_col) - 1).cast("bigint")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a `timestamp_ntz` column to whole seconds since the Unix epoch.

    Spark can skip Parquet pages when filtering on this integer, but not on the timestamp itself.
    """
    return (as_column(timestamp) - lit("1970-01-01").cast("timestamp_ntz")).cast(
        "bigint"
    )


def round_days(days: ColumnOrName) -> Column:
    """Round a duration to whole days using half-even rounding."""
    return rint(days).cast("int")
