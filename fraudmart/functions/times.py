"""Date and wall-clock timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_sub, hour, lit, weekday

from fraudmart.schemas import TIMESTAMP


def transaction_day() -> Column:
    """Return the date part of ``trans_date``."""
    return col("trans_date").cast("date")


def any_day(day: date) -> Column:
    """Return a date literal. Unlike ``lit``, this supports years before 1000, such as ``date.min``."""
    return lit(day.isoformat()).cast("date")


def start_of_day(day: Column | date) -> Column:
    """Return the timestamp of midnight at the start of ``day``."""
    return (any_day(day) if isinstance(day, date) else day).cast(TIMESTAMP)


def seconds_interval(count: int) -> Column:
    """Return an interval literal of ``count`` seconds, for timestamp arithmetic and comparisons."""
    return lit(timedelta(seconds=count))


def interval_to_minutes(interval: Column) -> Column:
    """Convert an interval to fractional minutes."""
    return interval.cast("decimal(18,6)").cast("double") / 60


def epoch_seconds(timestamp: Column) -> Column:
    """Return the number of whole wall-clock seconds since 1970-01-01."""
    return (timestamp - start_of_day(date(1970, 1, 1))).cast("long")


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return start_of_day(timestamp.cast("date")) + seconds_interval(3600) * hour(
        timestamp
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))
