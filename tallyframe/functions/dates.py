"""Date and timestamp expressions for wall-clock times, independent of the session time zone and locale."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    get,
    lit,
    lpad,
    month,
    trunc,
    weekday,
    year,
)

# English weekday names in the order of Spark's ``weekday`` function.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def weekday_number(time: Column) -> Column:
    """Return the index of the weekday in :data:`WEEKDAYS`."""
    return weekday(time.cast("date"))


def weekday_name(time: Column) -> Column:
    """Return the full English weekday name, such as ``Monday``."""
    return get(lit(list(WEEKDAYS)), weekday_number(time))


def month_start(time: Column) -> Column:
    """Truncate to the first day of the month. This is a cheaper grouping key than :func:`month_label`."""
    return trunc(time.cast("date"), "month")


def month_label(time: Column) -> Column:
    """Format the year and month as ``yyyy-MM``, such as ``2011-07``."""
    date_col = time.cast("date")
    return concat(lpad(year(date_col), 4, "0"), lit("-"), lpad(month(date_col), 2, "0"))


def to_micros(duration: datetime.timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // datetime.timedelta(microseconds=1)


def epoch_micros(time: Column) -> Column:
    """Convert a timestamp or date to wall-clock microseconds since 1970-01-01."""
    since_epoch = time.cast("timestamp_ntz") - _epoch()
    return (since_epoch.cast("decimal(19, 6)") * 1_000_000).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``. The inverse of :func:`epoch_micros`."""
    return _epoch() + expr("INTERVAL 1 MICROSECOND") * micros


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")
