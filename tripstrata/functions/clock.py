"""Calendar keys and arithmetic for wall-clock (TIMESTAMP_NTZ) timestamps.

`date_format`, `timestampdiff` and `unix_timestamp` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr, lit, pmod, trunc, weekday

from tripstrata.functions import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MICROS_PER_SECOND = 1_000_000


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def date_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month, a month key that is cheap to compute and group by."""
    return trunc(date_of(timestamp), "month")


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the month formatted as yyyy-MM."""
    return date_format(month_start(timestamp), "yyyy-MM")


def day_of_week(timestamp: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_of(timestamp)) + 1


def interval_to_micros(duration: Column) -> Column:
    """Convert an interval to an exact number of microseconds."""
    seconds = duration.cast("long")
    return seconds * MICROS_PER_SECOND + (
        (duration - interval(SECOND) * seconds) * MICROS_PER_SECOND
    ).cast("long")


def interval_to_seconds(duration: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval_to_micros(duration) / MICROS_PER_SECOND


def interval_to_whole_seconds(duration: Column) -> Column:
    """Convert an interval to whole seconds, rounding toward negative infinity."""
    truncated = duration.cast("long")
    return truncated - (duration < interval(SECOND) * truncated).cast("long")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion."""
    return interval_to_micros(as_column(timestamp) - timestamp_ntz_literal(EPOCH))


def from_epoch_micros(micros: ColumnOrName) -> Column:
    return timestamp_ntz_literal(EPOCH) + interval(MICROSECOND) * as_column(micros)


def time_bucket_start(micros: ColumnOrName, width: timedelta) -> Column:
    """Floor epoch microseconds to a multiple of `width`, including for timestamps before 1970."""
    micros = as_column(micros)
    return micros - pmod(micros, lit(timedelta_to_micros(width)))
