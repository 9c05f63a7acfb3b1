"""Time arithmetic in integer microseconds, and strict date and timestamp parsing."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    dayofmonth,
    last_day,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

ZERO_DURATION = timedelta(0)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Timestamp format: date, `T` or a space, time with up to six fractional digits, optional offset.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"[T ]\d\d:\d\d:\d\d(\.\d{1,6})?"
_ZONE = r"(Z|[+-]\d\d:\d\d)?"
TIME_PATTERNS = {
    "date": _DATE,
    "timestamp_ntz": _DATE + _TIME_OF_DAY,
    "timestamp": _DATE + _TIME_OF_DAY + _ZONE,
}
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to integer microseconds."""
    return duration // timedelta(microseconds=1)


def to_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. A naive datetime is assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that does not depend on the system time zone."""
    return timestamp_micros(lit(to_micros(to_utc(dt) - EPOCH)))


def to_local_time(dt: datetime, time_zone: str) -> Column:
    """Convert `dt` to local time in `time_zone`, as a `timestamp_ntz`."""
    return convert_timezone(
        lit("UTC"), lit(time_zone), timestamp_literal(dt).cast("timestamp_ntz")
    )


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Add `offset` to `timestamp`."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def window_start(timestamp: Column | str, size: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window containing `timestamp`."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(size))))


def window_end(timestamp: Column | str, size: timedelta) -> Column:
    """Return the exclusive end of the epoch-aligned tumbling window containing `timestamp`."""
    return shift_timestamp(window_start(timestamp, size), size)


def days_in_month(timestamp: Column | str) -> Column:
    """Return the number of days in the month containing `timestamp`."""
    return dayofmonth(last_day(timestamp))


def parse_time(text: Column, type_name: str = "timestamp") -> Column:
    """Parse `text` as `type_name`; null unless it is a valid value in that type's format."""
    return when(text.rlike(rf"^{TIME_PATTERNS[type_name]}\z"), text.try_cast(type_name))
