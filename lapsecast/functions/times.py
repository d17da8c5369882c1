"""Date and time expressions for `timestamp_ntz` columns that hold UTC.

`date_trunc`, `date_format` and `timestampdiff` convert through the session time zone and give wrong results around
daylight saving transitions, so these helpers use only operations that are independent of the time zone.
"""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    datediff,
    expr,
    floor,
    hour,
    substring,
    substring_index,
    trunc,
    unix_date,
    unix_micros,
    when,
)

_EPOCH = datetime(1970, 1, 1)

# Matches a date, or a date and time with an optional UTC offset of at most 18 hours.
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?\z"


def instant(value: datetime) -> Column:
    """Convert a naive UTC datetime to a `timestamp_ntz` literal."""
    if value.tzinfo is not None:
        raise ValueError(f"Give times as naive UTC, not {value.isoformat()}")
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def timestamp_array(values: Iterable[datetime]) -> Column:
    """Convert naive UTC datetimes to an array literal."""
    return array(*map(instant, values))


def start_of_day(time: Column) -> Column:
    """Truncate a date or timestamp to midnight."""
    return time.cast("date").cast("timestamp_ntz")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(time) + hour(time) * expr("INTERVAL 1 HOUR")


def week_start(time: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(time.cast("date"), "week")


def clock_text(time: Column) -> Column:
    """Format the time of day as HH:MM:SS."""
    return substring(substring_index(time.cast("string"), " ", -1), 1, 8)


def epoch_day(time: Column) -> Column:
    """Convert a date or timestamp to days since 1970-01-01."""
    return unix_date(time.cast("date"))


def date_to_epoch_day(value: date) -> int:
    """Convert a Python date or datetime to days since 1970-01-01, like `epoch_day`."""
    return value.toordinal() - _EPOCH.toordinal()


def last_epoch_day_before(time: Column) -> Column:
    """Return the last epoch day that starts strictly before `time`."""
    return epoch_day(time - expr("INTERVAL 1 MICROSECOND"))


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the number of 24-hour periods from `start` to `end`, rounded down: -30 hours gives -2."""
    return datediff(
        (end - (start - start_of_day(start))).cast("date"), start.cast("date")
    ).cast("long")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, truncated towards zero."""
    return (end - start).cast("long")


def epoch_minute(time: Column) -> Column:
    """Return the minutes since the Unix epoch. The result is non-decreasing in `time`."""
    return floor(elapsed_seconds(instant(_EPOCH), time) / 60)


def to_naive_utc(zoned_time: Column) -> Column:
    """Convert a time-zone-aware timestamp to a `timestamp_ntz` in UTC."""
    return instant(_EPOCH) + unix_micros(zoned_time) * expr("INTERVAL 1 MICROSECOND")


def parse_iso_utc(text: Column) -> Column:
    """Parse an ISO 8601 date, or date and time with an optional `Z` or offset, to UTC. Other input gives null."""
    local_time = substring(text, 1, 19).try_cast("timestamp_ntz")
    minutes = substring(text, 21, 2).try_cast("int") * 60 + substring(
        text, 24, 2
    ).try_cast("int")
    sign = substring(text, 20, 1)
    offset = when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        local_time - offset * expr("INTERVAL 1 MINUTE"),
    )
