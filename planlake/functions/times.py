"""Date and time helpers. All expressions are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    col,
    concat,
    date_from_unix_date,
    dayofmonth,
    from_utc_timestamp,
    lit,
    month,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    translate,
    unix_micros,
    when,
    year,
)

from planlake.functions.text import is_full_match
from planlake.functions.values import floor_div, floor_to

# Landing folder names use local time in this time zone.
LANDING_TIMEZONE = "America/Sao_Paulo"

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = "(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_millis(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=epoch_micros)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal from a datetime."""
    return timestamp_micros(lit(to_micros(as_utc(dt) - EPOCH)))


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration, ignoring daylight saving time (DST)."""
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def truncate_timestamp(ts: Column | str, interval: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or other fixed interval."""
    return timestamp_micros(floor_to(unix_micros(ts), to_micros(interval)))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(floor_div(unix_micros(ts), to_micros(DAY)).cast("int"))


def to_local_micros(ts: Column | str, timezone: str) -> Column:
    """Convert a timestamp to wall-clock microseconds since 1970-01-01 in the given time zone."""
    return unix_micros(from_utc_timestamp(ts, timezone))


def to_local_time(ts: Column | str, timezone: str) -> Column:
    """Convert a timestamp to a local ``timestamp_ntz``, applying historical DST rules."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", to_local_micros(ts, timezone), epoch)


def format_utc_time(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, dropping fractional seconds."""
    return substring_index(to_local_time(ts, "UTC").cast("string"), ".", 1)


def hour_folder(ts: Column | str, timezone: str = LANDING_TIMEZONE) -> Column:
    """Return the landing folder (``yyyy/MM/dd/HH``) for a timestamp."""
    date_and_hour = substring_index(to_local_time(ts, timezone).cast("string"), ":", 1)
    return translate(date_and_hour, "- ", "//")


def round_to_epoch_millis(ts: Column | str) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding half to even."""
    return floor_div(bround(unix_micros(ts), -3), 1000)


def is_epoch_millis(text: Column | str) -> Column:
    """Check whether a string is exactly 13 ASCII digits, the only accepted update time format."""
    return is_full_match(text, "[0-9]{13}")


def parse_epoch_millis(col_name: str) -> Column:
    """Parse 13-digit epoch milliseconds as a timestamp, returning null for any other input."""
    return when(
        is_epoch_millis(col_name), timestamp_millis(col(col_name).try_cast("bigint"))
    )


def parse_date(col_name: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is invalid or before 1900."""
    return when(is_full_match(col_name, _DATE_PATTERN), col(col_name).try_cast("date"))


def parse_utc_time(col_name: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC, with the same validation as :func:`parse_date`."""
    is_well_formed = is_full_match(col_name, f"{_DATE_PATTERN} {_TIME_PATTERN}")
    return when(is_well_formed, concat(col_name, lit("Z")).try_cast("timestamp"))


def age_in_years(dob: Column, as_of: Column) -> Column:
    """Return the age on a date, or null before birth. Feb 29 counts as Mar 1 in non-leap years."""

    def to_yyyymmdd(date: Column) -> Column:
        return year(date).cast("bigint") * 10_000 + month(date) * 100 + dayofmonth(date)

    return when(
        dob <= as_of,
        floor_div(to_yyyymmdd(as_of) - to_yyyymmdd(dob), 10_000).cast("int"),
    )
