"""UTC date and timestamp arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3600
DAY_SECONDS = 86_400


def epoch_period(instant: Column | str, period_seconds: int) -> Column:
    """Bucket a timestamp into fixed-length periods and return the index since the epoch."""
    return F.floor(F.unix_seconds(instant) / period_seconds)


def epoch_hour(instant: Column | str) -> Column:
    """Convert a timestamp to whole hours since the epoch."""
    return epoch_period(instant, HOUR_SECONDS)


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.timestamp_seconds(hour * HOUR_SECONDS)


def hour_of_day(hour: Column) -> Column:
    """Return the hour of day (0 to 23) for an epoch hour."""
    return F.pmod(hour, F.lit(24)).cast("int")


def is_weekend(hour: Column) -> Column:
    """Return whether an epoch hour falls on a Saturday or Sunday."""
    return F.weekday(epoch_day_to_date(F.floor(hour / 24))) >= 5


def epoch_day_to_date(day: Column) -> Column:
    """Convert days since the epoch to a date."""
    return F.date_from_unix_date(day.cast("int"))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_day_to_date(epoch_period(instant, DAY_SECONDS))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` is before ``start``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def format_timestamp_ntz(timestamp_ntz: Column) -> Column:
    """Format a ``timestamp_ntz`` as ISO 8601, with fractional seconds only if nonzero."""
    return F.translate(timestamp_ntz.cast("string"), " ", "T")


def instant_text(instant: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 UTC string ending in ``Z``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    timestamp_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)
    return F.concat(format_timestamp_ntz(timestamp_ntz), F.lit("Z"))
