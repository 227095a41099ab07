"""Conversion of Unix timestamps to UTC dates, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, when

SECONDS_PER_DAY = 86_400
# The last second of 2099. Larger values are invalid, usually timestamps in milliseconds.
MAX_VALID_TIMESTAMP = 4_102_444_799


def is_valid_timestamp(ts: Column) -> Column:
    """Return whether a timestamp falls in the years 1970 to 2099, or null for null input."""
    return ts.between(0, MAX_VALID_TIMESTAMP)


def utc_date(ts: Column) -> Column:
    """Convert Unix seconds to a UTC date, or null if the timestamp is invalid."""
    epoch_day = when(is_valid_timestamp(ts), floor(ts / SECONDS_PER_DAY))
    return date_from_unix_date(epoch_day.cast("int"))
