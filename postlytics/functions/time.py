"""Post times: parsing the source formats and formatting the sortable form.

Jobs run with the session time zone set to UTC (see `session.use_utc`), so a
rendered timestamp is its UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlytics.functions.numbers import strict_long

# The post object's time format is 'EEE MMM dd HH:mm:ss Z yyyy'. Spark cannot
# parse the weekday field, and the weekday adds nothing, so it is cut off first.
SOURCE_TIME_FORMAT = "MMM d HH:mm:ss Z yyyy"
# The sortable form stored in flat posts and staging files.
COMPACT_TIME_FORMAT = "yyyyMMdd:HH:mm:ss"

# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999 UTC.
_MIN_MILLIS = -62135596800000
_MAX_MILLIS = 253402300799999


def parse_created_at(col: Column) -> Column:
    """Instant of a source-format time, honouring its offset; NULL if invalid.

    Invalid covers junk, ISO text, '' and impossible dates such as 30 February,
    which are never rolled over into the next month.
    """
    return F.try_to_timestamp(F.substring(col, 5, 1 << 20), F.lit(SOURCE_TIME_FORMAT))


def format_created_at(ts: Column) -> Column:
    """'yyyyMMdd:HH:mm:ss' text of an instant, or NULL."""
    return F.date_format(ts, COMPACT_TIME_FORMAT)


def parse_compact_time(col: Column) -> Column:
    """Instant of 'yyyyMMdd:HH:mm:ss' text read in UTC; NULL if not a real time."""
    return F.try_to_timestamp(col, F.lit(COMPACT_TIME_FORMAT))


def epoch_millis_to_ts(col: Column) -> Column:
    """Instant of epoch-millisecond text; NULL unless it is an integer in range."""
    millis = strict_long(col)
    return F.when(millis.between(_MIN_MILLIS, _MAX_MILLIS), F.timestamp_millis(millis))


def time_slot(created_at: Column) -> Column:
    """The hour key 'yyyyMMdd:HH': the first 11 characters of the compact time."""
    return F.substring(created_at, 1, 11)
