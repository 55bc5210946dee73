"""UTC time arithmetic, formatting and parsing, independent of the session time zone."""

import time

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.columns import ColumnOrName, as_column, floor_to_multiple

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def now_ms() -> int:
    """Return the current epoch milliseconds. As a literal, the value is stable across recomputation."""
    return time.time_ns() // 1_000_000


def floor_to_minute(epoch_seconds: ColumnOrName) -> Column:
    """Round epoch seconds down to the start of the minute."""
    return floor_to_multiple(epoch_seconds, MINUTE)


def truncate_timestamp(timestamp: ColumnOrName, interval_seconds: int) -> Column:
    """Truncate a timestamp to the start of its interval, such as a minute, hour or day."""
    return F.timestamp_seconds(
        floor_to_multiple(F.unix_seconds(timestamp), interval_seconds)
    )


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    return F.timestamp_seconds(F.unix_seconds(timestamp) + seconds)


def format_utc_seconds(epoch_seconds: ColumnOrName) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return F.timestamp_add("SECOND", as_column(epoch_seconds), _epoch()).cast("string")


def parse_utc_seconds(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` into epoch seconds, returning null for an invalid date or time."""
    return (text.try_cast("timestamp_ntz") - _epoch()).cast("bigint")


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), _epoch())


def from_utc_ntz(clock: ColumnOrName) -> Column:
    return F.timestamp_seconds((as_column(clock) - _epoch()).cast("decimal(20, 6)"))


def seconds_bitmap_agg(epoch_seconds: ColumnOrName) -> Column:
    """Aggregate the epoch seconds of one minute into a bitmap where bit ``n`` marks second ``n``.

    Unlike a distinct count, this combines map-side before the shuffle and uses eight bytes per minute.
    """
    second_of_minute = F.pmod(epoch_seconds, F.lit(MINUTE)).cast("int")
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), second_of_minute)
    )
