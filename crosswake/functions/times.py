"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crosswake.functions.columns import Operand, as_column

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400
MICROS_PER_S = 1_000_000


def epoch_s(timestamp: Operand) -> Column:
    """Return whole seconds since the Unix epoch, rounded down."""
    return F.unix_seconds(as_column(timestamp))


def truncate_to_second(timestamp: Operand) -> Column:
    """Truncate a timestamp to whole seconds."""
    return F.timestamp_seconds(epoch_s(timestamp))


def seconds_between(start: Operand, end: Operand) -> Column:
    """Return the difference between two timestamps after truncating each to whole seconds."""
    return epoch_s(end) - epoch_s(start)


def exact_seconds_between(start: Operand, end: Operand) -> Column:
    """Return the difference between two timestamps in seconds, with microsecond precision."""
    return (
        F.unix_micros(as_column(end)) - F.unix_micros(as_column(start))
    ) / MICROS_PER_S


def add_seconds(timestamp: Operand, seconds: int) -> Column:
    """Shift a timestamp by a fixed number of seconds."""
    return F.timestamp_micros(
        F.unix_micros(as_column(timestamp)) + seconds * MICROS_PER_S
    )


def time_bucket(timestamp: Operand, width_s: int) -> Column:
    """Return the index of the ``width_s``-second bucket containing the timestamp, counted from the Unix epoch."""
    return F.floor(epoch_s(timestamp) / width_s)


def bucket_start(timestamp: Operand, width_s: int) -> Column:
    """Return the start time of the bucket containing the timestamp."""
    return F.timestamp_seconds(time_bucket(timestamp, width_s) * width_s)


def buckets_covering(start: Operand, end: Operand, width_s: int) -> Column:
    """Return an array of the bucket indices that overlap the interval from ``start`` to ``end``, inclusive."""
    return F.sequence(time_bucket(start, width_s), time_bucket(end, width_s))


def utc_day(timestamp: Operand) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY_S).cast("int"))


def utc_label(timestamp: Operand) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss UTC``."""
    second_of_day = F.pmod(epoch_s(timestamp), F.lit(DAY_S))
    return F.format_string(
        "%s %02d:%02d:%02d UTC",
        utc_day(timestamp).cast("string"),
        F.floor(second_of_day / HOUR_S),
        F.floor(second_of_day % HOUR_S / MINUTE_S),
        second_of_day % MINUTE_S,
    )
