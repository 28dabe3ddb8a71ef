"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap, so this module uses interval arithmetic instead.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod, trunc, when

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Microseconds per second.
MICROS = 1_000_000

# The only accepted timestamp format is yyyy-MM-dd HH:mm:ss. Year 0000 is not a valid calendar year.
LOG_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def between_days(ts: Column, start: date, end: date) -> Column:
    """Return whether ``ts`` is within the inclusive date range, using a predicate that allows row group skipping."""
    return ts.between(
        timestamp_ntz_literal(start),
        timestamp_ntz_literal(datetime.combine(end, datetime.max.time())),
    )


def _epoch() -> Column:
    return timestamp_ntz_literal(date(1970, 1, 1))


def parse_log_time(text: Column) -> Column:
    """Strictly parse a log timestamp; null if it is padded, invalid or in another format."""
    return when(text.rlike(LOG_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def seconds(num_seconds: int | Column) -> Column:
    """Return an interval of ``num_seconds`` seconds."""
    return expr("INTERVAL 1 SECOND") * num_seconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20,6)")


def epoch_micros(ts: Column) -> Column:
    """Return microseconds since 1970-01-01, without time zone conversion."""
    return call_function("div", ts - _epoch(), expr("INTERVAL 1 MICROSECOND"))


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`epoch_micros`."""
    return _epoch() + expr("INTERVAL 1 MICROSECOND") * micros


def floor_to(value: Column, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def floor_time(ts: Column, bucket_seconds: int) -> Column:
    """Truncate ``ts`` to the start of its fixed-width time bucket, such as a second, minute or hour."""
    return from_epoch_micros(time_bucket_id(ts, bucket_seconds))


def time_bucket_id(ts: Column, bucket_seconds: int) -> Column:
    """Return the id of the fixed-width time bucket containing ``ts``. Ids increase with time."""
    return floor_to(epoch_micros(ts), bucket_seconds * MICROS)


def hour_start(day: Column, hour_of_day: Column) -> Column:
    """Return the timestamp at the start of ``hour_of_day`` on ``day``."""
    return day.cast("timestamp_ntz") + seconds(hour_of_day * HOUR)


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return trunc(day, "week")
