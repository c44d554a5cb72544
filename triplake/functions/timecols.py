"""Wall-clock time expressions that never depend on the session time zone.

Trip times are local wall-clock readings without a zone (``timestamp_ntz``). Spark's
``date_format`` and ``date_trunc`` pass such values through the session time zone, which
moves times inside a daylight-saving gap (02:30 on 2023-03-12 in New York). The helpers
here work on the value's own text or on calendar fields, which never shift.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def wallclock(c: Column, data_type: T.DataType | None = None) -> Column:
    """The time as ``timestamp_ntz``, whatever the stored type.

    ``timestamp_ntz`` passes through; text is parsed leniently (a malformed value gives
    NULL instead of failing the job); a zoned ``timestamp`` is read in the session zone.
    """
    if isinstance(data_type, T.StringType):
        return F.try_to_timestamp(c).cast(T.TimestampNTZType())
    if data_type is None or isinstance(data_type, T.TimestampNTZType):
        return c
    return c.cast(T.TimestampNTZType())


def wallclock_text(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a ``timestamp_ntz``, fractions cut, never rounded."""
    return F.substring(c.cast(T.StringType()), 1, 19)


def _seconds_with_fraction(c: Column) -> Column:
    return F.date_part(F.lit("SECOND"), c)


def cut_to_second(c: Column) -> Column:
    """Drop the fraction of a second of a ``timestamp_ntz`` (12:00:00.9 gives 12:00:00).

    Subtracts the fraction as a day-time interval; arithmetic on ``timestamp_ntz`` never
    involves a time zone, and it avoids formatting and parsing text for every value.
    """
    fraction = _seconds_with_fraction(c) - F.second(c)
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)


def cut_to_hour(c: Column) -> Column:
    """The start of the wall-clock hour holding ``c``."""
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(c), _seconds_with_fraction(c))


def pickup_year(c: Column) -> Column:
    return F.year(c).cast(T.LongType())


def pickup_month(c: Column) -> Column:
    return F.month(c).cast(T.LongType())


def pickup_hour(c: Column) -> Column:
    return F.hour(c).cast(T.LongType())


def utc_text(run_ts: datetime) -> str:
    """A run's time as UTC text ``yyyy-MM-dd HH:mm:ss``; naive values are taken as UTC."""
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(timezone.utc)
    return run_ts.strftime("%Y-%m-%d %H:%M:%S")


def ntz_literal(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd[ HH:mm:ss]`` text."""
    return F.lit(text).cast(T.TimestampNTZType())
