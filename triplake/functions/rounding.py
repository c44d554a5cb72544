"""Exact decimal rounding, ties away from zero.

Doubles cannot hold most hundredths exactly, so rounding a double mean can tip a
half-cent tie either way depending on summation order. These helpers round the decimal
value instead: single values through a ``decimal`` cast, means through integer cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round_half_up(c: Column, scale: int = 2, source_scale: int = 3) -> Column:
    """Round to ``scale`` decimals, ties away from zero, on the decimal value of ``c``.

    The double is first read as the decimal with ``source_scale`` decimals it stands
    for (1.005 stays 1.005, not 1.00499999...), then rounded half up.
    """
    exact = c.cast(T.DecimalType(38, source_scale))
    return F.round(exact, scale).cast(T.DoubleType())


def cents(c: Column, scale: int = 2) -> Column:
    """A measure in whole units of ``10**-scale`` as ``bigint``."""
    return F.round(c * (10**scale)).cast(T.LongType())


def mean_half_up(c: Column, scale: int = 2) -> Column:
    """Aggregate: mean of ``c`` over exact hundredths, rounded half away from zero.

    Sums integer cents and divides with integer arithmetic, so the result does not
    depend on summation order. NULLs are skipped; an all-NULL group gives NULL.
    """
    units = cents(c, scale)
    total = F.sum(units)
    count = F.nullif(F.count(units), F.lit(0))
    # |total| / count rounded half up is floor((2|total| + count) / (2 count)).
    rounded = F.signum(total).cast(T.LongType()) * int_div(F.abs(total) * 2 + count, count * 2)
    return rounded.cast(T.DoubleType()) / (10**scale)


def mean_from_cents(total: Column, count: Column, scale: int = 2) -> Column:
    """Mean from a stored sum of cents and count, rounded half away from zero.

    Lets running reports keep mergeable (sum, count) pairs and round only when read.
    """
    n = F.nullif(count, F.lit(0))
    rounded = F.signum(total).cast(T.LongType()) * int_div(F.abs(total) * 2 + n, n * 2)
    return rounded.cast(T.DoubleType()) / (10**scale)


def int_div(a: Column, b: Column) -> Column:
    """Exact integer division of two ``bigint`` columns, truncating (SQL ``div``)."""
    return F.call_function("div", a, b)
