"""Approximate summaries computed in one pass with mergeable sketches.

Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary merged across
tasks; it returns stored values, never interpolates). Distinct keys use Apache
DataSketches theta sketches (``theta_sketch_agg``), which count exactly while a group is
small and switch to an estimate of bounded relative error once it grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def amount_quantiles(
    df: DataFrame,
    groups: Sequence[str | Column],
    value: str = "total_amount",
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    names: Sequence[str] = ("p50", "p90", "p99"),
    accuracy: int = 1000,
) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per group (NULLs skipped).

    ``accuracy`` bounds the rank error by ``n / accuracy`` for each group.
    """
    rows = df.where(F.col(value).isNotNull())
    agg = rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(quantiles), accuracy).alias("__q"),
    )
    cols = [c for c in agg.columns if c not in ("__q",)]
    return agg.select(*cols, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def key_fingerprint(cols: Sequence[Column]) -> Column:
    """A 64-bit hash of a composite key in which NULL is a value of its own."""
    return F.xxhash64(*cols, *[c.isNull() for c in cols])


def approx_distinct(
    df: DataFrame, groups: Sequence[str | Column], key: Sequence[Column], lg_config_k: int = 14
) -> DataFrame:
    """Exact row count and approximate distinct ``key`` count per group.

    ``lg_config_k`` = 14 gives about 0.8 % standard error on large groups; groups with up to
    2**14 distinct keys are counted exactly, as the sketch then holds every key's hash.
    """
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg(key_fingerprint(key), lg_config_k))
        .cast(T.LongType())
        .alias("approx_keys"),
    )
