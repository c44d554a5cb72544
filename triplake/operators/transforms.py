"""Row-level transforms of the silver-to-gold path, each a ``DataFrame -> DataFrame``.

They compose with ``df.transform``; keys, bounds, mappings and the clock are arguments,
and none of them reads or changes session settings.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.functions.timecols import cut_to_second, ntz_literal, utc_text, wallclock
from triplake.schema import (
    COMMON_TIME_COLUMNS,
    DEFAULT_RANGE,
    INGESTION_STAMP,
    UPDATE_STAMP,
    time_columns,
)


def find_column(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` named ``name``, compared case-insensitively."""
    wanted = name.lower()
    for c in df.columns:
        if c.lower() == wanted:
            return c
    return None


def stamp(df: DataFrame, run_ts: datetime, name: str = INGESTION_STAMP) -> DataFrame:
    """Add ``name`` = the run's time in UTC as ``yyyy-MM-dd HH:mm:ss``, one value per run.

    The time is fixed on the driver before the plan runs, so every row of the run, on
    every executor and in every retry, carries the same text whatever the session zone.
    """
    return df.withColumn(name, F.lit(utc_text(run_ts)))


def stamp_update(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Add ``dt_update_table_utc`` to rows bound for gold."""
    return stamp(df, run_ts, UPDATE_STAMP)


def conform(df: DataFrame, fleet: str, mapping: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Rename a fleet's pickup and dropoff columns to ``pickup_datetime``/``dropoff_datetime``.

    Names compare case-insensitively; other columns, values and types pass unchanged. A
    missing column is left missing, for the required-column check to report.
    """
    sources = (mapping or {}).get(fleet) or time_columns(fleet)
    renames = {}
    for src, dst in zip(sources, COMMON_TIME_COLUMNS):
        actual = find_column(df, src)
        if actual is not None and actual != dst:
            renames[actual] = dst
    return df.withColumnsRenamed(renames) if renames else df


def project_gold(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Vendor, passengers, amount, pickup and dropoff in gold order and types.

    Expects conformed names. Times are cut, not rounded, to whole seconds; columns in
    ``keep`` (such as ``fleet`` or ``source_file``) are carried in front.
    """
    types = {f.name.lower(): f.dataType for f in df.schema.fields}
    return df.select(
        *[F.col(c) for c in keep],
        F.col("VendorID").cast(T.LongType()).alias("vendor_id"),
        F.col("passenger_count").cast(T.DoubleType()).alias("passenger_count"),
        F.col("total_amount").cast(T.DoubleType()).alias("total_amount"),
        cut_to_second(wallclock(F.col("pickup_datetime"), types.get("pickup_datetime"))).alias(
            "pickup_datetime"
        ),
        cut_to_second(wallclock(F.col("dropoff_datetime"), types.get("dropoff_datetime"))).alias(
            "dropoff_datetime"
        ),
    )


def in_range(
    df: DataFrame,
    column: str = "pickup_datetime",
    start: str = DEFAULT_RANGE[0],
    end: str = DEFAULT_RANGE[1],
) -> DataFrame:
    """Rows with ``start <= column < end``; NULL times are dropped.

    With whole-second bounds the result is the same before and after cutting times to
    seconds, so callers apply it to the stored column, where Parquet can skip row groups.
    """
    c = F.col(column)
    return df.where((c >= ntz_literal(start)) & (c < ntz_literal(end)))


def out_of_range_reason(
    column: str = "pickup_datetime", start: str = DEFAULT_RANGE[0], end: str = DEFAULT_RANGE[1]
):
    """Why a row falls outside ``[start, end)``, or NULL when it is inside."""
    c = F.col(column)
    return (
        F.when(c.isNull(), F.lit("null_pickup"))
        .when(c < ntz_literal(start), F.lit("before_range"))
        .when(c >= ntz_literal(end), F.lit("after_range"))
    )


def in_month(df: DataFrame, month: int = 5, year: int | None = None, column: str = "pickup_datetime") -> DataFrame:
    """Rows whose wall-clock pickup falls in ``month`` (of ``year``, or of any year)."""
    c = F.col(column)
    cond = F.month(c) == F.lit(month)
    if year is not None:
        cond = cond & (F.year(c) == F.lit(year))
    return df.where(cond)


def union_fleets(gold: DataFrame, fleets: Iterable[str] = ("yellow", "green")) -> DataFrame:
    """Gold rows of the chosen fleets, duplicates across fleets kept."""
    return gold.where(F.col("fleet").isin(list(fleets)))


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames by column name (``UNION ALL``)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def with_gold_partitions(gold: DataFrame) -> DataFrame:
    """Add the gold partition columns ``pickup_year`` and ``pickup_month`` (int)."""
    p = F.col("pickup_datetime")
    return gold.withColumns(
        {"pickup_year": F.year(p).cast(T.IntegerType()), "pickup_month": F.month(p).cast(T.IntegerType())}
    )
