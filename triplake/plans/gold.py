"""The silver-to-gold transformation as one lazy plan.

For every chosen fleet whose raw columns pass the required-column check: keep the
chosen batches, rename the fleet's times, keep pickups in the range, project to gold
types with times cut to seconds, then keep one row per trip key. The latest batch wins,
then the higher amount, then more passengers (NULLs last). All batches go through one
union and one keyed aggregate, which gives the same rows as loading them one by one in
batch order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.operators.dedup import keep_latest
from triplake.operators.quality import missing_columns
from triplake.functions.timecols import cut_to_second, ntz_literal, wallclock
from triplake.operators.transforms import stamp_update, union_by_name
from triplake.schema import (
    DEFAULT_MONTHS,
    DEFAULT_RANGE,
    DEFAULT_YEARS,
    GOLD_COLUMNS,
    GOLD_FLEETS,
    TRIP_KEY,
    COMMON_TIME_COLUMNS,
    Batch,
    batches,
    required_columns,
    time_columns,
)
from triplake.sources.tables import LakeTables, batch_month, batch_year

BATCH_ORDER = ("batch_year", "batch_month", "total_amount", "passenger_count")


def conformed_fleet(
    raw: DataFrame,
    fleet: str,
    wanted: Iterable[Batch] | None = None,
    pickup_range: tuple[str, str] | None = DEFAULT_RANGE,
    keep_source: bool = False,
    extra: Sequence[str] = (),
    extra_as_is: Sequence[str] = (),
) -> DataFrame:
    """One fleet's raw rows as ``fleet, batch_year, batch_month, <gold measures>``.

    ``wanted`` limits the batches (all files when None); ``pickup_range`` filters on
    the stored pickup column, before cutting, so both filters reach the Parquet scan.
    Raw columns named in ``extra`` are carried along as doubles (NULL when absent),
    those in ``extra_as_is`` unchanged. The
    same rows as ``conform`` then ``project_gold``, built as one filter and one select.
    """
    names = {c.lower(): c for c in raw.columns}
    types = {f.name: f.dataType for f in raw.schema.fields}

    def stored(name: str, fallback: str) -> str:
        return names.get(name.lower()) or names.get(fallback.lower()) or name

    pickup_name, dropoff_name = (stored(n, c) for n, c in zip(time_columns(fleet), COMMON_TIME_COLUMNS))
    pickup = wallclock(F.col(pickup_name), types.get(pickup_name))
    dropoff = wallclock(F.col(dropoff_name), types.get(dropoff_name))
    source = F.col(stored("source_file", "source_file"))
    conditions = []
    if wanted is not None:
        conditions.append(source.isin(sorted({b.raw_path for b in wanted})))
    if pickup_range is not None:
        conditions.append((pickup >= ntz_literal(pickup_range[0])) & (pickup < ntz_literal(pickup_range[1])))
    rows = raw.where(reduce(lambda a, b: a & b, conditions)) if conditions else raw
    return rows.select(
        F.lit(fleet).alias("fleet"),
        batch_year(source).alias("batch_year"),
        batch_month(source).alias("batch_month"),
        *([source.alias("source_file")] if keep_source else []),
        F.col(stored("VendorID", "VendorID")).cast(T.LongType()).alias("vendor_id"),
        F.col(stored("passenger_count", "passenger_count")).cast(T.DoubleType()).alias("passenger_count"),
        F.col(stored("total_amount", "total_amount")).cast(T.DoubleType()).alias("total_amount"),
        cut_to_second(pickup).alias("pickup_datetime"),
        cut_to_second(dropoff).alias("dropoff_datetime"),
        *[
            (F.col(names[c.lower()]) if c.lower() in names else F.lit(None)).cast(T.DoubleType()).alias(c)
            for c in extra
        ],
        *extra_as_is,
    )


def conformed_batches(
    tables: LakeTables,
    fleets: Sequence[str] = GOLD_FLEETS,
    years: Sequence[int] = DEFAULT_YEARS,
    months: Sequence[int] = DEFAULT_MONTHS,
    pickup_range: tuple[str, str] | None = DEFAULT_RANGE,
    keep_source: bool = False,
    all_files: bool = False,
    extra: Sequence[str] = (),
) -> DataFrame:
    """The union of every loadable fleet's chosen batches in gold shape.

    Fleets lacking a required column are left out (``plans.loads`` reports them).
    """
    frames = []
    for fleet in fleets:
        raw = tables.trips(fleet)
        if missing_columns(raw, required_columns(fleet)):
            continue
        wanted = None if all_files else [b for b in batches([fleet], years, months)]
        frames.append(conformed_fleet(raw, fleet, wanted, pickup_range, keep_source, extra))
    if not frames:
        raise ValueError("no chosen fleet has the columns gold needs")
    return union_by_name(frames)


def dedup_gold(conformed: DataFrame, keys: Sequence[str] = TRIP_KEY) -> DataFrame:
    """One row per trip key: latest batch, then highest amount, then most passengers.

    Other columns of ``conformed`` come from the surviving row.
    """
    return keep_latest(conformed, keys, BATCH_ORDER)


def gold_plan(
    tables: LakeTables,
    fleets: Sequence[str] = GOLD_FLEETS,
    years: Sequence[int] = DEFAULT_YEARS,
    months: Sequence[int] = DEFAULT_MONTHS,
    pickup_range: tuple[str, str] = DEFAULT_RANGE,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Gold rows of the chosen batches, stamped with ``run_ts``, without storing them."""
    run_ts = run_ts or datetime.now(timezone.utc)
    deduped = dedup_gold(conformed_batches(tables, fleets, years, months, pickup_range))
    return stamp_update(deduped, run_ts).select(*GOLD_COLUMNS)
