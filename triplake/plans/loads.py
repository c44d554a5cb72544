"""The lake's load entry points: raw to silver, and silver to gold.

``load_silver`` stamps the chosen raw batches and stores each as its own silver batch.
``load_gold`` conforms, checks, filters and deduplicates the chosen silver batches in one
plan and creates or upserts gold. Both return a per-batch report DataFrame instead of
printing and swallowing errors: a missing, unreadable or rejected batch is reported and the
others still load. A report holds the counts of its run, whatever is loaded later.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from triplake.operators.quality import missing_columns
from triplake.operators.transforms import (
    conform,
    in_range,
    project_gold,
    stamp,
    stamp_update,
    union_by_name,
    with_gold_partitions,
)
from triplake.plans.gold import BATCH_ORDER
from triplake.schema import (
    DEFAULT_FLEETS,
    DEFAULT_MONTHS,
    DEFAULT_RANGE,
    DEFAULT_YEARS,
    TRIP_KEY,
    Batch,
    batches,
    required_columns,
)
from triplake.sources import gold_store, silver_store
from triplake.sources.tables import LakeTables, RawFiles, select_batches, with_batch
from triplake.sources.versions import VersionedTable, new_run

log = logging.getLogger(__name__)

REPORT_SCHEMA = "fleet string, batch_year int, batch_month int, stage string, status string, row_count bigint"


def _report(
    spark: SparkSession, wanted: Sequence[Batch], stage: str, status: Mapping[Batch, str], counts: Mapping[Batch, int]
) -> DataFrame:
    """One row per batch: its fixed ``status``, else loaded with its rows (0 when none counted)."""
    none = {"missing": 0}
    rows = [
        (b.fleet, b.year, b.month, stage, status.get(b, "loaded"), none.get(status[b]) if b in status else counts.get(b, 0))
        for b in wanted
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def load_silver(
    spark: SparkSession,
    tables: LakeTables,
    silver_root: str,
    fleets: Sequence[str] = DEFAULT_FLEETS,
    years: Sequence[int] = DEFAULT_YEARS,
    months: Sequence[int] = DEFAULT_MONTHS,
    run_ts: datetime | None = None,
    only: Sequence[Batch] | None = None,
) -> DataFrame:
    """Store each chosen raw batch, stamped, as its own silver batch.

    Batches are every (fleet, year, month) of the lists, or exactly ``only`` when given.

    Every raw column and value is kept, repeated rows included. A batch with no raw rows
    is reported missing and leaves silver as it was, as are all batches of a fleet without a
    raw table; a fleet whose table can't be read is reported failed. One Spark job writes all
    batches of a fleet; the fleets' jobs are submitted together, so a small fleet does not
    leave the cluster idle. Returns
    ``(fleet, batch_year, batch_month, stage, status, row_count)``.
    """
    run_ts = run_ts or datetime.now(timezone.utc)
    wanted = list(only) if only is not None else batches(fleets, years, months)
    fleets = list(dict.fromkeys(b.fleet for b in wanted))

    def store(fleet: str) -> tuple[dict[Batch, str], dict[Batch, int]]:
        chosen = [b for b in wanted if b.fleet == fleet]
        if not tables.has_trips(fleet):
            return dict.fromkeys(chosen, "missing"), {}
        try:
            raw = select_batches(tables.trips(fleet), chosen)
            counts = silver_store.replace_batches(spark, with_batch(stamp(raw, run_ts)), fleet, silver_root)
        except Exception as error:
            log.warning("silver load of fleet %s failed: %s", fleet, error)
            return dict.fromkeys(chosen, "failed"), {}
        return {b: "missing" for b in chosen if b not in counts}, counts

    status, counts = {}, {}
    with ThreadPoolExecutor(max_workers=max(1, len(fleets))) as pool:
        for fleet_status, fleet_counts in pool.map(store, fleets):
            status |= fleet_status
            counts |= fleet_counts
    return _report(spark, wanted, "silver", status, counts)


def load_silver_files(
    spark: SparkSession,
    raw_root: str,
    silver_root: str,
    fleets: Sequence[str] = DEFAULT_FLEETS,
    years: Sequence[int] = DEFAULT_YEARS,
    months: Sequence[int] = DEFAULT_MONTHS,
    run_ts: datetime | None = None,
    only: Sequence[Batch] | None = None,
) -> DataFrame:
    """Stamp the chosen landed raw files into silver, one batch per file.

    Batches are every (fleet, year, month) of the lists, or exactly ``only`` when given. Silver
    remembers which version of its file each batch was loaded from.

    Each file is written by a job of its own, several at a time. All its rows go to one folder, so tasks
    write them as they come and sort nothing: their memory doesn't grow with the file. A file that
    can't be read is reported ``failed`` and the earlier silver version of its batch stays readable. The
    others are published together.
    """
    run_ts = run_ts or datetime.now(timezone.utc)
    raw, run = RawFiles(spark, raw_root), new_run()
    wanted = list(only) if only is not None else batches(fleets, years, months)
    sources = raw.versions(wanted)

    def store(b: Batch) -> int | None:
        try:
            return silver_store.write_batch(spark, stamp(raw.batch_frame(b), run_ts), silver_root, run, b)
        except Exception as error:
            log.warning("silver load of %s failed: %s", b.raw_path, error)
            return None

    with ThreadPoolExecutor(max_workers=8) as pool:
        counts = dict(zip(sources, pool.map(store, sources)))
    written = {silver_store.partition(b): sources[b] for b, rows in counts.items() if rows}
    if written:
        VersionedTable(spark, silver_root).publish(run, written, inputs=written)
    status = {b: "failed" if b in counts and counts[b] is None else "missing" for b in wanted if not counts.get(b)}
    return _report(spark, wanted, "silver", status, counts)


def conformed_silver(
    spark: SparkSession,
    silver_root: str,
    wanted: Sequence[Batch],
    pickup_range: tuple[str, str] | None = DEFAULT_RANGE,
) -> tuple[DataFrame | None, dict[Batch, str]]:
    """Stored silver batches in gold shape, each read under its own schema.

    Batches of a fleet that share a schema are read in one scan. Returns the union (or
    None) and the status of every batch that cannot be used: ``missing`` (no silver) or
    ``failed`` (a required column is absent).
    """
    status: dict[Batch, str] = {b: "missing" for b in wanted}
    frames = []
    for members, df in silver_store.read_grouped(spark, silver_root, wanted):
        fleet = members[0].fleet
        for b in members:
            del status[b]
        if missing_columns(df, required_columns(fleet)):
            status.update({b: "failed" for b in members})
            continue
        rows = conform(df, fleet)
        if pickup_range is not None:
            rows = in_range(rows, "pickup_datetime", *pickup_range)
        frames.append(project_gold(rows, keep=["fleet", "batch_year", "batch_month"]))
    return (union_by_name(frames) if frames else None), status


def load_gold(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    fleets: Sequence[str] = ("yellow", "green", "fhv"),
    years: Sequence[int] = DEFAULT_YEARS,
    months: Sequence[int] = DEFAULT_MONTHS,
    run_ts: datetime | None = None,
    pickup_range: tuple[str, str] = DEFAULT_RANGE,
    null_safe: bool = True,
    only: Sequence[Batch] | None = None,
    on_error: str = "skip",
    keep_corrections: bool = False,
) -> DataFrame:
    """Consolidate the chosen silver batches into gold; the latest batch wins.

    Batches are every (fleet, year, month) of the lists, or exactly ``only`` when given.
    All usable batches go through one union, one keyed aggregate and one create-or-upsert
    of the partitions they touch. Returns the per-batch report (stage ``gold``):
    ``loaded`` with the in-range rows before deduplication, ``missing`` or ``failed``.
    With ``on_error="raise"`` a missing or failed batch stops the load before gold is
    touched; with ``"skip"`` (the default) it is reported and the others load. When the load
    fails, each batch is read by itself to find those that can't be read, and the rest is
    loaded.

    A batch that is loaded after later months would put its older values back. With
    ``keep_corrections`` the fleet's later stored batches keep the keys they share with it.
    """
    if on_error not in ("skip", "raise"):
        raise ValueError("on_error must be 'skip' or 'raise'")
    run_ts = run_ts or datetime.now(timezone.utc)
    wanted = list(only) if only is not None else batches(fleets, years, months)
    later = _later_batches(spark, silver_root, wanted) if keep_corrections else []
    _, status = conformed_silver(spark, silver_root, wanted, pickup_range)

    def refuse_partial_load() -> None:
        if status and on_error == "raise":
            raise RuntimeError(f"batches not loadable: {sorted((b.raw_path, s) for b, s in status.items())}")

    def store() -> dict[Batch, int]:
        usable = [b for b in wanted if b not in status]
        if not usable:
            return {}
        return _upsert_batches(spark, silver_root, gold_root, usable, later, run_ts, pickup_range, null_safe)

    refuse_partial_load()
    try:
        counts = store()
    except Exception as error:
        usable = [b for b in wanted if b not in status]
        broken = [b for b in usable + later if not silver_store.readable(spark, silver_root, b)]
        if not broken:
            raise
        log.warning("gold load without unreadable batches %s: %s", [b.raw_path for b in broken], error)
        status |= {b: "failed" for b in broken if b in usable}
        refuse_partial_load()
        later = [b for b in later if b not in broken]
        counts = store()
    return _report(spark, wanted, "gold", status, counts)


def _later_batches(spark: SparkSession, silver_root: str, wanted: Sequence[Batch]) -> list[Batch]:
    """Stored batches of the same fleets that follow the first of ``wanted`` and aren't in it."""
    first = {b.fleet: min((o.year, o.month) for o in wanted if o.fleet == b.fleet) for b in wanted}
    stored = silver_store.stored_batches(spark, silver_root)
    return [b for b in stored if b.fleet in first and (b.year, b.month) > first[b.fleet] and b not in wanted]


def _upsert_batches(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    usable: Sequence[Batch],
    later: Sequence[Batch],
    run_ts: datetime,
    pickup_range: tuple[str, str] | None,
    null_safe: bool,
) -> dict[Batch, int]:
    """Upsert batches into gold; returns their rows in range, before deduplication.

    One small aggregate over the pickup times gives both these counts and the partitions to
    merge, so silver is read twice.
    """
    rows, _ = conformed_silver(spark, silver_root, usable, pickup_range)
    stored = VersionedTable(spark, silver_root).runs()
    inputs = {silver_store.partition(b): stored[silver_store.partition(b)] for b in usable}
    groups = ["fleet", "batch_year", "batch_month", "pickup_year", "pickup_month"]
    counts: Counter[Batch] = Counter()
    parts = set()
    for r in with_gold_partitions(rows).groupBy(*groups).count().collect():
        counts[Batch(r.fleet, r.batch_year, r.batch_month)] += r["count"]
        parts.add((r.fleet, r.pickup_year, r.pickup_month))
    newer, _ = conformed_silver(spark, silver_root, later, pickup_range)
    if newer is not None:
        keys = rows.select(*[rows[k].alias(f"_{k}") for k in TRIP_KEY])
        same = [newer[k].eqNullSafe(keys[f"_{k}"]) for k in TRIP_KEY]
        rows = rows.unionByName(newer.join(keys, same, "left_semi"))
    gold_store.write_or_upsert(
        spark, stamp_update(rows, run_ts), gold_root, null_safe, BATCH_ORDER, sorted(parts, key=gold_store.partition), inputs
    )
    return counts


def replay_batch_by_batch(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    fleets: Sequence[str] = DEFAULT_FLEETS,
    years: Sequence[int] = DEFAULT_YEARS,
    months: Sequence[int] = DEFAULT_MONTHS,
    run_ts: datetime | None = None,
    null_safe: bool = False,
) -> None:
    """Load batches one at a time in batch order, each deduplicated on its own.

    With ``null_safe=False`` this reproduces a merge that compares keys with plain
    equality: a key with a NULL part is inserted again by every batch holding it.
    """
    for b in batches(fleets, years, months):
        rows, _ = conformed_silver(spark, silver_root, [b])
        if rows is None:
            continue
        incoming = stamp_update(rows, run_ts or datetime.now(timezone.utc))
        gold_store.write_or_upsert(spark, incoming, gold_root, null_safe, order=BATCH_ORDER)


STAGE_ORDER = ("ingest", "raw_to_silver", "silver_to_gold")


def resume(
    spark: SparkSession,
    plan: DataFrame,
    tables: LakeTables,
    silver_root: str,
    gold_root: str,
    run_ts: datetime | None = None,
    land: Callable[[Sequence[Batch]], Mapping[Batch, str]] | None = None,
) -> DataFrame:
    """Redo the batches a restart plan lists, stage by stage, and report them.

    ``plan`` has the columns of ``sources.manifest.resume_plan``: one row per batch whose
    last attempt in a stage did not succeed (a list bounded by fleets x months, read on
    the driver). ``ingest`` batches are given to ``land``, which fetches their files and returns
    each batch's status; without it they are reported ``pending``. ``raw_to_silver`` batches
    are stored again from the raw tables, then ``silver_to_gold`` batches are upserted into
    gold, where corrections from later months stay.
    """
    run_ts = run_ts or datetime.now(timezone.utc)
    todo: dict[str, list[Batch]] = {s: [] for s in STAGE_ORDER}
    for r in plan.select("stage", "fleet", "batch_year", "batch_month").distinct().collect():
        if r.stage in todo:
            todo[r.stage].append(Batch(r.fleet, int(r.batch_year), int(r.batch_month)))
    reports = []
    if todo["ingest"]:
        wanted = sorted(todo["ingest"], key=_order)
        landed = land(wanted) if land else {}
        rows = [(b.fleet, b.year, b.month, "ingest", landed.get(b, "pending"), None) for b in wanted]
        reports.append(spark.createDataFrame(rows, REPORT_SCHEMA))
    if todo["raw_to_silver"]:
        wanted = sorted(todo["raw_to_silver"], key=_order)
        reports.append(load_silver(spark, tables, silver_root, run_ts=run_ts, only=wanted))
    if todo["silver_to_gold"]:
        wanted = sorted(todo["silver_to_gold"], key=_order)
        reports.append(load_gold(spark, silver_root, gold_root, run_ts=run_ts, only=wanted, keep_corrections=True))
    return union_by_name(reports) if reports else spark.createDataFrame([], REPORT_SCHEMA)


def _order(b: Batch) -> tuple:
    return (b.fleet, b.year, b.month)
