"""Gold: one Parquet table partitioned by ``fleet``, ``pickup_year`` and ``pickup_month``.

The first load writes the table; later loads upsert. The pickup time is part of the
trip key, so a row never changes partition: an upsert reads only the partitions its
rows fall in, merges them with the incoming rows in one keyed aggregate, writes the merged
partitions to new folders and publishes them together (``sources.versions``). Every other
partition keeps its files, readers that are already open go on, and gold can be read as it
was before any run. This assumes a single writing process per table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from triplake.operators.dedup import keep_latest
from triplake.operators.merge import upsert as merge_rows
from triplake.operators.transforms import with_gold_partitions
from triplake.schema import GOLD_COLUMNS, GOLD_PARTITIONS, GOLD_SCHEMA, TRIP_KEY
from triplake.sources.versions import VersionedTable, new_run

Partition = tuple[str, int, int]


def partition(part: Partition) -> str:
    """The folder name of a (fleet, pickup year, pickup month)."""
    return "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(GOLD_PARTITIONS, part))


def partition_folder(spark: SparkSession, gold_root: str, part: Partition) -> str:
    """The folder with the current rows of a stored partition."""
    return VersionedTable(spark, gold_root).partitions()[partition(part)]


def exists(spark: SparkSession, gold_root: str) -> bool:
    """Whether gold has been loaded at ``gold_root``, be it without rows."""
    return bool(VersionedTable(spark, gold_root).versions())


def read(spark: SparkSession, gold_root: str, version: int | None = None) -> DataFrame:
    """Gold rows in gold column order, now or as of an earlier ``version``."""
    rows = VersionedTable(spark, gold_root).read(version=version)
    return spark.createDataFrame([], GOLD_SCHEMA) if rows is None else rows.select(*GOLD_COLUMNS)


def version(spark: SparkSession, gold_root: str) -> int:
    """Number of the current version, which ``read`` takes later on; 0 before the first load."""
    return max(VersionedTable(spark, gold_root).versions(), default=0)


def read_partitions(spark: SparkSession, gold_root: str, parts: Sequence[Partition]) -> DataFrame | None:
    """Rows of the listed partitions (those that exist), with partition columns.

    Only those folders are listed, not the whole table, so an upsert of one month costs
    the same metadata work however many months gold holds. None when none exists.
    """
    rows = VersionedTable(spark, gold_root).read([partition(p) for p in parts])
    return None if rows is None else rows.select(*GOLD_COLUMNS, "pickup_year", "pickup_month")


def store(
    spark: SparkSession,
    rows: DataFrame,
    gold_root: str,
    parts: Sequence[Partition] = (),
    inputs: Mapping[str, str | None] | None = None,
) -> None:
    """Store ``rows`` as the whole of their partitions and of ``parts``, of which those without rows leave gold.

    The hint sizes files, even of a hot month. ``inputs`` gives the version of each silver batch read.
    """
    sized = with_gold_partitions(rows.select(*GOLD_COLUMNS)).hint("rebalance", *GOLD_PARTITIONS)
    VersionedTable(spark, gold_root).replace(sized, GOLD_PARTITIONS, map(partition, parts), inputs)


def touched_partitions(rows: DataFrame) -> list[Partition]:
    """Distinct (fleet, year, month) of ``rows``: at most fleets x months, not rows.

    Pass the rows before deduplication: the pickup time is in the key, so they fall in
    the same partitions, and the scan needs only two columns.
    """
    parts = with_gold_partitions(rows.select("fleet", "pickup_datetime")).select(*GOLD_PARTITIONS).distinct()
    return sorted((tuple(r) for r in parts.collect()), key=partition)


def stored_partitions(spark: SparkSession, gold_root: str) -> list[Partition]:
    """Partitions present in stored gold, from its listing (no data read)."""
    out = []
    for part in sorted(VersionedTable(spark, gold_root).partitions()):
        fleet, *month = [level.split("=", 1)[1] for level in part.split("/")]
        out.append((fleet, *[int(v) if v.isdigit() else None for v in month]))
    return out


def data_file_count(spark: SparkSession, gold_root: str, part: Partition) -> int:
    table = VersionedTable(spark, gold_root)
    return len(table.files.data_files(table.partitions()[partition(part)]))


def _extra(order: Sequence[str]) -> list[str]:
    """Ranking columns that are not gold columns themselves."""
    return [c for c in order if c not in GOLD_COLUMNS]


def bootstrap(spark: SparkSession, rows: DataFrame, gold_root: str) -> bool:
    """Create gold from ``rows`` when absent. Returns False when it already exists."""
    if exists(spark, gold_root):
        return False
    store(spark, rows, gold_root)
    return True


def upsert(
    spark: SparkSession,
    rows: DataFrame,
    gold_root: str,
    keys: Sequence[str] = TRIP_KEY,
    null_safe: bool = True,
    parts: Sequence[Partition] | None = None,
    order: Sequence[str] = (),
    inputs: Mapping[str, str | None] | None = None,
) -> list[Partition]:
    """Upsert ``rows`` into stored gold; returns the partitions rewritten.

    ``rows`` holds the gold columns plus any ``order`` columns; without ``order`` it must
    be unique on ``keys``, with it the greatest row per key wins (see
    ``operators.merge.upsert``).
    """
    parts = list(parts) if parts is not None else touched_partitions(rows)
    if not parts:
        return []
    incoming = rows.select(*GOLD_COLUMNS, *_extra(order))
    stored = read_partitions(spark, gold_root, parts)
    if stored is None:
        stored = spark.createDataFrame([], incoming.select(*GOLD_COLUMNS).schema)
    store(spark, merge_rows(stored.select(*GOLD_COLUMNS), incoming, keys, null_safe, order), gold_root, inputs=inputs)
    return parts


def write_or_upsert(
    spark: SparkSession,
    rows: DataFrame,
    gold_root: str,
    null_safe: bool = True,
    order: Sequence[str] = (),
    parts: Sequence[Partition] | None = None,
    inputs: Mapping[str, str | None] | None = None,
) -> str:
    """Create gold on the first load, upsert into it afterwards. Returns what was done.

    ``rows`` may hold several rows per key, ranked by ``order``: the first load keeps the
    greatest per key, later loads merge them with the stored rows in one aggregate.
    """
    if not exists(spark, gold_root):
        first = keep_latest(rows.select(*GOLD_COLUMNS, *_extra(order)), TRIP_KEY, list(order)) if order else rows
        store(spark, first, gold_root, inputs=inputs)
        return "created"
    upsert(spark, rows, gold_root, null_safe=null_safe, parts=parts, order=order, inputs=inputs)
    return "upserted"


TARGET_FILE_BYTES = 256 * 1024 * 1024


def fragmented_partitions(
    spark: SparkSession, gold_root: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> dict[Partition, int]:
    """Partitions worth compacting, with the number of files each should end with.

    A partition qualifies when it holds more files than its size needs at
    ``target_file_bytes`` each. Sizes come from the file listing; no data is read.
    """
    table = VersionedTable(spark, gold_root)
    folders = table.partitions()
    out = {}
    for part in stored_partitions(spark, gold_root):
        sizes = [n for _, n in table.files.data_file_sizes(folders[partition(part)])]
        wanted = max(1, math.ceil(sum(sizes) / target_file_bytes))
        if len(sizes) > wanted:
            out[part] = wanted
    return out


def compact(
    spark: SparkSession,
    gold_root: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> dict[Partition, int]:
    """Rewrite fragmented partitions into fewer, larger files without changing a row.

    Only partitions found by ``fragmented_partitions`` are read. Each is written by as many tasks
    as it should have files, to which its rows are dealt by a hash of the trip key. A task writes
    rows of one partition as they come, so it sorts nothing and its memory doesn't grow with
    the file. All partitions are published together once their new files are complete. Returns
    the partitions rewritten with their file counts.
    """
    targets = fragmented_partitions(spark, gold_root, target_file_bytes)
    if not targets:
        return {}
    table, run = VersionedTable(spark, gold_root), new_run()
    folders = table.partitions()

    def rewrite(part: Partition) -> None:
        rows = spark.read.parquet(folders[partition(part)])
        dealt = rows.coalesce(1) if targets[part] == 1 else rows.repartition(targets[part], *(k for k in TRIP_KEY if k in rows.columns))
        dealt.write.mode("errorifexists").parquet(table.folder(run, partition(part)))

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(rewrite, targets))
    table.publish(run, map(partition, targets))
    return targets
