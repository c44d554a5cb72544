"""Silver: one partition per batch, ``fleet={fleet}/batch_year={year}/batch_month={month}``.

A batch keeps every raw column and value plus its ingestion stamp, under the schema its
own file carried, so months whose columns differ live side by side. Each batch folder
records its schema in ``_schema.json`` (skipped by Spark readers), so a load can read all
batches sharing a schema in one scan without inferring anything. A new version of a batch
is published once it is complete (``sources.versions``), which leaves every other batch,
and the old version on failure, untouched.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.schema import Batch
from triplake.sources.versions import VersionedTable, new_run

SCHEMA_FILE = "_schema.json"
BATCH_COLUMNS = ("batch_year", "batch_month")


def partition(batch: Batch) -> str:
    return f"fleet={batch.fleet}/batch_year={batch.year}/batch_month={batch.month}"


def replace_batch(spark: SparkSession, df: DataFrame, silver_root: str, batch: Batch) -> None:
    """Store ``df`` as the whole of ``batch``, schema included; an empty ``df`` empties it."""
    table, run = VersionedTable(spark, silver_root), new_run()
    folder = table.folder(run, partition(batch))
    df.write.mode("errorifexists").parquet(folder)
    table.files.write_text(f"{folder}/{SCHEMA_FILE}", df.schema.json())
    table.publish(run, [partition(batch)])


def write_batch(spark: SparkSession, df: DataFrame, silver_root: str, run: str, batch: Batch) -> int:
    """Write ``df`` as the version of ``batch`` that ``run`` may publish; returns its rows, of which none writes nothing."""
    table, rows = VersionedTable(spark, silver_root), df.count()
    if rows:
        folder = table.folder(run, partition(batch))
        df.write.mode("errorifexists").parquet(folder)
        table.files.write_text(f"{folder}/{SCHEMA_FILE}", df.schema.json())
    return rows


def replace_batches(spark: SparkSession, rows: DataFrame, fleet: str, silver_root: str) -> dict[Batch, int]:
    """Store the rows of several batches of one fleet in one Spark job, without a shuffle.

    ``rows`` carries ``batch_year`` and ``batch_month``, which become folders and are not
    stored in the files. Batches without rows are left as they were. Returns the row count of each
    batch written, taken from the footers of the new files.
    """
    table, run = VersionedTable(spark, silver_root), new_run()
    folder = table.folder(run, f"fleet={fleet}")
    rows.write.mode("errorifexists").partitionBy(*BATCH_COLUMNS).parquet(folder)
    written = [p for p in table.written(run) if "/" in p]
    if not written:
        return {}
    schema = T.StructType([f for f in rows.schema.fields if f.name not in BATCH_COLUMNS])
    for part in written:
        table.files.write_text(f"{table.folder(run, part)}/{SCHEMA_FILE}", schema.json())
    stored = spark.read.schema(schema).parquet(folder).groupBy(*BATCH_COLUMNS).count().collect()
    table.publish(run, written, inputs=dict.fromkeys(written))
    return {Batch(fleet, r.batch_year, r.batch_month): r["count"] for r in stored}


def remove_batch(spark: SparkSession, silver_root: str, batch: Batch) -> bool:
    """Take a batch out of silver; its files stay for readers of earlier versions. False if it isn't there."""
    table = VersionedTable(spark, silver_root)
    if partition(batch) not in table.runs():
        return False
    table.publish(new_run(), [], [partition(batch)], {partition(batch): None})
    return True


def batch_of(part: str) -> Batch:
    """The batch that a partition folder is named for."""
    fleet, year, month = [level.split("=", 1)[1] for level in part.split("/")]
    return Batch(fleet, int(year), int(month))


def stored_batches(spark: SparkSession, silver_root: str, wanted: Iterable[Batch] | None = None) -> list[Batch]:
    """The batches among ``wanted`` that silver holds; all it holds when None."""
    stored = VersionedTable(spark, silver_root).partitions()
    if wanted is not None:
        return [b for b in wanted if partition(b) in stored]
    return [batch_of(part) for part in sorted(stored)]


def batch_folder(spark: SparkSession, silver_root: str, batch: Batch) -> str:
    """The folder with the current rows of a stored batch."""
    return VersionedTable(spark, silver_root).partitions()[partition(batch)]


def read_batch(spark: SparkSession, silver_root: str, batch: Batch) -> DataFrame:
    """One batch under the schema its files carry."""
    return spark.read.parquet(batch_folder(spark, silver_root, batch))


def readable(spark: SparkSession, silver_root: str, batch: Batch) -> bool:
    """Whether every row and column of a stored batch can be read."""
    try:
        read_batch(spark, silver_root, batch).write.format("noop").mode("overwrite").save()
    except Exception:
        return False
    return True


def read_grouped(
    spark: SparkSession, silver_root: str, wanted: Sequence[Batch]
) -> list[tuple[list[Batch], DataFrame]]:
    """Stored batches among ``wanted``, one scan per fleet and schema, tagged per row.

    Batches whose recorded schemas agree are read together with that schema given, so
    no footer is inferred. Rows carry ``fleet``, ``batch_year`` and ``batch_month``.
    """
    table = VersionedTable(spark, silver_root)
    stored = table.partitions()
    groups: dict[tuple[str, str], list[Batch]] = {}
    for b in wanted:
        if partition(b) in stored:
            schema = table.files.read_text(f"{stored[partition(b)]}/{SCHEMA_FILE}")
            groups.setdefault((b.fleet, schema), []).append(b)
    out = []
    for (fleet, schema), members in groups.items():
        columns = T.StructType.fromJson(json.loads(schema))
        folders = [stored[partition(b)] for b in members]
        rows = spark.read.schema(columns).option("basePath", table.root).parquet(*folders)
        out.append((members, rows.withColumn("fleet", F.lit(fleet))))
    return out


def read_tagged(spark: SparkSession, silver_root: str, wanted: Sequence[Batch]) -> list[tuple[Batch, DataFrame]]:
    """Each stored batch among ``wanted``, tagged with its fleet, year and month."""
    out = []
    for b in stored_batches(spark, silver_root, wanted):
        df = read_batch(spark, silver_root, b).withColumns(
            {
                "fleet": F.lit(b.fleet),
                "batch_year": F.lit(b.year).cast(T.IntegerType()),
                "batch_month": F.lit(b.month).cast(T.IntegerType()),
            }
        )
        out.append((b, df))
    return out


def read_history(spark: SparkSession, silver_root: str, wanted: Sequence[Batch], columns: T.StructType) -> DataFrame:
    """All rows of the stored batches among ``wanted`` as one table with the given ``columns``.

    A batch's column is found whatever the case of its name, and cast to the type wanted; a value that doesn't fit
    is an error. Rows of a batch without the column have NULL there. The stored batches stay as they are.
    """
    frames = []
    for _, rows in read_grouped(spark, silver_root, wanted):
        names = {name.lower(): name for name in rows.columns}
        found = [F.col(f"`{names[c.name.lower()]}`") if c.name.lower() in names else F.lit(None) for c in columns]
        frames.append(rows.select([value.cast(c.dataType).alias(c.name) for value, c in zip(found, columns)]))
    return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], columns)


def schema_report(spark: SparkSession, silver_root: str, wanted: Sequence[Batch]) -> DataFrame:
    """Columns and simple type names of every stored batch, from Parquet footers."""
    rows = []
    for b in stored_batches(spark, silver_root, wanted):
        for f in read_batch(spark, silver_root, b).schema.fields:
            rows.append((b.fleet, b.year, b.month, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "fleet string, batch_year int, batch_month int, column_name string, data_type string"
    )
