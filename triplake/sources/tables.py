"""The raw trip tables and the lake's bookkeeping tables, read from one folder.

Each fleet's raw layer is one Parquet table holding the rows of every landed monthly
file, with ``source_file`` naming the file (``{fleet}/{YYYY}/{MM}/{fleet}_tripdata_
{YYYY}-{MM}.parquet``). A batch is the rows of one ``source_file``; selecting batches is an
``IN`` filter on that column, which Parquet row-group statistics prune.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.schema import Batch
from triplake.sources.storage import Files

BATCH_PATTERN = r"^[^/]+/([0-9]{4})/([0-9]{2})/"


class LakeTables:
    """Reads the lake's input tables (``{name}.parquet``) under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def trips(self, fleet: str) -> DataFrame:
        """All raw rows of a fleet, every file."""
        return self.table(f"{fleet}_trips")

    def has_trips(self, fleet: str) -> bool:
        return Files(self.spark).exists(f"{self.root}/{fleet}_trips.parquet")

    def load_requests(self) -> DataFrame:
        return self.table("load_requests")

    def remote_files(self) -> DataFrame:
        return self.table("remote_files")

    def run_log(self) -> DataFrame:
        return self.table("run_log")


def batch_year(source_file: Column) -> Column:
    """Year of the batch a raw row came from, read from its file path."""
    return F.regexp_extract(source_file, BATCH_PATTERN, 1).cast(T.IntegerType())


def batch_month(source_file: Column) -> Column:
    return F.regexp_extract(source_file, BATCH_PATTERN, 2).cast(T.IntegerType())


def with_batch(df: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Add ``batch_year`` and ``batch_month`` taken from each row's source file."""
    src = F.col(source_col)
    return df.withColumns({"batch_year": batch_year(src), "batch_month": batch_month(src)})


class MissingBatch(LookupError):
    """A requested batch has no rows in the raw layer."""


def read_raw_batch(tables: LakeTables, batch: Batch) -> DataFrame:
    """The rows of one raw batch, every column as stored; raises ``MissingBatch`` when empty.

    The emptiness check reads at most one row of the filtered scan.
    """
    rows = select_batches(tables.trips(batch.fleet), [batch])
    if rows.isEmpty():
        raise MissingBatch(f"no rows for batch {batch.raw_path}")
    return rows


def select_batches(df: DataFrame, wanted: Iterable[Batch], source_col: str = "source_file") -> DataFrame:
    """Rows of the chosen batches only; the filter reaches the Parquet scan."""
    paths = sorted({b.raw_path for b in wanted})
    return df.where(F.col(source_col).isin(paths))


class RawFiles:
    """Landed raw files, ``{raw_root}/{fleet}/{YYYY}/{MM}/{file}``, read per file.

    Each file keeps the schema it was published with.
    """

    def __init__(self, spark: SparkSession, raw_root: str):
        self.spark = spark
        self.raw_root = raw_root.rstrip("/")

    def path(self, batch: Batch) -> str:
        return f"{self.raw_root}/{batch.raw_path}"

    def versions(self, wanted: Iterable[Batch]) -> dict[Batch, str]:
        """Size and time of change of each landed file, which tell its versions apart."""
        files = Files(self.spark)
        found = {b: files.status(self.path(b)) for b in wanted}
        return {b: f"{size}-{modified}" for b, (size, modified) in found.items() if size is not None}

    def batch_frame(self, batch: Batch) -> DataFrame:
        return self._with_source(self.spark.read.parquet(self.path(batch)))

    def _with_source(self, df: DataFrame) -> DataFrame:
        if "source_file" in df.columns:
            return df
        tail = r"([^/]+/[0-9]{4}/[0-9]{2}/[^/]+)$"
        return df.withColumn("source_file", F.regexp_extract(F.input_file_name(), tail, 1))
