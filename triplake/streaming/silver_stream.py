"""Continuous raw-to-silver: every newly landed raw file becomes its silver batch.

A micro-batch tells which months have new files. Each of these months is then read whole
from the raw folder, stamped with the time of the micro-batch and stored through the same
store as the batch load. So a month may land in any number of files, in any
order, and replaying a micro-batch after a failure stores the same rows again.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from triplake.operators.transforms import stamp
from triplake.sources import silver_store
from triplake.sources.tables import with_batch
from triplake.streaming.sources import raw_file_glob, raw_stream, start, with_source_file


def raw_to_silver(
    spark: SparkSession,
    raw_root: str,
    silver_root: str,
    checkpoint: str,
    fleet: str,
    schema: T.StructType | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream of ``fleet``'s raw files into silver; returns the running query."""

    stored = schema or spark.read.parquet(raw_file_glob(raw_root, fleet)).schema

    def store(batch: DataFrame, batch_id: int) -> None:
        months = with_batch(batch.select("source_file")).select("batch_year", "batch_month").distinct().collect()
        if not months:
            return
        folders = [f"{raw_root.rstrip('/')}/{fleet}/{m.batch_year}/{m.batch_month:02d}" for m in months]
        landed = with_source_file(batch.sparkSession.read.schema(stored).parquet(*folders))
        rows = with_batch(stamp(landed, datetime.now(timezone.utc)))
        silver_store.replace_batches(batch.sparkSession, rows, fleet, silver_root)

    return start(raw_stream(spark, raw_root, fleet, stored), store, checkpoint, available_now)
