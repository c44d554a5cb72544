"""Streams of landed raw files.

Raw files arrive as one Parquet file per monthly batch under
``{raw_root}/{fleet}/{YYYY}/{MM}/``. A micro-batch takes all files that have landed, oldest first,
since a month that comes in many files would otherwise be stored anew for each of them. The
checkpoint records which files were processed, so a restarted query continues after the last
committed file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def with_source_file(rows: DataFrame) -> DataFrame:
    """``rows`` read from landed files, with the path of their file below the raw folder."""
    if "source_file" in rows.columns:
        return rows
    tail = r"([^/]+/[0-9]{4}/[0-9]{2}/[^/]+)$"
    return rows.withColumn("source_file", F.regexp_extract("_metadata.file_path", tail, 1))


def raw_file_glob(raw_root: str, fleet: str) -> str:
    return f"{raw_root.rstrip('/')}/{fleet}/*/*/"


def raw_stream(
    spark: SparkSession,
    raw_root: str,
    fleet: str,
    schema: T.StructType | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of a fleet's raw files.

    Without ``schema`` the schema of the files present at start is used; a stream must
    keep one schema, so a fleet whose columns change needs a new query (and checkpoint).
    Published files have no ``source_file`` column; it is then taken from the file's path.
    ``files_per_trigger`` bounds a micro-batch; None takes all files present.
    """
    path = raw_file_glob(raw_root, fleet)
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return with_source_file(reader.parquet(path))


def start(stream: DataFrame, handle_batch, checkpoint: str, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Run ``handle_batch(df, batch_id)`` for each micro-batch, checkpointed.

    ``available_now`` processes every file present and stops (scheduled runs); otherwise
    the query keeps polling every ``interval``.
    """
    writer = stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
