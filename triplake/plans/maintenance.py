"""Removal of earlier table versions past their retention period."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from triplake.sources.versions import VersionedTable

REPORT_SCHEMA = "layer string, run string, partition string, removed boolean, published boolean"


def vacuum(
    spark: SparkSession,
    layers: dict[str, str],
    retention: timedelta = timedelta(days=7),
    now: datetime | None = None,
) -> DataFrame:
    """Remove what no version within the retention period needs, and report it.

    ``layers`` maps a layer name (``silver``, ``gold``, ...) to its root folder. Current rows
    always stay. Only folders that this process wrote are removed; those of other processes
    are reported with ``removed`` false, for the storage's own lifecycle rules. So is what loads
    left that failed before they were published: one row for each, ``published`` false, without a partition.
    """
    rows = []
    for layer, root in layers.items():
        table = VersionedTable(spark, root)
        rows += [(layer, run, part, removed, True) for run, part, removed in table.vacuum(retention, now)]
        rows += [(layer, run, None, False, False) for run in table.unpublished(retention, now)]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
