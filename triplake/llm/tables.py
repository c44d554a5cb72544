"""Integer names and running totals over tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.sources.workspace import Workspace

#: Integer names are dealt in this many independent sequences, so that no sort needs one task.
NAME_SEQUENCES = 4096


def integer_names(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """One row for each distinct combination of ``keys``, with a unique long ``name``.

    Names follow the sorted order of the keys within sequences chosen by hash, so they are
    the same on every run. Keys must not be null.
    """
    sequence = F.pmod(F.xxhash64(*keys), F.lit(NAME_SEQUENCES))
    place = F.row_number().over(Window.partitionBy("_sequence").orderBy(*keys)).cast("long")
    return (
        df.select(*keys)
        .distinct()
        .withColumn("_sequence", sequence)
        .withColumn(name, place * NAME_SEQUENCES + F.col("_sequence"))
        .drop("_sequence")
    )


def running_total(
    work: Workspace, df: DataFrame, group: str, order: list[Column], value: str, total: str
) -> DataFrame:
    """``df`` with ``total``: the sum of ``value`` over the rows of ``group`` up to this one in ``order``.

    Rows are range-partitioned by group and order, so a large group spreads over many tasks;
    each task sums its own rows and adds what earlier parts of the group hold. ``group`` must
    not be null, and ``order`` should be unique within a group.
    """
    parts = work.keep(df.repartitionByRange(F.col(group), *order).withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parts.groupBy(group, "_part")
        .agg(F.sum(value).alias("_sum"))
        .select(group, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = parts.withColumn(total, F.sum(value).over(within)).join(offsets, [group, "_part"])
    return summed.withColumn(total, F.col(total) + F.col("_before")).drop("_part", "_before")
