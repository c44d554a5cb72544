"""Intermediate tables of multi-step operators, kept in the shared checkpoint folder.

A step that later steps read more than once, or that ends a round of an iteration, is
written and read back. Lost executors then cost only the tasks they ran, and values made by
order-dependent functions (row numbers, partition ids) stay as they were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.sources.storage import run_folder


class Workspace:
    """A fresh folder for the tables of one run."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.count = spark, run_folder(spark, name), 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read back."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
