"""Session views over stored gold, for SQL users.

``yellow_taxi`` holds the yellow rows; ``all_taxis`` the yellow rows followed by the green
ones, duplicates across fleets kept. A view shows the
version of gold it was registered on, so views are re-created after every load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from triplake.schema import ALL_TAXI_FLEETS
from triplake.sources import gold_store


def register_gold_views(
    spark: SparkSession,
    gold_root: str,
    single: str = "yellow",
    pooled: Sequence[str] = ALL_TAXI_FLEETS,
) -> None:
    """(Re)create ``{single}_taxi`` and ``all_taxis`` over the gold stored at ``gold_root``."""
    gold = gold_store.read(spark, gold_root)
    gold.where(F.col("fleet") == single).createOrReplaceTempView(f"{single}_taxi")
    parts = [gold.where(F.col("fleet") == f) for f in pooled]
    pooled_rows = parts[0]
    for p in parts[1:]:
        pooled_rows = pooled_rows.unionAll(p)
    pooled_rows.createOrReplaceTempView("all_taxis")
