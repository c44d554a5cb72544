"""Zones ranked by how much traffic ends up there when cabs go on from fare to fare."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.sources.workspace import Workspace


def rank_zones(trips: DataFrame, follow: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """``zone_id``, ``score``, ``trips_from`` and ``trips_to`` of every zone in ``trips`` (``from_zone``, ``to_zone``).

    A zone passes the share ``follow`` of its score on to the zones its trips lead to, in proportion to their
    number, or to all zones alike if no trip starts there. The rest of all scores is spread over all zones.
    Scores add up to 1 and lie within ``tolerance`` of the exact solution. Trips without a known zone are left out.

    Trips are counted once for each pair of zones; rounds only read these counts. Each round is written, so a lost
    executor costs no earlier round.
    """
    work = Workspace(trips.sparkSession, "zone-ranking")
    known = trips.where("from_zone is not null and to_zone is not null")
    pairs = work.keep(known.groupBy("from_zone", "to_zone").agg(F.count("*").alias("trips")))
    ends = pairs.select(F.col("from_zone").alias("zone_id"), F.col("trips").alias("trips_from"), F.lit(0).alias("trips_to"))
    ends = ends.unionByName(pairs.select(F.col("to_zone").alias("zone_id"), F.lit(0).alias("trips_from"), F.col("trips").alias("trips_to")))
    zones = work.keep(ends.groupBy("zone_id").agg(F.sum("trips_from").alias("trips_from"), F.sum("trips_to").alias("trips_to")))
    count = zones.count()
    scores = zones.withColumns({"score": F.lit(1.0) / max(count, 1), "change": F.lit(1.0)})
    waiting = F.sum(F.when(F.col("trips_from") == 0, F.col("score")).otherwise(0.0))
    while count:
        # Each round brings all scores nearer to the solution by at least the factor ``follow``.
        change, idle = scores.agg(F.sum("change"), waiting).first()
        if change * follow <= tolerance * (1 - follow):
            break
        passed = (
            pairs.join(scores.withColumnRenamed("zone_id", "from_zone"), "from_zone")
            .groupBy(F.col("to_zone").alias("zone_id"))
            .agg(F.sum(F.col("score") * F.col("trips") / F.col("trips_from")).alias("received"))
        )
        score = F.lit((1 - follow + follow * idle) / count) + follow * F.coalesce("received", F.lit(0.0))
        scores = work.keep(
            scores.join(passed, "zone_id", "left")
            .withColumn("next", score)
            .select("zone_id", "trips_from", "trips_to", F.col("next").alias("score"), F.abs(F.col("next") - F.col("score")).alias("change"))
        )
    return scores.select("zone_id", "score", "trips_from", "trips_to")
