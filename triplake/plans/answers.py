"""Stored answers to the standing questions, kept current by what changed in gold.

Each answer is stored as exact sums and counts per period. When gold has a new version, only the
partitions that differ between the two versions are read: their old rows are taken off, their new
rows added. The result is that of a full count, to the last digit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.rounding import cents, mean_from_cents
from triplake.operators.transforms import union_by_name
from triplake.schema import ALL_TAXI_FLEETS
from triplake.sources.versions import VersionedTable

SUMS = ("units", "known", "trips")


def _sums(gold: DataFrame, sign: int = 1) -> DataFrame:
    """Signed sums of each answer and period: hundredths of the measure, rows that have it, and all rows."""
    p, yellow = F.col("pickup_datetime"), F.col("fleet") == "yellow"
    may = F.col("fleet").isin(*ALL_TAXI_FLEETS) & (F.month(p) == 5)
    nothing = F.lit(None).cast("double")
    parts = [
        F.when(when, F.struct(F.lit(name).alias("answer"), period.cast("long").alias("period"), measure.alias("measure")))
        for name, when, period, measure in (
            ("monthly_avg_amount", yellow, F.month(p), F.col("total_amount")),
            ("hourly_avg_passengers", may, F.hour(p), F.col("passenger_count")),
            ("monthly_trip_volume", yellow, F.month(p), nothing),
        )
    ]
    rows = gold.select(F.explode(F.array_compact(F.array(*parts))).alias("part")).select("part.*")
    return rows.groupBy("answer", "period").agg(
        (F.coalesce(F.sum(cents(F.col("measure"))), F.lit(0)) * sign).alias("units"),
        (F.count("measure") * sign).alias("known"),
        (F.count("*") * sign).alias("trips"),
    )


def _store(table: VersionedTable, sums: DataFrame, gold_version: int) -> None:
    table.replace(sums.where("trips > 0").coalesce(1), ["answer"], table.runs(), {"gold": str(gold_version)})


def count_answers(spark: SparkSession, gold_root: str, answers_root: str) -> None:
    """Count all of gold and store the answers."""
    gold = VersionedTable(spark, gold_root)
    version = gold.versions()[-1]
    _store(VersionedTable(spark, answers_root), _sums(gold.read(version=version)), version)


def update_answers(spark: SparkSession, gold_root: str, answers_root: str) -> list[str]:
    """Bring stored answers up to date with gold; returns the gold partitions that were read.

    If the version that the answers were counted on has been removed, all of gold is counted again.
    """
    gold, answers = VersionedTable(spark, gold_root), VersionedTable(spark, answers_root)
    now, since = gold.versions()[-1], int(answers.inputs()["gold"])
    if since not in gold.versions():
        count_answers(spark, gold_root, answers_root)
        return sorted(gold.partitions())
    old, new = gold.partitions(since), gold.partitions(now)
    changed = sorted(part for part in {*old, *new} if old.get(part) != new.get(part))
    if changed:
        sides = [(gold.read(changed, since), -1), (gold.read(changed, now), 1)]
        stored = [answers.read()] if answers.runs() else []
        sums = union_by_name([*stored, *(_sums(rows, sign) for rows, sign in sides if rows is not None)])
        _store(answers, sums.groupBy("answer", "period").agg(*(F.sum(c).alias(c) for c in SUMS)), now)
    return changed


def read_answers(spark: SparkSession, answers_root: str, version: int | None = None) -> DataFrame:
    """``answer``, ``period`` and ``value``: the mean in hundredths, half away from zero, or the number of trips."""
    stored = VersionedTable(spark, answers_root).read(version=version)
    if stored is None:
        return spark.createDataFrame([], "answer string, period long, value double")
    volume = F.when(F.col("answer") == "monthly_trip_volume", F.col("trips").cast("double"))
    return stored.select("answer", "period", volume.otherwise(mean_from_cents(F.col("units"), F.col("known"))).alias("value"))
