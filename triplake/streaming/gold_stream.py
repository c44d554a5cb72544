"""Continuous silver-to-gold, and reports kept current from gold.

Each micro-batch of raw rows is conformed, range-filtered, deduplicated (latest batch,
then amount, then passengers) and upserted into the gold partitions it touches, as the
batch load does. Late rows go to the partition of their pickup month. Gold stays
readable between micro-batches.

Running reports (hourly trip counts, monthly mean amount) are recomputed from gold for
just the partitions a micro-batch touched, so a re-sent trip that replaces an earlier
version is counted once, with its surviving values, and a replayed micro-batch gives
the same result. Their state is gold itself, not a per-key state store.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from triplake.functions.rounding import cents, mean_from_cents
from triplake.functions.timecols import cut_to_hour
from triplake.operators.transforms import stamp_update, union_by_name
from triplake.plans.gold import BATCH_ORDER, conformed_fleet
from triplake.schema import DEFAULT_RANGE, GOLD_PARTITIONS, Batch
from triplake.sources import gold_store
from triplake.sources.versions import VersionedTable
from triplake.streaming.sources import raw_stream, start


class HourlyTripCounts:
    """Trips per fleet and wall-clock pickup hour, stored partitioned like gold."""

    def __init__(self, root: str):
        self.root = root

    def refresh(self, spark: SparkSession, gold_root: str, parts: Sequence[tuple[str, int, int]]) -> None:
        gold = gold_store.read_partitions(spark, gold_root, parts)
        if gold is None:
            return
        counts = gold.groupBy(
            "fleet", "pickup_year", "pickup_month", cut_to_hour(F.col("pickup_datetime")).alias("window_start")
        ).agg(F.count(F.lit(1)).alias("trip_count"))
        VersionedTable(spark, self.root).replace(counts, GOLD_PARTITIONS, map(gold_store.partition, parts))

    def read(self, spark: SparkSession) -> DataFrame:
        c = VersionedTable(spark, self.root).read()
        return c.select(
            "fleet",
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "trip_count",
        )


class MonthlyAmounts:
    """Sum of cents and count of amounts per fleet and pickup month, kept mergeable."""

    def __init__(self, root: str):
        self.root = root

    def refresh(self, spark: SparkSession, gold_root: str, parts: Sequence[tuple[str, int, int]]) -> None:
        gold = gold_store.read_partitions(spark, gold_root, parts)
        if gold is None:
            return
        sums = gold.groupBy(*GOLD_PARTITIONS).agg(
            F.sum(cents(F.col("total_amount"))).alias("cents_sum"), F.count("total_amount").alias("amount_count")
        )
        VersionedTable(spark, self.root).replace(sums, GOLD_PARTITIONS, map(gold_store.partition, parts))

    def read(self, spark: SparkSession, fleet: str = "yellow") -> DataFrame:
        s = VersionedTable(spark, self.root).read().where(F.col("fleet") == fleet)
        return s.groupBy(F.col("pickup_month").cast(T.LongType()).alias("pickup_month")).agg(
            mean_from_cents(F.sum("cents_sum"), F.sum("amount_count")).alias("avg_total_amount")
        )


def gold_upsert(
    spark: SparkSession,
    raw_root: str,
    gold_root: str,
    checkpoint: str,
    fleets: Sequence[str],
    wanted: Sequence[Batch] | None = None,
    pickup_range: tuple[str, str] | None = DEFAULT_RANGE,
    reports: Sequence = (),
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream that keeps gold (and ``reports``) current as raw files land.

    ``wanted`` limits the batches and ``pickup_range`` the pickup times; rows outside are passed
    over for good, so a stream that is to take in future months needs None for both.

    A micro-batch upserts all files that have landed, ranked by batch, so a month that comes in many files is
    merged once. ``files_per_trigger`` bounds the files of each fleet in a micro-batch; every micro-batch writes the
    months that it touches anew.
    """
    streams = [
        conformed_fleet(
            raw_stream(spark, raw_root, fleet, files_per_trigger=files_per_trigger),
            fleet,
            None if wanted is None else [b for b in wanted if b.fleet == fleet],
            pickup_range,
        )
        for fleet in fleets
    ]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        incoming = stamp_update(batch, datetime.now(timezone.utc))
        parts = gold_store.touched_partitions(incoming)
        if not parts:
            return
        gold_store.write_or_upsert(session, incoming, gold_root, order=BATCH_ORDER, parts=parts)
        for report in reports:
            report.refresh(session, gold_root, parts)

    return start(union_by_name(streams), upsert, checkpoint, available_now)
