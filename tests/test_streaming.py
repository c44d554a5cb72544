"""Streams over raw files as hosts publish them. The trips are made up for the test."""

from __future__ import annotations

from triplake.schema import batches
from triplake.sources import gold_store, silver_store
from triplake.sources.storage import run_folder
from triplake.streaming.gold_stream import  gold_upsert
from triplake.streaming.silver_stream import raw_to_silver


def _publish(spark, raw_root, month, first, count):
    """One more file of a month, without a source_file column."""
    spark.sql(f"""
        SELECT CAST(1 AS BIGINT) AS VendorID, CAST(2 AS DOUBLE) AS passenger_count, CAST(id AS DOUBLE) AS total_amount,
               TIMESTAMP_NTZ'2024-{month}-01 00:00:00' + make_interval(0, 0, 0, 0, 0, id) AS tpep_pickup_datetime,
               TIMESTAMP_NTZ'2024-{month}-02 00:00:00' AS tpep_dropoff_datetime
        FROM range({first}, {first + count})
    """).coalesce(1).write.mode("append").parquet(f"{raw_root}/yellow/2024/{month}")


def test_a_month_in_several_files_keeps_every_row(spark):
    root = run_folder(spark, "stream-test")
    for first in (0, 100, 200):
        _publish(spark, f"{root}/raw", "01", first, 100)

    def run():
        raw_to_silver(spark, f"{root}/raw", f"{root}/silver", f"{root}/silver-state", "yellow").awaitTermination()
        gold_upsert(
            spark, f"{root}/raw", f"{root}/gold", f"{root}/gold-state", ["yellow"], pickup_range=None
        ).awaitTermination()
        stored = silver_store.read_tagged(spark, f"{root}/silver", batches(["yellow"], (2024,), (1, 2)))
        return {b.month: df.count() for b, df in stored}, gold_store.read(spark, f"{root}/gold").count()

    assert run() == ({1: 300}, 300)
    _publish(spark, f"{root}/raw", "01", 300, 50)
    _publish(spark, f"{root}/raw", "02", 0, 70)
    assert run() == ({1: 350, 2: 70}, 420)
