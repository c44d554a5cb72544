"""Edge rows through silver and gold, under a UTC and a New York session.

The fourteen trips below are made up for the test: bounds of the pickup range, a
sub-second charge and refund, a re-sent trip in a later batch, NULL key parts, a
half-cent mean, a time inside the 2023-03-12 spring-forward gap, and the same key in
two fleets. January and May are stored with different column types.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from triplake.operators import analytics, quality
from triplake.plans.loads import load_gold
from triplake.schema import Batch
from triplake.sources import gold_store, silver_store
from triplake.sources.storage import run_folder

RUN_TS = datetime(2023, 7, 1, tzinfo=timezone.utc)


def ts(text):
    return None if text is None else datetime.fromisoformat(text)


# (name, fleet, batch month, vendor, passengers, amount, pickup, dropoff)
ROWS = [
    ("r1", "yellow", 1, 1, 1, 10.00, "2023-01-01 00:00:00", "2023-01-01 00:10:00"),
    ("r2", "yellow", 1, 1, 1, 99.00, "2022-12-31 23:59:59", "2023-01-01 00:05:00"),
    ("r3", "yellow", 1, 2, 2, 30.00, "2023-01-15 08:00:00.200000", "2023-01-15 08:20:00"),
    ("r4", "yellow", 1, 2, 2, -30.00, "2023-01-15 08:00:00.700000", "2023-01-15 08:20:00"),
    ("r5", "yellow", 1, 1, 1, 50.00, "2023-01-31 23:50:00", "2023-02-01 00:15:00"),
    ("r6", "yellow", 1, None, 1, 15.00, "2023-01-20 12:00:00", "2023-01-20 12:30:00"),
    ("r7", "yellow", 1, 1, 1, 5.00, None, "2023-01-02 00:00:00"),
    ("r8", "yellow", 5, 1, 3, 25.00, "2023-01-31 23:50:00", "2023-02-01 00:15:00"),
    ("r9", "yellow", 5, 1, 2, 1.00, "2023-05-10 02:15:00", "2023-05-10 02:30:00"),
    ("r10", "yellow", 5, 2, None, 1.01, "2023-05-10 02:45:00", "2023-05-10 03:00:00"),
    ("r11", "yellow", 5, 2, 0, None, "2023-05-31 23:59:59.900000", "2023-06-01 00:10:00"),
    ("r12", "yellow", 5, 1, 1, 77.00, "2023-06-01 00:00:00", "2023-06-01 00:20:00"),
    ("r13", "yellow", 5, 1, 1, -4.00, "2023-03-12 02:30:00", "2023-03-12 03:10:00"),
    ("r14", "green", 5, 1, 5, 12.00, "2023-05-10 02:15:00", "2023-05-10 02:30:00"),
]

TYPES = {1: ("bigint", "double"), 5: ("int", "bigint")}


def _store_silver(spark, silver_root):
    for fleet, prefix in (("yellow", "tpep"), ("green", "lpep")):
        for month in (1, 5):
            vendor_type, passenger_type = TYPES[month]
            as_passengers = float if passenger_type == "double" else (lambda v: v)
            rows = [
                (r[3], None if r[4] is None else as_passengers(r[4]), r[5], ts(r[6]), ts(r[7]), r[0])
                for r in ROWS
                if r[1] == fleet and r[2] == month
            ]
            if not rows:
                continue
            df = spark.createDataFrame(
                rows,
                f"VendorID {vendor_type}, passenger_count {passenger_type}, total_amount double, "
                f"{prefix}_pickup_datetime timestamp_ntz, {prefix}_dropoff_datetime timestamp_ntz, trip_name string",
            ).withColumn("dt_ingestion_utc", F.lit("2023-07-01 00:00:00"))
            silver_store.replace_batch(spark, df, silver_root, Batch(fleet, 2023, month))


def _gold(spark, null_safe=True, loads=1):
    root = run_folder(spark, "edge")
    _store_silver(spark, f"{root}/silver")
    for _ in range(loads):
        load_gold(spark, f"{root}/silver", f"{root}/gold", ("yellow", "green"), months=(1, 5), run_ts=RUN_TS, null_safe=null_safe)
    return gold_store.read(spark, f"{root}/gold")


def _key(r):
    return (r.fleet, r.vendor_id, r.pickup_datetime, r.dropoff_datetime)


def _expected_gold_names():
    return {"r1", "r3", "r6", "r8", "r9", "r10", "r11", "r13", "r14"}


@pytest.fixture(params=["UTC", "America/New_York"])
def session(request, spark):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_gold_keeps_expected_rows_with_wall_clock_times(session):
    gold = _gold(session)
    rows = gold.collect()
    assert len(rows) == len(_expected_gold_names())
    amounts = sorted((r.fleet, r.total_amount) for r in rows if r.total_amount is not None)
    assert amounts == sorted(
        [("yellow", 10.0), ("yellow", 30.0), ("yellow", 15.0), ("yellow", 25.0), ("yellow", 1.0),
         ("yellow", 1.01), ("yellow", -4.0), ("green", 12.0)]
    )
    r13 = [r for r in rows if r.total_amount == -4.0][0]
    assert r13.pickup_datetime == datetime(2023, 3, 12, 2, 30)
    r11 = [r for r in rows if r.total_amount is None][0]
    assert r11.pickup_datetime == datetime(2023, 5, 31, 23, 59, 59)
    r8 = [r for r in rows if r.total_amount == 25.0][0]
    assert r8.passenger_count == 3.0
    assert {r.dt_update_table_utc for r in rows} == {"2023-07-01 00:00:00"}


def test_answers_on_edge_rows(session):
    gold = _gold(session)
    assert [tuple(r) for r in analytics.monthly_avg_amount(gold).collect()] == [(1, 20.0), (3, -4.0), (5, 1.01)]
    assert [tuple(r) for r in analytics.hourly_avg_passengers(gold).collect()] == [(2, 3.5), (23, 0.0)]
    assert [tuple(r) for r in analytics.monthly_trip_volume(gold).collect()] == [(2023, 1, 4), (2023, 3, 1), (2023, 5, 3)]
    top = analytics.top_trips_by_amount(gold, "yellow", 3).collect()
    assert [r.total_amount for r in top] == [30.0, 25.0, 15.0]
    assert [r.position for r in top] == [1, 2, 3]
    report = {r.column_name: (r.null_count, r.passed) for r in quality.not_null_report(gold).collect()}
    assert report == {
        "pickup_datetime": (0, True),
        "dropoff_datetime": (0, True),
        "total_amount": (1, False),
        "passenger_count": (1, True),
    }


def test_reloading_is_repeatable_null_safe_and_not_otherwise(spark):
    assert _gold(spark, null_safe=True, loads=2).count() == 9
    assert _gold(spark, null_safe=False, loads=2).count() == 10
