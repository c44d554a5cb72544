"""Load audits on a handful of made-up trips, with answers written by hand."""

from __future__ import annotations

from datetime import date, datetime

from triplake.operators import audits, quality
from triplake.plans import jobs

TRIP = (
    "fleet string, batch_year int, batch_month int, source_file string, vendor_id bigint, passenger_count double, "
    "total_amount double, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
)


def _trip(month, amount, start, end, vendor=1):
    return ("yellow", 2023, month, f"{month}.parquet", vendor, 1.0, amount, start, end)


def _at(day, hour, minute=0):
    return datetime(2023, 1, day, hour, minute)


def test_every_row_of_a_load_is_accounted_for(spark):
    rows = [
        _trip(1, 10.0, _at(2, 8), _at(2, 9)),  # sent again in February
        _trip(1, 5.0, _at(3, 8), _at(3, 9)),  # repeated below with a higher amount
        _trip(1, 6.0, _at(3, 8), _at(3, 9)),
        _trip(1, 7.0, None, _at(3, 9)),
        _trip(1, None, _at(4, 8), None, None),
        _trip(2, 12.5, _at(2, 8), _at(2, 9)),
        _trip(2, 1.0, datetime(2022, 12, 31, 23, 59), _at(1, 1)),
    ]
    report = audits.load_reconciliation(spark.createDataFrame(rows, TRIP)).drop("fleet", "rejected")
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == {
        "1.parquet": (5, 1, 1, 1, 2, 2800, 600),
        "2.parquet": (2, 1, 0, 0, 1, 1350, 1250),
    }


def test_refunds_match_charges_of_the_same_trip_and_amount(spark):
    first, second = (_at(2, 8), _at(2, 9)), (_at(5, 8), None)
    rows = [
        _trip(1, 10.0, *first), _trip(1, -10.0, *first), _trip(1, -10.0, *first),  # one refund too many
        _trip(1, 20.0, *second), _trip(2, 25.0, *second), _trip(2, -20.0, *second),  # the charge was corrected
        _trip(1, 0.0, *first), _trip(1, None, *first),
    ]
    report = audits.monthly_refunds(audits.refund_pairs(spark.createDataFrame(rows, TRIP))).collect()
    assert [tuple(r) for r in report] == [("yellow", 2023, 1, 2, 3, 1, 3500, 4000, 3000, -500)]


def test_peaks_count_trips_begun_the_day_before(spark):
    rows = [
        _trip(1, 1.0, _at(1, 23), _at(2, 1)), _trip(1, 1.0, _at(1, 23, 30), _at(2, 0)),
        _trip(1, 1.0, _at(2, 0, 30), _at(2, 2)), _trip(1, 1.0, _at(2, 1), _at(2, 3)),
        _trip(1, 1.0, _at(3, 5), _at(3, 5)), _trip(1, 1.0, _at(3, 6), None),
        _trip(1, 1.0, _at(4, 22), _at(6, 4)), _trip(1, 1.0, _at(6, 5), _at(6, 6)),
    ]
    peaks = audits.peak_concurrent_trips(spark.createDataFrame(rows, TRIP)).collect()
    assert {r.pickup_date: (r.peak_trips, r.peak_at) for r in peaks} == {
        date(2023, 1, 1): (2, _at(1, 23, 30)),
        date(2023, 1, 2): (2, _at(2, 0, 30)),
        date(2023, 1, 4): (1, _at(4, 22)),
        date(2023, 1, 6): (1, _at(6, 0)),
    }


def test_a_batch_restarts_at_its_first_stale_stage(spark):
    log = [
        ("yellow", 2023, m, stage, status, _at(day, 8))
        for m, stage, status, day in [
            (1, "ingest", "success", 2), (1, "raw_to_silver", "success", 3), (1, "silver_to_gold", "success", 3),
            (2, "ingest", "success", 5), (2, "raw_to_silver", "success", 4), (2, "raw_to_silver", "failed", 6),
            (3, "ingest", "missing", 9), (4, "ingest", "success", 9),
        ]
    ]
    log = spark.createDataFrame(log, "fleet string, batch_year int, batch_month int, stage string, status string, started_at timestamp_ntz")
    files = [(f"yellow_tripdata_2023-0{m}.parquet", _at(2, 8)) for m in (1, 2, 3)]
    files = spark.createDataFrame(files, "file_name string, last_modified timestamp_ntz")
    found = audits.stale_batches(log, files).collect()
    assert {r.batch_month: r.restart_stage for r in found} == {2: "raw_to_silver", 3: "ingest"}


def test_quality_profile_tells_rows_apart_by_every_column(spark):
    jan = "yellow/2023/01/yellow_tripdata_2023-01.parquet"
    rows = [
        (jan, _at(2, 8), _at(2, 9), 5.0, 1.0, None, 1), (jan, _at(2, 8), _at(2, 9), 5.0, 1.0, None, 1),
        (jan, _at(2, 8), _at(2, 9), 5.0, 1.0, 1, None), (jan, datetime(2023, 2, 1), _at(2, 9), -5.0, 0.0, 1, 1),
        (jan, None, None, None, None, None, None),
    ]
    schema = (
        "source_file string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, total_amount double, "
        "passenger_count double, a int, b int"
    )
    row = quality.batch_quality_profile(spark.createDataFrame(rows, schema), "yellow").first().asDict()
    assert row == {
        "fleet": "yellow", "source_file": jan, "rows": 5, "null_pickup": 1, "null_dropoff": 1, "null_amount": 1,
        "null_passengers": 1, "negative_amount": 1, "zero_passengers": 1, "out_of_month": 1, "reversed": 1, "repeated": 1,
    }


def test_repeated_gold_keys_fail_the_audit(spark):
    """Gold made up for the test, with one key stored twice and one without a vendor."""
    day = datetime(2023, 1, 1)
    rows = [("yellow", 1, day, day), ("yellow", 1, day, day), ("yellow", None, day, day), ("green", 1, day, day)]
    gold = spark.createDataFrame(rows, "fleet string, vendor_id long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    found = {r.fleet: (r.rows, r.repeated_keys, r.null_key_rows, r.passed) for r in quality.gold_key_audit(gold).collect()}
    assert found == {"yellow": (3, 1, 1, False), "green": (1, 0, 0, True)}


def test_key_conflicts_are_found_without_multiplying_rows(spark, data_dir):
    plan = jobs.trip_key_conflicts(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
