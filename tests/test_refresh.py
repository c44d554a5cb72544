"""Layers brought up to date after files were replaced, withdrawn or a range was widened."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from triplake.operators import audits
from triplake.plans import refresh_sql, storage_jobs

JOBS = {
    "WITHDRAW_BATCH": storage_jobs.withdraw_batch,
    "WIDEN_GOLD_RANGE": storage_jobs.widen_gold_range,
    "GOLD_DRIFT_BY_HOUR": storage_jobs.gold_drift_by_hour,
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_dir, dataset, name):
    got = rows_of_spark(JOBS[name](spark, f"{data_dir}/{dataset}"))
    want = rows_of_duck(duck(f"{data_dir}/{dataset}"), getattr(refresh_sql, name))
    assert got == want, diff(got, want)


def write_file(host, month, trips):
    """A monthly file made up for the test; trips are (vendor, day of pickup, amount)."""
    times = [pd.Timestamp(2023, *day, 12) for _, day, _ in trips]
    pd.DataFrame({
        "VendorID": [t[0] for t in trips], "tpep_pickup_datetime": times,
        "tpep_dropoff_datetime": [t + pd.Timedelta(minutes=9) for t in times],
        "passenger_count": 1.0, "total_amount": [t[2] for t in trips],
    }).astype({"VendorID": "int64", "total_amount": "float64"}).to_parquet(f"{host}/yellow_tripdata_2023-{month:02d}.parquet", coerce_timestamps="us")


def test_request_inputs(spark):
    """The log and the requests are made up for the test."""
    at = lambda day, hour: dt.datetime(2023, 7, day, hour)
    log = [(1, 10, "ingest", "success", at(1, 5)), (2, 11, "ingest", "success", at(1, 5)), (3, 12, "ingest", "failed", at(2, 1)),
           (4, 13, "ingest", "success", at(3, 1)), (5, 14, "raw_to_silver", "success", at(2, 2)), (6, 15, "ingest", "running", None)]
    attempts = spark.createDataFrame(
        [(a, r, s, "yellow", 2023, 1, status, end) for a, r, s, status, end in log],
        "attempt_id long, request_id long, stage string, fleet string, batch_year int, batch_month int, status string, finished_at timestamp_ntz",
    )
    asked = [(20, "raw_to_silver", at(1, 4)), (21, "raw_to_silver", at(1, 5)), (22, "raw_to_silver", at(2, 9)), (23, "raw_to_silver", at(3, 2)),
             (24, "silver_to_gold", at(2, 2)), (25, "all", at(3, 3))]
    batches = spark.createDataFrame(
        [(r, t, s, 1, f, 2023, 1) for r, s, t in asked for f in ("yellow", "Yellow")],
        "request_id long, requested_at timestamp_ntz, stage string, batch_seq int, fleet string, batch_year int, batch_month int",
    )
    found = {(r.request_id, r.fleet): r.input_attempt_id for r in audits.request_inputs(batches, attempts).collect()}
    expected = {20: None, 21: 2, 22: 2, 23: 4, 24: 5}
    assert found == {(r, f): a if f == "yellow" else None for r, a in expected.items() for f in ("yellow", "Yellow")}
