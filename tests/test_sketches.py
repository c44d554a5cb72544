"""Approximate quantiles and distinct counts against exact brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from triplake.plans import jobs
from triplake.plans.gold import conformed_fleet
from triplake.sources.tables import LakeTables


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quantiles_stay_within_one_percent_of_rank(spark, data_dir, dataset):
    tables_dir = f"{data_dir}/{dataset}"
    approx = {(r.fleet, r.pickup_year, r.pickup_month): r for r in jobs.approx_amount_quantiles(spark, tables_dir).collect()}
    values = defaultdict(list)
    for r in jobs.gold(spark, tables_dir).where(F.col("total_amount").isNotNull()).select(
        "fleet", F.year("pickup_datetime").alias("y"), F.month("pickup_datetime").alias("m"), "total_amount"
    ).collect():
        values[(r.fleet, r.y, r.m)].append(r.total_amount)
    assert set(approx) == set(values)
    for group, vs in values.items():
        vs.sort()
        n = len(vs)
        row = approx[group]
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks, (group, q, got)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (group, q)


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_distinct_keys_within_five_percent_exact_when_small(spark, data_dir, dataset):
    tables_dir = f"{data_dir}/{dataset}"
    approx = {(r.fleet, r.source_file): (r.rows, r.approx_keys) for r in jobs.approx_distinct_trip_keys(spark, tables_dir).collect()}
    t = LakeTables(spark, tables_dir)
    for fleet in ("yellow", "green"):
        rows = conformed_fleet(t.trips(fleet), fleet, None, None, keep_source=True)
        exact = rows.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("vendor_id", "pickup_datetime", "dropoff_datetime")).alias("keys"),
        )
        for r in exact.collect():
            n_rows, estimate = approx[(fleet, r.source_file)]
            assert n_rows == r.rows
            if r.keys <= 1000:
                assert estimate == r.keys, (fleet, r.source_file)
            else:
                assert abs(estimate - r.keys) <= 0.05 * r.keys, (fleet, r.source_file)
