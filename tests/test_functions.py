"""Column functions: wall-clock text and parts, exact rounding, exact means."""

from __future__ import annotations

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from triplake.functions import cut_to_hour, cut_to_second, mean_half_up, round_half_up, wallclock_text


def test_wall_clock_text_cuts_fractions_in_any_zone(new_york):
    df = new_york.createDataFrame(
        [(datetime(2023, 3, 12, 2, 30, 0, 999999),), (datetime(2023, 11, 5, 1, 59, 59, 500000),), (None,)],
        "t timestamp_ntz",
    )
    rows = df.select(
        wallclock_text(F.col("t")).alias("text"),
        cut_to_second(F.col("t")).alias("cut"),
        cut_to_hour(F.col("t")).alias("hour"),
        F.hour("t").alias("h"),
    ).collect()
    assert rows[0].text == "2023-03-12 02:30:00" and rows[0].cut == datetime(2023, 3, 12, 2, 30)
    assert rows[0].hour == datetime(2023, 3, 12, 2, 0) and rows[0].h == 2
    assert rows[1].text == "2023-11-05 01:59:59"
    assert rows[2].text is None and rows[2].cut is None


def test_round_half_up_on_decimal_values(spark):
    df = spark.createDataFrame([(1.005,), (-1.005,), (2.675,), (0.125,), (None,)], "x double")
    got = [r.r for r in df.select(round_half_up(F.col("x")).alias("r")).collect()]
    assert got == [1.01, -1.01, 2.68, 0.13, None]


def test_mean_over_cents_rounds_ties_away_from_zero(spark):
    df = spark.createDataFrame(
        [("a", 1.00), ("a", 1.01), ("b", -1.00), ("b", -1.01), ("c", None), ("d", 0.10), ("d", 0.20), ("d", None)],
        "g string, x double",
    )
    got = {r.g: r.m for r in df.groupBy("g").agg(mean_half_up(F.col("x")).alias("m")).collect()}
    assert got == {"a": 1.01, "b": -1.01, "c": None, "d": 0.15}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-10_000_00, max_value=10_000_00), min_size=1, max_size=40))
def test_mean_matches_exact_decimal_arithmetic(spark, cents):
    df = spark.createDataFrame([(c / 100,) for c in cents], "x double").repartition(3)
    got = df.agg(mean_half_up(F.col("x")).alias("m")).first().m
    exact = (Decimal(sum(cents)) / Decimal(len(cents))).quantize(Decimal(1), rounding=ROUND_HALF_UP) / 100
    assert got == float(exact)
