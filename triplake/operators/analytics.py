"""The questions asked of gold, as aggregates over a gold DataFrame.

Every function takes gold with the columns of ``schema.GOLD_COLUMNS`` and returns a
small result. Means are taken over exact cents and rounded half away from zero, so
they do not depend on partitioning or summation order. Date parts are wall-clock.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.functions.rounding import mean_half_up
from triplake.functions.timecols import pickup_hour, pickup_month, pickup_year
from triplake.operators.transforms import in_month, union_fleets


def _p():
    return F.col("pickup_datetime")


def with_position(df: DataFrame, *order) -> DataFrame:
    """Number rows 1..n in ``order``. For small, already aggregated results only."""
    return df.select(F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()).alias("position"), *df.columns)


def monthly_avg_amount(gold: DataFrame, fleet: str = "yellow", year: int | None = None) -> DataFrame:
    """Mean total amount per trip by pickup month (years pooled unless ``year`` is given)."""
    rows = gold.where(F.col("fleet") == fleet)
    if year is not None:
        rows = rows.where(F.year(_p()) == year)
    return (
        rows.groupBy(pickup_month(_p()).alias("pickup_month"))
        .agg(mean_half_up(F.col("total_amount")).alias("avg_total_amount"))
        .where(F.col("pickup_month").isNotNull())
        .orderBy("pickup_month")
    )


def hourly_avg_passengers(
    gold: DataFrame, fleets: Iterable[str] = ("yellow", "green"), month: int = 5, year: int | None = None
) -> DataFrame:
    """Mean passengers per trip by wall-clock pickup hour in ``month``, fleets pooled."""
    rows = in_month(union_fleets(gold, fleets), month, year)
    return (
        rows.groupBy(pickup_hour(_p()).alias("pickup_hour"))
        .agg(mean_half_up(F.col("passenger_count")).alias("avg_passengers"))
        .orderBy(F.col("avg_passengers").desc_nulls_last(), F.col("pickup_hour").asc())
    )


def monthly_trip_volume(gold: DataFrame, fleet: str = "yellow") -> DataFrame:
    """Trips per pickup year and month; rows with NULL measures count."""
    return (
        gold.where(F.col("fleet") == fleet)
        .groupBy(pickup_year(_p()).alias("pickup_year"), pickup_month(_p()).alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("pickup_year", "pickup_month")
    )


def top_order() -> list:
    """Highest amount first, ties by pickup, dropoff and passengers, NULLs last."""
    return [
        F.col("total_amount").desc_nulls_last(),
        F.col("pickup_datetime").asc_nulls_last(),
        F.col("dropoff_datetime").asc_nulls_last(),
        F.col("passenger_count").asc_nulls_last(),
    ]


def top_trips_by_amount(gold: DataFrame, fleet: str = "yellow", k: int = 10) -> DataFrame:
    """The ``k`` trips with the highest amount, numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k and a merge of those, so only
    ``k`` rows per task cross the shuffle.
    """
    top = (
        gold.where(F.col("fleet") == fleet)
        .select("pickup_datetime", "dropoff_datetime", "passenger_count", "total_amount")
        .orderBy(*top_order())
        .limit(k)
    )
    return with_position(top, *top_order())


def top_trips_per_month(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-amount trips of each fleet and pickup month.

    ``row_number() <= k`` over a window plans a partial group limit before the shuffle,
    so a month holding most of the rows still sends only ``k`` rows per task.
    """
    order = top_order() + [F.col("vendor_id").asc_nulls_last()]
    w = Window.partitionBy("fleet", "pickup_year", "pickup_month").orderBy(*order)
    return (
        gold.select(
            "fleet",
            pickup_year(_p()).alias("pickup_year"),
            pickup_month(_p()).alias("pickup_month"),
            "vendor_id",
            "pickup_datetime",
            "dropoff_datetime",
            "passenger_count",
            "total_amount",
        )
        .withColumn("position", F.row_number().over(w).cast(T.IntegerType()))
        .where(F.col("position") <= k)
        .select(
            "fleet",
            "pickup_year",
            "pickup_month",
            "position",
            "vendor_id",
            "pickup_datetime",
            "dropoff_datetime",
            "passenger_count",
            "total_amount",
        )
    )


def order_by_calendar(monthly: DataFrame) -> DataFrame:
    """Monthly rows numbered in calendar order (year, then month)."""
    return with_position(monthly, F.col("pickup_year").asc(), F.col("pickup_month").asc())


def order_by_metric(hourly: DataFrame) -> DataFrame:
    """Hours numbered by rounded mean passengers, highest first, ties by hour."""
    return with_position(hourly, F.col("avg_passengers").desc_nulls_last(), F.col("pickup_hour").asc())


def peak_passenger_hour(hourly: DataFrame) -> DataFrame:
    """The first hour by rounded mean passengers, labelled ``HH:00-HH:00``."""
    first = order_by_metric(hourly).where(F.col("position") == 1)
    h = F.col("pickup_hour")
    label = F.format_string("%02d:00-%02d:00", h.cast("int"), ((h + 1) % 24).cast("int"))
    return first.select("pickup_hour", "avg_passengers", label.alias("hour_label"))


def monthly_avg_amount_by_fleet(gold: DataFrame) -> DataFrame:
    """Trips, trips with an amount, and mean amount per fleet, pickup year and month."""
    return gold.groupBy(
        "fleet", pickup_year(_p()).alias("pickup_year"), pickup_month(_p()).alias("pickup_month")
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count("total_amount").alias("amount_count"),
        mean_half_up(F.col("total_amount")).alias("avg_total_amount"),
    )


def hourly_trip_volume(gold: DataFrame) -> DataFrame:
    """Trips and passengers per fleet, wall-clock pickup date and hour."""
    return gold.groupBy(
        "fleet", F.to_date(_p()).alias("pickup_date"), pickup_hour(_p()).alias("pickup_hour")
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count("passenger_count").alias("passenger_trips"),
        F.coalesce(F.sum("passenger_count"), F.lit(0.0)).alias("passengers"),
    )


def zone_pair_fares(trips: DataFrame) -> DataFrame:
    """Trips and mean amount per fleet, pickup month and (pickup zone, dropoff zone).

    ``trips`` is gold carrying ``PULocationID`` and ``DOLocationID`` of each surviving
    row. A busy zone holding a large share of trips is combined in every task before the
    shuffle, like every other grouped aggregate here.
    """
    return trips.groupBy(
        "fleet",
        pickup_year(_p()).alias("pickup_year"),
        pickup_month(_p()).alias("pickup_month"),
        F.col("PULocationID").cast(T.LongType()).alias("pu_zone"),
        F.col("DOLocationID").cast(T.LongType()).alias("do_zone"),
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count("total_amount").alias("amount_count"),
        mean_half_up(F.col("total_amount")).alias("avg_total_amount"),
    )
