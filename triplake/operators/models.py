"""Models over gold trips: fare prediction, implausible amounts, hourly demand.

All three are Spark jobs over whole tables. The fare model is a linear regression solved
with the normal equations, which Spark computes in one distributed pass (the Gram matrix
of a few dozen features), so training cost grows linearly with the rows and needs no
caching or iteration. Categorical features are one-hot encoded; rate codes and hours
have small fixed vocabularies.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.functions.timecols import cut_to_hour

NUMERIC = ("distance_feature", "duration_feature", "distance_x_rate")
CATEGORICAL = ("rate_code", "pickup_hour", "pickup_dow")


def trip_features(trips: DataFrame) -> DataFrame:
    """Model inputs from gold trips carrying their raw distance, rate code and zones.

    ``trips`` needs ``pickup_datetime``, ``dropoff_datetime``, ``trip_distance`` and
    ``RatecodeID``. Missing or unknown values map to fixed codes, never to NULL. The features
    for distance and duration are held within 200 miles and 240 minutes, so that input errors
    don't bend the fit; the trip's own columns stay as recorded.
    """
    p, d = F.col("pickup_datetime"), F.col("dropoff_datetime")
    seconds = F.timestamp_diff("SECOND", p, d)
    rate = F.col("RatecodeID").cast(T.IntegerType())
    rate_code = F.when(rate.between(1, 6), rate).otherwise(F.lit(0)).cast(T.DoubleType())
    distance = F.coalesce(F.col("trip_distance"), F.lit(0.0))
    return trips.withColumns(
        {
            "duration_min": seconds / 60.0,
            "distance_feature": F.least(F.greatest(distance, F.lit(0.0)), F.lit(200.0)),
            "duration_feature": F.least(F.greatest(F.coalesce(seconds / 60.0, F.lit(0.0)), F.lit(0.0)), F.lit(240.0)),
            "rate_code": rate_code,
            "pickup_hour": F.hour(p).cast(T.DoubleType()),
            "pickup_dow": F.dayofweek(p).cast(T.DoubleType()),
        }
    ).withColumn("distance_x_rate", F.col("distance_feature") * (F.col("rate_code") == 1).cast(T.DoubleType()))


def fare_pipeline(label: str = "total_amount") -> Pipeline:
    onehot = OneHotEncoder(
        inputCols=list(CATEGORICAL), outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep", dropLast=False
    )
    assemble = VectorAssembler(inputCols=list(NUMERIC) + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol=label, solver="normal", regParam=1e-3)
    return Pipeline(stages=[onehot, assemble, regression])


def train_fare_model(training: DataFrame, low: float = 0.0, high: float = 500.0) -> PipelineModel:
    """Fit on trips with a known amount within ``[low, high]``."""
    rows = trip_features(training).where(F.col("total_amount").between(low, high))
    return fare_pipeline().fit(rows)


def predict_fares(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_amount`` (never NULL, never below zero)."""
    scored = model.transform(trip_features(trips))
    return scored.withColumn("predicted_amount", F.greatest(F.col("prediction"), F.lit(0.0))).drop(
        "features", "prediction", *[f"{c}_vec" for c in CATEGORICAL]
    )


def median_abs_error(scored: DataFrame, prediction: str, label: str = "total_amount") -> DataFrame:
    return scored.agg(F.percentile_approx(F.abs(F.col(prediction) - F.col(label)), 0.5, 10000).alias("median_abs_error"))


#: Trips that a pair of zones, or else a pickup zone, needs before its amounts count as usual.
ZONE_TRIPS = 30


def _usual_amounts(trips: DataFrame, zones: list[str], name: str) -> DataFrame:
    """Quartiles of the amounts of each fleet and ``zones`` with enough trips, as column ``name``."""
    quartiles = F.percentile_approx("total_amount", [0.25, 0.5, 0.75], 10000)
    return trips.groupBy("fleet", *zones).agg(quartiles.alias(name), F.count("total_amount").alias("n")).where(F.col("n") >= ZONE_TRIPS).drop("n")


def amount_outliers(scored: DataFrame, k: float = 6.0, floor: float = 25.0) -> DataFrame:
    """Trips whose amount is far from what their distance, duration, rate code or zones suggest.

    A trip is flagged if its amount is negative, or differs from the model's by more than ``k`` spreads and
    ``floor`` dollars; the spread is the median absolute residual of its rate code. It is also flagged if it is
    as far from the median of its pickup and dropoff zone, with half the distance between their quartiles as
    spread. Rare pairs of zones are judged by their pickup zone alone. ``reason`` names the first that applies.
    """
    residual = F.col("total_amount") - F.col("predicted_amount")
    spread = scored.groupBy("rate_code").agg(
        F.percentile_approx(F.abs(residual), 0.5, 10000).alias("spread")
    )
    pair, pickup = ["PULocationID", "DOLocationID"], ["PULocationID"]
    joined = (
        scored.join(F.broadcast(spread), "rate_code", "left")
        .join(_usual_amounts(scored, pair, "of_pair"), ["fleet", *pair], "left")
        .join(_usual_amounts(scored, pickup, "of_pickup"), ["fleet", *pickup], "left")
    )
    limit = F.greatest(F.col("spread") * k, F.lit(floor))
    usual = F.coalesce("of_pair", "of_pickup")
    off = F.col("total_amount") - usual[1]
    off_limit = F.greatest((usual[2] - usual[0]) / 2 * k, F.lit(floor))
    reason = (
        F.when(F.col("total_amount") < 0, F.lit("negative_amount"))
        .when(residual > limit, F.lit("too_high_for_trip"))
        .when(residual < -limit, F.lit("too_low_for_trip"))
        .when(off > off_limit, F.lit("too_high_for_zones"))
        .when(off < -off_limit, F.lit("too_low_for_zones"))
    )
    flagged = joined.withColumn("residual", residual).withColumn("reason", reason).where(F.col("reason").isNotNull())
    return flagged.drop("of_pair", "of_pickup")


def hourly_counts(gold: DataFrame) -> DataFrame:
    """Trips per fleet and wall-clock pickup hour."""
    return gold.groupBy("fleet", cut_to_hour(F.col("pickup_datetime")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def hour_grid(fleets: DataFrame, start: str, end: str) -> DataFrame:
    """Every hour in ``[start, end)`` for each fleet row of ``fleets``."""
    hours = F.sequence(
        F.lit(start).cast(T.TimestampNTZType()),
        F.lit(end).cast(T.TimestampNTZType()) - F.expr("INTERVAL 1 HOUR"),
        F.expr("INTERVAL 1 HOUR"),
    )
    return fleets.select("fleet", F.explode(hours).alias("hour_start"))


def demand_forecast(
    gold: DataFrame,
    train_start: str = "2023-01-01",
    train_end: str = "2023-06-01",
    horizon_start: str = "2023-06-01",
    horizon_end: str = "2023-07-01",
    recent_weeks: int = 4,
) -> DataFrame:
    """Trips per fleet and hour over the horizon from a seasonal profile and a level.

    The profile is the mean count per (fleet, weekday, hour) over the training hours,
    hours without trips counted as zero. The level scales it by the ratio of the last
    ``recent_weeks`` weeks to the whole training period, per fleet.
    """
    counts = hourly_counts(gold).checkpoint()  # read several times below, and small
    fleets = counts.select("fleet").distinct()
    grid = hour_grid(fleets, train_start, train_end)
    filled = grid.join(counts, ["fleet", "hour_start"], "left").fillna(0, ["trips"])
    filled = filled.withColumns(
        {"dow": F.dayofweek("hour_start"), "hour": F.hour("hour_start")}
    )
    profile = filled.groupBy("fleet", "dow", "hour").agg(F.avg("trips").alias("profile"))
    recent_from = F.lit(train_end).cast(T.TimestampNTZType()) - F.expr(f"INTERVAL {7 * recent_weeks} DAYS")
    level = filled.groupBy("fleet").agg(
        (F.avg(F.when(F.col("hour_start") >= recent_from, F.col("trips"))) / F.nullif(F.avg("trips"), F.lit(0.0))).alias(
            "level"
        )
    )
    future = hour_grid(fleets, horizon_start, horizon_end).withColumns(
        {"dow": F.dayofweek("hour_start"), "hour": F.hour("hour_start")}
    )
    return (
        future.join(profile, ["fleet", "dow", "hour"], "left")
        .join(level, "fleet", "left")
        .select(
            "fleet",
            "hour_start",
            (F.coalesce(F.col("profile"), F.lit(0.0)) * F.coalesce(F.col("level"), F.lit(1.0))).alias("forecast_trips"),
        )
    )
