"""Models: held-out accuracy of the fare model, sanity of outliers and forecast."""

from __future__ import annotations

from pyspark.sql import functions as F

from triplake.operators import models
from triplake.plans import jobs


def test_fare_model_beats_rate_code_median_on_may(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    trips = jobs.gold_with_features(spark, tables_dir)
    month = F.month("pickup_datetime")
    predicted = jobs.fare_prediction_model(spark, tables_dir)
    may = trips.where(month == 5)
    assert predicted.count() == may.count()
    assert predicted.where(F.col("predicted_amount").isNull()).count() == 0

    held_out = may.join(predicted, ["vendor_id", "pickup_datetime", "dropoff_datetime"]).where(
        F.col("total_amount").between(0, 500)
    )
    train = models.trip_features(trips.where(month.between(1, 4) & F.col("total_amount").between(0, 500)))
    medians = train.groupBy("rate_code").agg(F.percentile_approx("total_amount", 0.5, 10000).alias("baseline"))
    scored = models.trip_features(held_out).join(medians, "rate_code", "left")
    model_err = scored.agg(F.median(F.abs(F.col("predicted_amount") - F.col("total_amount")))).first()[0]
    base_err = scored.agg(F.median(F.abs(F.col("baseline") - F.col("total_amount")))).first()[0]
    assert model_err <= 0.8 * base_err, (model_err, base_err)


def test_outliers_include_the_extreme_amounts(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    flagged = jobs.amount_outlier_model(spark, tables_dir)
    top = jobs.gold(spark, tables_dir).where(F.col("fleet").isin("yellow", "green")).agg(F.max("total_amount")).first()[0]
    assert flagged.where(F.col("total_amount") == top).count() >= 1
    assert flagged.where(F.col("reason").isNull()).count() == 0


def test_forecast_covers_every_june_hour_per_fleet(spark, data_dir):
    forecast = jobs.hourly_demand_forecast(spark, f"{data_dir}/sf0.001")
    per_fleet = {r.fleet: r.n for r in forecast.groupBy("fleet").agg(F.count("*").alias("n")).collect()}
    assert per_fleet == {"yellow": 720, "green": 720}
    assert forecast.where(F.col("forecast_trips") < 0).count() == 0


def test_forecast_beats_a_flat_mean_on_held_out_may(spark, data_dir):
    gold = jobs.gold(spark, f"{data_dir}/sf0.01", ("yellow", "green"))
    forecast = models.demand_forecast(
        gold, train_start="2023-01-01", train_end="2023-05-01", horizon_start="2023-05-01", horizon_end="2023-06-01"
    )
    counts = models.hourly_counts(gold)
    grid = models.hour_grid(counts.select("fleet").distinct(), "2023-05-01", "2023-06-01")
    actual = grid.join(counts, ["fleet", "hour_start"], "left").fillna(0, ["trips"])
    flat = (
        models.hour_grid(counts.select("fleet").distinct(), "2023-01-01", "2023-05-01")
        .join(counts, ["fleet", "hour_start"], "left")
        .fillna(0, ["trips"])
        .groupBy("fleet")
        .agg(F.avg("trips").alias("flat"))
    )
    scored = actual.join(forecast, ["fleet", "hour_start"]).join(flat, "fleet")
    errors = scored.agg(
        F.avg(F.abs(F.col("forecast_trips") - F.col("trips"))).alias("model"),
        F.avg(F.abs(F.col("flat") - F.col("trips"))).alias("flat"),
    ).first()
    assert scored.count() == actual.count()
    assert errors.model < errors.flat, errors


def test_amounts_unusual_for_their_zones_are_flagged(spark):
    """Trips made up for the test; the model's amount agrees with every one of them."""
    rows = [("yellow", 1.0, 132.0, 138.0, 50.0 + i % 5, 50.0) for i in range(40)]
    rows += [("yellow", 1.0, 132.0, 138.0, 95.0, 95.0)]  # fits its distance, not its zones
    rows += [("yellow", 1.0, 7.0, float(z), 12.0, 12.0) for z in range(40)] + [("yellow", 1.0, 7.0, 99.0, 60.0, 60.0)]  # a rare pair
    rows += [("green", 1.0, 132.0, 138.0, 95.0, 95.0)]  # too few trips to say what is usual
    scored = spark.createDataFrame(
        rows, "fleet string, rate_code double, PULocationID double, DOLocationID double, total_amount double, predicted_amount double"
    )
    found = models.amount_outliers(scored)
    assert {(r.fleet, r.PULocationID, r.total_amount, r.reason) for r in found.collect()} == {
        ("yellow", 132.0, 95.0, "too_high_for_zones"), ("yellow", 7.0, 60.0, "too_high_for_zones")
    }
