"""Named jobs over the lake's input tables, one per report or operator.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the raw trip tables
(``yellow_trips``, ``green_trips``, ``fhv_trips``) and the bookkeeping tables
(``load_requests``, ``remote_files``, ``run_log``) as Parquet, and returns a DataFrame
over all of their rows. Jobs that need gold build it with the gold load's plan; jobs
that store data (``plans.storage_jobs``) write under the session's checkpoint folder.

Loads in these jobs carry a fixed run time so their output is reproducible; the load
functions in ``plans.loads`` take ``run_ts`` for real runs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.rounding import round_half_up
from triplake.functions.timecols import cut_to_second, pickup_hour, pickup_month, pickup_year, wallclock_text
from triplake.operators import analytics, audits, breaks, models, quality, ranking, sketches
from triplake.operators.dedup import keep_latest
from triplake.operators.transforms import (
    conform,
    in_month,
    in_range,
    out_of_range_reason,
    project_gold,
    stamp,
    stamp_update,
    union_by_name,
    union_fleets,
)
from triplake.plans.gold import conformed_batches, conformed_fleet, gold_plan
from triplake.schema import ALL_TAXI_FLEETS, DEFAULT_FLEETS, GOLD_FLEETS, batches, required_columns
from triplake.sources import manifest as mf
from triplake.sources.storage import checkpoint_root
from triplake.sources.tables import LakeTables, select_batches

# Load time stamped by the jobs below.
JOB_RUN_TS = datetime(2023, 7, 1, 6, 0, 0, tzinfo=timezone.utc)

TRIP_KEY3 = ("vendor_id", "pickup_datetime", "dropoff_datetime")


def tables(spark: SparkSession, tables_dir: str) -> LakeTables:
    return LakeTables(spark, tables_dir)


def gold(spark: SparkSession, tables_dir: str, fleets=GOLD_FLEETS) -> DataFrame:
    """Gold as the default load builds it (2023-01..05), not stored.

    The trip key includes the fleet, so the gold rows of some fleets depend only on those
    fleets' raw rows: a report on yellow trips builds yellow gold and opens no other table.
    """
    return gold_plan(tables(spark, tables_dir), fleets, run_ts=JOB_RUN_TS)


# ---- parameters, manifest, probe, restart --------------------------------------------


def validate_run_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mf.validate_requests(tables(spark, tables_dir).load_requests())


def source_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mf.manifest(validate_run_parameters(spark, tables_dir))


def source_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    probed = mf.probe(source_manifest(spark, tables_dir), tables(spark, tables_dir).remote_files())
    return probed.select(
        "request_id", "batch_seq", "url", "available", "available_no_redirect", "fetch_url", "size_bytes"
    )


def resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mf.resume_plan(tables(spark, tables_dir).run_log())


# ---- row transforms -------------------------------------------------------------------


def stamp_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_ts = datetime(2023, 7, 1, 12, 34, 56, 789000, tzinfo=timezone.utc)
    return stamp(tables(spark, tables_dir).trips("green"), run_ts)


def conform_fleet_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column list of every fleet's raw table after renaming its time columns."""
    t = tables(spark, tables_dir)
    rows = []
    for fleet in GOLD_FLEETS:
        schema = conform(t.trips(fleet), fleet).schema
        rows += [(fleet, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "fleet string, position int, column_name string, data_type string")


def _yellow_projected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_gold(conform(tables(spark, tables_dir).trips("yellow"), "yellow"))


def project_gold_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _yellow_projected(spark, tables_dir)


def stamp_update_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_ts = datetime(2023, 7, 2, 3, 4, 5, tzinfo=timezone.utc)
    return stamp_update(_yellow_projected(spark, tables_dir), run_ts)


def filter_pickup_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The range is applied to the stored pickup (pushed to the scan); with whole-second
    # bounds that keeps exactly the rows whose cut pickup is in range.
    raw = in_range(conform(tables(spark, tables_dir).trips("yellow"), "yellow"))
    return project_gold(raw)


def filter_month_of_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return in_month(union_fleets(gold(spark, tables_dir, ALL_TAXI_FLEETS), ALL_TAXI_FLEETS), 5)


def format_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    y = tables(spark, tables_dir).trips("yellow")
    return y.select(
        wallclock_text(F.col("tpep_pickup_datetime")).alias("pickup_text"),
        wallclock_text(F.col("tpep_dropoff_datetime")).alias("dropoff_text"),
    )


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = F.col("tpep_pickup_datetime")
    return tables(spark, tables_dir).trips("yellow").select(
        pickup_year(p).alias("pickup_year"), pickup_month(p).alias("pickup_month"), pickup_hour(p).alias("pickup_hour")
    )


def round_half_up_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    y = tables(spark, tables_dir).trips("yellow")
    return y.select("total_amount", round_half_up(F.col("total_amount") * F.lit(0.5), 2).alias("rounded"))


def union_fleets_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_fleets(gold(spark, tables_dir, ALL_TAXI_FLEETS), ALL_TAXI_FLEETS)


def dedup_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every yellow file, no range: one row per trip key, latest batch first."""
    raw = tables(spark, tables_dir).trips("yellow")
    rows = conformed_fleet(raw, "yellow", wanted=None, pickup_range=None).drop("fleet")
    rows = rows.select(*TRIP_KEY3, "passenger_count", "total_amount", "batch_year", "batch_month")
    picked = keep_latest(rows, TRIP_KEY3, ["batch_year", "batch_month", "total_amount", "passenger_count"])
    return picked.select(
        "vendor_id", "passenger_count", "total_amount", "pickup_datetime", "dropoff_datetime", "batch_year", "batch_month"
    )


# ---- analytics over gold --------------------------------------------------------------


def monthly_avg_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_avg_amount(gold(spark, tables_dir, ("yellow",)))


def hourly_avg_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hourly_avg_passengers(gold(spark, tables_dir, ALL_TAXI_FLEETS), ALL_TAXI_FLEETS)


def monthly_trip_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_trip_volume(gold(spark, tables_dir, ("yellow",)))


def top_trips_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_trips_by_amount(gold(spark, tables_dir, ("yellow",)), "yellow", 10)


def order_by_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.order_by_calendar(monthly_trip_volume(spark, tables_dir))


def order_by_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.order_by_metric(hourly_avg_passengers(spark, tables_dir))


def peak_passenger_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.peak_passenger_hour(hourly_avg_passengers(spark, tables_dir))


def monthly_avg_amount_by_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_avg_amount_by_fleet(gold(spark, tables_dir))


def hourly_trip_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hourly_trip_volume(gold(spark, tables_dir))


def top_trips_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_trips_per_month(gold(spark, tables_dir), 10)


# ---- quality --------------------------------------------------------------------------


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return quality.required_columns_report(spark, {f: t.trips(f) for f in GOLD_FLEETS})


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.not_null_report(gold(spark, tables_dir))


def _conformed_raw(spark: SparkSession, tables_dir: str, fleet: str) -> DataFrame:
    return conform(tables(spark, tables_dir).trips(fleet), fleet)


def batch_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_by_name(
        [quality.batch_quality_profile(_conformed_raw(spark, tables_dir, f), f) for f in DEFAULT_FLEETS]
    )


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the default batches that the gold load drops for their pickup time."""
    frames = []
    t = tables(spark, tables_dir)
    for fleet in DEFAULT_FLEETS:
        rows = conformed_fleet(t.trips(fleet), fleet, wanted=_default_batches(fleet), pickup_range=None, keep_source=True)
        frames.append(rows.withColumn("reason", out_of_range_reason()).where(F.col("reason").isNotNull()))
    return union_by_name(frames).select(
        "fleet", "source_file", "vendor_id", "passenger_count", "total_amount", "pickup_datetime", "dropoff_datetime", "reason"
    )


def _default_batches(fleet: str):
    return batches([fleet])


def late_rows_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_by_name(
        [quality.late_rows_by_batch(_conformed_raw(spark, tables_dir, f), f) for f in DEFAULT_FLEETS]
    )


def gold_load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every raw row of the default load went, per source file."""
    t, frames = tables(spark, tables_dir), []
    for fleet in GOLD_FLEETS:
        raw = t.trips(fleet)
        if quality.missing_columns(raw, required_columns(fleet)):
            frames.append(audits.rejected_files(select_batches(raw, batches([fleet])), fleet))
        else:
            frames.append(audits.load_reconciliation(conformed_fleet(raw, fleet, batches([fleet]), None, keep_source=True)))
    return union_by_name(frames)


def peak_concurrent_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most cabs of each fleet carrying passengers at once, per date."""
    return audits.peak_concurrent_trips(gold(spark, tables_dir, ALL_TAXI_FLEETS))


def stale_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches to load again because their source or earlier layer is newer."""
    t = tables(spark, tables_dir)
    return audits.stale_batches(t.run_log(), t.remote_files())


def request_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load that supplied each batch of every valid request for silver or gold."""
    t = tables(spark, tables_dir)
    rows = mf.manifest(mf.validate_requests(t.load_requests()))
    asked = rows.join(t.load_requests().select("request_id", "requested_at", "stage"), "request_id")
    return audits.request_inputs(asked, t.run_log())


def different_rows(spark: SparkSession, tables_dir: str, fleet: str) -> DataFrame:
    """Conformed rows of all files with a pickup; rows of a file that agree in every column once."""
    raw = tables(spark, tables_dir).trips(fleet)
    hashed = raw.withColumn("_row", quality.row_hash(raw.columns))
    rows = conformed_fleet(hashed, fleet, None, None, extra_as_is=("_row",)).where("pickup_datetime is not null")
    return rows.dropDuplicates(["batch_year", "batch_month", "_row"]).drop("_row")


def trip_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = conformed_batches(tables(spark, tables_dir), DEFAULT_FLEETS, keep_source=True)
    return quality.trip_key_conflicts(rows, ("fleet",) + TRIP_KEY3)


def cross_batch_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    frames = [conformed_fleet(t.trips(f), f, wanted=None, pickup_range=None) for f in DEFAULT_FLEETS]
    rows = union_by_name(frames).withColumn(
        "batch", F.format_string("%04d-%02d", F.col("batch_year"), F.col("batch_month"))
    )
    return quality.cross_batch_resends(rows, TRIP_KEY3)


# ---- sketches -------------------------------------------------------------------------


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = gold(spark, tables_dir)
    p = F.col("pickup_datetime")
    return sketches.amount_quantiles(
        g, ["fleet", pickup_year(p).alias("pickup_year"), pickup_month(p).alias("pickup_month")]
    )


def approx_distinct_trip_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    frames = []
    for fleet in DEFAULT_FLEETS:
        rows = conformed_fleet(t.trips(fleet), fleet, wanted=None, pickup_range=None, keep_source=True)
        key = [F.col(c) for c in TRIP_KEY3]
        frames.append(sketches.approx_distinct(rows, ["fleet", "source_file"], key))
    return union_by_name(frames)


# ---- models ---------------------------------------------------------------------------

TRIP_FEATURES = ("trip_distance", "RatecodeID", "PULocationID", "DOLocationID")


def gold_with_features(spark: SparkSession, tables_dir: str, fleets=("yellow",)) -> DataFrame:
    """Gold trips of the default batches with raw features of their surviving row."""
    from triplake.plans.gold import dedup_gold

    rows = conformed_batches(tables(spark, tables_dir), fleets, extra=TRIP_FEATURES)
    return dedup_gold(rows)


def fare_prediction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted amount of every May yellow trip, from a model fit on January-April.

    The trip table is checkpointed once (to the session's checkpoint folder): fitting
    and scoring read it several times, and each read would otherwise redo the
    deduplication shuffle.
    """
    checkpoint_root(spark)
    trips = gold_with_features(spark, tables_dir).checkpoint(eager=True)
    month = F.month("pickup_datetime")
    model = models.train_fare_model(trips.where(month.between(1, 4)))
    scored = models.predict_fares(model, trips.where(month == 5))
    return scored.select("vendor_id", "pickup_datetime", "dropoff_datetime", "predicted_amount")


def amount_outlier_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow and green gold trips whose amount is implausible for the trip."""
    checkpoint_root(spark)
    trips = gold_with_features(spark, tables_dir, DEFAULT_FLEETS).checkpoint(eager=True)
    model = models.train_fare_model(trips)
    flagged = models.amount_outliers(models.predict_fares(model, trips))
    return flagged.select(
        "fleet", "vendor_id", "pickup_datetime", "dropoff_datetime", "trip_distance", "duration_min",
        "total_amount", "predicted_amount", "residual", "reason",
    )


def zone_pair_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean amount per fleet, month and zone pair over yellow and green gold."""
    return analytics.zone_pair_fares(gold_with_features(spark, tables_dir, DEFAULT_FLEETS))


def _zone_trips(spark: SparkSession, tables_dir: str, fleet: str, *more: str) -> DataFrame:
    """Raw trips of a fleet in gold's pickup range, with their zones and the columns ``more``."""
    rows = in_range(conform(tables(spark, tables_dir).trips(fleet), fleet))
    return rows.select(
        F.col("VendorID").alias("vendor_id"),
        cut_to_second(F.col("pickup_datetime")).alias("pickup_datetime"),
        cut_to_second(F.col("dropoff_datetime")).alias("dropoff_datetime"),
        F.col("PULocationID").alias("pickup_zone"),
        F.col("DOLocationID").alias("dropoff_zone"),
        *more,
    )


def fare_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which the usual yellow fare of a pickup zone shifted for good."""
    return breaks.fare_breaks(_zone_trips(spark, tables_dir, "yellow", "fare_amount"))


def zone_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones by how much yellow and green traffic ends up there, to decide where cabs should wait."""
    # Trips that were sent again count once.
    fleets = [_zone_trips(spark, tables_dir, fleet).distinct() for fleet in DEFAULT_FLEETS]
    zones = [F.col("pickup_zone").alias("from_zone"), F.col("dropoff_zone").alias("to_zone")]
    return ranking.rank_zones(union_by_name([trips.select(zones) for trips in fleets]))


def hourly_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per fleet and hour of June 2023, forecast from January-May gold."""
    checkpoint_root(spark)
    return models.demand_forecast(gold(spark, tables_dir))
