"""Every job with reference SQL returns the same rows as DuckDB, at two data sets."""

from __future__ import annotations

import pytest

from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from triplake.plans import jobs, storage_jobs
from triplake.plans.reference_sql import BY_QUERY

# Job function per query name.
JOBS = {
    "validate_run_parameters": jobs.validate_run_parameters,
    "source_manifest": jobs.source_manifest,
    "source_probe": jobs.source_probe,
    "resume_after_stop": jobs.resume_after_stop,
    "stamp_ingestion": jobs.stamp_ingestion,
    "project_gold": jobs.project_gold_rows,
    "stamp_update": jobs.stamp_update_rows,
    "filter_pickup_range": jobs.filter_pickup_range,
    "filter_month_of_year": jobs.filter_month_of_year,
    "format_timestamp": jobs.format_timestamp,
    "date_parts": jobs.date_parts,
    "round_half_up": jobs.round_half_up_amounts,
    "union_fleets": jobs.union_fleets_rows,
    "dedup_trips": jobs.dedup_trips,
    "monthly_avg_amount": jobs.monthly_avg_amount,
    "hourly_avg_passengers": jobs.hourly_avg_passengers,
    "monthly_trip_volume": jobs.monthly_trip_volume,
    "top_trips_by_amount": jobs.top_trips_by_amount,
    "order_by_calendar": jobs.order_by_calendar,
    "order_by_metric": jobs.order_by_metric,
    "peak_passenger_hour": jobs.peak_passenger_hour,
    "monthly_avg_amount_by_fleet": jobs.monthly_avg_amount_by_fleet,
    "hourly_trip_volume": jobs.hourly_trip_volume,
    "top_trips_per_month": jobs.top_trips_per_month,
    "check_not_null": jobs.check_not_null,
    "batch_quality_profile": jobs.batch_quality_profile,
    "quarantine_out_of_range": storage_jobs.quarantine_out_of_range,
    "late_rows_by_batch": jobs.late_rows_by_batch,
    "gold_key_audit": storage_jobs.gold_key_audit,
    "trip_key_conflicts": jobs.trip_key_conflicts,
    "cross_batch_resends": jobs.cross_batch_resends,
    "scan_raw_batch": storage_jobs.scan_raw_batch,
    "load_silver": storage_jobs.load_silver_rows,
    "scan_silver_batch": storage_jobs.scan_silver_batch,
    "load_gold": storage_jobs.load_gold_rows,
    "load_report": storage_jobs.load_report,
    "bootstrap_gold": storage_jobs.bootstrap_gold,
    "gold_sql_view": storage_jobs.gold_sql_view,
    "reload_one_month": storage_jobs.reload_one_month,
    "gold_replay_batch_by_batch": storage_jobs.gold_replay_batch_by_batch,
    "zone_pair_fares": jobs.zone_pair_fares,
    "check_required_columns": jobs.check_required_columns,
    "conform_fleet_columns": jobs.conform_fleet_columns,
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, data_dir, dataset, name):
    tables_dir = f"{data_dir}/{dataset}"
    got = rows_of_spark(JOBS[name](spark, tables_dir))
    want = rows_of_duck(duck(tables_dir), BY_QUERY[name])
    assert got == want, diff(got, want)
