"""Physical plans keep the properties the lake relies on at scale."""

from __future__ import annotations

from triplake.operators import analytics
from triplake.plans import jobs


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_batch_and_range_filters_reach_the_scan_and_other_fleets_are_pruned(spark, data_dir):
    plan = _plan(jobs.monthly_avg_amount(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), In(source_file" in plan
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan and "LessThan(tpep_pickup_datetime" in plan
    assert "green_trips" not in plan and "fhv_trips" not in plan


def test_deduplication_combines_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.gold(spark, f"{data_dir}/sf0.001"))
    assert "partial_max(struct(" in plan


def test_top_k_plans_as_ordered_take(spark, data_dir):
    plan = _plan(jobs.top_trips_by_amount(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_top_k_per_month_limits_groups_before_the_shuffle(spark, data_dir):
    plan = _plan(analytics.top_trips_per_month(jobs.gold(spark, f"{data_dir}/sf0.001"), 10))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.monthly_trip_volume(spark, f"{data_dir}/sf0.001"))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "trip_distance" not in read_schema and "fare_amount" not in read_schema
