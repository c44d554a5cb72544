"""Storage scenarios: batch replacement, nested types, untouched partitions, failures.

All rows here are made up for the test.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from triplake.plans.loads import load_gold, load_silver_files
from triplake.schema import Batch
from triplake.sources import gold_store, silver_store
from triplake.sources.storage import Files, run_folder

RUN_TS = datetime(2023, 7, 1, tzinfo=timezone.utc)
SCHEMA = (
    "VendorID bigint, passenger_count double, total_amount double, tpep_pickup_datetime timestamp_ntz, "
    "tpep_dropoff_datetime timestamp_ntz, tags array<string>, extra_info struct<code:int,note:string>, "
    "attrs map<string,int>, exact_fare decimal(10,2), source_file string"
)


def _trips(spark, month, n, amount=10.0):
    name = f"yellow/2023/{month:02d}/yellow_tripdata_2023-{month:02d}.parquet"
    rows = [
        (1, 1.0, amount + i, datetime(2023, month, 2, 8, i), datetime(2023, month, 2, 9, i), ["a"], (i, "x"), {"k": i},
         Decimal("1.25"), name)
        for i in range(n)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _land(spark, raw_root, month, df):
    b = Batch("yellow", 2023, month)
    staged = f"{raw_root}/_tmp/{month}"
    df.coalesce(1).write.parquet(staged)
    part = next(p for p in Files(spark).data_files(staged) if p.endswith(".parquet"))
    target = f"{raw_root}/{b.raw_path}"
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.replace(part.replace("file:", "", 1), target)


def test_silver_keeps_nested_columns_and_gold_drops_them(spark):
    root = run_folder(spark, "nested")
    _land(spark, f"{root}/raw", 1, _trips(spark, 1, 3))
    report = load_silver_files(spark, f"{root}/raw", f"{root}/silver", ("yellow",), (2023,), (1,), RUN_TS)
    assert [(r.status, r.row_count) for r in report.collect()] == [("loaded", 3)]
    silver = silver_store.read_batch(spark, f"{root}/silver", Batch("yellow", 2023, 1))
    types = dict(silver.dtypes)
    assert types["tags"] == "array<string>" and types["attrs"] == "map<string,int>"
    assert types["extra_info"].startswith("struct") and types["exact_fare"] == "decimal(10,2)"
    load_gold(spark, f"{root}/silver", f"{root}/gold", ("yellow",), months=(1,), run_ts=RUN_TS)
    gold = gold_store.read(spark, f"{root}/gold")
    assert gold.columns == [
        "fleet", "vendor_id", "passenger_count", "total_amount", "pickup_datetime", "dropoff_datetime",
        "dt_update_table_utc",
    ]
    assert gold.count() == 3


def test_empty_new_version_empties_only_that_batch(spark):
    root = f"{run_folder(spark, 'empty')}/silver"
    jan, feb = Batch("yellow", 2023, 1), Batch("yellow", 2023, 2)
    silver_store.replace_batch(spark, _trips(spark, 1, 3), root, jan)
    silver_store.replace_batch(spark, _trips(spark, 2, 4), root, feb)
    silver_store.replace_batch(spark, _trips(spark, 1, 0), root, jan)
    assert silver_store.read_batch(spark, root, jan).count() == 0
    assert silver_store.read_batch(spark, root, feb).count() == 4


def test_reload_leaves_other_partitions_files_alone_and_deletes_nothing(spark):
    root = run_folder(spark, "untouched")
    for month in (1, 2):
        _land(spark, f"{root}/raw", month, _trips(spark, month, 5))
    load_silver_files(spark, f"{root}/raw", f"{root}/silver", ("yellow",), (2023,), (1, 2), RUN_TS)
    load_gold(spark, f"{root}/silver", f"{root}/gold", ("yellow",), months=(1, 2), run_ts=RUN_TS)
    files = Files(spark)
    feb = gold_store.partition_folder(spark, f"{root}/gold", ("yellow", 2023, 2))
    before = {f: files.modified_ms(f) for f in files.data_files(feb)}

    # A new version of January without its first trip, and with new amounts.
    jan = _trips(spark, 1, 5, amount=50.0).where(F.col("total_amount") > 50.0)
    silver_store.replace_batch(
        spark, jan.withColumn("dt_ingestion_utc", F.lit("x")), f"{root}/silver", Batch("yellow", 2023, 1)
    )
    later = datetime(2023, 7, 2, tzinfo=timezone.utc)
    load_gold(spark, f"{root}/silver", f"{root}/gold", ("yellow",), months=(1,), run_ts=later)

    after = {f: files.modified_ms(f) for f in files.data_files(feb)}
    assert before == after
    gold = gold_store.read(spark, f"{root}/gold").where(F.month("pickup_datetime") == 1)
    rows = sorted((r.total_amount, r.dt_update_table_utc) for r in gold.collect())
    assert rows == [(10.0, "2023-07-01 00:00:00")] + [(50.0 + i, "2023-07-02 00:00:00") for i in range(1, 5)]


def test_corrupt_raw_file_is_reported_failed_and_old_silver_survives(spark):
    root = run_folder(spark, "corrupt")
    for month in (1, 2):
        _land(spark, f"{root}/raw", month, _trips(spark, month, 3))
    load_silver_files(spark, f"{root}/raw", f"{root}/silver", ("yellow",), (2023,), (1, 2), RUN_TS)
    # Overwrite February's raw file with bytes that are not Parquet (made up for the test).
    with open(f"{root}/raw/{Batch('yellow', 2023, 2).raw_path}", "wb") as f:
        f.write(b"not a parquet file")
    report = load_silver_files(spark, f"{root}/raw", f"{root}/silver", ("yellow",), (2023,), (1, 2), RUN_TS)
    status = {r.batch_month: (r.status, r.row_count) for r in report.collect()}
    assert status == {1: ("loaded", 3), 2: ("failed", None)}
    assert silver_store.read_batch(spark, f"{root}/silver", Batch("yellow", 2023, 2)).count() == 3


def test_landed_files_are_stored_without_sorting_them(spark):
    root = run_folder(spark, "unsorted")
    for month in (1, 2):
        _land(spark, f"{root}/raw", month, _trips(spark, month, 3))
    runs, bus = spark._jsparkSession.sharedState().statusStore(), spark.sparkContext._jsc.sc().listenerBus()
    bus.waitUntilEmpty()
    latest = max((runs.executionsList().apply(i).executionId() for i in range(runs.executionsList().size())), default=-1)
    load_silver_files(spark, f"{root}/raw", f"{root}/silver", ("yellow",), (2023,), (1, 2), RUN_TS)
    bus.waitUntilEmpty()
    found = [runs.executionsList().apply(i) for i in range(runs.executionsList().size())]
    plans = [run.physicalPlanDescription() for run in found if run.executionId() > latest]
    writes = [plan for plan in plans if "WriteFiles" in plan]
    assert writes and not any("Sort" in plan for plan in writes)


def test_missing_batch_is_reported_and_others_load(spark):
    root = run_folder(spark, "missing")
    _land(spark, f"{root}/raw", 1, _trips(spark, 1, 2))
    report = load_silver_files(spark, f"{root}/raw", f"{root}/silver", ("yellow",), (2023,), (1, 2), RUN_TS)
    status = {r.batch_month: (r.status, r.row_count) for r in report.collect()}
    assert status == {1: ("loaded", 2), 2: ("missing", 0)}


def test_resume_redoes_only_listed_batches_in_stage_order(spark, data_dir):
    from triplake.plans.loads import resume
    from triplake.sources.tables import LakeTables

    root = run_folder(spark, "resume")
    tables = LakeTables(spark, f"{data_dir}/sf0.001")
    # A made-up restart plan: one silver batch and two gold batches to redo.
    plan = spark.createDataFrame(
        [
            ("raw_to_silver", "yellow", 2023, 2, "failed", 1, 1, 1),
            ("silver_to_gold", "yellow", 2023, 2, "running", 2, 1, 1),
            ("silver_to_gold", "green", 2023, 4, "missing", 3, 1, 1),
        ],
        "stage string, fleet string, batch_year int, batch_month int, last_status string, "
        "last_attempt_id bigint, last_request_id bigint, attempts bigint",
    )
    report = resume(spark, plan, tables, f"{root}/silver", f"{root}/gold", RUN_TS)
    got = {(r.stage, r.fleet, r.batch_month): r.status for r in report.collect()}
    assert got == {("silver", "yellow", 2): "loaded", ("gold", "yellow", 2): "loaded", ("gold", "green", 4): "missing"}
    stored = silver_store.stored_batches(
        spark, f"{root}/silver", [Batch("yellow", 2023, m) for m in (1, 2, 3)]
    )
    assert stored == [Batch("yellow", 2023, 2)]
    assert gold_store.read(spark, f"{root}/gold").count() > 0


def test_load_gold_can_refuse_a_partial_load(spark):
    import pytest

    from triplake.plans.loads import load_gold as load

    root = run_folder(spark, "raise")
    with pytest.raises(RuntimeError):
        load(spark, f"{root}/silver", f"{root}/gold", ("yellow",), months=(1,), run_ts=RUN_TS, on_error="raise")
    assert not gold_store.exists(spark, f"{root}/gold")


def test_reading_a_missing_raw_batch_is_reported(spark, data_dir):
    import pytest

    from triplake.sources.tables import LakeTables, MissingBatch, read_raw_batch

    tables = LakeTables(spark, f"{data_dir}/sf0.001")
    assert read_raw_batch(tables, Batch("yellow", 2023, 1)).count() > 0
    with pytest.raises(MissingBatch):
        read_raw_batch(tables, Batch("green", 2023, 4))


def _store_months(spark, silver_root, months):
    for month in months:
        df = _trips(spark, month, 3).withColumn("dt_ingestion_utc", F.lit("x"))
        silver_store.replace_batch(spark, df, silver_root, Batch("yellow", 2023, month))


def _damage(spark, silver_root, batch):
    """Overwrite a stored batch's files with bytes that are not Parquet (made up for the test)."""
    for path in Files(spark).data_files(silver_store.batch_folder(spark, silver_root, batch)):
        with open(path.replace("file:", "", 1), "wb") as f:
            f.write(b"not a parquet file")


def test_gold_load_passes_an_unreadable_batch_and_restarts_it_without_losing_corrections(spark):
    root = run_folder(spark, "recover")
    silver, gold = f"{root}/silver", f"{root}/gold"
    feb = Batch("yellow", 2023, 2)
    _store_months(spark, silver, (1, 2))
    # March sends February's first trip again with another amount.
    again = _trips(spark, 2, 1, amount=99.0).withColumn("dt_ingestion_utc", F.lit("x"))
    silver_store.replace_batch(spark, again, silver, Batch("yellow", 2023, 3))
    _damage(spark, silver, feb)

    first = load_gold(spark, silver, gold, ("yellow",), months=(1, 2, 3, 4), run_ts=RUN_TS)
    assert {r.batch_month: (r.status, r.row_count) for r in first.collect()} == {
        1: ("loaded", 3), 2: ("failed", None), 3: ("loaded", 1), 4: ("missing", 0),
    }
    assert gold_store.read(spark, gold).count() == 4

    _store_months(spark, silver, (2,))
    load_gold(spark, silver, gold, run_ts=RUN_TS, only=[feb], keep_corrections=True)
    amounts = gold_store.read(spark, gold).where(F.month("pickup_datetime") == 2).select("total_amount")
    assert sorted(r[0] for r in amounts.collect()) == [11.0, 12.0, 99.0]


def test_a_batch_without_rows_in_range_is_loaded_and_gold_may_start_empty(spark):
    root = run_folder(spark, "out-of-range")
    _store_months(spark, f"{root}/silver", (7,))
    for _ in range(2):
        report = load_gold(spark, f"{root}/silver", f"{root}/gold", ("yellow",), months=(7,), run_ts=RUN_TS)
        assert [(r.status, r.row_count) for r in report.collect()] == [("loaded", 0)]
    assert gold_store.read(spark, f"{root}/gold").count() == 0


def test_open_readers_and_earlier_versions_survive_an_upsert_until_they_are_vacuumed(spark):
    from datetime import timedelta

    from triplake.plans.maintenance import vacuum

    root = run_folder(spark, "versions")
    silver, gold = f"{root}/silver", f"{root}/gold"
    _store_months(spark, silver, (1, 2))
    load_gold(spark, silver, gold, ("yellow",), months=(1,), run_ts=RUN_TS)
    first, reader = gold_store.version(spark, gold), gold_store.read(spark, gold)
    more = _trips(spark, 1, 5, amount=50.0).withColumn("dt_ingestion_utc", F.lit("x"))
    silver_store.replace_batch(spark, more, silver, Batch("yellow", 2023, 1))
    load_gold(spark, silver, gold, ("yellow",), months=(1, 2), run_ts=RUN_TS)
    assert reader.count() == 3 and gold_store.read(spark, gold, first).count() == 3
    assert gold_store.read(spark, gold).count() == 8

    assert vacuum(spark, {"gold": gold}).count() == 0  # nothing is past seven days
    removed = vacuum(spark, {"gold": gold}, timedelta(0)).collect()
    assert [(r.partition, r.removed) for r in removed] == [("fleet=yellow/pickup_year=2023/pickup_month=1", True)]
    assert gold_store.read(spark, gold).count() == 8


def test_a_fleet_without_a_table_does_not_stop_the_others(spark, data_dir):
    from triplake.plans.loads import load_silver
    from triplake.sources.tables import LakeTables

    root = run_folder(spark, "no-table")
    report = load_silver(spark, LakeTables(spark, f"{data_dir}/sf0.001"), f"{root}/silver", ("yellow", "boats"), months=(1,))
    assert {r.fleet: r.status for r in report.collect()} == {"yellow": "loaded", "boats": "missing"}
