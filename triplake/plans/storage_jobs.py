"""Named jobs that store layers and read them back, one per load scenario.

Each job takes ``(spark, tables_dir)`` like those of ``plans.jobs``, stores silver and
gold in a fresh folder under the session's checkpoint root, and returns what the
stored tables hold afterwards, so the result reflects data really written and read.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.operators import audits, quality
from triplake.operators.transforms import conform, union_by_name
from triplake.plans import answers, jobs
from triplake.plans.jobs import JOB_RUN_TS
from triplake.operators.dedup import keep_latest
from triplake.plans.gold import BATCH_ORDER
from triplake.plans.loads import conformed_silver, load_gold, load_silver, replay_batch_by_batch
from triplake.plans.maintenance import vacuum
from triplake.plans.refresh import widen_range, withdraw
from triplake.schema import DEFAULT_FLEETS, DEFAULT_RANGE, GOLD_FLEETS, TRIP_KEY, Batch, batches
from triplake.sources import gold_store, silver_store
from triplake.sources.storage import run_folder
from triplake.sources.tables import LakeTables, read_raw_batch
from triplake.sources.views import register_gold_views

SECOND_RUN_TS = JOB_RUN_TS + timedelta(days=1)
#: Months of three gold loads, the later ones of which undo some corrections.
PARTIAL_LOADS = ((1, 2, 3, 4), (1, 5), (2,))


def _lake(spark: SparkSession, name: str) -> tuple[str, str]:
    root = run_folder(spark, name)
    return f"{root}/silver", f"{root}/gold"


def _silver(spark: SparkSession, tables_dir: str, silver_root: str, fleets=DEFAULT_FLEETS, months=(1, 2, 3, 4, 5)) -> DataFrame:
    return load_silver(spark, LakeTables(spark, tables_dir), silver_root, fleets, (2023,), months, JOB_RUN_TS)


def scan_raw_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of yellow 2023-01 with the columns the file carries."""
    return read_raw_batch(LakeTables(spark, tables_dir), Batch("yellow", 2023, 1))


def load_silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver yellow batches 2023-01..05 after the default raw-to-silver load."""
    silver_root, _ = _lake(spark, "load-silver")
    _silver(spark, tables_dir, silver_root)
    tagged = silver_store.read_tagged(spark, silver_root, batches(["yellow"]))
    return union_by_name([df.drop("fleet", "batch_year", "batch_month") for _, df in tagged])


def scan_silver_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored yellow and green batches conformed to common names, times uncut."""
    silver_root, _ = _lake(spark, "scan-silver")
    _silver(spark, tables_dir, silver_root)
    frames = []
    for b, df in silver_store.read_tagged(spark, silver_root, batches(DEFAULT_FLEETS)):
        c = conform(df, b.fleet)
        frames.append(
            c.select(
                "fleet",
                F.col("VendorID").cast("bigint").alias("vendor_id"),
                F.col("passenger_count").cast("double").alias("passenger_count"),
                F.col("total_amount").cast("double").alias("total_amount"),
                "pickup_datetime",
                "dropoff_datetime",
                "batch_year",
                "batch_month",
            )
        )
    return union_by_name(frames)


def _default_gold(spark: SparkSession, tables_dir: str, name: str, fleets=GOLD_FLEETS) -> tuple[str, DataFrame]:
    silver_root, gold_root = _lake(spark, name)
    silver_report = _silver(spark, tables_dir, silver_root, fleets)
    gold_report = load_gold(spark, silver_root, gold_root, fleets, run_ts=JOB_RUN_TS)
    return gold_root, silver_report.unionByName(gold_report)


def load_gold_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold after the default load of yellow, green and fhv, 2023-01..05, read back."""
    gold_root, _ = _default_gold(spark, tables_dir, "load-gold")
    return gold_store.read(spark, gold_root)


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and stage, what the default load did with it."""
    _, report = _default_gold(spark, tables_dir, "load-report")
    return report


def bootstrap_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold after loading yellow and green twice; the second load upserts."""
    silver_root, gold_root = _lake(spark, "bootstrap-gold")
    _silver(spark, tables_dir, silver_root)
    load_gold(spark, silver_root, gold_root, DEFAULT_FLEETS, run_ts=JOB_RUN_TS)
    load_gold(spark, silver_root, gold_root, DEFAULT_FLEETS, run_ts=SECOND_RUN_TS)
    return gold_store.read(spark, gold_root)


def gold_sql_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the ``all_taxis`` view over stored gold (yellow, then green)."""
    gold_root, _ = _default_gold(spark, tables_dir, "gold-views", DEFAULT_FLEETS)
    register_gold_views(spark, gold_root)
    return spark.table("all_taxis")


def reload_one_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold of yellow and green 2023-01..04, then yellow 2023-05 upserted alone."""
    silver_root, gold_root = _lake(spark, "reload-month")
    _silver(spark, tables_dir, silver_root)
    load_gold(spark, silver_root, gold_root, DEFAULT_FLEETS, months=(1, 2, 3, 4), run_ts=JOB_RUN_TS)
    load_gold(spark, silver_root, gold_root, ("yellow",), months=(5,), run_ts=SECOND_RUN_TS)
    return gold_store.read(spark, gold_root)


def gold_replay_batch_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rebuilt one batch at a time with plain-equality merges."""
    silver_root, gold_root = _lake(spark, "gold-replay")
    _silver(spark, tables_dir, silver_root)
    replay_batch_by_batch(spark, silver_root, gold_root, DEFAULT_FLEETS, run_ts=JOB_RUN_TS, null_safe=False)
    return gold_store.read(spark, gold_root).drop("dt_update_table_utc")


def gold_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct, repeated and NULL trip keys of gold as the default load stored it."""
    gold_root, _ = _default_gold(spark, tables_dir, "key-audit")
    return quality.gold_key_audit(gold_store.read(spark, gold_root))


def gold_time_travel(spark: SparkSession, tables_dir: str, audited: int = 2) -> DataFrame:
    """What run ``audited`` of three gold loads changed, read from the versions kept since."""
    silver_root, gold_root = _lake(spark, "time-travel")
    _silver(spark, tables_dir, silver_root)
    versions = [0]
    for months in PARTIAL_LOADS:
        load_gold(spark, silver_root, gold_root, DEFAULT_FLEETS, months=months, run_ts=JOB_RUN_TS)
        versions.append(gold_store.version(spark, gold_root))
    before, after = (gold_store.read(spark, gold_root, v) for v in versions[audited - 1 : audited + 1])
    return audits.version_changes(before, after)


def answers_after_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three stored answers before and after the June files bring late trips and corrections."""
    silver_root, gold_root = _lake(spark, "answers")
    answers_root = f"{gold_root}-answers"
    june = [Batch(fleet, 2023, 6) for fleet in DEFAULT_FLEETS]
    load_silver(spark, LakeTables(spark, tables_dir), silver_root, run_ts=JOB_RUN_TS, only=[*batches(DEFAULT_FLEETS), *june])
    load_gold(spark, silver_root, gold_root, DEFAULT_FLEETS, run_ts=JOB_RUN_TS)
    answers.count_answers(spark, gold_root, answers_root)
    before = answers.read_answers(spark, answers_root).withColumnRenamed("value", "value_before")
    load_gold(spark, silver_root, gold_root, run_ts=SECOND_RUN_TS, only=june)
    answers.update_answers(spark, gold_root, answers_root)
    after = answers.read_answers(spark, answers_root).withColumnRenamed("value", "value_after")
    return before.join(after, ["answer", "period"], "full").select("answer", "period", "value_before", "value_after")


def gold_drift_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which gold, after three partial loads, differs from a fresh load of the same silver."""
    silver_root, gold_root = _lake(spark, "drift")
    _silver(spark, tables_dir, silver_root)
    for months in PARTIAL_LOADS:
        load_gold(spark, silver_root, gold_root, DEFAULT_FLEETS, months=months, run_ts=JOB_RUN_TS)
    rows, _ = conformed_silver(spark, silver_root, batches(DEFAULT_FLEETS))
    fresh = keep_latest(rows, TRIP_KEY, BATCH_ORDER)
    return audits.hourly_drift(gold_store.read(spark, gold_root), fresh)


def withdraw_batch(spark: SparkSession, tables_dir: str, batch: Batch = Batch("yellow", 2023, 3)) -> DataFrame:
    """What each gold month loses when a wrongly published batch is taken back."""
    silver_root, gold_root = _lake(spark, "withdraw")
    _silver(spark, tables_dir, silver_root)
    load_gold(spark, silver_root, gold_root, DEFAULT_FLEETS, run_ts=JOB_RUN_TS)
    before = gold_store.read(spark, gold_root)
    withdraw(spark, silver_root, gold_root, batch, run_ts=SECOND_RUN_TS)
    changes = audits.monthly_changes(before, gold_store.read(spark, gold_root)).where("rows_before > 0")
    return changes.select(
        "fleet", "pickup_year", "pickup_month", "rows_before", "rows_after", "removed", "reverted", "cents_before", "cents_after"
    )


def widen_gold_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each gold month gains when its pickup range grows by a month on either side."""
    silver_root, gold_root = _lake(spark, "widen")
    old = batches(DEFAULT_FLEETS)
    wanted = [*old, *(Batch(f, y, m) for f in DEFAULT_FLEETS for y, m in ((2022, 12), (2023, 6)))]
    load_silver(spark, LakeTables(spark, tables_dir), silver_root, run_ts=JOB_RUN_TS, only=wanted)
    load_gold(spark, silver_root, gold_root, run_ts=JOB_RUN_TS, only=old)
    before, wide = gold_store.read(spark, gold_root), ("2022-12-01 00:00:00", "2023-07-01 00:00:00")
    widen_range(spark, silver_root, gold_root, wanted, DEFAULT_RANGE, wide, SECOND_RUN_TS)
    after = gold_store.read(spark, gold_root)

    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in TRIP_KEY]
    new = after.alias("a").join(before.alias("b"), same, "left_anti")
    rows, _ = conformed_silver(spark, silver_root, wanted, wide)
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"n.{k}")) for k in TRIP_KEY]
    winners = keep_latest(rows.alias("r").join(new.alias("n"), same, "left_semi"), TRIP_KEY, BATCH_ORDER)
    p, held = F.col("pickup_datetime"), F.struct("batch_year", "batch_month").between(F.struct(F.lit(2023), F.lit(1)), F.struct(F.lit(2023), F.lit(5)))
    months = ["fleet", F.year(p).cast("long").alias("pickup_year"), F.month(p).cast("long").alias("pickup_month")]
    recovered = winners.where(held).groupBy(*months).agg(F.count("*").alias("recovered"))
    keys = ["fleet", "pickup_year", "pickup_month"]
    found = audits.monthly_changes(before, after).join(recovered, keys, "left").fillna(0, ["recovered"])
    return found.select(*keys, "rows_before", "rows_after", "recovered", "cents_before", "cents_after")


def refund_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue after refunds per fleet and month; unmatched refunds get a table of their own."""
    root = run_folder(spark, "refunds")
    rows = union_by_name([jobs.different_rows(spark, tables_dir, f) for f in DEFAULT_FLEETS])
    audits.refund_pairs(rows).write.parquet(f"{root}/pairs")
    pairs = spark.read.parquet(f"{root}/pairs")
    unmatched = pairs.where("refunds > matched").withColumn("unmatched", F.col("refunds") - F.col("matched"))
    unmatched.drop("charges", "refunds", "matched").write.parquet(f"{root}/unmatched_refunds")
    return audits.monthly_refunds(pairs)


def quarantine_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the gold load drops for their pickup time, stored in their own table."""
    path = f"{run_folder(spark, 'quarantine')}/quarantine"
    jobs.quarantine_rows(spark, tables_dir).write.mode("errorifexists").partitionBy("fleet").parquet(path)
    return spark.read.parquet(path).select(
        "fleet", "source_file", "vendor_id", "passenger_count", "total_amount", "pickup_datetime", "dropoff_datetime", "reason"
    )


def vacuum_gold_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier versions that a reload left in silver and gold, removed and counted per layer.

    Loads yellow and green 2023-01..04, reloads silver 2023-04 and upserts yellow 2023-05,
    then removes all but the current version of both layers.
    """
    silver_root, gold_root = _lake(spark, "vacuum")
    _silver(spark, tables_dir, silver_root)
    load_gold(spark, silver_root, gold_root, DEFAULT_FLEETS, months=(1, 2, 3, 4), run_ts=JOB_RUN_TS)
    _silver(spark, tables_dir, silver_root, months=(4,))
    load_gold(spark, silver_root, gold_root, ("yellow",), months=(5,), run_ts=SECOND_RUN_TS)
    removed = vacuum(spark, {"silver": silver_root, "gold": gold_root}, retention=timedelta(0))
    return removed.groupBy("layer").agg(
        F.count_if("published").alias("old_partitions"),
        F.count_if("removed").alias("removed_partitions"),
        F.count_if(~F.col("published")).alias("unpublished_runs"),
    )
