"""Audits of a load and of the trips behind it: what was dropped, refunded, changed or is out of date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.rounding import cents
from triplake.functions.timecols import cut_to_hour, ntz_literal, pickup_month, pickup_year
from triplake.operators.transforms import with_gold_partitions
from triplake.schema import DEFAULT_RANGE, TRIP_KEY

STAGES = {"ingest": "ingested_at", "raw_to_silver": "silver_at", "silver_to_gold": "gold_at"}


def load_reconciliation(rows: DataFrame, pickup_range: tuple[str, str] = DEFAULT_RANGE) -> DataFrame:
    """Per source file, where each of its rows went in a gold load, and the dollars that stayed.

    ``rows`` are conformed raw rows (``plans.gold.conformed_fleet``) without a range filter. A row is
    out of range, superseded by a later batch with its key, repeated within its file, or in gold.
    """
    pickup = F.col("pickup_datetime")
    in_range = (pickup >= ntz_literal(pickup_range[0])) & (pickup < ntz_literal(pickup_range[1]))
    files = rows.groupBy("fleet", "source_file").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(~F.coalesce(in_range, F.lit(False))).alias("out_of_range"),
        F.sum(cents(F.col("total_amount"))).alias("raw_cents"),
    )
    per_file = rows.where(in_range).groupBy(*TRIP_KEY, "batch_year", "batch_month", "source_file").agg(
        F.count("*").alias("n"), F.max("total_amount").alias("amount")
    )
    kept = per_file.groupBy(*TRIP_KEY).agg(
        F.max(F.struct("batch_year", "batch_month", "source_file", "n", "amount")).alias("kept")
    )
    stored = kept.groupBy("kept.source_file").agg(
        F.count("*").alias("in_gold"),
        F.sum(F.col("kept.n") - 1).alias("repeated"),
        F.sum(cents(F.col("kept.amount"))).alias("gold_cents"),
    )
    found = files.join(stored, "source_file", "left").fillna(0, ["in_gold", "repeated"])
    superseded = F.col("raw_rows") - F.col("out_of_range") - F.col("in_gold") - F.col("repeated")
    return found.select(
        "fleet", "source_file", "raw_rows", F.lit(0).cast("long").alias("rejected"), "out_of_range",
        superseded.alias("superseded"), "repeated", "in_gold", "raw_cents", "gold_cents",
    )


def rejected_files(raw: DataFrame, fleet: str) -> DataFrame:
    """The same report for a fleet that lacks a required column: all of its rows are rejected."""
    amount = cents(F.col("total_amount").cast("double")) if "total_amount" in raw.columns else F.lit(None).cast("long")
    none = F.lit(0).cast("long")
    return raw.groupBy(F.lit(fleet).alias("fleet"), "source_file").agg(
        F.count("*").alias("raw_rows"), F.count("*").alias("rejected"),
        *[F.max(none).alias(c) for c in ("out_of_range", "superseded", "repeated", "in_gold")],
        F.sum(amount).alias("raw_cents"), F.max(F.lit(None).cast("long")).alias("gold_cents"),
    )


def refund_pairs(rows: DataFrame) -> DataFrame:
    """Charges and refunds of each trip key and amount in cents, and how many of them match.

    ``rows`` are conformed raw rows, each different row of a file once. Of a key's charges only
    those in its latest file count, and likewise its refunds.
    """
    amount = cents(F.col("total_amount"))
    sides = rows.where(amount != 0).groupBy(
        *TRIP_KEY, "batch_year", "batch_month", (amount < 0).alias("refund"), F.abs(amount).alias("cents")
    ).agg(F.count("*").alias("n"))
    batch = F.struct("batch_year", "batch_month")
    latest = F.max(batch).over(Window.partitionBy(*TRIP_KEY, "refund"))
    current = sides.withColumn("current", batch == latest).where("current")
    pairs = current.groupBy(*TRIP_KEY, "cents").agg(
        F.sum(F.when(F.col("refund"), 0).otherwise(F.col("n"))).alias("charges"),
        F.sum(F.when(F.col("refund"), F.col("n")).otherwise(0)).alias("refunds"),
    )
    return pairs.withColumn("matched", F.least("charges", "refunds"))


def monthly_refunds(pairs: DataFrame) -> DataFrame:
    """Revenue after refunds per fleet and pickup month, from ``refund_pairs``."""
    p = F.col("pickup_datetime")

    def total(count: Column) -> Column:
        return F.sum(count * F.col("cents"))

    charged, refunded = total(F.col("charges")), total(F.col("refunds"))
    return pairs.groupBy("fleet", pickup_year(p).alias("pickup_year"), pickup_month(p).alias("pickup_month")).agg(
        F.sum("charges").alias("charges"),
        F.sum("refunds").alias("refunds"),
        F.sum("matched").alias("matched_refunds"),
        charged.alias("charged_cents"),
        refunded.alias("refunded_cents"),
        total(F.col("refunds") - F.col("matched")).alias("unmatched_cents"),
        (charged - refunded).alias("net_cents"),
    )


def peak_concurrent_trips(gold: DataFrame) -> DataFrame:
    """The most trips under way at once, per fleet and date on which a trip begins, and when first.

    Starts and ends are summed per second. Each date is scanned by itself, from the number of
    trips under way at midnight, which comes from the dates' sums; so no task holds a fleet.
    """
    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    trips = gold.where(end > start)
    begun = trips.select("fleet", start.alias("at"), F.lit(1).alias("change"), F.lit(1).alias("begins"))
    ended = trips.select("fleet", end.alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("begins"))
    seconds = begun.unionAll(ended).groupBy("fleet", F.to_date("at").alias("pickup_date"), "at").agg(
        F.sum("change").alias("change"), F.sum("begins").alias("begins")
    )
    days = seconds.groupBy("fleet", "pickup_date").agg(F.sum("change").alias("change"), F.sum("begins").alias("begins"))
    before = Window.partitionBy("fleet").orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, -1)
    midnight = days.select(
        "fleet", "pickup_date", F.col("pickup_date").cast("timestamp_ntz").alias("at"),
        F.coalesce(F.sum("change").over(before), F.lit(0)).alias("change"), "begins",
    ).where("begins > 0")
    events = seconds.select("fleet", "pickup_date", "at", "change").unionByName(midnight.drop("begins"))
    running = Window.partitionBy("fleet", "pickup_date").orderBy("at")  # both changes of midnight count at once
    counted = events.withColumn("trips", F.sum("change").over(running))
    peaks = counted.groupBy("fleet", "pickup_date").agg(
        F.max("trips").alias("peak_trips"), F.min_by("at", F.struct(-F.col("trips"), "at")).alias("peak_at")
    )
    return peaks.join(midnight.select("fleet", "pickup_date"), ["fleet", "pickup_date"], "left_semi")


def version_changes(before: DataFrame, after: DataFrame, values: Sequence[str] = ("passenger_count", "total_amount")) -> DataFrame:
    """Every trip key of two versions of gold with both versions' values and what changed."""
    both = before.withColumn("late", F.lit(False)).unionByName(after.withColumn("late", F.lit(True)))
    held = both.groupBy(*TRIP_KEY).agg(
        *[F.max(F.when(F.col("late") == late, F.struct(*values))).alias(n) for n, late in (("before", False), ("after", True))]
    )
    change = F.when(F.col("before").isNull(), "inserted").when(~F.col("before").eqNullSafe(F.col("after")), "changed")
    columns = [F.col(f"{side}.{v}").alias(f"{side}_{v}") for side in ("before", "after") for v in values]
    return held.select(*TRIP_KEY, *columns, change.otherwise("same").alias("change"))


def monthly_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What became of each gold month between two versions of gold.

    ``removed`` and ``inserted`` count trip keys that only one of them holds, ``reverted`` those whose passengers or
    amount differ. Cents are exact; NULL where no row has an amount.
    """
    both = before.withColumn("late", F.lit(False)).unionByName(after.withColumn("late", F.lit(True)))
    values = F.struct("passenger_count", "total_amount")
    held = with_gold_partitions(both).groupBy(*TRIP_KEY, "pickup_year", "pickup_month").agg(
        *[F.max(F.when(F.col("late") == late, values)).alias(n) for n, late in (("before", False), ("after", True))]
    )
    old, new = F.col("before"), F.col("after")
    return held.groupBy("fleet", F.col("pickup_year").cast("long"), F.col("pickup_month").cast("long")).agg(
        F.count(old).alias("rows_before"),
        F.count(new).alias("rows_after"),
        F.count_if(new.isNull()).alias("removed"),
        F.count_if(old.isNull()).alias("inserted"),
        F.count_if(old.isNotNull() & new.isNotNull() & (old != new)).alias("reverted"),
        F.sum(cents(F.col("before.total_amount"))).alias("cents_before"),
        F.sum(cents(F.col("after.total_amount"))).alias("cents_after"),
    )


def hourly_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Pickup hours of each fleet in which two versions of gold differ, and by how much.

    Each hour of either side is reduced to a digest that doesn't depend on the order of its rows. Only rows of
    hours whose digests differ are compared one by one, so equal tables are read once and never joined.
    """
    value = F.struct("passenger_count", "total_amount")

    def hours(rows: DataFrame) -> DataFrame:
        return rows.select(*TRIP_KEY, value.alias("v"), cut_to_hour(F.col("pickup_datetime")).alias("pickup_hour"))

    def digests(rows: DataFrame, side: str) -> DataFrame:
        # Parts that are NULL don't change a hash, so their places are hashed as well.
        parts = ["vendor_id", "dropoff_datetime", "v.passenger_count", "v.total_amount"]
        row = F.xxhash64("pickup_datetime", *parts, F.array(*(F.col(c).isNull() for c in parts)))
        total = F.sum(F.pmod(row, F.lit((1 << 31) - 1)))
        return rows.groupBy("fleet", "pickup_hour").agg(F.struct(F.count("*"), F.bit_xor(row), total).alias(side))

    a, b = hours(stored), hours(fresh)
    differ = digests(a, "a").join(digests(b, "b"), ["fleet", "pickup_hour"], "full").where(~F.col("a").eqNullSafe(F.col("b")))
    both = a.withColumn("late", F.lit(False)).unionByName(b.withColumn("late", F.lit(True)))
    near = both.join(differ.select("fleet", "pickup_hour"), ["fleet", "pickup_hour"], "left_semi")
    held = near.groupBy(*TRIP_KEY, "pickup_hour").agg(
        *[F.max(F.when(F.col("late") == late, F.col("v"))).alias(n) for n, late in (("stored", False), ("fresh", True))]
    )
    return held.groupBy("fleet", "pickup_hour").agg(
        F.count_if(~F.col("stored").eqNullSafe(F.col("fresh"))).alias("differing_trips"),
        F.count("stored").alias("stored_rows"),
        F.count("fresh").alias("fresh_rows"),
        F.sum(cents(F.col("stored.total_amount"))).alias("stored_cents"),
        F.sum(cents(F.col("fresh.total_amount"))).alias("fresh_cents"),
    )


def request_inputs(batches: DataFrame, run_log: DataFrame) -> DataFrame:
    """The earlier load that supplied what each request for silver or gold worked on, batch by batch.

    ``batches`` has ``request_id``, ``requested_at``, ``stage``, ``batch_seq``, ``fleet``, ``batch_year`` and
    ``batch_month``. The supplier is the batch's latest successful attempt in the stage before that had finished
    when the request was made; of attempts that finished together, the one with the larger number.

    Requests and attempts of one batch and day are matched in their own group, so a batch that is loaded all the
    time is spread over its days; what earlier days left is carried as one attempt a day.
    """
    before = F.when(F.col("stage") == "raw_to_silver", "ingest").when(F.col("stage") == "silver_to_gold", "raw_to_silver")
    batch = ["source", "fleet", "batch_year", "batch_month"]
    asked = batches.withColumn("source", before).where("source is not null").withColumn("at", F.col("requested_at"))
    supplied = run_log.where("status = 'success' and finished_at is not null").select(
        F.col("stage").alias("source"), *batch[1:], F.col("finished_at").alias("at"),
        F.struct("finished_at", "attempt_id", "request_id").alias("supplier"),
    )
    events = asked.withColumn("request", F.struct("request_id", "batch_seq", "stage")).select(*batch, "at", "request").unionByName(
        supplied, allowMissingColumns=True
    ).withColumn("day", F.to_date("at"))
    days = events.groupBy(*batch, "day").agg(F.max("supplier").alias("latest"))
    earlier = Window.partitionBy(*batch).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*batch, "day", F.max("latest").over(earlier).alias("carried"))
    # By default a window ordered by time takes in all events of the same time.
    within = Window.partitionBy(*batch, "day").orderBy("at")
    latest = events.withColumn("latest", F.max("supplier").over(within)).where("request is not null")
    found = latest.join(carried, [*batch, "day"]).withColumn("input", F.coalesce("latest", "carried"))
    return found.select(
        "request.request_id", "request.batch_seq", "request.stage", *batch[1:],
        F.col("input.attempt_id").alias("input_attempt_id"),
        F.col("input.request_id").alias("input_request_id"),
        F.col("input.finished_at").alias("input_finished_at"),
    )


def stale_batches(run_log: DataFrame, remote_files: DataFrame) -> DataFrame:
    """Batches whose file, or earlier layer, is newer than what was loaded from it.

    ``restart_stage`` is the first stage to run again. Only successful attempts count as loads.
    """
    def loaded(stage: str) -> Column:
        return F.max(F.when((F.col("status") == "success") & (F.col("stage") == stage), F.col("started_at")))

    loads = run_log.groupBy("fleet", "batch_year", "batch_month").agg(*[loaded(s).alias(c) for s, c in STAGES.items()])
    name = F.format_string("%s_tripdata_%04d-%02d.parquet", "fleet", "batch_year", "batch_month")
    files = remote_files.groupBy("file_name").agg(F.max("last_modified").alias("source_modified"))
    found = loads.withColumn("file_name", name).join(files, "file_name")
    restart, source = [], "source_modified"
    for stage, at in STAGES.items():
        restart.append(F.when(F.col(at).isNull() | (F.col(source) > F.col(at)), stage))
        source = at
    return found.select(
        "fleet", "batch_year", "batch_month", F.coalesce(*restart).alias("restart_stage"), "source_modified", *STAGES.values()
    ).where("restart_stage is not null")
