"""Data-quality reports over raw batches and gold.

Each check returns a DataFrame report instead of failing or dropping rows. Counts over
whole tables are grouped aggregates; exact-repeat and key counts first collapse equal
rows with a partial aggregate, so heavily repeated rows never gather on one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.functions.timecols import pickup_month, pickup_year
from triplake.schema import required_columns as fleet_required
from triplake.sources.tables import batch_month, batch_year


def missing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Required names that ``df`` lacks, compared case-insensitively."""
    have = {c.lower() for c in df.columns}
    return [n for n in names if n.lower() not in have]


def required_columns_report(spark: SparkSession, fleets: Mapping[str, DataFrame]) -> DataFrame:
    """Per fleet and required column: whether the fleet's raw table has it.

    Reads only schemas (Parquet footers), never rows. ``passed_fleet`` tells whether the
    fleet has all of its required columns and may be loaded into gold.
    """
    rows = []
    for fleet, df in fleets.items():
        names = fleet_required(fleet)
        missing = set(missing_columns(df, names))
        for n in names:
            rows.append((fleet, n, n not in missing, not missing))
    schema = "fleet string, column_name string, present boolean, passed_fleet boolean"
    return spark.createDataFrame(rows, schema)


def not_null_report(
    df: DataFrame,
    required: Sequence[str] = ("pickup_datetime", "dropoff_datetime", "total_amount"),
    allowed: Sequence[str] = ("passenger_count",),
) -> DataFrame:
    """NULL count per column in one pass; required columns pass only without NULLs."""
    names = list(required) + list(allowed)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in names])
    long = counts.unpivot([], names, "column_name", "null_count")
    return long.select(
        "column_name",
        F.col("null_count").cast(T.LongType()).alias("null_count"),
        (F.col("column_name").isin(list(allowed)) | (F.col("null_count") == 0)).alias("passed"),
    )


def row_hash(columns: Sequence[str]) -> Column:
    """A 128-bit hash of whole rows, NULL equal to NULL only."""
    values = [F.col(f"`{c}`") for c in columns]
    nulls = [v.isNull() for v in values]
    return F.struct(F.xxhash64(*values, *nulls), F.xxhash64(F.lit(1), *nulls, *reversed(values)))


def batch_quality_profile(raw: DataFrame, fleet: str) -> DataFrame:
    """Counts of NULL, negative, zero, out-of-month, reversed and repeated rows per file.

    ``raw`` is a fleet's raw table with conformed time names. Rows are told apart by a 128-bit
    hash and carry one bit for each check, so the shuffle holds no whole rows.
    """
    p, d, n = F.col("pickup_datetime"), F.col("dropoff_datetime"), F.col("n")
    src = F.col("source_file")
    checks = {
        "null_pickup": p.isNull(),
        "null_dropoff": d.isNull(),
        "null_amount": F.col("total_amount").isNull(),
        "null_passengers": F.col("passenger_count").isNull(),
        "negative_amount": F.col("total_amount") < 0,
        "zero_passengers": F.col("passenger_count") == 0,
        "out_of_month": (F.year(p) != batch_year(src)) | (F.month(p) != batch_month(src)),
        "reversed": d < p,
    }
    bits = [F.when(cond, 1 << i).otherwise(0) for i, cond in enumerate(checks.values())]
    rows = raw.select("source_file", row_hash(raw.columns).alias("row"), reduce(Column.__add__, bits).alias("found"))
    different = rows.groupBy("source_file", "row", "found").agg(F.count(F.lit(1)).alias("n"))
    counts = [
        F.sum(F.when(F.col("found").bitwiseAND(1 << i) != 0, n).otherwise(0)).cast(T.LongType()).alias(name)
        for i, name in enumerate(checks)
    ]
    return different.groupBy(F.lit(fleet).alias("fleet"), "source_file").agg(
        F.sum(n).cast(T.LongType()).alias("rows"), *counts, F.sum(n - 1).cast(T.LongType()).alias("repeated")
    )


def late_rows_by_batch(
    raw: DataFrame, fleet: str, gold_first: tuple[int, int] = (2023, 1), gold_last: tuple[int, int] = (2023, 5)
) -> DataFrame:
    """Rows whose pickup month differs from their file's month, by file and pickup month."""
    p, src = F.col("pickup_datetime"), F.col("source_file")
    late = raw.where(
        p.isNotNull() & ((F.year(p) != batch_year(src)) | (F.month(p) != batch_month(src)))
    )
    ym = F.col("pickup_year") * 100 + F.col("pickup_month")
    return (
        late.groupBy(
            F.lit(fleet).alias("fleet"),
            "source_file",
            pickup_year(p).alias("pickup_year"),
            pickup_month(p).alias("pickup_month"),
        )
        .agg(F.count(F.lit(1)).alias("late_rows"))
        .withColumn(
            "in_gold_range",
            ym.between(gold_first[0] * 100 + gold_first[1], gold_last[0] * 100 + gold_last[1]),
        )
    )


def gold_key_audit(gold: DataFrame, key: Sequence[str] = ("vendor_id", "pickup_datetime", "dropoff_datetime")) -> DataFrame:
    """Per fleet: rows, distinct trip keys, repeated keys and rows with NULL key parts."""
    per_key = gold.groupBy("fleet", *key).agg(F.count(F.lit(1)).alias("n"))
    null_key = F.col("vendor_id").isNull() | F.col("dropoff_datetime").isNull()
    return (
        per_key.groupBy("fleet")
        .agg(
            F.sum("n").cast(T.LongType()).alias("rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.sum(F.when(null_key, F.col("n")).otherwise(0)).cast(T.LongType()).alias("null_key_rows"),
        )
        .withColumn("repeated_keys", F.col("rows") - F.col("distinct_keys"))
        .withColumn("passed", F.col("repeated_keys") == 0)
        .select("fleet", "rows", "distinct_keys", "repeated_keys", "null_key_rows", "passed")
    )


def trip_key_conflicts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Trip keys arriving with more than one distinct (passengers, amount) version.

    ``rows`` holds the key, ``passenger_count``, ``total_amount`` and ``source_file``. Versions and files are
    counted NULL-equal. Few keys conflict: those whose smallest and largest version differ are found first, and
    only their rows are counted.
    """
    version = F.struct("passenger_count", "total_amount")
    spread = (
        rows.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("total_amount").alias("min_amount"),
            F.max("total_amount").alias("max_amount"),
            F.min(version).alias("low"),
            F.max(version).alias("high"),
        )
        .where(~F.col("low").eqNullSafe(F.col("high")))
    )

    def same(a: str, b: str) -> list[Column]:
        return [F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in key]

    counted = (
        rows.alias("r")
        .join(spread.select(*key).alias("s"), same("r", "s"), "left_semi")
        .groupBy(*key)
        .agg(F.size(F.collect_set(version)).alias("versions"), F.size(F.collect_set("source_file")).alias("batches"))
    )
    return spread.alias("s").join(counted.alias("c"), same("s", "c")).select(
        *[F.col(f"s.{k}") for k in key], "rows", F.col("versions").cast("long"), F.col("batches").cast("long"), "min_amount", "max_amount"
    )


def cross_batch_resends(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys re-sent in a later file, per fleet and (earlier, later) pair of batches.

    ``rows`` holds ``fleet``, the key, ``batch`` ('YYYY-MM'), ``passenger_count`` and
    ``total_amount``. The set of versions a batch holds for a key is fingerprinted by two
    order-free hash sums, so comparing sets never collects them. Pairs are formed
    per key from its list of batches, which is bounded by the number of files.
    """
    versions = rows.select("fleet", *key, "batch", "passenger_count", "total_amount").distinct()
    vp, va = F.col("passenger_count"), F.col("total_amount")
    # 31-bit hashes: their sums cannot overflow a bigint (ANSI mode raises on overflow).
    h1 = F.pmod(F.xxhash64(vp, va, vp.isNull(), va.isNull()), F.lit(2147483647))
    h2 = F.pmod(F.hash(va, vp, va.isNull(), vp.isNull()).cast(T.LongType()), F.lit(2147483647))
    per_batch = versions.groupBy("fleet", *key, "batch").agg(
        F.struct(
            F.col("batch").alias("batch"),
            F.sum(h1).alias("h1"),
            F.sum(h2).alias("h2"),
            F.count(F.lit(1)).alias("n"),
        ).alias("v")
    )
    per_key = (
        per_batch.groupBy("fleet", *key)
        .agg(F.array_sort(F.collect_list("v")).alias("vs"))
        .where(F.size("vs") > 1)
    )
    pairs = per_key.select(
        "fleet",
        F.explode(
            F.flatten(
                F.transform(
                    "vs",
                    lambda a: F.transform(
                        F.filter("vs", lambda b: b["batch"] > a["batch"]),
                        lambda b: F.struct(
                            a["batch"].alias("earlier_batch"),
                            b["batch"].alias("later_batch"),
                            ((a["h1"] != b["h1"]) | (a["h2"] != b["h2"]) | (a["n"] != b["n"])).alias("changed"),
                        ),
                    ),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy("fleet", F.col("p.earlier_batch").alias("earlier_batch"), F.col("p.later_batch").alias("later_batch")).agg(
        F.count(F.lit(1)).alias("shared_keys"),
        F.count_if(F.col("p.changed")).alias("changed_keys"),
    )
