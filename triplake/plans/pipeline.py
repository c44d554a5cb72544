"""The whole lake run in order: land, silver, gold, then the four questions.

One call runs the three entry points for the chosen fleets, years and months and
returns their reports and the answers as DataFrames, read from the stored gold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.operators import analytics
from triplake.operators.transforms import union_by_name
from triplake.plans.loads import load_gold, load_silver_files
from triplake.schema import DEFAULT_BASE_URL, DEFAULT_FLEETS, DEFAULT_MONTHS, DEFAULT_YEARS
from triplake.sources import gold_store, manifest
from triplake.sources.landing import land_files
from triplake.sources.views import register_gold_views


@dataclass
class RunResult:
    landing: DataFrame
    silver: DataFrame
    gold: DataFrame
    monthly_avg_amount: DataFrame
    hourly_avg_passengers: DataFrame
    monthly_trip_volume: DataFrame
    top_trips_by_amount: DataFrame

    def answers(self) -> DataFrame:
        """The four answers in one long table: (answer, position, label, value)."""

        def long(df: DataFrame, name: str, label, value) -> DataFrame:
            return df.select(
                F.lit(name).alias("answer"),
                F.row_number().over(_order(df)).cast(T.IntegerType()).alias("position"),
                label.cast(T.StringType()).alias("label"),
                value.cast(T.DoubleType()).alias("value"),
            )

        return union_by_name(
            [
                long(self.monthly_avg_amount, "monthly_avg_amount", F.col("pickup_month"), F.col("avg_total_amount")),
                long(self.hourly_avg_passengers, "hourly_avg_passengers", F.col("pickup_hour"), F.col("avg_passengers")),
                long(
                    self.monthly_trip_volume,
                    "monthly_trip_volume",
                    F.format_string("%04d-%02d", F.col("pickup_year"), F.col("pickup_month")),
                    F.col("trip_count"),
                ),
                self.top_trips_by_amount.select(
                    F.lit("top_trips_by_amount").alias("answer"),
                    "position",
                    F.col("pickup_datetime").cast(T.StringType()).alias("label"),
                    F.col("total_amount").alias("value"),
                ),
            ]
        )


def _order(df: DataFrame):
    from pyspark.sql import Window

    if "avg_passengers" in df.columns:
        return Window.orderBy(F.col("avg_passengers").desc_nulls_last(), "pickup_hour")
    if "pickup_year" in df.columns:
        return Window.orderBy("pickup_year", "pickup_month")
    return Window.orderBy("pickup_month")


def requests_from_parameters(
    spark: SparkSession, fleets: Sequence[str], years: Sequence[int], months: Sequence[int], base_url: str
) -> DataFrame:
    """A one-row load request, as if typed, for the given parameters."""
    row = (1, "all", ",".join(fleets), ",".join(map(str, years)), ",".join(map(str, months)), base_url)
    return spark.createDataFrame(
        [row], "request_id bigint, stage string, types_text string, years_text string, months_text string, base_url string"
    )


def run(
    spark: SparkSession,
    listing: DataFrame,
    raw_root: str,
    silver_root: str,
    gold_root: str,
    fleets: Sequence[str] = DEFAULT_FLEETS,
    years: Sequence[int] = DEFAULT_YEARS,
    months: Sequence[int] = DEFAULT_MONTHS,
    base_url: str = DEFAULT_BASE_URL,
    mirrors: Mapping[str, str] | None = None,
    run_ts: datetime | None = None,
) -> RunResult:
    """Land the chosen files, load silver and gold, and answer the four questions."""
    run_ts = run_ts or datetime.now(timezone.utc)
    request = manifest.validate_requests(requests_from_parameters(spark, fleets, years, months, base_url))
    landed = land_files(manifest.probe(manifest.manifest(request), listing), raw_root, mirrors)
    silver = load_silver_files(spark, raw_root, silver_root, fleets, years, months, run_ts)
    gold = load_gold(spark, silver_root, gold_root, fleets, years, months, run_ts)
    register_gold_views(spark, gold_root)
    stored = gold_store.read(spark, gold_root)
    return RunResult(
        landing=landed,
        silver=silver,
        gold=gold,
        monthly_avg_amount=analytics.monthly_avg_amount(stored),
        hourly_avg_passengers=analytics.hourly_avg_passengers(stored),
        monthly_trip_volume=analytics.monthly_trip_volume(stored),
        top_trips_by_amount=analytics.top_trips_by_amount(stored),
    )
