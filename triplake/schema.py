"""Names, types and defaults shared by every layer of the lake."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Fleets loaded by default, and the fleets that make up "all taxis" in the analyses.
DEFAULT_FLEETS = ("yellow", "green")
GOLD_FLEETS = ("yellow", "green", "fhv")
ALL_TAXI_FLEETS = ("yellow", "green")

# Pickup and dropoff column names as published per fleet; any other fleet uses the
# unprefixed names.
FLEET_TIME_COLUMNS = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
}
COMMON_TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")

# Source columns every batch needs before it may reach gold (besides the two times).
REQUIRED_MEASURES = ("VendorID", "passenger_count", "total_amount")

# Gold: one row per trip key within a fleet.
TRIP_KEY = ("fleet", "vendor_id", "pickup_datetime", "dropoff_datetime")
GOLD_PARTITIONS = ("fleet", "pickup_year", "pickup_month")
GOLD_MEASURES = ("vendor_id", "passenger_count", "total_amount", "pickup_datetime", "dropoff_datetime")
GOLD_COLUMNS = ("fleet",) + GOLD_MEASURES + ("dt_update_table_utc",)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("fleet", T.StringType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("dt_update_table_utc", T.StringType()),
    ]
)

INGESTION_STAMP = "dt_ingestion_utc"
UPDATE_STAMP = "dt_update_table_utc"

# Default pickup range of the gold load: [start, end).
DEFAULT_RANGE = ("2023-01-01 00:00:00", "2023-06-01 00:00:00")
DEFAULT_YEARS = (2023,)
DEFAULT_MONTHS = (1, 2, 3, 4, 5)

# Address of the public trip-file host used when a request gives none.
DEFAULT_BASE_URL = "https://trip-files.example.org/trip-data/"


def time_columns(fleet: str) -> tuple[str, str]:
    """Raw pickup and dropoff column names of a fleet."""
    return FLEET_TIME_COLUMNS.get(fleet, COMMON_TIME_COLUMNS)


def required_columns(fleet: str) -> tuple[str, ...]:
    """Columns a raw batch of ``fleet`` must have to be loaded into gold."""
    pickup, dropoff = time_columns(fleet)
    return REQUIRED_MEASURES[:1] + (pickup, dropoff) + REQUIRED_MEASURES[1:]


@dataclass(frozen=True)
class Batch:
    """One monthly source file of one fleet: the unit of landing and reloading."""

    fleet: str
    year: int
    month: int

    @property
    def month_str(self) -> str:
        return f"{self.month:02d}"

    @property
    def file_name(self) -> str:
        return f"{self.fleet}_tripdata_{self.year}-{self.month_str}.parquet"

    @property
    def raw_path(self) -> str:
        """Path of the batch's file relative to the raw root."""
        return f"{self.fleet}/{self.year}/{self.month_str}/{self.file_name}"


def batches(fleets, years=DEFAULT_YEARS, months=DEFAULT_MONTHS) -> list[Batch]:
    """Batches in load order: fleet, then year, then month, as listed."""
    return [Batch(f, int(y), int(m)) for f in fleets for y in years for m in months]
