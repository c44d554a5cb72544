"""Days on which the usual fare of a zone shifted for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = "pickup_zone long, first_date date, last_date date, days long, level double"


def segment_ends(values: np.ndarray) -> list[int]:
    """Where the segments of a series end (exclusive), so that squared distances from their means are least.

    Every segment after the first costs 3 v ln(n), where v is half the mean squared step between neighbours.
    Of equal sums the one with fewer segments counts, then the one with earlier breaks.
    """
    n = len(values)
    if n < 2 or not np.ptp(values):
        return [n]
    price = 1.5 * np.mean(np.diff(values) ** 2) * np.log(n)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (centred, centred**2))
    cost, parts, following = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[n] = -price  # the last segment has no break behind it
    for i in range(n - 1, -1, -1):
        end = np.arange(i + 1, n + 1)
        total = squares[end] - squares[i] - (sums[end] - sums[i]) ** 2 / (end - i) + price + cost[end]
        best = end[total <= total.min() + 1e-9 * (1 + squares[n])]
        following[i] = best[np.argmin(parts[best])]
        cost[i], parts[i] = total[following[i] - i - 1], parts[following[i]] + 1
    ends = [int(following[0])]
    while ends[-1] < n:
        ends.append(int(following[ends[-1]]))
    return ends


def fare_breaks(trips: DataFrame) -> DataFrame:
    """Segments of successive days with one usual fare, for each pickup zone.

    ``trips`` has ``vendor_id``, ``pickup_datetime``, ``dropoff_datetime``, ``pickup_zone``, ``dropoff_zone`` and
    ``fare_amount``; equal rows count once. A day's fare is the median of its trips; days without a known fare are
    left out. Only the days of one zone, not its trips, meet in a task.
    """
    columns = ["vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_zone", "dropoff_zone", "fare_amount"]
    days = (
        trips.where("fare_amount is not null").select(columns).distinct()
        .groupBy("pickup_zone", F.to_date("pickup_datetime").alias("day"))
        .agg(F.median("fare_amount").alias("fare"))
    )

    def cut(zone: pd.DataFrame) -> pd.DataFrame:
        zone = zone.sort_values("day", ignore_index=True)
        ends = segment_ends(zone.fare.to_numpy())
        rows = [(zone.pickup_zone[a], zone.day[a], zone.day[b - 1], b - a, zone.fare[a:b].mean()) for a, b in zip([0, *ends], ends)]
        return pd.DataFrame(rows, columns=["pickup_zone", "first_date", "last_date", "days", "level"])

    return days.groupBy("pickup_zone").applyInPandas(cut, SEGMENTS)
