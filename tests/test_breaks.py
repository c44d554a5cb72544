"""Fare breaks against all ways to cut a short series, and planted in made-up trips."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np

from triplake.operators.breaks import fare_breaks, segment_ends


def plain_ends(values):
    n = len(values)
    price = 1.5 * np.mean(np.diff(values) ** 2) * math.log(n) if n > 1 else 0
    ways = []
    for k in range(n):
        for breaks in itertools.combinations(range(1, n), k):
            ends = [*breaks, n]
            parts = [values[a:b] for a, b in zip([0, *ends], ends)]
            ways.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + k * price, 6), k, ends))
    return min(ways)[2]


def test_matches_all_ways_to_cut():
    dice = random.Random(4)
    for _ in range(150):
        level, values = 10, []
        for _ in range(dice.randint(1, 9)):
            level = level if dice.random() < 0.7 else dice.choice([10, 14, 30])
            values.append(level + dice.choice([0, 0, 0.5, 1]))
        assert segment_ends(np.array(values, dtype=float)) == plain_ends(np.array(values, dtype=float)), values


def test_planted_break_is_found(spark):
    """Zone 1 gets dearer on its 21st day; zone 2 stays as it is. One huge fare a day changes nothing."""
    start, rows = dt.datetime(2023, 3, 1, 8), []
    for day, zone, i in itertools.product(range(40), (1, 2), range(5)):
        at = start + dt.timedelta(days=day, minutes=i)
        fare = 10.0 + (i + day) % 3 + (6 if zone == 1 and day >= 20 else 0) if i else 900.0
        rows += [(1, at, at, zone, 7, fare)] * (1 + i % 2)
    trips = spark.createDataFrame(
        rows, "vendor_id long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_zone long, dropoff_zone long, fare_amount double"
    )
    found = {(r.pickup_zone, r.first_date.isoformat(), r.days) for r in fare_breaks(trips).collect()}
    assert found == {(1, "2023-03-01", 20), (1, "2023-03-21", 20), (2, "2023-03-01", 40)}
    assert fare_breaks(trips.limit(0)).count() == 0
