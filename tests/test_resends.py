"""Near-equal trips against all pairs compared in plain Python."""

from __future__ import annotations

import datetime as dt
import random

from triplake.operators.resends import near_equal_trips

START = dt.datetime(2023, 3, 1, 23, 59)
SCHEMA = "fleet string, vendor_id long, pickup_zone long, dropoff_zone long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"


def plain_groups(trips, seconds):
    trips = sorted({t for t in trips if t[4] and t[5]}, key=str)
    root = list(range(len(trips)))
    near = lambda a, b: a[:4] == b[:4] and all(abs((a[i] - b[i]).total_seconds()) <= seconds for i in (4, 5))
    for i, a in enumerate(trips):
        for j in range(i):
            if near(a, trips[j]) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    found = []
    for r in set(root):
        group = sorted((t for t, x in zip(trips, root) if x == r), key=lambda t: t[4:])
        if len(group) > 1:
            found.append((*group[0], max(t[4] for t in group), len(group)))
    return sorted(found, key=str)


def test_matches_all_pairs(spark):
    """Trips made up for the test: chains that differ in one or both times, far and near."""
    dice = random.Random(5)
    trips = []
    for _ in range(60):
        group = (dice.choice(["yellow", "green"]), dice.choice([1, None]), dice.randint(1, 2), 7)
        p, d = dice.randint(0, 400), dice.randint(0, 60)
        for _ in range(dice.randint(1, 9)):
            trips.append((*group, START + dt.timedelta(seconds=p), START + dt.timedelta(seconds=p + d)))
            p, d = p + dice.randint(0, 7), d + dice.randint(-7, 7)
    trips += [*trips[:5], (*trips[0][:5], None), (*trips[0][:4], None, START)]
    found = near_equal_trips(spark.createDataFrame(trips, SCHEMA)).collect()
    assert sorted((tuple(r) for r in found), key=str) == plain_groups(trips, 5)
    assert near_equal_trips(spark.createDataFrame([], SCHEMA)).count() == 0


def test_cells_meet_across_the_edges_of_blocks(spark):
    """One made-up trip sent again every five seconds for half an hour, dropoffs moving the other way."""
    step = dt.timedelta(seconds=5)
    trips = [("green", None, 1, 2, START + i * step, START + dt.timedelta(hours=2) - i * step) for i in range(360)]
    found = near_equal_trips(spark.createDataFrame(trips, SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(*trips[0], trips[-1][4], 360)]
