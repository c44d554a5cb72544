"""Zone scores against the exact solution of their equations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from triplake.operators.ranking import rank_zones


def test_scores_solve_the_equations(spark):
    """Made-up trips: most end in zone 3, and no trip starts in zone 9."""
    dice = random.Random(2)
    trips = [(dice.randint(1, 8), dice.choice([3, 3, 3, 9, dice.randint(1, 8)])) for _ in range(300)]
    found = {r.zone_id: r for r in rank_zones(spark.createDataFrame([*trips, (None, 1), (4, None)], "from_zone long, to_zone long")).collect()}
    zones = sorted({z for trip in trips for z in trip})
    moves = np.zeros((len(zones), len(zones)))
    for a, b in trips:
        moves[zones.index(b), zones.index(a)] += 1
    starts = moves.sum(axis=0)
    shares = np.where(starts > 0, moves / np.maximum(starts, 1), 1 / len(zones))
    exact = np.linalg.solve(np.eye(len(zones)) - 0.85 * shares, np.full(len(zones), 0.15 / len(zones)))
    assert [found[z].score for z in zones] == pytest.approx(exact, abs=1e-9) and len(found) == len(zones)
    assert [found[z].trips_from for z in zones] == starts.tolist()
    assert [found[z].trips_to for z in zones] == moves.sum(axis=1).tolist()


def test_no_trips(spark):
    assert rank_zones(spark.createDataFrame([], "from_zone long, to_zone long")).count() == 0
