"""Deduplication and upserts against a brute-force computation on generated rows.

Rows are made up for the test; one key is made very hot (a third or more of all rows)
and key parts are often NULL, to exercise the map-side combining and NULL-safe grouping.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from triplake.operators.dedup import keep_latest
from triplake.operators.merge import upsert

HOT = ("yellow", 1, 10)
KEYS = ("fleet", "vendor_id", "minute")
SCHEMA = "fleet string, vendor_id bigint, minute bigint, batch int, total_amount double, passenger_count double"

values = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, -3.0]))
key = st.tuples(st.sampled_from(["yellow", "green"]), st.one_of(st.none(), st.integers(1, 2)), st.one_of(st.none(), st.integers(0, 3)))
row = st.tuples(key, st.integers(1, 3), values, values)


def _rows(draw_rows, hot_copies):
    hot = [(HOT, 2, 5.0, 1.0)] * hot_copies
    return [(*k, b, a, p) for k, b, a, p in draw_rows + hot]


def _latest(rows, origin_of=lambda r: 0):
    """Brute force: per key (None equal to None), the row greatest by (origin, batch, amount, passengers)."""

    def rank(r):
        return (origin_of(r),) + tuple((v is not None, v if v is not None else 0) for v in r[3:6])

    best = {}
    for r in rows:
        k = r[:3]
        if k not in best or rank(r) > rank(best[k]):
            best[k] = r
    return sorted(best.values(), key=repr)


def _collect(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=20, deadline=None)
@given(st.lists(row, max_size=40), st.integers(20, 60))
def test_keep_latest_matches_brute_force(spark, drawn, hot_copies):
    rows = _rows(drawn, hot_copies)
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = _collect(keep_latest(df, KEYS, ["batch", "total_amount", "passenger_count"]))
    assert got == _latest(rows)


@settings(max_examples=15, deadline=None)
@given(st.lists(row, max_size=30), st.lists(row, max_size=30), st.integers(10, 40))
def test_upsert_matches_brute_force(spark, target_rows, source_rows, hot_copies):
    target = _latest(_rows(target_rows, 1))
    source = _rows(source_rows, hot_copies)
    t = spark.createDataFrame(target, SCHEMA).drop("batch")
    s = spark.createDataFrame(source, SCHEMA)
    got = _collect(upsert(t, s, KEYS, null_safe=True, source_order=["batch", "total_amount", "passenger_count"]))
    tagged = [r + ("t",) for r in target] + [r + ("s",) for r in source]
    expect = [r[:3] + r[4:6] for r in _latest(tagged, origin_of=lambda r: r[6] == "s")]
    assert got == sorted(expect, key=repr)


def test_times_lead_the_sort_behind_the_aggregate(spark, capsys):
    rows = spark.createDataFrame([], "fleet string, vendor_id bigint, pickup timestamp_ntz, batch int")
    keep_latest(rows, ["fleet", "vendor_id", "pickup"], ["batch"]).explain()
    sorts = [line for line in capsys.readouterr().out.splitlines() if " Sort [" in line]
    assert sorts and all(" Sort [pickup#" in line for line in sorts)
