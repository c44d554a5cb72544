"""Exact copies and source mixes against plain Python and SQL."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from triplake.llm import exact, jobs, mixing


def test_copies_match_brute_force(spark):
    long = "Lorem ipsum " * 40
    texts = ["A", "a", None, "", "É", "é", long, long.upper(), long[:-1], long + "x", "a" * 64, "a" * 65, "b"]
    rows = [(i, t, "x") for i, t in enumerate(texts * 2)] + [(3, "b", "y"), (None, "b", "z"), (None, "solo", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string").repartition(3)
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups["".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")].append(i)
    expected = sorted((i or -1, max(g, key=lambda x: x or -1) or -1, len(g)) for g in groups.values() for i in g)
    for size in (exact.BLOCK_BYTES, 16):
        found = exact.find_copies(docs, block_bytes=size).collect()
        assert sorted((r.doc_id or -1, r.keep_id or -1, r.group_size) for r in found) == expected
        assert sum(r.kept for r in found) == len(groups)
    assert exact.find_copies(docs.limit(0)).count() == 0


def test_codes_shared_by_two_contents_are_replaced(spark):
    """The first seed's code is the same for every block, so another seed must be taken."""
    docs = spark.createDataFrame([(1, "one"), (2, "two"), (3, "One")], "doc_id long, text string")

    def weak(block, seed):
        return exact.block_code(block if seed else F.lit(0), seed)

    found = {r.doc_id: r.keep_id for r in exact.find_copies(docs, code=weak).collect()}
    assert found == {1: 3, 2: 2, 3: 3}


def test_copies_match_sql(spark, data_dir):
    found = exact.find_copies(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")).toPandas()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/sf0.001/documents.parquet'")
    expected = con.sql(exact.COPIES_SQL).df()
    assert sorted(map(tuple, found.values.tolist())) == sorted(map(tuple, expected.values.tolist()))


def plain_targets(sizes: dict, weights: list) -> dict:
    """Share by weight, stop at twice the size, share the excess again until nothing is left over."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free = {}, set(order)
    while free:
        left = 1.5 * sum(sizes.values()) - sum(target.values())
        over = {s for s in free if left * weight[s] / sum(weight[x] for x in free) >= 2 * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        target |= {s: 2.0 * sizes[s] for s in over}
        free -= over
    return target


@pytest.mark.parametrize("words", [{"a": 900, "b": 40, None: 30, "z": 500}, {"a": 5}, {"a": 0, "b": 10}, {None: 0}])
def test_mix_meets_its_targets(spark, words):
    rows = []
    for source, count in words.items():
        sizes = [1 + i % 7 for i in range(count)] or [0]
        rows += [(len(rows) + i, "w " * n if n else None, source, 1) for i, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    found = mixing.plan_mix(docs).collect()
    assert len(found) == len(rows)
    size = {s: sum(len((t or "").split()) for _, t, x, _ in rows if x == s) for s in words}
    expected = plain_targets(size, [3, 1, 2])
    taken = defaultdict(int)
    source_of = {r[0]: r[2] for r in rows}
    for r in found:
        source = source_of[r.doc_id]
        assert r.target == pytest.approx(expected[source]) and r.source_size == size[source]
        assert 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - expected[s]) <= 14 for s in words)
    assert sorted(found) == sorted(mixing.plan_mix(docs.repartition(5)).collect())


def test_mix_of_an_empty_table(spark, data_dir):
    assert mixing.plan_mix(spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(0)).count() == 0
    assert jobs.source_mix(spark, f"{data_dir}/odd").count() > 0
