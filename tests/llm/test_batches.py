"""Rows grouped by key in bounded tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from triplake.llm.batches import packed_by, whole_groups, with_computed


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.binary(max_size=9)), max_size=40), st.integers(1, 30), st.integers(1, 9))
def test_tables_hold_whole_keys(rows, max_bytes, batch_rows):
    rows.sort(key=lambda row: row[0])
    table = pa.table({"key": pa.array([k for k, _ in rows], pa.int64()), "value": pa.array([v for _, v in rows], pa.binary())})
    found = [t.to_pylist() for t in whole_groups(table.to_batches(batch_rows), "key", "value", max_bytes)]
    assert [(r["key"], r["value"]) for part in found for r in part] == rows
    keys = [{r["key"] for r in part} for part in found]
    assert sum(map(len, keys)) == len(set().union(*keys))
    # A table ends at the first new key after the limit, or a slice later.
    for part in found:
        others = [len(r["value"]) for r in part if r["key"] != part[-1]["key"]]
        assert sum(others) <= 2 * max_bytes + 9


@given(st.lists(st.integers(0, 5), max_size=30))
def test_rows_are_packed_in_order(buckets):
    rows = np.arange(len(buckets), dtype="<u4")
    names, packed = packed_by(np.array(buckets, dtype=np.int64), rows)
    found = {int(n): np.frombuffer(p, "<u4").tolist() for n, p in zip(names, packed)}
    assert found == {b: [i for i, x in enumerate(buckets) if x == b] for b in set(buckets)}


def test_computed_columns_see_slices_of_the_size_asked_for(spark):
    df = spark.createDataFrame([(i, "x" * 100) for i in range(50)], "doc_id long, text string").coalesce(1)

    def compute(slices):
        for piece in slices:
            yield [pa.array([piece.num_rows] * piece.num_rows, pa.int64())]

    found = with_computed(df, "text", {"together": "long"}, compute, 1000).collect()
    assert len(found) == 50 and max(row.together for row in found) <= 11
