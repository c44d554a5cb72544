"""Bounded Arrow batches for text work inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut so that ``column`` holds about ``max_bytes`` each.

    A single longer value makes a slice of its own; values are never cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        group = np.cumsum(np.asarray(sizes, dtype=np.int64)) // max_bytes
        starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            yield batch.slice(start, end - start)


def packed_by(bucket: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The different values of ``bucket`` and, for each, the bytes of its ``rows`` in order."""
    order = np.argsort(bucket, kind="stable")
    bucket, rows = bucket[order], rows[order]
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    return bucket[starts], [rows[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(rows)])]


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, column: str, max_bytes: int) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, as tables of whole keys with about ``max_bytes`` in ``column`` each.

    A key with more than that makes a table that ends with it.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for piece in slices(batches, column, max_bytes):
        if size >= max_bytes:
            other = np.flatnonzero(piece.column(key).to_numpy() != held[-1].column(key)[-1].as_py())
            same = int(other[0]) if len(other) else piece.num_rows
            held.append(piece.slice(0, same))
            if same == piece.num_rows:
                continue
            yield pa.Table.from_batches(held)
            held, size, piece = [], 0, piece.slice(same)
        held.append(piece)
        size += pc.sum(pc.binary_length(piece.column(column))).as_py() or 0
    if held:
        yield pa.Table.from_batches(held)


def with_computed(
    df: DataFrame, column: str, fields: dict[str, str], compute: Callable, max_bytes: int = SLICE_BYTES
) -> DataFrame:
    """``df`` with columns computed by ``compute(slices) -> iterator of column lists``.

    A slice holds about ``max_bytes`` of ``column``.
    ``fields`` maps new column names to Spark types. A column of ``df`` with one of these
    names is replaced. ``compute`` gets an iterator of bounded slices and yields, for each
    slice, the new columns in the order of ``fields``; it runs once per task, so it can keep
    state between slices.
    """
    kept = df.select([F.col(f"`{c}`") for c in df.columns if c not in fields])
    schema = T.StructType(list(kept.schema.fields))
    for name, kind in fields.items():
        schema.add(name, T.DataType.fromDDL(kind))

    def run(batches):
        current: list[pa.RecordBatch] = []

        def remembered():
            for piece in slices(batches, column, max_bytes):
                current.append(piece)
                yield piece

        for new in compute(remembered()):
            piece = current.pop()
            yield pa.RecordBatch.from_arrays([*piece.columns, *new], names=[*piece.schema.names, *fields])

    return kept.mapInArrow(run, schema)
