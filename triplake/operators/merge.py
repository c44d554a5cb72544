"""Keyed upserts of a source into a target, as DataFrame plans.

``MERGE ... WHEN MATCHED UPDATE * WHEN NOT MATCHED INSERT *`` with a source that is
unique on the key equals "union both sides, then keep the source row per key". The
plan is one grouped aggregate on the key (see ``dedup.keep_latest``): one shuffle of
target and source, with map-side combining, and no broadcast whose size grows with
the data. Writing the result back is ``sources.gold_store``'s job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.operators.dedup import keep_latest
from triplake.schema import TRIP_KEY

_ORIGIN = "__origin"


def _any_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = TRIP_KEY,
    null_safe: bool = True,
    source_order: Sequence[str] = (),
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``; nothing is deleted.

    A key in the source takes the source row (even when values are equal); a key only
    in the target keeps the target row. Without ``source_order`` the source must be
    unique on ``keys``; with it, the source row greatest by those columns (descending,
    NULLs last) wins, in the same aggregate as the merge, so source and target are
    shuffled once.

    With ``null_safe=False`` keys compare with plain equality, as a SQL merge does: a
    row with a NULL key part never matches, so such source rows are inserted next to any
    stored copies. The source is first reduced to one row per key (NULLs grouped).
    """
    cols = target.columns
    order = [c for c in source_order if c not in cols]
    if not null_safe and source_order:
        source = keep_latest(source.select(*cols, *order), keys, list(source_order))
    types = {f.name: f.dataType for f in source.schema.fields}
    target_side = target.withColumns({c: F.lit(None).cast(types[c]) for c in order}).withColumn(_ORIGIN, F.lit(0))
    both = target_side.unionByName(source.select(*cols, *order).withColumn(_ORIGIN, F.lit(1)))
    ranking = [_ORIGIN] + list(source_order)
    if null_safe:
        merged = keep_latest(both, keys, ranking)
    else:
        unmatched = both.where(_any_null(keys))
        merged = keep_latest(both.where(~_any_null(keys)), keys, ranking).unionByName(unmatched)
    return merged.select(*cols)


def change_summary(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    partition: dict[str, Column],
) -> DataFrame:
    """What a NULL-safe upsert of ``source`` does, per target partition.

    ``partition`` maps output names to expressions over the key columns (a row's
    partition must follow from its key). Gives ``inserted`` (source keys not in the
    target), ``updated`` (source keys also in the target), ``untouched`` (target keys
    not in the source), ``total_after`` and ``rewritten``.
    """
    flags = target.select(*keys, F.lit(1).alias("in_t"), F.lit(0).alias("in_s")).unionByName(
        source.select(*keys, F.lit(0).alias("in_t"), F.lit(1).alias("in_s"))
    )
    per_key = flags.groupBy(*keys).agg(F.max("in_t").alias("in_t"), F.max("in_s").alias("in_s"))
    counted = per_key.select(
        *[expr.alias(name) for name, expr in partition.items()],
        ((F.col("in_s") == 1) & (F.col("in_t") == 0)).cast(T.LongType()).alias("ins"),
        ((F.col("in_s") == 1) & (F.col("in_t") == 1)).cast(T.LongType()).alias("upd"),
        ((F.col("in_s") == 0) & (F.col("in_t") == 1)).cast(T.LongType()).alias("keep"),
    )
    return (
        counted.groupBy(*partition.keys())
        .agg(
            F.sum("ins").alias("inserted"),
            F.sum("upd").alias("updated"),
            F.sum("keep").alias("untouched"),
        )
        .withColumn("total_after", F.col("inserted") + F.col("updated") + F.col("untouched"))
        .withColumn("rewritten", (F.col("inserted") + F.col("updated")) > 0)
    )
