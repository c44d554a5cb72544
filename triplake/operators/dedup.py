"""One row per key, chosen by an ordering: the deduplication behind gold and upserts.

Instead of numbering rows with a window, the survivor is the maximum of a struct whose
first fields are the ordering and whose remaining fields are the payload. That is an
ordinary grouped aggregate: Spark computes a partial maximum in every map task before
the shuffle, so a key that holds a large share of all rows (exact repeats, a hot NULL
key) shrinks to one row per task instead of landing whole on one reducer.

Struct comparison puts NULL below any value, so the maximum orders every field
descending with NULLs last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PICK = "__pick"


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per ``keys`` (NULL equal to NULL), the row greatest by ``order``.

    ``order`` lists columns compared in turn, each descending with NULLs last. Rows
    still tied must agree in every column for the result to be deterministic; the
    output keeps ``df``'s columns and order.

    Spark sorts for this aggregate and compares the first key's leading bytes before anything else. So times
    lead and texts, which often repeat, come last.
    """
    keys, kinds = list(keys), dict(df.dtypes)
    by_spread = sorted(keys, key=lambda k: (kinds[k] == "string", not kinds[k].startswith("timestamp")))
    payload = [c for c in df.columns if c not in keys and c not in order]
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)] + [F.col(c) for c in payload]
    picked = df.groupBy(*by_spread).agg(F.max(F.struct(*fields)).alias(_PICK))
    out = []
    for c in df.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in order:
            out.append(F.col(f"{_PICK}.o{list(order).index(c)}").alias(c))
        else:
            out.append(F.col(f"{_PICK}.{c}").alias(c))
    return picked.select(*out)
