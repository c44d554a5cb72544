"""Labelled documents for fitting small models on the driver, in bounded number."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm import textstats

#: Most labelled rows a model is fitted on; the sample is chosen by a hash of doc_id.
TRAINING_ROWS = 20_000


def training_shares(
    docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = TRAINING_ROWS, text: str = "text"
) -> pd.DataFrame:
    """Shares of ``textstats.SHARES`` and column ``label`` for up to ``limit`` labelled documents.

    Rows without an id or label are left out; of repeated ids in ``labels`` the highest label
    counts. The chosen labels have at most ``limit`` rows, so they are broadcast and the
    documents are read without a shuffle.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    rows = docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")
    shares = [textstats.share(name).alias(name) for name in textstats.SHARES]
    found = textstats.with_counts(rows).select("doc_id", *shares, F.col("_label").alias(label)).toPandas()
    return found.sort_values(["doc_id", *textstats.SHARES], ignore_index=True)
