"""Quality classifier: a generalised additive model with pairwise interactions.

The score is a sum of lookup tables, one for each share of a text and one for each chosen
pair of shares, passed through the logistic function. Tables are learned by cyclic
boosting: in each round every feature in turn gets a shallow tree over its own bins, fitted
to what the model still gets wrong. Pairs whose joint bins explain most of the remaining
error get tables of their own in the same way. Scoring looks up bins and adds.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.llm import textstats

BINS = 32
PAIR_BINS = 8


@dataclass(frozen=True)
class Model:
    intercept: float
    edges: dict[str, np.ndarray]
    tables: dict[str, np.ndarray]
    pair_edges: dict[str, np.ndarray]
    pairs: dict[tuple[str, str], np.ndarray]

    def score(self, rows: pd.DataFrame) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(rows), self.intercept)
        for name, table in self.tables.items():
            total += table[np.searchsorted(self.edges[name], rows[name].to_numpy())]
        coarse = {n: np.searchsorted(e, rows[n].to_numpy()) for n, e in self.pair_edges.items()}
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins)) if len(values) else np.empty(0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Best step for each bin, constant over at most 2**depth runs of bins."""
    total, mass = gradient.sum(), weight.sum()
    if depth and len(gradient) > 1:
        left, left_mass = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = left**2 / (left_mass + 1) + (total - left) ** 2 / (mass - left_mass + 1)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > total**2 / (mass + 1) + 1e-9:
            return np.concatenate(
                [_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)]
            )
    return np.full(len(gradient), total / (mass + 1))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of the best tree that cuts both features of a pair once."""
    best, steps = 0.0, np.zeros_like(gradient)
    for i in range(1, gradient.shape[0]):
        for j in range(1, gradient.shape[1]):
            gain, found = 0.0, np.zeros_like(gradient)
            for rows in (slice(None, i), slice(i, None)):
                for cols in (slice(None, j), slice(j, None)):
                    g, w = gradient[rows, cols].sum(), weight[rows, cols].sum()
                    gain += g * g / (w + 1)
                    found[rows, cols] = g / (w + 1)
            if gain > best:
                best, steps = gain, found
    return best, steps


def fit(rows: pd.DataFrame, label: str = "quality", rounds: int = 150, rate: float = 0.2, pairs: int = 4) -> Model:
    """Fit the model to ``label`` (0 or 1) of ``rows``, which hold ``textstats.SHARES``.

    Without rows every score is 0.5.
    """
    names = list(textstats.SHARES)
    target = rows[label].to_numpy(dtype=float)
    mean = (target.sum() + 1) / (len(target) + 2)
    intercept = float(np.log(mean / (1 - mean)))
    total = np.full(len(rows), intercept)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return target - p, p * (1 - p)

    edges = {n: _edges(rows[n].to_numpy(), BINS) for n in names}
    bins = {n: np.searchsorted(edges[n], rows[n].to_numpy()) for n in names}
    tables = {n: np.zeros(len(edges[n]) + 1) for n in names}
    for _ in range(rounds):
        for n in names:
            gradient, weight = (np.bincount(bins[n], v, len(tables[n])) for v in residual())
            step = rate * _tree(gradient, weight, depth=2)
            tables[n] += step
            total += step[bins[n]]

    coarse_edges = {n: _edges(rows[n].to_numpy(), PAIR_BINS) for n in names}
    coarse = {n: np.searchsorted(coarse_edges[n], rows[n].to_numpy()) for n in names}

    def grids(a: str, b: str) -> list[np.ndarray]:
        shape = (len(coarse_edges[a]) + 1, len(coarse_edges[b]) + 1)
        cell = coarse[a] * shape[1] + coarse[b]
        return [np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in residual()]

    ranked = sorted(combinations(names, 2), key=lambda p: -_quadrants(*grids(*p))[0])
    joint = {p: np.zeros((len(coarse_edges[p[0]]) + 1, len(coarse_edges[p[1]]) + 1)) for p in ranked[:pairs]}
    for _ in range(rounds // 5):
        for (a, b), table in joint.items():
            step = rate * _quadrants(*grids(a, b))[1]
            table += step
            total += step[coarse[a], coarse[b]]
    return Model(intercept, edges, tables, {n: coarse_edges[n] for p in joint for n in p}, joint)


def score(docs: DataFrame, model: Model, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Every row is scored, null and empty texts as texts without words; equal texts get equal
    scores. Only the text is looked at.
    """
    found = textstats.with_counts(docs.select(*keep, F.col(text).alias("_text")), "_text")
    shares = found.select(*keep, *(textstats.share(n).alias(f"_{n}") for n in textstats.SHARES))
    schema = T.StructType([*shares.select(*keep).schema.fields, T.StructField("score", T.DoubleType())])

    def run(batches):
        for rows in batches:
            values = model.score(rows[[f"_{n}" for n in textstats.SHARES]].rename(columns=lambda c: c[1:]))
            yield rows[list(keep)].assign(score=values)

    return shares.mapInPandas(run, schema).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
