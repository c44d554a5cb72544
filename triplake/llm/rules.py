"""Quality rules: fixed base limits, then a decision list learned from labelled documents.

Sequential covering learns one rule at a time. A rule is a conjunction of thresholds on
shares of a text (``textstats.SHARES``). It grows on two thirds of the rows, by the
condition with the most information gain, until it covers no good document; it is then
pruned on the other third. Rows it covers are set aside and the next rule is learned from
the rest. The list runs as one Spark ``CASE`` expression, so a reader can see, and change,
why a document is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm import textstats

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class Condition:
    """``share`` is above (or at most) ``limit``."""

    share: str
    above: bool
    limit: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.share].to_numpy()
        return values > self.limit if self.above else values <= self.limit

    def column(self) -> Column:
        value = textstats.share(self.share)
        return value > self.limit if self.above else value <= self.limit


@dataclass(frozen=True)
class Rule:
    """Reject a document for which every condition holds."""

    conditions: tuple[Condition, ...]

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        return np.logical_and.reduce([np.ones(len(rows), dtype=bool), *(c.holds(rows) for c in self.conditions)])


def learn(
    rows: pd.DataFrame, label: str = "quality", min_precision: float = 0.95, min_rows: int = 5, max_rules: int = 20
) -> list[Rule]:
    """Rules that find rows whose ``label`` is 0, in the order they apply.

    A rule is kept if at least ``min_precision`` of the rows it covers among those held back
    for pruning have label 0; the first that falls short ends the list. Without rows, or with
    one label only, the list is empty and nothing is rejected.
    """
    order = np.random.default_rng(0).permutation(len(rows))
    rows = rows.iloc[order]
    prune, grow = rows.iloc[::3], rows.drop(rows.index[::3])
    rules: list[Rule] = []
    while len(rules) < max_rules and (grow[label] == 0).sum() >= min_rows:
        rule = _prune(_grow(grow, label), prune, label)
        covered = rule.covers(prune)
        if not rule.conditions or not covered.any() or (prune[label][covered] == 0).mean() < min_precision:
            break
        rules.append(rule)
        grow, prune = grow[~rule.covers(grow)], prune[~covered]
    return rules


def _grow(rows: pd.DataFrame, label: str) -> Rule:
    conditions: list[Condition] = []
    while (rows[label] == 1).any() and len(conditions) < 6:
        bad = rows[label].to_numpy() == 0
        before = np.log2(bad.mean()) if bad.any() else 0.0
        best, best_gain = None, 1e-9
        for share in textstats.SHARES:
            values = rows[share].to_numpy()
            order = np.argsort(values, kind="stable")
            ordered, hits = values[order], np.cumsum(bad[order])
            cut = np.flatnonzero(ordered[1:] > ordered[:-1])
            for above in (False, True):
                found = hits[-1] - hits[cut] if above else hits[cut]
                size = len(rows) - cut - 1 if above else cut + 1
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(found > 0, found * (np.log2(found / size) - before), -1.0)
                if gain.size and gain.max() > best_gain:
                    at = int(gain.argmax())
                    best_gain = float(gain[at])
                    best = Condition(share, above, float((ordered[cut[at]] + ordered[cut[at] + 1]) / 2))
        if best is None:
            break
        conditions.append(best)
        rows = rows[best.holds(rows)]
    return Rule(tuple(conditions))


def _prune(rule: Rule, rows: pd.DataFrame, label: str) -> Rule:
    """The shortest leading part of the rule with the best (bad - good) / covered."""

    def worth(part: Rule) -> float:
        covered = rows[label][part.covers(rows)]
        return float(1 - 2 * covered.mean()) if len(covered) else -1.0

    shorter = [Rule(rule.conditions[:n]) for n in range(1, len(rule.conditions) + 1)]
    return max(shorter, key=worth, default=rule)


def verdict(rules: list[Rule]) -> Column:
    """Number of the first rule that rejects the document, from 1; null if none does."""
    number = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        holds = rule.conditions[0].column()
        for condition in rule.conditions[1:]:
            holds = holds & condition.column()
        number = F.when(holds, F.lit(i)).otherwise(number)
    return number


def judge(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """``docs`` with the counts of ``textstats``, ``base_failed``, ``rejected_by`` and ``kept``.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEAT_PERCENT`` % of
    them in repeated passages; so null and empty texts fail. ``rejected_by`` is the number of
    the first learned rule that holds, also for documents that fail the base limits. Columns
    with these names are replaced; repeated rows get equal verdicts.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        textstats.with_counts(docs, text)
        .withColumn("base_failed", failed)
        .withColumn("rejected_by", verdict(rules))
        .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
    )
