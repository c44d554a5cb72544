"""Ranked search against scores of all documents in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from triplake.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, k):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = []
    for item_id in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item_id for t in terms(text)}
        scores = []
        for doc_id, c in held:
            m = 10 + (90 * sum(c.values()) * n_docs // n_words if n_words else 0)
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in wanted if c[t]}
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items()), doc_id))
        found += [(item_id, i + 1, d, -s) for i, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(found)


def made_up_texts(dice, n, longest):
    """Texts made up for the test, from few common and many rare words."""
    common, rare = ["the", "Of", "é", "x1", "ZEBRA"], [f"w{i}" for i in range(200)]
    word = lambda: dice.choice(common if dice.random() < 0.6 else rare)
    return [dice.choice([" ", ", ", "\n-"]).join(word() for _ in range(dice.randint(0, longest))) for _ in range(n)]


@pytest.mark.parametrize("small", [False, True])
def test_ranks_match_all_scores(spark, monkeypatch, small):
    if small:  # several shards in a task and several passes
        monkeypatch.setattr(search, "SHARD_BYTES", 2000)
        monkeypatch.setattr(search, "SHARD_DOCS", 90)
    dice = random.Random(small)
    texts = made_up_texts(dice, 300, 60)
    rows = list(enumerate([*texts, None, "", "...", "the " * 5000, texts[3], texts[3]]))
    items = [(i, t) for i, t in enumerate([*made_up_texts(dice, 12, 30), None, "", "neverseen", "the"])] + [(3, "w7 w8")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = search.search(docs, asked, 10, pass_terms=50 if small else 10**6)
    assert sorted(tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()) == plain_search(rows, items, 10)


def test_blocks_and_strides_within_a_shard(monkeypatch):
    """Small blocks and strides, so that lists are skipped and rejected many times in one shard."""
    monkeypatch.setattr(search, "BLOCK", 4)
    monkeypatch.setattr(search, "STRIDE", 16)
    dice = random.Random(7)
    docs = list(enumerate(made_up_texts(dice, 400, 80)))
    items = list(enumerate(made_up_texts(dice, 30, 12)))
    held = [Counter(terms(text)) for _, text in docs]
    wanted = sorted({t for _, text in items for t in terms(text)})
    entries = np.array([(d, i, c[t]) for d, c in enumerate(held) for i, t in enumerate(wanted) if c[t]])
    lengths = np.array([sum(c.values()) for c in held])
    row = search.build_shard(lengths, pa.array(range(len(docs))), *entries.T, np.arange(len(wanted), dtype=np.uint64))
    shard = search.Shard(row, row["ids"].to_numpy(), row["n_docs"], row["n_words"])
    found = []
    for item_id, text in items:
        asked = [i for i in map(wanted.index, set(terms(text))) if np.any(entries[:, 1] == i)]
        weights = [math.floor(1000 * math.log((2 * row["n_docs"] + 2) / (2 * np.sum(entries[:, 1] == i) + 1))) for i in asked]
        best = search.Best(10)
        shard.search(np.searchsorted(shard.terms, np.array(asked, dtype=np.uint64)), np.array(weights, dtype=np.int64), best)
        found += [(item_id, i + 1, d, s) for i, (d, s) in enumerate(zip(best.ids.tolist(), best.scores.tolist()))]
    assert sorted(found) == plain_search(docs, items, 10)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (2, "a b", 2), (2, "a b", 3)], "doc_id long, text string, item_id int")
    asked = spark.createDataFrame([("q", "A"), (None, "b")], "item_id string, text string")
    found = search.search(docs, asked).orderBy("item_id", "rank").collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in found] == [(i, n, d) for i in (None, "q") for n, d in ((1, 2), (2, 2), (3, None))]
    assert search.search(docs.limit(0), asked).count() == 0
    assert search.search(docs, asked.limit(0)).count() == 0
