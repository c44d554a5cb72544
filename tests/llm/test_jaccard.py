"""Near copies against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from triplake.llm import jaccard


def brute_force(rows, width, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        whole = [tuple(words)] if words else []
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or set(whole))
    linked = [
        [j for j, b in enumerate(sets) if i != j and a and b and 100 * len(a & b) >= percent * len(a | b)]
        for i, a in enumerate(sets)
    ]
    root = list(range(len(rows)))
    for _ in rows:
        root = [min([root[i], *(root[j] for j in linked[i])]) for i in range(len(rows))]
    smallest = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    return sorted((rows[i][0] or -1, len(sets[i]), smallest[root[i]] or -1, len(linked[i])) for i in range(len(rows)))


def made_up_texts(seed: int) -> list[str]:
    """Texts made up for the test: chains of edited copies that share a common opening line."""
    dice = random.Random(seed)
    word = lambda: dice.choice("abcdefgh") * dice.randint(1, 3)
    opening = " ".join(word() for _ in range(12))
    texts = []
    for _ in range(12):
        words = [word() + str(dice.randint(0, 99)) for _ in range(dice.randint(3, 90))]
        for _ in range(dice.randint(1, 12)):
            texts.append(f"{opening}\n{' '.join(words)}" if dice.random() < 0.8 else " ".join(words).upper())
            if dice.random() < 0.8:
                words[dice.randrange(len(words))] = word()
    return texts


@pytest.mark.parametrize(("width", "percent", "block"), [(4, 85, 10**6), (5, 80, 300)])
def test_components_match_all_pairs(spark, width, percent, block):
    texts = [*made_up_texts(width), None, "", "  \n", "one two", "ONE two", "one two three", "x " * 50, "x " * 60]
    rows = [(i + 1, t) for i, t in enumerate(texts)] + [(5, "a text that repeats an id"), (None, "one two"), (None, "q r")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = jaccard.near_copies(docs, width=width, percent=percent, block_shingles=block).collect()
    got = sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1, r.n_links) for r in found)
    assert got == brute_force(rows, width, percent)


def test_empty_table_and_odd_columns(spark):
    docs = spark.createDataFrame([(1, "a b c d e", 7), (2, "a b c d E", 8)], "doc_id long, text string, row int")
    assert {(r.component_id, r.kept) for r in jaccard.near_copies(docs).collect()} == {(1, True), (1, False)}
    assert jaccard.near_copies(docs.limit(0)).count() == 0


def test_links_count_once_if_a_block_is_empty(spark):
    """Pairs of made-up texts, each pair big enough for two blocks; some pairs share a block."""
    rows = [(2 * i + j, " ".join(f"w{i}x{k}" for k in range(60 + j))) for i in range(20) for j in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.n_links for r in jaccard.near_copies(docs, block_shingles=100).collect()} == {1}


def test_only_similar_sets_are_candidates():
    """Made-up sets of one index list: each is linked with an equally large one that shares 80 % of their union."""
    dice = np.random.default_rng(7)
    sets = []
    for size in (9, 45, 99, 180, 450, 900, 9000) * 20:
        values = np.unique(dice.integers(0, 1 << 64, size + size // 9, dtype=np.uint64))
        dice.shuffle(values)
        sets += [np.sort(values[:size]), np.sort(values[-size:])]
    entries = np.zeros(len(sets), dtype=jaccard.ENTRY)
    entries["token"], entries["node"], entries["size"] = 5, np.arange(len(sets)), [len(s) for s in sets]
    owner = np.repeat(np.arange(len(sets)), entries["size"])
    sketches = jaccard.sketches(owner, np.concatenate(sets), len(sets))
    entries["sketch"] = np.frombuffer(b"".join(sketches), dtype="<u8").reshape(len(sets), -1)
    edges = {tuple(e) for e in jaccard.candidate_edges(entries, 80).tolist()}
    wanted = {(i, i + 1) for i in range(0, len(sets), 2)}
    assert wanted <= edges
    assert len(edges) <= len(wanted) + 5


def test_texts_outside_candidate_groups_are_left_out_before_the_join(spark, monkeypatch):
    """Made-up texts with too many candidates to broadcast."""
    docs = spark.range(20_000).selectExpr("nullif(id, 7) AS doc_id", "'x' AS text")
    members = docs.where("doc_id IS NULL OR doc_id % 10 = 0").select("doc_id")
    near = [r.doc_id for r in jaccard.possible_members(docs, members, members.count()).collect()]
    assert {r.doc_id for r in members.collect()} <= set(near)
    assert len(near) < 4_000

    monkeypatch.setattr(jaccard, "BROADCAST_ROWS", 0)
    rows = [(i + 1, t) for i, t in enumerate(made_up_texts(3))] + [(None, "q r"), (None, "q r")]
    found = jaccard.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), width=4, percent=85).collect()
    got = sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1, r.n_links) for r in found)
    assert got == brute_force(rows, 4, 85)
