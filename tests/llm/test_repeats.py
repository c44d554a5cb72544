"""Repeated passages against a plain search over every string."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from triplake.llm import repeats
from triplake.llm.suffixes import repeated_strings


@settings(max_examples=200, deadline=None)
@given(st.lists(st.binary(max_size=14).map(lambda b: bytes(x % 2 for x in b)), min_size=1, max_size=6), st.integers(1, 6))
def test_repeated_strings_match_brute_force(texts, length):
    expected, shift = defaultdict(set), 0
    for text in texts:
        for i in range(len(text) - length + 1):
            expected[text[i : i + length]].add(shift + i)
        shift += len(text) + 1
    found = defaultdict(set)
    for place, group in zip(*repeated_strings(texts, length)):
        found[group].add(int(place))
    assert sorted(map(sorted, found.values())) == sorted(sorted(v) for v in expected.values() if len(v) > 1)


def plain_removal(texts: list[bytes]) -> list[tuple[bytes, int]]:
    seen, out = set(), []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - repeats.LENGTH + 1):
            string = text[i : i + repeats.LENGTH]
            if string in seen:
                gone[i : i + repeats.LENGTH] = b"\1" * repeats.LENGTH
            seen.add(string)
        spans = sum(b and not a for a, b in zip([0, *gone], gone))
        out.append((bytes(b for b, g in zip(text, gone) if not g), spans))
    return out


def made_up_texts(seed: int) -> list[str]:
    """Texts made up for the test: fresh words mixed with shared, edited and stuttering passages."""
    dice = random.Random(seed)
    fresh = lambda n: "".join(dice.choice("abcdefghijé \n") for _ in range(n))
    shared = [fresh(dice.choice([60, 99, 100, 101, 130, 400])) for _ in range(8)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(dice.randint(0, 5)):
            kind = dice.random()
            passage = dice.choice(shared)
            if kind < 0.3:
                passage = fresh(dice.randint(1, 200))
            elif kind < 0.5:
                cut = dice.randrange(len(passage))
                passage = passage[:cut] + "X" + passage[cut:]
            elif kind < 0.6:
                passage = dice.choice(["be ", "a", "stutter "]) * dice.randint(20, 150)
            parts.append(passage)
        texts.append("".join(parts))
    return [*texts, texts[3], texts[4], fresh(400) * 3]


def test_removal_matches_brute_force(spark):
    for seed in range(3):
        texts = made_up_texts(seed)
        rows = [(i - 5, t if t else None) for i, t in enumerate(texts)]
        random.Random(seed).shuffle(rows)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
        found = sorted(repeats.remove_repeats(docs).collect())
        expected = plain_removal([t.encode() for t in texts])
        assert [(bytes(r.kept), len(r.removed)) for r in found] == expected
        assert [r.n_bytes for r in found] == [len(t.encode()) for t in texts]


def test_long_texts_are_cut_into_parts(monkeypatch, spark):
    monkeypatch.setattr(repeats, "PART", 150)
    text = made_up_texts(7)[-1].encode()
    rows = repeats.runs([1], [0], [text])
    assert (rows["count"].astype(int) % repeats.TWICE).sum() == len(text) - repeats.LENGTH + 1


@settings(max_examples=100, deadline=None)
@given(st.integers(1, 90), st.integers(0, 90), st.integers(0, 2**32))
def test_runs_that_repeat_a_string_are_marked(period, more, seed):
    """Made-up text with one stretch that repeats itself after ``period`` bytes."""
    dice = random.Random(seed)
    fresh = lambda n: bytes(dice.randrange(256) for _ in range(n))
    unit = fresh(period)
    text = fresh(150) + (unit * 200)[: repeats.LENGTH + period + more] + fresh(150)
    rows = repeats.runs([1], [0], [text])
    for row in rows:
        start, count = int(row["start"]), int(row["count"]) % repeats.TWICE
        strings = [text[i : i + repeats.LENGTH] for i in range(start, start + count)]
        assert len(set(strings)) == count or row["count"] >= repeats.TWICE
    assert (rows["count"] < repeats.TWICE).sum() >= 2


def test_repeated_and_null_ids(spark):
    long = "".join(chr(97 + i * i % 26) + str(i) for i in range(60))
    rows = [(1, long, 1), (1, long, 2), (None, long, 3), (1, "short", 4), (2, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, marks int")
    found = sorted((r.doc_id or 9, len(r.kept)) for r in repeats.remove_repeats(docs).collect())
    assert found == [(1, 5), (1, len(long)), (1, len(long)), (2, 0), (9, 0)]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_repeated_rows_keep_long_texts(spark):
    """Copies of a row start at different places of a task's batch, so their long texts are cut into other parts."""
    dice = random.Random(5)
    texts = ["".join(dice.choices("abcdefghij \n", k=repeats.PART + 1000 * i)) for i in range(4)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts) for _ in range(3)], "doc_id long, text string")
    found = repeats.remove_repeats(docs.coalesce(1)).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in found) == [(i, t) for i, t in enumerate(texts) for _ in range(3)]


def test_a_run_given_twice_counts_once():
    run = (1, 2, 3, 0, 5, 77)
    rows, first = repeats.in_order(np.array([run, (*run[:5], 77 + repeats.TWICE)], dtype=repeats.RUN))
    assert len(rows) == 1 and first.all()
