"""Text statistics against a plain count; learned rules and scores on made-up documents."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from triplake.llm import gam, labelled, rules, textstats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> dict[str, int]:
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_distinct_words": len(set(words)),
        "n_doubled_words": sum(a == b for a, b in zip(words, words[1:])),
    }


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(st.sampled_from(list("aé# \n\t\x1c\xa0")), max_size=60)), max_size=6))
def test_counts_match_a_plain_count(texts):
    found = textstats.count(texts)
    for i, text in enumerate(texts):
        assert {k: found[k][i] for k in plain_counts(text)} == plain_counts(text)


def made_up_rows(count: int) -> list[tuple[int, str, int]]:
    """Documents made up for the test: good ones of varied words, bad ones that stutter or shout symbols."""
    dice = np.random.default_rng(1)
    rows = []
    for i in range(count):
        words = [f"w{n}" for n in dice.integers(0, 5000, 120)]
        if i % 4 == 0:
            words = [w for w in words[:20] for _ in range(6)] if i % 8 else [w + "###" for w in words]
        rows.append((i, " ".join(words), int(i % 4 != 0)))
    return rows


@pytest.fixture(scope="module")
def corpus(spark):
    rows = made_up_rows(400)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (3, None), (5, 1)], "doc_id long, quality int")
    return docs, labels


def test_rules_reject_bad_and_keep_good_documents_not_seen(corpus):
    docs, labels = corpus
    learned = rules.learn(labelled.training_shares(docs, labels.where("doc_id % 3 != 1")))
    assert learned
    judged = rules.judge(docs, learned).join(labels.where("doc_id % 3 = 1 and quality is not null"), "doc_id")
    assert {(r.quality, r.kept) for r in judged.collect()} == {(0, False), (1, True)}


def test_odd_rows_get_defined_verdicts(spark, corpus):
    learned = rules.learn(labelled.training_shares(*corpus))
    rows = [(1, None, "x"), (1, None, "x"), (2, "", "y"), (None, "a b", None), (4, "w " * 100_000, "z")]
    odd = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    found = rules.judge(odd, learned).collect()
    assert len(found) == 5 and all(r.base_failed and not r.kept for r in found)
    assert rules.judge(odd.limit(0), []).count() == 0
    assert rules.judge(odd, []).where("rejected_by is null").count() == 5


def test_nothing_is_learned_without_labels():
    empty = pd.DataFrame({n: [] for n in [*textstats.SHARES, "quality"]})
    assert rules.learn(empty) == []
    assert gam.fit(empty).score(pd.DataFrame({n: [1.0] for n in textstats.SHARES})).tolist() == [0.5]


def test_scores_separate_documents_not_seen(spark, corpus):
    docs, labels = corpus
    model = gam.fit(labelled.training_shares(docs, labels.where("doc_id % 3 != 1")))
    scored = gam.score(docs, model).join(labels.where("doc_id % 3 = 1 and quality is not null"), "doc_id").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.97
    odd = gam.score(spark.createDataFrame([(1, None), (None, ""), (3, "x")], "doc_id long, text string"), model)
    assert all(0 <= r.score <= 1 for r in odd.collect())


def test_pairs_catch_an_interaction():
    """A made-up label that depends on two shares only together."""
    dice = np.random.default_rng(2)
    rows = pd.DataFrame({n: dice.random(4000) for n in textstats.SHARES})
    rows["quality"] = ((rows.symbol_share > 0.5) ^ (rows.digit_share > 0.5)).astype(int)
    score = gam.fit(rows[:3000]).score(rows[3000:])
    assert ((score >= 0.5) == rows.quality[3000:]).mean() > 0.9
