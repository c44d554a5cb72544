"""Language identification on made-up languages, and its weights against the kernel they stand for."""

from __future__ import annotations

import random

import numpy as np

from triplake.llm import languages

#: Syllables of languages made up for the test; they share some.
SYLLABLES = {
    "aa": ["ka", "to", "mi", "ne", "ra", "su"],
    "bb": ["ka", "sch", "ung", "über", "ei", "st"],
    "cc": ["ción", "to", "ña", "el", "que", "ra"],
}


def made_up_rows(dice, n):
    rows = []
    for i in range(n):
        lang = dice.choice(list(SYLLABLES))
        words = ["".join(dice.choices(SYLLABLES[lang], k=dice.randint(1, 4))) for _ in range(dice.randint(6, 60))]
        text = dice.choice([" ", ", "]).join(words)
        rows.append((i, text.upper() if dice.random() < 0.2 else text, lang))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up_rows(random.Random(1), 900)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit(docs.where("doc_id < 600"))
    found = languages.identify(docs.where("doc_id >= 600"), model).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_weights_stand_for_the_kernel(spark):
    """Scores are those of a regression on kernels with all texts, if all texts are landmarks."""
    rows = made_up_rows(random.Random(2), 60)
    model = languages.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))

    def grams(text):
        data = text.encode().translate(languages.FOLD)
        return {data[i : i + n] for n in (1, 2, 3) for i in range(len(data) - n + 1)}

    sets = [grams(text) for _, text, _ in rows]
    kernel = np.array([[len(a & b) / np.sqrt(len(a) * len(b)) for b in sets] for a in sets])
    target = np.array([[lang == name for name in model.languages] for _, _, lang in rows], dtype=float)
    fitted = kernel @ np.linalg.solve(kernel + languages.RIDGE * np.eye(len(rows)), target - target.mean(axis=0))
    expected = fitted + target.mean(axis=0)
    found = languages.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), model)
    for r in found.collect():
        assert r.lang_pred == model.languages[expected[r.doc_id].argmax()]
        assert abs(r.score - min(max(expected[r.doc_id].max(), 0), 1)) < 1e-3


def test_odd_rows(spark):
    rows = [*made_up_rows(random.Random(3), 50), (100, None, "aa"), (101, "", "bb"), (102, "12 ?!", None), (None, "ka", "cc"),
            (3, "kato", "aa"), (3, "kato", "aa"), (103, "ka to " * 100_000, None), (104, "\0ka\0", None), (105, "дом", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "lang AS score", "1 AS language")
    model = languages.fit(docs)
    found = {r.doc_id: r for r in languages.identify(docs, model).collect()}
    assert [(found[i].lang_pred, found[i].score) for i in (100, 101, 102)] == [("und", 0.0)] * 3
    assert found[103].lang_pred == "aa" and found[105].lang_pred in SYLLABLES
    nothing = languages.fit(docs.limit(0))
    assert {r.lang_pred for r in languages.identify(docs, nothing).collect()} == {"und"}
    assert languages.identify(docs.limit(0), model).count() == 0
