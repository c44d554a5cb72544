"""Whole jobs over tables made up for the test, against answers in plain Python."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
import tiktoken

from tests.llm.test_jaccard import brute_force
from tests.llm.test_quality import made_up_rows, plain_counts
from tests.llm.test_repeats import plain_removal
from triplake.llm import bpe, jaccard, jobs, repeats


def made_up_documents() -> list[tuple[int, str | None]]:
    """Varied, stuttering, copied and edited texts; two lie right at the limits of the base rules."""
    texts = [text for _, text, _ in made_up_rows(60)]
    words = texts[1].split(" ")
    texts += [texts[1].upper(), texts[1], " ".join([*words[:60], "edited", *words[61:]]), "Own start. " + texts[2] + "\nown end"]
    fresh = [f"n{i}" for i in range(100)]
    texts += [" ".join(fresh[:19]), " ".join(fresh[:20]), None, "", " \n", "line one\nline two\nline one", "é東 <|endoftext|>"]
    repeated = [*fresh[:15], *fresh[:15]]  # 30 words in repeated windows
    texts += [" ".join([*repeated, *fresh[20:90]]), " ".join([*repeated, *fresh[20:89]])]
    return list(enumerate(texts, start=3))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """The folder of the tables and the texts by doc_id."""
    folder, rows = str(tmp_path_factory.mktemp("corpus")), made_up_documents()
    shuffled = random.Random(1).sample(rows, len(rows))
    spark.createDataFrame(shuffled, "doc_id long, text string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(n % 4 != 0)) for n, (i, _) in enumerate(rows[:60])]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, dict(rows)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def by_id(df) -> dict:
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_token_round_trip(spark, corpus, ranks):
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(jobs.token_round_trip(spark, corpus[0]))
    for doc_id, text in corpus[1].items():
        ids = np.array(library.encode_ordinary(text or ""), dtype="<u4")
        assert tuple(found[doc_id]) == (doc_id, len(ids), sha256(ids.tobytes()), sha256((text or "").encode()))


def test_token_file_index(spark, corpus):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    found, start = by_id(jobs.token_file_index(spark, corpus[0])), 0
    for doc_id, text in sorted(corpus[1].items()):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_judged_documents(spark, corpus):
    found = by_id(jobs.judged_documents(spark, corpus[0]))
    for doc_id, text in corpus[1].items():
        counts, row = plain_counts(text), found[doc_id]
        for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"):
            assert row[name] == counts[name]
        assert row.base_failed == (counts["n_words"] < 20 or 100 * counts["n_repeat_words"] > 30 * counts["n_words"])
        assert not (row.base_failed and row.kept)
    assert {found[i].base_failed for i in list(corpus[1])[-2:]} == {False, True}  # exactly 30 % and a little more


def test_exact_copies(spark, corpus):
    groups: dict[str, list[int]] = {}
    lower = {i: "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "") for i, text in corpus[1].items()}
    for doc_id, text in lower.items():
        groups.setdefault(text, []).append(doc_id)
    found = by_id(jobs.exact_copies(spark, corpus[0]))
    for doc_id, text in lower.items():
        row, group = found[doc_id], groups[text]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), doc_id == max(group))
        assert row.text_sha256 == sha256(text.encode())


@pytest.mark.parametrize("buckets", [4096, 3])
def test_near_copy_components(monkeypatch, spark, corpus, buckets):
    monkeypatch.setattr(jaccard, "BUCKETS", buckets)
    found = jobs.near_copy_components(spark, corpus[0]).collect()
    got = sorted((r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in found)
    assert got == brute_force(list(corpus[1].items()), 4, 85)


@pytest.mark.parametrize("buckets", [4096, 3])
def test_repeated_passages(monkeypatch, spark, corpus, buckets):
    monkeypatch.setattr(repeats, "BUCKETS", buckets)
    found = by_id(jobs.repeated_passages(spark, corpus[0]))
    texts = {i: (text or "").encode() for i, text in sorted(corpus[1].items())}
    for (doc_id, text), (kept, spans) in zip(texts.items(), plain_removal(list(texts.values()))):
        assert tuple(found[doc_id]) == (doc_id, len(text), len(text) - len(kept), spans, sha256(kept))


def test_quality_scores_never_learn_from_held_out_labels(spark, corpus, tmp_path):
    found = by_id(jobs.quality_scores(spark, corpus[0]))
    held_out = {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in corpus[1]}
    assert {i: r.held_out for i, r in found.items()} == held_out
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    # The same tables, with every held-out label turned round.
    labels = [(r.doc_id, 1 - r.quality if held_out[r.doc_id] else r.quality) for r in spark.read.parquet(f"{corpus[0]}/labels.parquet").collect()]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{corpus[0]}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    assert {i: r.score for i, r in by_id(jobs.quality_scores(spark, str(tmp_path))).items()} == {i: r.score for i, r in found.items()}
