"""The corpus pipeline on a few made-up documents and on odd tables."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
import pytest

from triplake.llm import bpe


def test_stages_keep_clean_documents_and_their_columns(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    ids = None
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        before, ids = ids, Counter(r.doc_id for r in docs.select("doc_id").collect())
        assert ids and (before is None or set(ids) <= set(before))
        assert max(ids.values()) == 1 or name == "source mix"


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_tables(spark, data_dir, stage):
    tables = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet").selectExpr("*", "source as kept", "lang as n_words").limit(150)
    found = stage(spark, docs, tables)
    assert {"kept", "n_words"} <= set(found.columns) and found.count() > 0
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_result_decodes_to_texts(spark, data_dir, ranks):
    tables = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    found = bpe.decode(corpus_pipeline.run(spark, tables), ranks).collect()
    assert found and all(bytes(r.decoded).decode() == texts[r.doc_id] for r in found)
