"""Token files and WARC archives: exact round trips."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from triplake.llm import jobs, tokenfiles, warc


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=300), st.integers(1, 40))
def test_blocks_round_trip(ids, repeat):
    ids = np.array(ids * repeat, dtype=np.uint32)
    assert tokenfiles.unpack(tokenfiles.pack(ids)).tolist() == ids.tolist()


def test_token_files_hold_the_library_ids(spark, tmp_path):
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read()
    texts = ["Some text.", None, "", "a  b   c \n\n d", "x " * 70_000, "é東 <|endoftext|>", "same", "same"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "no id"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    tokenfiles.write(docs, f"{tmp_path}/ids", definition, end_id=2)
    found = sorted(tokenfiles.read(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    expected = sorted([-1 if i is None else i, *tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows)
    got = [[-1 if r.doc_id is None else r.doc_id, *np.frombuffer(r.token_ids, "<u4").tolist()] for r in found]
    assert sorted(got) == expected and [g[0] for g in got] == sorted(g[0] for g in got)
    assert [r.start for r in found] == np.cumsum([0, *(len(g) - 1 for g in got)])[:-1].tolist()
    tokenfiles.write(docs.limit(0), f"{tmp_path}/none", definition, end_id=2)
    assert tokenfiles.read(spark, f"{tmp_path}/none").count() == 0


def test_token_index_covers_the_table(spark, data_dir):
    found = jobs.token_file_index(spark, f"{data_dir}/sf0.001").toPandas().sort_values("doc_id")
    assert len(found) == 200 and (found.start.diff()[1:] == found.n_tokens[:-1].to_numpy()).all()
    assert found.ids_crc32.between(0, 2**32 - 1).all() and zlib.crc32(b"") == 0


def test_archives_round_trip(spark, tmp_path):
    # Payloads made up for the test; two hold what looks like the beginning of a record.
    html = ["<p>é</p>", None, "", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 9, "x" * 5000, "<p>é</p>",
            "\r\n\r\nWARC/1.1\r\n", "東" * 3000, "x" * 5000]
    rows = [(9 - i, "http://made.up/a b\r\nX: y" if i % 2 else None, h) for i, h in enumerate(html)] + [(None, None, "x" * 5000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    warc.write(pages, f"{tmp_path}/w", segment_bytes=700)
    found = {r.page_id: r for r in warc.read(spark, f"{tmp_path}/w").collect()}
    assert len(found) == len(rows)
    for page_id, _, text in rows:
        payload = (text or "").encode()
        first = min((i for i, _, t in rows if i is not None and (t or "") == (text or "")), default=None)
        row = found[page_id]
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if page_id in (first, None):
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", first, None)
    assert warc.read_records(spark, f"{tmp_path}/w").where("type = 'continuation'").count() > 10


def test_records_may_end_anywhere_in_a_read_buffer(spark, tmp_path):
    """Archives are read 64 KB at a time; made-up addresses move the ends of records across these borders."""
    archive = b""
    for i in range(100, 160):
        record = lambda url: b"".join(warc.page_records(i, url, b"page", None)) + b"\r\n\r\n"
        border = (i - 99 << 16) + i - 130
        archive += record("u" * (border - len(archive) - len(record(""))))
        assert len(archive) == border
    archive += b"".join(r + b"\r\n\r\n" for i in range(160, 200) for r in warc.page_records(i, None, b"page", None))
    (tmp_path / "pages.gz").write_bytes(gzip.compress(archive))
    found = warc.read(spark, str(tmp_path)).collect()
    assert sorted((r.page_id, bytes(r.payload)) for r in found) == [(i, b"page") for i in range(100, 200)]


def test_lost_segments_are_noticed():
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nabc")
    with pytest.raises(ValueError, match="ends within a record"):
        list(warc.parse([b"", b"Content-Length: 9\r\n\r\nabc"]))
    with pytest.raises(ValueError, match="longer than its declared length"):
        list(warc.parse([b"", b"Content-Length: 3\r\n\r\nabc\r\n\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"]))


def test_archived_pages_cover_the_tables(spark, data_dir):
    for tables in ("sf0.001", "odd"):
        pages = spark.read.parquet(f"{data_dir}/{tables}/pages.parquet")
        assert jobs.archived_pages(spark, f"{data_dir}/{tables}").count() == pages.count()
