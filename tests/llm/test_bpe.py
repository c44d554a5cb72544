"""Token ids agree with the public tokenizer library and decode to the text's own bytes."""

from __future__ import annotations

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from triplake.llm import bpe

# Texts made up for the tests: odd white space, mixed scripts, markup of special tokens.
ODD = [
    "", " ", "  ", "a", " a", "a ", "a  b", "a   b", "a\n b", "a\n \n b", "\n\n  x \t y\r\n", "It's we'll I'D",
    "<|endoftext|> x", "naïve Straße 東京 12345 ½", "x y  z", "\x1c \x1d a\x85 b", "​ ᠎", "!!! ?",
    "a" * 3000, "ab" * 700 + " " * 300 + "z", "🙂👩‍👩‍👧 é é", "\0 a\0", "same text", "same text",
]


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.Encoder(ranks)


def ids(value: bytes) -> list[int]:
    return np.frombuffer(value, dtype="<u4").tolist()


def test_texts_match_the_library(encoder, reference):
    for text, found in zip(ODD, encoder.texts(ODD)):
        assert ids(found) == reference.encode_ordinary(text), text


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from(list(" \n\t abAB'ste1!é東")), max_size=40))
def test_generated_texts_match_the_library(encoder, reference, text):
    assert ids(encoder.texts([text])[0]) == reference.encode_ordinary(text)


def test_words_about_as_long_as_the_query_takes(encoder, reference):
    """Made-up words with positions up to the last that fits in 8 bits."""
    words = [("theoningsandre" * 20)[i : i + n] for i in range(14) for n in (250, 255, 256, 257)]
    assert bpe.LONG_WORD <= 256
    for word, found in zip(words, encoder.words([w.encode() for w in words])):
        assert ids(found) == reference.encode_ordinary(word)


def test_parts_of_a_long_text_encode_like_the_whole(encoder, reference):
    text = "Some words, 12 of them; \n and  odd   gaps. " * 50
    assert b"".join(encoder.texts([p])[0] for p in bpe.parts(text, 100)) == encoder.texts([text])[0]
    assert len(list(bpe.parts(text, 100))) > 10


def test_columns_round_trip(spark, ranks, reference):
    rows = [(i, t, "x") for i, t in enumerate([*ODD, None])]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    out = bpe.decode(bpe.encode(df, ranks), ranks)
    assert out.columns == ["doc_id", "text", "token_ids", "decoded"]
    for row in out.collect():
        assert ids(row.token_ids) == reference.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
    assert bpe.decode(bpe.encode(df.limit(0), ranks), ranks).count() == 0
