"""Fixtures of the training-data tests: tokenizer files."""

from __future__ import annotations

import os

import pytest

from triplake.llm import bpe


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
