"""Byte-level BPE: texts to token ids and back, with the merging done by SQL in each task.

A text is cut into words by the split pattern. Words not met before in the task go to an
in-process DuckDB table with one row per token position, starting from single bytes. A
recursive query joins neighbouring tokens with the merge table and contracts, in every word,
the leftmost pair of lowest rank, until no word has a pair left. Decoding joins ids with the
vocabulary and concatenates the bytes by an ordered aggregate.

No shuffle is needed: every task works on the texts it reads and keeps a bounded cache of
encoded words.
"""

from __future__ import annotations

import base64
import heapq
import re
import uuid
from collections.abc import Callable, Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from triplake.llm.batches import with_computed

#: How a text is cut into words before merging; merges never cross words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded pieces, and words, that a task remembers; beyond that, only those of its latest texts.
CACHED_PIECES = 300_000
#: Longer words are merged with a heap: the recursive query takes quadratic time in a word's length, and 8 bits a position.
LONG_WORD = 256
PART_CHARS = 1 << 20
#: Text encoded, and ids decoded, at once: the queries take many times as much memory, in every worker process.
ENCODED_BYTES = 2 << 20
DECODED_BYTES = 1 << 20

_WORD = regex.compile(SPLIT_PATTERN)
_RUN_OF_SPACE = re.compile(r"(?<=\s) (?=\s|\Z)")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

# ``next`` holds the following token and, in its last 8 bits, that token's position. ``best`` holds the merged token,
# the position it takes and the position that goes.
_MERGE = """
WITH RECURSIVE state AS (
    SELECT 0 AS step, word, pos, token,
           lead(token * 256 + pos) OVER (PARTITION BY word ORDER BY pos) AS next
    FROM start
    UNION ALL
    SELECT step + 1, word, pos, token,
           lead(token * 256 + pos) OVER (PARTITION BY word ORDER BY pos)
    FROM (
        SELECT s.step, s.word, s.pos,
               CASE WHEN s.pos = (best >> 8) & 255 THEN best >> 16 ELSE s.token END AS token
        FROM state s
        JOIN (
            SELECT word, min(merged * 65536 + pos * 256 + (next & 255)) AS best
            FROM state JOIN merges ON pair = token * 4294967296 + (next >> 8) GROUP BY word
        ) USING (word)
        WHERE s.pos <> best & 255
    )
)
SELECT word, token
FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
ORDER BY word, pos
"""

_DECODE = """
SELECT doc, string_agg(piece, '' ORDER BY pos) AS text
FROM tokens JOIN vocabulary USING (token) GROUP BY doc ORDER BY doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters that can be encoded one by one."""
    start = 0
    while len(text) - start > size and (cut := _BETWEEN_WORDS.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def piece_keys(text: str) -> list[str]:
    """``text`` as pieces whose ids can be concatenated, each under its cache key.

    The key of " word" is "word", that of "word" without a leading space is "word ".
    Cutting at every space is right unless a longer run of white space surrounds it.
    """
    if not text:
        return []
    if _RUN_OF_SPACE.search(text):
        return [w[1:] if w[0] == " " and not w.endswith(" ") else w + " " for w in _WORD.findall(text)]
    if text[0] == " ":
        return text[1:].split(" ")
    keys = text.split(" ")
    keys[0] += " "
    return keys


def piece_of(key: str) -> str:
    return key[:-1] if key.endswith(" ") else " " + key


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word by the same rule as the query, with a heap of candidate pairs."""
    size = len(word)
    ends = list(range(1, size + 1))  # end of the token that starts here; 0 once absorbed
    before = list(range(-1, size - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(at: int) -> None:
        if at >= 0 and ends[at] < size and (rank := ranks.get(word[at : ends[ends[at]]])) is not None:
            heapq.heappush(heap, (rank, at, ends[ends[at]]))

    for at in range(size):
        offer(at)
    while heap:
        _, at, end = heapq.heappop(heap)
        middle = ends[at]
        if not middle or middle >= size or ends[middle] != end:
            continue  # one of its two tokens has changed since
        ends[at], ends[middle] = end, 0
        if end < size:
            before[end] = at
        offer(at)
        offer(before[at])
    out, at = [], 0
    while at < size:
        out.append(ranks[word[at : ends[at]]])
        at = ends[at]
    return out


class PieceCache:
    """Encodes texts piece by piece, remembering the pieces it has met."""

    def __init__(self):
        self.known: dict[str, bytes] = {}

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        raise NotImplementedError

    def texts(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if any(t and len(t) > PART_CHARS for t in texts):
            return [b"".join(self._texts([part])[0] for part in parts(t or "")) for t in texts]
        return self._texts(texts)

    def _texts(self, texts: list[str | None]) -> list[bytes]:
        keys = [piece_keys(t or "") for t in texts]
        met = set().union(*keys)
        new = [k for k in met if k not in self.known]
        if len(self.known) + len(new) > CACHED_PIECES:
            self.known = {k: self.known[k] for k in met if k in self.known}
        self.known.update(zip(new, self.encode_pieces([piece_of(k) for k in new])))
        known = self.known
        return [b"".join([known[k] for k in own]) for own in keys]


class Encoder(PieceCache):
    """Encodes with a merge table, by the recursive query."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.known_words: dict[str, bytes] = {}
        self.bytes_to_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs, merged = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append((left << 32) + right)
                    merged.append(rank)
        self.sql = _connect()
        table = pa.table({"pair": pa.array(pairs, pa.int64()), "merged": pa.array(merged, pa.int64())})
        self.sql.register("merge_rows", table)
        self.sql.execute("CREATE TABLE merges AS SELECT * FROM merge_rows")

    def words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        out = [b""] * len(words)
        short = []
        for i, word in enumerate(words):
            if word in self.ranks:
                out[i] = np.array([self.ranks[word]], dtype="<u4").tobytes()
            elif len(word) > LONG_WORD:
                out[i] = np.array(merge_long_word(word, self.ranks), dtype="<u4").tobytes()
            elif word:
                short.append(i)
        for first in range(0, len(short), 50_000):
            some = short[first : first + 50_000]
            sizes = np.array([len(words[i]) for i in some])
            token = self.bytes_to_ids[np.frombuffer(b"".join(words[i] for i in some), dtype=np.uint8)]
            pos = np.arange(len(token)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            start = pa.table({"word": np.repeat(np.arange(len(some)), sizes), "pos": pos, "token": token})
            self.sql.register("start", start)
            found = self.sql.execute(_MERGE).fetchnumpy()
            ids = found["token"].astype("<u4").tobytes()
            ends = (4 * np.cumsum(np.bincount(found["word"], minlength=len(some)))).tolist()
            for i, begin, end in zip(some, [0, *ends], ends):
                out[i] = ids[begin:end]
        return out

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Cut the pieces into words and merge each distinct word once."""
        cut = [_WORD.findall(piece) for piece in pieces]
        met = {w for words in cut for w in words}
        new = [w for w in met if w not in self.known_words]
        if len(self.known_words) + len(new) > CACHED_PIECES:
            self.known_words = {w: self.known_words[w] for w in met if w in self.known_words}
        self.known_words.update(zip(new, self.words([w.encode() for w in new])))
        ids = self.known_words
        return [ids[words[0]] if len(words) == 1 else b"".join([ids[w] for w in words]) for words in cut]


def _connect() -> duckdb.DuckDBPyConnection:
    return duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "preserve_insertion_order": False})


_MADE: dict[str, PieceCache] = {}


def reused(job: str, make: Callable[[], PieceCache]) -> PieceCache:
    """The encoder that an earlier task of ``job`` left in this worker process, or a new one."""
    if job not in _MADE:
        _MADE.clear()
        _MADE[job] = make()
    return _MADE[job]


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with column ``ids``: the tokens of ``text`` as little-endian unsigned 32-bit integers.

    Special tokens are ordinary text. A null or empty text has no tokens (an empty value).
    Repeated rows are encoded alike; other columns pass unchanged, except that one named
    ``ids`` is replaced. Texts of any length are encoded whole.
    """
    shared, job = df.sparkSession.sparkContext.broadcast(ranks), uuid.uuid4().hex

    def compute(slices: Iterable[pa.RecordBatch]):
        for piece in slices:
            encoder = reused(job, lambda: Encoder(shared.value))
            yield [pa.array(encoder.texts(piece.column(text).to_pylist()), pa.binary())]

    return with_computed(df, text, {ids: "binary"}, compute, ENCODED_BYTES)


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``df`` with column ``out``: the bytes that the tokens in ``ids`` stand for.

    The inverse of ``encode``. Null or empty ids give empty bytes. An id outside the
    vocabulary raises an error. A column named ``out`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def compute(slices: Iterable[pa.RecordBatch]):
        sql = None
        for piece in slices:
            if sql is None:
                sql = _connect()
                # One character per byte, so that the aggregate can join bytes as text.
                vocabulary = pa.table(
                    {"token": list(shared.value.values()), "piece": [t.decode("latin-1") for t in shared.value]}
                )
                sql.register("vocabulary_rows", vocabulary)
                sql.execute("CREATE TABLE vocabulary AS SELECT * FROM vocabulary_rows")
                last = max(shared.value.values())
            values = [v or b"" for v in piece.column(ids).to_pylist()]
            token = np.frombuffer(b"".join(values), dtype="<u4")
            if token.size and token.max() > last:
                raise ValueError(f"token id {token.max()} is not in the vocabulary")
            doc = np.repeat(np.arange(len(values)), [len(v) // 4 for v in values])
            sql.register("tokens", pa.table({"doc": doc, "pos": np.arange(len(token)), "token": token.astype(np.int64)}))
            found = dict(sql.execute(_DECODE).fetchall())
            yield [pa.array([found.get(i, "").encode("latin-1") for i in range(len(values))], pa.binary())]

    return with_computed(df, ids, {out: "binary"}, compute, DECODED_BYTES)
