"""Removal of passages that occur earlier in the corpus, byte for byte.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier: in a document
before, or earlier in the same one. Strings never cross documents.

1. Every string of ``LENGTH`` bytes is keyed by the smallest hash among its short grams.
   Neighbouring strings mostly share their key, so a document becomes a list of runs. Equal
   strings have equal keys, wherever they stand.
2. Runs meet by key. A run whose content occurs earlier goes whole. Runs repeated within a
   task's batch are settled there, so a passage in a third of all documents reaches the
   shuffle once for each batch.
3. Where runs of one key differ in content, their common strings are found by a
   Burrows-Wheeler transform over these contents (``suffixes``).
4. The marks of each document are joined with its text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.batches import packed_by, slices, whole_groups, with_computed
from triplake.llm.shingles import mix
from triplake.llm.suffixes import repeated_strings
from triplake.llm.tables import Workspace

LENGTH = 100
GRAM = 24
STRINGS = LENGTH - GRAM + 1  # grams in a string, and the longest run
PART = 1 << 18
#: Runs are dealt to tasks in at least this many parts, and in more if a part would hold over MATCH_BYTES.
BUCKETS = 4096
#: Runs that a task matches at once.
MATCH_BYTES = 8 << 20
BROADCAST_ROWS = 500_000
CONTENT_BYTES = 4 << 20
#: Added to a run's count if it may repeat a string in itself.
TWICE = 128
#: A run: its key, a hash of its content, its document, its first string and how many there are.
RUN = np.dtype([("key", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("tie", "<i4"), ("start", "<u4"), ("count", "u1")])
MARK = "doc long, tie int, start long, count int"
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of strings made of two parts, from the hashes of the parts."""
    value = left * _STEP + right
    return value ^ (value >> np.uint64(29))


def _runs(data: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, count, key and content hash of the runs of strings in ``data``.

    ``room`` is the number of bytes from each position to the end of its document.
    """
    strings = len(data) - LENGTH + 1
    sized = {1: _BYTE[data]}
    for span in (1, 2, 4, 8, 16, 32):
        sized[2 * span] = _joined(sized[span][:-span], sized[span][span:])
    gram = mix(_joined(sized[16][: len(data) - GRAM + 1], sized[8][16 : len(data) - 7]))
    least, span = gram, 1
    while 2 * span <= STRINGS:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    key = np.minimum(least[:strings], least[STRINGS - span :])
    whole = room[:strings] >= LENGTH
    change = (key[1:] != key[:-1]) | (whole[1:] != whole[:-1]) | (room[1:strings] > room[: strings - 1])
    edges = np.flatnonzero(np.concatenate([[True], change]))
    counts = np.diff(np.append(edges, strings))
    twice = _holds_key_twice(gram, least, span, key, edges, counts)[whole[edges]]
    edges, counts = edges[whole[edges]], counts[whole[edges]]
    # A longer run, as in text that repeats itself, is cut.
    pieces = -(-counts // STRINGS)
    place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(edges, pieces) + place * STRINGS
    count = np.minimum(np.repeat(edges + counts, pieces) - start, STRINGS)
    last = start + count - 1

    def string(at):
        return _joined(sized[64][at], sized[64][at + LENGTH - 64])

    # The first and the last string cover a run's whole content.
    content = mix(_joined(string(start), string(last)) + count.astype(np.uint64))
    return start, count + TWICE * np.repeat(twice, pieces), key[start], content


def _holds_key_twice(gram, least, span, key, edges, counts) -> np.ndarray:
    """Which runs have their key's gram more than once; only these can repeat a string in themselves.

    A gram lies at the start of one of the run's strings, or after its last start. Where all
    are of the second kind, they are counted unless a neighbour has a larger key: then the
    gram enters with the run's beginning, or leaves with its end, and is alone.
    """
    value, end = key[edges], edges + counts
    inside = np.add.reduceat((gram[: len(key)] == key).astype(np.int32), edges)
    room = np.minimum(end, len(least) - 1)
    after = np.minimum(least[room], least[np.minimum(end + STRINGS - 1 - span, len(least) - 1)]) == value
    twice = (inside > 1) | ((inside == 1) & after) | (counts > STRINGS)
    top = np.concatenate([[True], value[:-1] <= value[1:]]) & np.concatenate([value[1:] <= value[:-1], [True]])
    unclear = np.flatnonzero((inside == 0) & top)
    for some in np.array_split(unclear, len(unclear) // 4096 + 1):
        tail = end[some][:, None] + np.arange(STRINGS - 1)
        twice[some] = (gram[np.minimum(tail, len(gram) - 1)] == value[some][:, None]).sum(axis=1) > 1
    return twice


def runs(docs: list[int], ties: list[int], texts: list[bytes]) -> np.ndarray:
    """All runs of the texts, as an array of ``RUN``."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    found = [np.empty(0, dtype=RUN)]
    for begin in range(0, max(len(data) - LENGTH + 1, 0), PART):
        part = data[begin : begin + PART + LENGTH - 1]
        at = np.arange(begin, begin + len(part))
        owner = np.repeat(np.arange(len(texts)), np.diff(np.clip(ends, begin, begin + len(part)), prepend=begin))
        start, count, key, content = _runs(part, ends[owner] - at)
        rows, own = np.empty(len(start), dtype=RUN), owner[start]
        rows["key"], rows["content"], rows["count"] = key, content, count
        rows["start"] = start + begin - (ends[own] - sizes[own])
        rows["doc"], rows["tie"] = np.array(docs, dtype=np.int64)[own], np.array(ties, dtype=np.int32)[own]
        found.append(rows)
    return np.concatenate(found)


def _as_before(rows: np.ndarray, *names: str) -> np.ndarray:
    """Which rows have the same values in the named fields as the row before them."""
    same = np.logical_and.reduce([rows[n][1:] == rows[n][:-1] for n in names])
    return np.concatenate([[False], same])[: len(rows)]


def in_order(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs sorted by key, content and place in the corpus, and which come first with their content.

    The same run given twice, by rows that repeat an id and text, counts once.
    """
    rows = rows[np.lexsort((rows["start"], rows["tie"], rows["doc"], rows["content"], rows["key"]))]
    # Where a text is cut into parts can change whether a run is marked with TWICE, so counts are not compared.
    rows = rows[~_as_before(rows, "key", "content", "doc", "tie", "start")]
    return rows, ~_as_before(rows, "key", "content")


def _find(pieces: Iterable[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Runs of a task's documents, packed by key; those repeated in a slice are settled."""
    for piece in pieces:
        columns = (piece.column(c).to_pylist() for c in ("doc", "tie", "text"))
        rows, first = in_order(runs(*columns))
        bucket = (rows["key"] % np.uint64(buckets)).astype(np.int64)
        for settled, chosen in ((False, first), (True, ~first)):
            part, packed = packed_by(bucket[chosen], rows[chosen])
            yield pa.RecordBatch.from_pydict(
                {
                    "bucket": pa.array(part),
                    "settled": pa.array([settled] * len(packed), pa.bool_()),
                    "runs": pa.array(packed, pa.binary()),
                }
            )


def _columns(rows: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    columns = {
        "doc": rows["doc"], "tie": rows["tie"], "start": rows["start"].astype(np.int64), "count": (rows["count"] % TWICE).astype(np.int32)
    }
    return pa.RecordBatch.from_pydict({n: pa.array(v) for n, v in (columns | more).items()})


def _match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated runs, and those whose key has several contents (``open``)."""
    for table in whole_groups(batches, "bucket", "runs", MATCH_BYTES):
        settled, packed = table.column("settled").to_pylist(), table.column("runs").to_pylist()
        rows = np.frombuffer(b"".join(r for r, done in zip(packed, settled) if done), dtype=RUN)
        yield _columns(rows, key=np.ascontiguousarray(rows["key"]).view(np.int64), open=np.zeros(len(rows), dtype=bool))
        rows, first = in_order(np.frombuffer(b"".join(r for r, done in zip(packed, settled) if not done), dtype=RUN))
        group = np.unique(rows["key"], return_inverse=True)[1]
        several = np.bincount(group[first], minlength=1)[group] > 1 if len(rows) else first
        several |= rows["count"] >= TWICE
        found = ~first | several
        yield _columns(rows[found], key=np.ascontiguousarray(rows["key"][found]).view(np.int64), open=first[found])


def _contents(pieces: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of open runs, cut from their documents."""
    for piece in pieces:
        for row in piece.to_pylist():
            found = [(r["key"], row["doc"], row["tie"], r["start"], row["text"][r["start"] : r["start"] + r["count"] + LENGTH - 1]) for r in row["runs"]]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*found), kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "doc", "tie", "start", "content"])


def _stretches(contents: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Parts of the joined contents covered by strings whose hash occurs more than once."""
    data = np.frombuffer(b"".join(contents), dtype=np.uint8)
    hashes, span = _BYTE[data], 1
    while span < 64:
        hashes, span = _joined(hashes[:-span], hashes[span:]), 2 * span
    hashes = _joined(hashes[: len(data) - LENGTH + 1], hashes[LENGTH - 64 :])
    sizes = np.array([len(c) for c in contents])
    ends = np.repeat(np.cumsum(sizes), sizes)[: len(hashes)]
    at = np.flatnonzero(np.arange(len(hashes)) + LENGTH <= ends)
    order = np.argsort(hashes[at], kind="stable")
    ordered = hashes[at][order]
    equal = np.concatenate([[False], ordered[1:] == ordered[:-1], [False]])
    at = np.sort(at[order[equal[1:] | equal[:-1]]])
    if not len(at):
        return at, []
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) >= LENGTH) | (ends[at[1:]] != ends[at[:-1]])]))
    begins, lasts = at[new], at[np.append(new[1:], len(at)) - 1]
    joined = data.tobytes()
    return begins, [joined[b : e + LENGTH] for b, e in zip(begins.tolist(), lasts.tolist())]


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings of open runs that occur earlier in another run of their key, or in the same.

    The runs are sorted by key and place in the corpus.
    """
    for table in whole_groups(batches, "key", "content", CONTENT_BYTES):
        key, doc, tie, start = (table.column(c).to_numpy() for c in ("key", "doc", "tie", "start"))
        contents = table.column("content").to_pylist()
        repeated = np.concatenate([[False], np.logical_and.reduce([c[1:] == c[:-1] for c in (key, doc, tie, start)])])
        sizes = np.array([len(c) for c in contents])
        some = np.flatnonzero(~repeated)
        begins, texts = _stretches([contents[i] for i in some])
        if not texts:
            continue
        places, groups = repeated_strings(texts, LENGTH)
        shifts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        text = np.searchsorted(shifts, places, side="right") - 1
        offset = begins[text] + places - shifts[text]
        ends = np.cumsum(sizes[some])
        run = np.searchsorted(ends, offset, side="right")
        at = start[some][run] + offset - (ends - sizes[some])[run]
        order = np.lexsort((at, tie[some][run], doc[some][run], groups))
        # Rows that repeat an id and text may be cut into other runs, which give a string twice.
        again = np.flatnonzero((np.diff(groups[order]) == 0) & (np.diff(at[order]) == 0)) + 1
        one, two = some[run[order[again - 1]]], some[run[order[again]]]
        order = np.delete(order, again[(doc[one] == doc[two]) & (tie[one] == tie[two])])
        later = order[np.concatenate([[False], groups[order][1:] == groups[order][:-1]])]
        later = later[np.lexsort((at[later], run[later]))]
        if len(later):
            edge = np.concatenate([[True], (np.diff(at[later]) != 1) | (np.diff(run[later]) != 0)])
            begin = np.flatnonzero(edge)
            chosen = some[run[later[begin]]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[chosen]), pa.array(tie[chosen]), pa.array(at[later[begin]]),
                 pa.array(np.diff(np.append(begin, len(later))).astype(np.int32))],
                names=["doc", "tie", "start", "count"],
            )


def covered_spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Maximal runs of bytes covered by the marked strings, as rows of (begin, end)."""
    order = np.argsort(starts, kind="stable")
    begins, ends = starts[order], np.maximum.accumulate((starts + counts + LENGTH - 1)[order])
    new = np.concatenate([[True], begins[1:] > ends[:-1]])
    return np.stack([begins[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]], axis=1)


def _cut(pieces: Iterable[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    for piece in pieces:
        kept, spans = [], []
        for text, marks in zip(piece.column("text").to_pylist(), piece.column("marks").to_pylist()):
            found = []
            if marks:
                found = covered_spans(np.array([m["start"] for m in marks]), np.array([m["count"] for m in marks])).tolist()
                edges = [0, *(e for span in found for e in span), len(text)]
                text = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            kept.append(text)
            spans.append([{"begin": a, "end": b} for a, b in found])
        yield [pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))]


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (bytes that stay) and ``removed`` (spans of the rest) of every row.

    Documents are ordered by doc_id, null last, and by a hash of the text where ids repeat;
    rows that repeat both are one document. Null texts are empty. What is removed is judged
    on the input, so a removed passage still makes later ones go.
    """
    work = Workspace(docs.sparkSession, "repeats")
    place: Column = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    data = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    source = docs.select("doc_id", place.alias("doc"), data.alias("text")).withColumn("tie", F.hash("text"))

    # Runs take a little more room than the text.
    size = source.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(BUCKETS, size // MATCH_BYTES)
    found = source.select("doc", "tie", "text").mapInArrow(
        lambda batches: _find(slices(batches, "text"), buckets), "bucket long, settled boolean, runs binary"
    )
    found = found.repartition("bucket").sortWithinPartitions("bucket")
    matched = work.keep(found.mapInArrow(_match, f"{MARK}, key long, open boolean"))

    run = F.collect_list(F.struct("key", "start", "count"))
    wanted = work.keep(matched.where("open").groupBy("doc", "tie").agg(run.alias("runs")))
    # About 30 bytes for each open run.
    few = (wanted.agg(F.sum(F.size("runs"))).first()[0] or 0) <= 4 * BROADCAST_ROWS
    contents = (
        source.select("doc", "tie", "text")
        .join(F.broadcast(wanted) if few else wanted, ["doc", "tie"])
        .mapInArrow(lambda batches: _contents(slices(batches, "text")), "key long, doc long, tie int, start long, content binary")
    )
    contents = contents.repartition("key").sortWithinPartitions("key", "doc", "tie", "start")
    strings = contents.mapInArrow(_compare, MARK)
    marks = matched.where("not open").select("doc", "tie", "start", "count").unionByName(strings)
    marks = marks.groupBy("doc", "tie").agg(F.collect_list(F.struct("start", "count")).alias("marks"))
    marked = source.join(marks, ["doc", "tie"], "left").select("doc_id", "text", "marks")
    fields = {"kept": "binary", "removed": "array<struct<begin: bigint, end: bigint>>"}
    cut = with_computed(marked.withColumn("n_bytes", F.octet_length("text").cast("long")), "text", fields, _cut)
    return cut.select("doc_id", "n_bytes", "kept", "removed")
