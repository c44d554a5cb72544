"""Near-duplicate texts: an exact join on the Jaccard similarity of word-shingle sets.

1. Texts with the same set are one class; the rest works on classes.
2. Shingles are ordered from rare to common by a count table of fixed size over all texts.
   Two similar sets must share one of their few rarest shingles, so only those are indexed.
3. The index lists of a shingle are sorted by set size. A set looks only at the block of
   sizes it can match and skips entries whose position leaves too little to share, or whose
   sketch differs too much. So chance matches don't chain unrelated texts into huge groups.
   A list yields the edges of a spanning forest of its candidates, never all pairs.
4. Groups of connected candidates are compared in full. A set's overlaps with the whole
   group are derived from those of the similar set before it, by the shingles in which the
   two differ. A large group is cut into blocks and every pair of blocks compared.

Sets are exact up to 64-bit hashes of shingles. No link is lost to a cap; a sketch hides one with a
chance below one in ten billion.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.batches import packed_by, slices, whole_groups, with_computed
from triplake.operators.components import components
from triplake.llm.shingles import mix, shingles
from triplake.llm.tables import Workspace

COUNT_BITS = 20
COUNT_ROWS = 256
#: Index lists are dealt to tasks in at least this many parts, and in more if a part would hold over MATCH_BYTES.
BUCKETS = 4096
#: Index entries that a task matches at once.
MATCH_BYTES = 8 << 20
#: Shingles of a candidate group that one task compares at once.
BLOCK_SHINGLES = 1_000_000
#: Text of a candidate group that is turned into shingles at once.
READ_BYTES = 1 << 20
#: Members of candidate groups are broadcast up to this many rows (about 50 bytes each).
BROADCAST_ROWS = 500_000
#: Beyond that, other texts are left out by a bitmap with so many bits a member; about 1 in 16 slips through.
MEMBER_BITS = 16
BITMAP_BITS = 8 * 4096  # what Spark's bitmap_construct_agg makes
SKETCH_BITS = 128
ENTRY = np.dtype(
    [("token", "<u8"), ("node", "<i8"), ("size", "<u4"), ("place", "<u4"), ("sketch", "<u8", (SKETCH_BITS // 64,))]
)


def _common(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """How often shingles occur in all texts, summed by the first bits of their hash.

    Tasks send their sums as rows of one table of fixed size, which is added up by Spark.
    """
    per_row = (1 << COUNT_BITS) // COUNT_ROWS

    def count(batches: Iterable[pa.RecordBatch]):
        total = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for piece in slices(batches, text):
            total += np.bincount(_common(shingles(piece.column(text).to_pylist(), width)[1]), minlength=1 << COUNT_BITS)
        if total.any():
            rows = [part.tobytes() for part in total.reshape(COUNT_ROWS, per_row)]
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(COUNT_ROWS), pa.int32()), "sums": rows})

    def add(batches: Iterable[pa.RecordBatch]):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(batch.column("part").to_pylist(), batch.column("sums").to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(values, dtype=np.int64)
        if sums:
            parts = pa.array(list(sums), pa.int32())
            yield pa.RecordBatch.from_pydict({"part": parts, "sums": [v.tobytes() for v in sums.values()]})

    schema = "part int, sums binary"
    total = np.zeros((COUNT_ROWS, per_row), dtype=np.int64)
    for row in docs.select(text).mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        total[row.part] = np.frombuffer(row.sums, dtype=np.int64)
    return total.reshape(-1)


def distinct_sets(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each different shingle of each text, in ascending order."""
    owner, found = shingles(texts, width)
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])])[: len(found)]
    return owner[new], found[new]


def signatures(found: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two-part signature of each set, given all sets one after another and their sizes."""
    high, low = np.zeros(len(size), dtype=np.uint64), np.zeros(len(size), dtype=np.uint64)
    if len(found):
        filled = size > 0
        starts = (np.cumsum(size) - size)[filled]
        high[filled] = np.add.reduceat(mix(found), starts)
        low[filled] = np.bitwise_xor.reduceat(mix(found + np.uint64(1)), starts)
    return high.view(np.int64), low.view(np.int64)


def sketches(owner: np.ndarray, found: np.ndarray, texts: int) -> list[bytes]:
    """One bit of the smallest hash in each of ``SKETCH_BITS`` equal ranges, for each text's sorted set."""
    part = (found // np.uint64((1 << 64) // SKETCH_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(owner * SKETCH_BITS + part, prepend=-1))
    bits = np.zeros((texts, SKETCH_BITS), dtype=np.uint8)
    bits[owner[first], part[first]] = found[first] & np.uint64(1)
    return [row.tobytes() for row in np.packbits(bits, axis=1)]


def most_different(percent: int) -> int:
    """Bits in which the sketches of two sets that share ``percent`` % of their union may differ.

    A bit differs with half the chance that the smallest hash of its range is in one set only.
    """
    chance, most, rest = (100 - percent) / 200, SKETCH_BITS, 0.0
    while most:
        rest += comb(SKETCH_BITS, most) * chance**most * (1 - chance) ** (SKETCH_BITS - most)
        if rest > 1e-10:
            break
        most -= 1
    return most


def describe(texts: list[str | None], width: int, percent: int, counts: np.ndarray) -> tuple:
    """Size, two-part signature, sketch and rarest shingles of each text's set."""
    owner, found = distinct_sets(texts, width)
    size = np.bincount(owner, minlength=len(texts))
    high, low = signatures(found, size)
    sketch = sketches(owner, found, len(texts))
    found = found[np.lexsort((found, counts[_common(found)], owner))]
    # Similar sets share at least percent % of either, so one shingle among the first n - that + 1.
    first = np.where(size > 0, size + (-percent * size) // 100 + 1, 0)
    starts = np.cumsum(size) - size
    return size, high, low, sketch, [found[s : s + n].tobytes() for s, n in zip(starts, first)]


def read_sets(table: pa.Table, text: str, width: int) -> dict[int, tuple[int, np.ndarray]]:
    """Row and sorted set of each ``node`` of ``table``, read in small slices so that only the sets take memory.

    Rows whose text hasn't the signature of their node, and further rows of a node, are left out.
    """
    found: dict[int, tuple[int, np.ndarray]] = {}
    at = 0
    for piece in slices(table.to_batches(), text, READ_BYTES):
        owner, hashes = distinct_sets(piece.column(text).to_pylist(), width)
        size = np.bincount(owner, minlength=len(piece))
        high, low = signatures(hashes, size)
        right = (high == piece.column("high").to_numpy()) & (low == piece.column("low").to_numpy())
        nodes, ends = piece.column("node").to_pylist(), np.cumsum(size)
        for i in np.flatnonzero(right).tolist():
            if nodes[i] not in found:
                found[nodes[i]] = (at + i, hashes[ends[i] - size[i] : ends[i]].copy())
        at += len(piece)
    return found


def candidate_edges(entries: np.ndarray, percent: int) -> np.ndarray:
    """Edges that connect all sets which may be similar, from index entries of whole lists."""
    entries = entries[np.lexsort((entries["node"], entries["size"], entries["token"]))]
    token = entries["token"]
    bounds = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1], [True]]))
    lengths = np.diff(bounds)
    size, place = entries["size"].astype(np.int64), entries["place"].astype(np.int64)
    left, sketch, most = size - place, entries["sketch"], most_different(percent)

    def may_match(a, b):
        both = size[a] + size[b]
        differ = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=-1, dtype=np.int64)
        # Each bit that differs stands for at least one shingle that only one set has.
        near = (differ <= most) & (differ * (100 + percent) <= (100 - percent) * both)
        return near & (np.minimum(left[a], left[b]) * (100 + percent) >= percent * both)

    two = bounds[:-1][lengths == 2]
    two = two[may_match(two, two + 1)]
    edges = [np.stack([two, two + 1], axis=1)]
    for begin, end in zip(bounds[:-1][lengths > 2].tolist(), bounds[1:][lengths > 2].tolist()):
        waiting = np.arange(begin, end)
        while len(waiting) > 1:
            reached, waiting = [int(waiting[0])], waiting[1:]
            while reached and len(waiting):
                at = reached.pop()
                block = slice(*np.searchsorted(size[waiting], [-(-percent * size[at] // 100), 100 * size[at] // percent + 1]))
                hit = waiting[block][may_match(at, waiting[block])]
                if len(hit):
                    edges.append(np.stack([np.full(len(hit), at), hit], axis=1))
                    reached.extend(hit.tolist())
                    waiting = np.setdiff1d(waiting, hit, assume_unique=True)
    return np.unique(np.sort(entries["node"][np.concatenate(edges)], axis=1), axis=0)


def compare(
    sets: list[np.ndarray], copies: np.ndarray, block: np.ndarray, percent: int, across: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Links of each set and the number of the first set it is connected with.

    If ``across``, only pairs of sets from different blocks count. Sets are visited so that similar ones
    follow each other; overlaps with all others are carried from one to the next.
    """
    size = np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    by_code = np.argsort(every, kind="stable")
    ordered = every[by_code]
    rank = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]), dtype=np.int32)
    code = np.empty(len(every), dtype=np.int32)
    code[by_code] = rank
    holders = np.repeat(np.arange(len(sets), dtype=np.int32), size)[by_code]
    ends = np.cumsum(np.bincount(rank))
    starts = np.concatenate([[0], ends[:-1]])
    del every, by_code, ordered, rank
    own = np.split(code, np.cumsum(size)[:-1])  # each sorted, as the sets are

    def overlaps(codes: np.ndarray) -> np.ndarray:
        lists = [holders[a:b] for a, b in zip(starts[codes].tolist(), ends[codes].tolist())]
        return np.bincount(np.concatenate(lists), minlength=len(sets)) if lists else np.zeros(len(sets), dtype=np.int64)

    links, root = np.zeros(len(sets), dtype=np.int64), np.arange(len(sets))
    before, shared = np.empty(0, dtype=np.int64), np.zeros(len(sets), dtype=np.int64)
    for i in sorted(range(len(sets)), key=lambda i: tuple(own[i][:4].tolist())):
        added, removed = np.setdiff1d(own[i], before, True), np.setdiff1d(before, own[i], True)
        if len(added) + len(removed) < len(own[i]):
            shared = shared + overlaps(added) - overlaps(removed)
        else:
            shared = overlaps(own[i])
        before = own[i]
        linked = 100 * shared >= percent * (size[i] + size - shared)
        linked[i] = False
        if across:
            linked &= block != block[i]
        links[i] = copies[linked].sum()
        joined = np.unique(np.append(root[linked], root[i]))
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return links, root


def possible_members(docs: DataFrame, members: DataFrame, count: int) -> DataFrame:
    """All rows of ``docs`` whose ``doc_id`` is in ``members`` (``count`` rows), and few others.

    Ids are looked up in a broadcast bitmap of their hashes, so that a join with ``members`` needn't shuffle every text.
    """
    maps = -(-max(count, 1) * MEMBER_BITS // BITMAP_BITS)
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(maps * BITMAP_BITS))
    place = F.pmod(slot, F.lit(BITMAP_BITS))
    bitmaps = members.groupBy(F.floor(slot / BITMAP_BITS).alias("map")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring(F.col("bits"), F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.getbit(byte, F.pmod(place, F.lit(8)).cast("int")) == 1
    return docs.join(F.broadcast(bitmaps), (F.floor(slot / BITMAP_BITS) == F.col("map")) & held, "left_semi")


def near_copies(
    docs: DataFrame,
    text: str = "text",
    row: str | None = None,
    width: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``n_links``, ``kept``
    and, if ``row`` names a unique column of longs from 0, that column.

    Two texts are linked if their sets of ``width``-word shingles share at least ``percent`` %
    of their union; ``component_id`` is the smallest doc_id that links lead to and ``n_links``
    counts the rows linked directly. Of each component one row is ``kept``, the one with the
    smallest doc_id. Words are cut at ASCII white space and A-Z compare like a-z. A text
    without words is linked with nothing. Rows that repeat a doc_id count one by one; a
    component of null ids only has a null id.
    """
    work = Workspace(docs.sparkSession, "jaccard")
    context = docs.sparkSession.sparkContext
    counts = context.broadcast(shingle_counts(docs, text, width))

    def index(pieces: Iterable[pa.RecordBatch]):
        for piece in pieces:
            size, high, low, sketch, rare = describe(piece.column(text).to_pylist(), width, percent, counts.value)
            yield [pa.array(size, pa.int64()), pa.array(high), pa.array(low), pa.array(sketch), pa.array(rare, pa.binary())]

    fields = {"n_shingles": "long", "high": "long", "low": "long", "sketch": "binary", "rare": "binary"}
    keys = ["n_shingles", "high", "low"]
    plain = docs.select("doc_id", F.col(text).alias(text))
    number = F.col(row) if row else F.monotonically_increasing_id()
    numbered = docs.select("doc_id", F.col(text).alias(text), number.alias("row"))
    sets = work.keep(with_computed(numbered, text, fields, index).drop(text))
    classes = work.keep(
        sets.where("n_shingles > 0")
        .groupBy(*keys)
        .agg(F.min("row").alias("node"), F.min_by("doc_id", "row").alias("doc_id"), F.count("*").alias("copies"),
             F.first("sketch").alias("sketch"), F.first("rare").alias("rare"))
    )

    # Each of the rarest shingles, 8 bytes long, makes an index entry.
    indexed = (classes.agg(F.sum(F.octet_length("rare"))).first()[0] or 0) // 8 * ENTRY.itemsize
    buckets = max(BUCKETS, indexed // MATCH_BYTES)

    def spread(batches: Iterable[pa.RecordBatch]):
        for piece in slices(batches, "rare", 1 << 20):
            rare = piece.column("rare").to_pylist()
            lengths = np.array([len(r) // 8 for r in rare])
            entries = np.empty(lengths.sum(), dtype=ENTRY)
            entries["token"] = np.frombuffer(b"".join(rare), dtype="<u8")
            entries["node"] = np.repeat(piece.column("node").to_numpy(), lengths)
            entries["size"] = np.repeat(piece.column("n_shingles").to_numpy(), lengths)
            sketch = np.frombuffer(b"".join(piece.column("sketch").to_pylist()), dtype="<u8")
            entries["sketch"] = np.repeat(sketch.reshape(len(piece), -1), lengths, axis=0)
            entries["place"] = np.arange(len(entries)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            bucket, packed = packed_by((entries["token"] % np.uint64(buckets)).astype(np.int64), entries)
            yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(packed, pa.binary())], names=["bucket", "entries"])

    def match(batches: Iterable[pa.RecordBatch]):
        for table in whole_groups(batches, "bucket", "entries", MATCH_BYTES):
            edges = candidate_edges(np.frombuffer(b"".join(table.column("entries").to_pylist()), dtype=ENTRY), percent)
            yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], names=["a", "b"])

    lists = classes.select("node", "n_shingles", "sketch", "rare").mapInArrow(spread, "bucket long, entries binary")
    lists = lists.repartition("bucket").sortWithinPartitions("bucket")
    groups = components(work, lists.mapInArrow(match, "a long, b long"))

    members = work.keep(classes.drop("sketch", "rare").join(groups, "node"))
    blocks = F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks")
    totals = members.groupBy("component").agg(blocks)
    members = work.keep(
        members.join(totals, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    )
    count = members.count()
    if count <= BROADCAST_ROWS:
        wanted = F.broadcast(members)
    else:
        wanted, plain = members, possible_members(plain, members, count)
    found = plain.alias("d").join(wanted.alias("m"), F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tasks = found.select(
        "component", "node", *keys, "copies", "block", F.col(f"d.{text}").alias("text"), others
    ).withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")})

    def compare_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        across = key[1] != key[2]
        if across and len(table.column("block").unique()) == 1:  # the other block is empty
            return pa.table({n: pa.array([], pa.int64()) for n in ("a", "b", "links")})
        # Rows that share a doc_id were joined with each other; the signature tells which one is meant.
        read = read_sets(table, "text", width)
        node = np.array(sorted(read), dtype=np.int64)
        table = table.select(["copies", "block"]).take(pa.array([read[n][0] for n in node.tolist()], pa.int64()))
        sets = [read.pop(n)[1] for n in node.tolist()]
        links, root = compare(sets, table.column("copies").to_numpy(), table.column("block").to_numpy(), percent, across)
        return pa.table({"a": node, "b": node[root], "links": links})

    linked = work.keep(tasks.groupBy("component", "one", "two").applyInArrow(compare_group, "a long, b long, links long"))
    direct = linked.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    linked_components = components(work, linked.select("a", "b"))
    nodes = (
        classes.drop("sketch", "rare", "doc_id")
        .join(direct, "node", "left")
        .join(linked_components, "node", "left")
        .select(
            *keys,
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    rows = sets.drop("sketch", "rare").join(work.keep(nodes), keys, "left")
    # A text without words is a component of its own; rows are numbered from 0.
    rows = work.keep(rows.withColumn("component", F.coalesce("component", -F.col("row") - 1)))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    found = rows.join(work.keep(rows.groupBy("component").agg(first)), "component").select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.col("row").alias("_row"),
    )
    return found.withColumnRenamed("_row", row) if row else found.drop("_row")
