"""Prefix trie of conversations: which openings are shared, by how many, and what reading them once saves.

1. Every prefix of a conversation gets a 128-bit name, a running combination of its turns' hashes.
   Rows are range-partitioned for that, so one long conversation spreads over many tasks.
2. Equal names are one node. A node with a single member needs no further work.
3. Totals of subtrees flow from the deepest nodes upwards (time-forward processing): nodes are
   sorted by reverse level order, and each leaves its total for its parent in a priority queue
   that spills to disk. Whole subtrees with a bounded number of conversations are the shards;
   the few nodes above them follow in a last pass over the totals of shard roots.
"""

from __future__ import annotations

import hashlib
import heapq
import tempfile
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.tables import Workspace

#: Conversations below the root of a shard, at most.
SHARD_CONVERSATIONS = 10_000
#: Messages a priority queue holds in memory.
QUEUE_MESSAGES = 500_000
#: Conversation ids that travel as one piece of text on the way to a digest.
PIECE_IDS = 1024


def _root() -> Column:
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


class Messages:
    """A priority queue of records of ``width`` integers, which sorts what exceeds ``limit`` into files.

    The files are scratch of the running task and vanish with it, as Spark's own spills do.
    """

    def __init__(self, width: int, limit: int = QUEUE_MESSAGES):
        self.width, self.limit = width, limit
        self.heap: list[tuple] = []
        self.runs: list[tuple] = []

    def put(self, record: tuple) -> None:
        heapq.heappush(self.heap, record)
        if len(self.heap) > self.limit:
            file = tempfile.TemporaryFile()
            file.write(np.array(sorted(self.heap), dtype="<i8").tobytes())
            file.seek(0)
            self.heap = []
            self._next(len(self.runs), self._read(file))

    def _read(self, file):
        with file:
            while data := file.read(8 * self.width * 4096):
                yield from map(tuple, np.frombuffer(data, dtype="<i8").reshape(-1, self.width).tolist())

    def _next(self, number: int, run) -> None:
        record = next(run, None)
        if record is not None:
            heapq.heappush(self.runs, (record, number, run))

    def take(self, key: tuple):
        """Remove and return the rest of all records that begin with ``key``, the smallest there is."""
        n = len(key)
        while self.heap and self.heap[0][:n] == key:
            yield heapq.heappop(self.heap)[n:]
        while self.runs and self.runs[0][0][:n] == key:
            record, number, run = heapq.heappop(self.runs)
            self._next(number, run)
            yield record[n:]


def settle(batches: Iterable[pa.RecordBatch]):
    """Totals of subtrees, from nodes sorted by shard, descending depth and name.

    A node's parent is in the same shard unless the node is the shard's root.
    """
    waiting = Messages(7)
    for batch in batches:
        leaves, saved = [], []
        for top_a, top_b, depth, a, b, up_a, up_b, n_leaves, n_saved in zip(*(c.to_pylist() for c in batch.columns)):
            for more_leaves, more_saved in waiting.take((top_a, top_b, -depth, a, b)):
                n_leaves, n_saved = n_leaves + more_leaves, n_saved + more_saved
            if (a, b) != (top_a, top_b):
                waiting.put((top_a, top_b, 1 - depth, up_a, up_b, n_leaves, n_saved))
            leaves.append(n_leaves)
            saved.append(n_saved)
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(leaves, pa.int64()), pa.array(saved, pa.int64())],
            names=["a", "b", "n_leaves", "saved_tokens"],
        )


def _subtree_totals(nodes: DataFrame, shards: int | None = None) -> DataFrame:
    """``node``, ``n_leaves`` and ``saved_tokens`` of whole subtrees, for nodes with a ``shard``."""
    flat = nodes.select(
        F.col("shard.a").alias("top_a"), F.col("shard.b").alias("top_b"), "depth", "node.a", "node.b",
        F.col("parent.a").alias("up_a"), F.col("parent.b").alias("up_b"), "leaves", "saved",
    )
    dealt = flat.repartition("top_a", "top_b") if shards is None else flat.repartition(shards)
    ordered = dealt.sortWithinPartitions("top_a", "top_b", F.desc("depth"), "a", "b")
    settled = ordered.mapInArrow(settle, "a long, b long, n_leaves long, saved_tokens long")
    return settled.select(F.struct("a", "b").alias("node"), "n_leaves", "saved_tokens")


def _running(work: Workspace, rows: DataFrame, value: Column, kind, total: str) -> DataFrame:
    """``rows`` with ``total``: the aggregate ``kind`` of ``value`` up to each row of its conversation.

    ``rows`` has the range partition ``part``. Only conversations that cross from one partition into
    another need what came before; there are no more of them than partitions, so they are broadcast.
    """
    valued = rows.withColumn("_value", value)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = valued.groupBy("conv_id", "part").agg(kind("_value").alias("_sum"))
    carried = work.keep(sums.withColumn("_before", kind("_sum").over(earlier)).where("_before is not null").drop("_sum"))
    within = Window.partitionBy("conv_id", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    both = valued.withColumn(total, kind("_value").over(within)).join(F.broadcast(carried), ["conv_id", "part"], "left")
    # Of two values, the sum or exclusive or of one and nothing is that one.
    joined = F.col(total) + F.col("_before") if kind is F.sum else F.col(total).bitwiseXOR(F.col("_before"))
    return both.withColumn(total, F.coalesce(joined, total)).drop("_value", "_before")


def prefixes(work: Workspace, turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id``, ``depth``, the names ``node`` and ``parent``, and the text's ``length``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"),
        F.char_length(text).cast("long").alias("length"),
    )
    order = ["conv_id", F.asc_nulls_first("turn"), "x", "y"]
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = dealt.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}).drop("turn")
    placed = work.keep(_running(work, work.keep(dealt), F.lit(1).cast("long"), F.sum, "depth"))
    for own, total in (("x", "a"), ("y", "b")):
        placed = _running(work, placed.withColumn(own, F.xxhash64("depth", own)), F.col(own), F.bit_xor, total)
    above = F.struct(F.col("a").bitwiseXOR(F.col("x")).alias("a"), F.col("b").bitwiseXOR(F.col("y")).alias("b"))
    above = F.when(F.col("depth") == 1, _root()).otherwise(above)
    return placed.select("conv_id", "depth", F.struct("a", "b").alias("node"), above.alias("parent"), "length")


@dataclass
class Trie:
    """``nodes``: one row per different prefix. ``ends``: the ``node`` in which each ``conv_id`` ends."""

    nodes: DataFrame
    ends: DataFrame


def build(turns: DataFrame, conversations: DataFrame | None = None, shard_conversations: int = SHARD_CONVERSATIONS) -> Trie:
    """The trie of ``turns`` (``conv_id`` long, ``turn``, ``role``, ``text``), ordered by ``turn`` with null first.

    ``conversations`` (``conv_id``) may name more of them, which have no turns. Null roles and texts are empty;
    turns of equal number are ordered by a hash of their content; rows without ``conv_id`` are left out.

    A node is named by its smallest member ``conv_id`` and its ``depth`` (0: the root, shared by all). It has
    ``parent_conv_id``, ``n_convs`` members, ``n_children``, ``n_leaves`` childless nodes in its subtree and
    ``saved_tokens``: the characters that its subtree's texts take beyond their first copy. Without
    conversations there are no nodes.
    """
    work = Workspace(turns.sparkSession, "prefixes")
    turns = turns.where("conv_id is not null")
    rows = work.keep(prefixes(work, turns))
    last = rows.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select("conv_id").distinct()
        last = named.join(last, "conv_id", "full").withColumn("node", F.coalesce("node", _root()))
    ends = work.keep(last)

    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(_root().alias("node"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs",
                       F.lit(None).cast("struct<a:long,b:long>").alias("parent"), F.lit(0).cast("long").alias("length"))
    below = rows.groupBy("node").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.first("parent").alias("parent"), F.first("length").alias("length"),
    )
    nodes = work.keep(root.unionByName(below))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single")
    )
    nodes = work.keep(nodes.join(children, "node", "left").fillna(0, ["n_children", "single"]))

    # A single member's nodes form one path with one leaf, on which nothing is saved.
    shared = nodes.where("n_convs > 1").select(
        "node", "parent", "depth", "conv_id", "n_convs",
        F.when(F.col("n_children") == 0, 1).otherwise(F.col("single")).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("length")).alias("saved"),
    )
    large = F.col("n_convs") > shard_conversations
    heavy = work.keep(shared.where(large))
    # On the way from the root, the first node that isn't heavy is the root of a shard.
    marked = rows.join(heavy.select("node", F.lit(True).alias("heavy")), "node", "left")
    tops = marked.groupBy("conv_id").agg(F.min_by("node", F.when(F.col("heavy").isNull(), F.col("depth"))).alias("shard"))
    if heavy.isEmpty():
        light = shared.withColumn("shard", _root())
    else:
        light = shared.where(~large).join(tops, "conv_id")
    settled = work.keep(_subtree_totals(light))
    from_shards = (
        settled.join(heavy.select(F.col("node").alias("above")).join(nodes, F.col("above") == F.col("parent")).select("above", "node"), "node")
        .groupBy(F.col("above").alias("node")).agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
    )
    upper = heavy.join(from_shards, "node", "left").fillna(0, ["more_leaves", "more_saved"]).withColumns(
        {"leaves": F.expr("leaves + more_leaves"), "saved": F.expr("saved + more_saved"), "shard": _root()}
    )
    totals = settled.unionByName(work.keep(_subtree_totals(upper, shards=1)))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(totals, "node", "left").join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
    )
    return Trie(found, ends)


def _listed(batches: Iterable[pa.RecordBatch]):
    """Sorted rows (``a``, ``b``, ``conv_id``) as pieces of comma-separated ids."""
    node, ids = None, []
    for batch in batches:
        out = []
        for a, b, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            if ids and (node != (a, b) or len(ids) == PIECE_IDS):
                out.append((*node, ids[0], ",".join(map(str, ids))))
                ids = []
            node = (a, b)
            ids.append(conv_id)
        yield _pieces(out)
    if ids:
        yield _pieces([(*node, ids[0], ",".join(map(str, ids)))])


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"a": pa.int64(), "b": pa.int64(), "first": pa.int64(), "ids": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], names=list(kinds))


def _digest(batches: Iterable[pa.RecordBatch]):
    """The SHA-256 of each node's ids, from its pieces in order."""
    node, state = None, None

    def row(node, state):
        return pa.RecordBatch.from_pydict({"a": [node[0]], "b": [node[1]], "ends_sha256": [state.hexdigest()]})

    for batch in batches:
        for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if node == (a, b):
                state.update(b",")
            else:
                if node:
                    yield row(node, state)
                node, state = (a, b), hashlib.sha256()
            state.update(ids.encode())
    if node:
        yield row(node, state)


def with_end_digests(trie: Trie) -> DataFrame:
    """``trie.nodes`` with ``ends_sha256``: the SHA-256 of the ids that end in the node, ascending, joined by commas.

    Ids are joined to pieces of text by range partitions, so a task that digests the node of very many
    equal conversations reads few rows and keeps none.
    """
    order = ["a", "b", "conv_id"]
    ends = trie.ends.select("node.a", "node.b", "conv_id").repartitionByRange(*order).sortWithinPartitions(*order)
    pieces = ends.mapInArrow(_listed, "a long, b long, first long, ids string")
    ordered = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "first")
    digests = ordered.mapInArrow(_digest, "a long, b long, ends_sha256 string")
    joined = trie.nodes.join(digests.select(F.struct("a", "b").alias("node"), "ends_sha256"), "node", "left")
    return joined.fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])
