"""Ranked lexical search: the best documents for each query, by Block-Max MaxScore.

1. Terms of the queries are collected block by block, so a set of queries of any size fits.
2. Each task turns its documents into shards: compressed posting lists of the wanted terms, with
   documents in order of length. A block of a list keeps its first document and its largest
   term count, which bound the score of all documents in the block.
3. Per query and shard, lists whose bounds together can't reach the k-th best score so far are
   not essential. Only the others name candidates, and block bounds of the rest reject most
   candidates before a block is decompressed.
4. Each task keeps one heap per query for all of its shards; Spark merges the heaps.

Scores are integers, so results don't depend on how documents are dealt to tasks. Terms are told
apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.batches import slices
from triplake.llm.shingles import BYTE_VALUES, words
from triplake.llm.tables import Workspace

_BYTE = np.arange(256)
_INSIDE = ((_BYTE >= 48) & (_BYTE <= 57)) | ((_BYTE >= 65) & (_BYTE <= 90)) | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)
#: Bytes of terms: digits, letters and everything beyond ASCII; A-Z compare like a-z.
TERM_BYTES = np.where(_INSIDE, BYTE_VALUES, 0).astype(np.uint64)
#: Different terms of queries that are searched in one pass over the documents.
PASS_TERMS = 1_000_000
#: A shard ends after this much text or so many documents.
SHARD_BYTES = 16 << 20
SHARD_DOCS = 1 << 16
BLOCK = 128
#: Documents of a shard that are scored before the bar for the others is raised.
STRIDE = 4096
SHARD_SCHEMA = (
    "n_docs long, n_words long, ids array<long>, lengths binary, terms binary, counts binary, "
    "firsts binary, tops binary, places binary, repeats binary"
)


def _narrow(values: np.ndarray) -> bytes:
    """``values`` in the fewest bytes each that hold the largest."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _wide(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, dtype=f"<u{len(data) // count}") if count else np.empty(0, dtype=np.uint8)


def build_shard(lengths: np.ndarray, ids: pa.Array, doc: np.ndarray, term: np.ndarray, repeats: np.ndarray, wanted: np.ndarray) -> dict:
    """The index of some documents, given how often (``repeats``) each holds which wanted term."""
    by_length = np.argsort(lengths, kind="stable")
    by_length = by_length[lengths[by_length] > 0]
    number = np.empty(len(lengths), dtype=np.int64)
    number[by_length] = np.arange(len(by_length))
    order = np.argsort(term * len(lengths) + number[doc])
    term, doc, repeats = term[order], number[doc][order], repeats[order]
    counts = np.bincount(term, minlength=len(wanted))
    held = np.flatnonzero(counts)
    blocks = -(-counts[held] // BLOCK)
    within = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    starts = np.repeat(np.cumsum(counts[held]) - counts[held], blocks) + BLOCK * within
    firsts = doc[starts]
    sizes = np.diff(np.append(starts, len(doc)))
    return {
        "n_docs": len(by_length),
        "n_words": int(lengths.sum()),
        "ids": ids.take(pa.array(by_length)),
        "lengths": _narrow(lengths[by_length]),
        "terms": wanted[held].tobytes(),
        "counts": counts[held].astype("<i4").tobytes(),
        "firsts": firsts.astype("<i4").tobytes(),
        "tops": np.maximum.reduceat(repeats, starts).astype("<i8").tobytes() if len(starts) else b"",
        "places": _narrow(doc - np.repeat(firsts, sizes)),
        "repeats": _narrow(repeats),
    }


def index(docs: DataFrame, wanted: np.ndarray, text: str) -> DataFrame:
    """One row per shard, with the posting lists of the ``wanted`` terms (sorted hashes)."""
    terms = docs.sparkSession.sparkContext.broadcast(wanted)

    def build(batches: Iterable[pa.RecordBatch]):
        held: list[tuple] = []
        n_docs = n_bytes = 0

        def shard() -> pa.RecordBatch:
            lengths, ids, doc, term, repeats = zip(*held)
            arrays = [np.concatenate(part) for part in (lengths, doc, term, repeats)]
            row = build_shard(arrays[0], pa.concat_arrays(ids), *arrays[1:], terms.value)
            ids = pa.ListArray.from_arrays(pa.array([0, len(row["ids"])], pa.int32()), row.pop("ids"))
            columns = {name: pa.array([value]) for name, value in row.items()} | {"ids": ids}
            return pa.RecordBatch.from_pydict({name: columns[name] for name in ["n_docs", "n_words", "ids", *list(row)[2:]]})

        for piece in slices(batches, text):
            for part in (piece.slice(at, SHARD_DOCS) for at in range(0, len(piece), SHARD_DOCS)):
                if held and (n_docs + len(part) > SHARD_DOCS or n_bytes >= SHARD_BYTES):
                    yield shard()
                    held, n_docs, n_bytes = [], 0, 0
                owner, hashes = words(part.column(text).to_pylist(), TERM_BYTES)
                lengths = np.bincount(owner, minlength=len(part))
                place = np.minimum(np.searchsorted(terms.value, hashes), len(terms.value) - 1)
                found = terms.value[place] == hashes
                pairs, repeats = np.unique(owner[found] * len(terms.value) + place[found], return_counts=True)
                doc, term = np.divmod(pairs, len(terms.value))
                held.append((lengths, part.column("doc_id"), doc + n_docs, term, repeats))
                n_docs, n_bytes = n_docs + len(part), n_bytes + part.column(text).nbytes
        if held:
            yield shard()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias(text)).mapInArrow(build, SHARD_SCHEMA)


class Best:
    """The ``k`` best documents of a query so far."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids, self.floor = k, np.empty(0, np.int64), np.empty(0, np.int64), 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.floor = max(1, int(self.scores[-1]))


class Shard:
    """One shard opened for queries over ``n_docs`` documents with ``n_words`` terms in all."""

    def __init__(self, row: dict, ids: np.ndarray, n_docs: int, n_words: int):
        self.ids = ids
        lengths = _wide(row["lengths"], len(ids)).astype(np.int64)
        self.norm = 10 + 90 * lengths * n_docs // n_words
        self.terms = np.frombuffer(row["terms"], dtype="<u8")
        counts = np.frombuffer(row["counts"], dtype="<i4").astype(np.int64)
        self.ends = np.cumsum(counts)
        self.starts = self.ends - counts
        blocks = -(-counts // BLOCK)
        self.last_block = np.cumsum(blocks)
        self.first_block = self.last_block - blocks
        self.firsts = np.frombuffer(row["firsts"], dtype="<i4").astype(np.int64)
        self.places, self.repeats = _wide(row["places"], counts.sum()), _wide(row["repeats"], counts.sum())
        # Documents are in order of length, so the first one of a block has the smallest norm.
        self.block_bounds = self.part(np.frombuffer(row["tops"], dtype="<i8"), self.norm[self.firsts])
        self.bounds = np.maximum.reduceat(self.block_bounds, self.first_block) if len(counts) else counts

    @staticmethod
    def part(repeats: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """What a term adds to a score for each unit of its weight."""
        return 1_000_000_000 * repeats // (1000 * repeats + 8 * norm)

    def open(self, term: int, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and parts in some blocks (numbers in the shard) of a term's list."""
        at = (self.starts[term] + BLOCK * (blocks - self.first_block[term]))[:, None] + np.arange(BLOCK)
        real = at < self.ends[term]
        at = at[real]
        docs = np.broadcast_to(self.firsts[blocks][:, None], real.shape)[real] + self.places[at]
        return docs, self.part(self.repeats[at].astype(np.int64), self.norm[docs])

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add the shard's best documents for ``terms`` (numbers of lists) to ``best``."""
        order = np.argsort(weights * self.bounds[terms], kind="stable")
        terms, weights = terms[order].tolist(), weights[order].tolist()
        reach = np.concatenate([[0], np.cumsum([w * int(self.bounds[t]) for t, w in zip(terms, weights)])])
        for low in range(0, len(self.ids), STRIDE):
            essential = int(np.searchsorted(reach[1:], best.floor))
            if essential == len(terms):
                return
            score = np.zeros(STRIDE, dtype=np.int64)
            for term, weight in zip(terms[essential:], weights[essential:]):
                firsts = self.firsts[self.first_block[term] : self.last_block[term]]
                begin, end = np.searchsorted(firsts, [low, low + STRIDE])
                blocks = np.arange(max(begin - 1, 0), end) + self.first_block[term]
                docs, parts = self.open(term, blocks)
                inside = (docs >= low) & (docs < low + STRIDE)
                score[docs[inside] - low] += weight * parts[inside]
            found = np.flatnonzero(score)
            for i in range(essential - 1, -1, -1):
                found = found[score[found] + reach[i + 1] >= best.floor]
                if not len(found):
                    break
                term, weight = terms[i], weights[i]
                firsts = self.firsts[self.first_block[term] : self.last_block[term]]
                block = np.searchsorted(firsts, found + low, side="right") - 1
                bound = np.where(block < 0, 0, weight * self.block_bounds[self.first_block[term] + np.maximum(block, 0)])
                hopeful = score[found] + bound + reach[i] >= best.floor
                found, block = found[hopeful], block[hopeful]
                docs, parts = self.open(term, np.unique(block[block >= 0]) + self.first_block[term])
                inside = (docs >= low) & (docs < low + STRIDE)
                score[docs[inside] - low] += weight * parts[inside]
            found = found[score[found] >= best.floor]
            if len(found):
                best.add(score[found], self.ids[found + low])


def _search_pass(work: Workspace, docs: DataFrame, pairs: DataFrame, text: str, k: int) -> DataFrame:
    """The best documents for the queries of ``pairs`` (``item_id``, ``term``), which fit on the driver."""
    spark = docs.sparkSession
    found = pairs.toArrow()
    items = found.column("item_id").combine_chunks().dictionary_encode("encode")
    number, term = items.indices.to_numpy(), found.column("term").to_numpy().view(np.uint64)
    wanted = np.unique(term)
    shards = work.keep(index(docs, wanted, text))
    n_docs, n_words = shards.agg(F.sum("n_docs"), F.sum("n_words")).first()
    if not n_words:
        return None

    def count(batches: Iterable[pa.RecordBatch]):
        total = np.zeros(len(wanted), dtype=np.int64)
        for batch in batches:
            for terms, counts in zip(batch.column("terms").to_pylist(), batch.column("counts").to_pylist()):
                total[np.searchsorted(wanted, np.frombuffer(terms, dtype="<u8"))] += np.frombuffer(counts, dtype="<i4")
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": pa.array(held), "n": pa.array(total[held])})

    holders = np.zeros(len(wanted), dtype=np.int64)
    for row in shards.select("terms", "counts").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        holders[row.place] = row.n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)
    order = np.argsort(number, kind="stable")
    lists = np.split(np.searchsorted(wanted, term[order]), np.flatnonzero(np.diff(number[order])) + 1)
    queries = spark.sparkContext.broadcast((wanted, weights, lists))

    def search(batches: Iterable[pa.RecordBatch]):
        wanted, weights, lists = queries.value
        best = [Best(k) for _ in lists]
        last = np.iinfo(np.int64).max  # documents without an id come last among equals
        for batch in batches:
            for i in range(len(batch)):
                row = {n: batch.column(n)[i].as_py() for n in batch.schema.names if n != "ids"}
                shard = Shard(row, batch.column("ids")[i].values.fill_null(last).to_numpy(), n_docs, n_words)
                place = np.full(len(wanted), -1)
                place[np.searchsorted(wanted, shard.terms)] = np.arange(len(shard.terms))
                for query, top in zip(lists, best):
                    held = query[place[query] >= 0]
                    shard.search(place[held], weights[held], top)
        sizes = [len(top.ids) for top in best]
        ids = np.concatenate([top.ids for top in best])
        yield pa.RecordBatch.from_pydict({
            "item": pa.array(np.repeat(np.arange(len(best)), sizes)),
            "doc_id": pa.array(ids, mask=ids == last),
            "score": pa.array(np.concatenate([top.scores for top in best])),
        })

    heaps = shards.mapInArrow(search, "item long, doc_id long, score long")
    names = pa.table({"item": pa.array(range(len(lists)), pa.int64()), "item_id": items.dictionary})
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    merged = work.keep(heaps.withColumn("rank", place).where(F.col("rank") <= k))
    return merged.join(spark.createDataFrame(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10, text: str = "text", pass_terms: int = PASS_TERMS) -> DataFrame:
    """The ``k`` best rows of ``docs`` for each ``item_id`` of ``items``: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of letters, digits and characters beyond ASCII. A term's weight is
    floor(1000 ln((2 N + 2) / (2 df + 1))); a document with the term ``tf`` times and ``n`` terms in all adds
    weight * (10^9 tf div (1000 tf + 8 m)), where m = 10 + 90 n N div L for N documents with L terms.
    Equal scores are ranked by doc_id. Rows of ``items`` that share an id are one query; one without terms, or
    with none that occurs, has no rows. Null texts have no terms; rows that repeat a doc_id are ranked one by one.
    """
    work = Workspace(docs.sparkSession, "search")

    def split(batches: Iterable[pa.RecordBatch]):
        for piece in slices(batches, text):
            owner, hashes = words(piece.column(text).to_pylist(), TERM_BYTES)
            yield pa.RecordBatch.from_arrays([piece.column("item_id").take(pa.array(owner)), pa.array(hashes.view(np.int64))], names=["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    pairs = work.keep(items.select("item_id", F.col(text).alias(text)).mapInArrow(split, f"item_id {kind}, term long").distinct())
    passes = -(-pairs.count() // pass_terms)
    chosen = [pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i) for i in range(passes)]
    found = [f for f in (_search_pass(work, docs, c, text, k) for c in chosen if not c.isEmpty()) if f is not None]
    if not found:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)
