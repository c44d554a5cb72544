"""Token ids in compact binary files: patched frame-of-reference blocks.

Documents follow each other in ascending doc_id order. Their ids are packed in blocks of
``BLOCK`` ids. A block stores its smallest id, then every id's distance from it in a width
that fits ``PERCENTILE`` % of them; the others are exceptions, listed with their place and
full distance. An index of block starts leads each chunk, so one block can be read alone.

The files are Parquet, one row for each chunk of whole documents: Spark writes them to any
store and commits them once, whatever executors are lost. Chunk columns: ``part`` and
``chunk`` (their order), ``doc_ids``, ``lengths`` (ids of each document), ``n_ids`` and
``packed``. All integers in ``packed`` are little-endian:

    chunk   number of blocks u4, start of each block u4, blocks
    block   smallest id u4, count u2, width u1, unused u1, number of exceptions u4,
            distances (width bits each, lowest bit first, padded to a byte),
            places of exceptions u2, their distances u4
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from triplake.llm.batches import slices
from triplake.llm.bpe import PieceCache, reused

BLOCK = 4096
PERCENTILE = 95
CHUNK_IDS = 1 << 16
_HEAD = struct.Struct("<IHBBI")
CHUNKS = "part int, chunk int, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, packed binary"


class LibraryEncoder(PieceCache):
    """Encodes with the tokenizers library; strings of special tokens are ordinary text."""

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]


def _bits(values: np.ndarray, width: int) -> bytes:
    """``values`` in ``width`` bits each, lowest bit first."""
    raw = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(raw, axis=1, bitorder="little")[:, :width], bitorder="little").tobytes()


def pack_block(ids: np.ndarray) -> bytes:
    least = int(ids.min())
    distance = ids - np.uint32(least)
    common = np.partition(distance, place := (len(ids) - 1) * PERCENTILE // 100)[place]
    width = int(common).bit_length()
    far = np.flatnonzero(distance >> np.uint32(width)) if width < 32 else np.empty(0, dtype=np.int64)
    head = _HEAD.pack(least, len(ids), width, 0, len(far))
    return b"".join([head, _bits(distance, width), far.astype("<u2").tobytes(), distance[far].astype("<u4").tobytes()])


def unpack_block(packed: bytes, start: int = 0) -> np.ndarray:
    least, count, width, _, exceptions = _HEAD.unpack_from(packed, start)
    at = start + _HEAD.size
    size = -(-count * width // 8)
    bits = np.unpackbits(np.frombuffer(packed, np.uint8, size, at), count=count * width, bitorder="little")
    wide = np.zeros((count, 32), dtype=np.uint8)
    wide[:, :width] = bits.reshape(count, width)
    distance = np.packbits(wide, axis=1, bitorder="little").view("<u4").reshape(-1).copy()
    at += size
    distance[np.frombuffer(packed, "<u2", exceptions, at)] = np.frombuffer(packed, "<u4", exceptions, at + 2 * exceptions)
    return distance + np.uint32(least)


def pack(ids: np.ndarray) -> bytes:
    """A chunk's blocks behind the index of their starts."""
    blocks = [pack_block(ids[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    sizes = np.array([4 + 4 * len(blocks), *map(len, blocks)], dtype="<u4")
    return b"".join([struct.pack("<I", len(blocks)), np.cumsum(sizes[:-1], dtype="<u4").tobytes(), *blocks])


def unpack(packed: bytes) -> np.ndarray:
    count = struct.unpack_from("<I", packed)[0]
    starts = np.frombuffer(packed, "<u4", count, 4).tolist()
    return np.concatenate([np.empty(0, dtype=np.uint32), *(unpack_block(packed, s) for s in starts)])


def write(docs: DataFrame, path: str, definition: str, end_id: int, text: str = "text") -> None:
    """Encode ``text`` of every row and write the ids to ``path``, each document closed by ``end_id``.

    ``definition`` is the JSON of a tokenizer. Null and empty texts have the end id only. Rows
    are ordered by doc_id, null first; rows that repeat an id stay apart, ordered by text.
    """
    shared, job = docs.sparkSession.sparkContext.broadcast(definition), uuid.uuid4().hex
    end = np.array([end_id], dtype="<u4").tobytes()
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select("doc_id", F.col(text).alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)

    def encode(batches: Iterable[pa.RecordBatch]):
        part, number = TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        ids: list[bytes] = []
        held = 0

        def chunk():
            data = np.frombuffer(b"".join(ids), dtype="<u4")
            row = {"part": part, "chunk": number, "doc_ids": names, "lengths": [len(i) // 4 for i in ids]}
            return pa.RecordBatch.from_pylist([row | {"n_ids": len(data), "packed": pack(data)}], schema)

        schema = pa.schema(
            [("part", pa.int32()), ("chunk", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
             ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("packed", pa.binary())]
        )
        for piece in slices(batches, "text"):
            encoder = reused(job, lambda: LibraryEncoder(shared.value))
            for name, found in zip(piece.column("doc_id").to_pylist(), encoder.texts(piece.column("text").to_pylist())):
                names.append(name)
                ids.append(found + end)
                held += len(ids[-1])
                if held >= 4 * CHUNK_IDS:
                    yield chunk()
                    number, names, ids, held = number + 1, [], [], 0
        if ids:
            yield chunk()

    ordered.mapInArrow(encode, CHUNKS).write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files at ``path``: ``doc_id``, ``start`` (ids before it in all files) and
    ``token_ids`` (little-endian unsigned 32-bit integers, with the end id)."""
    chunks = spark.read.schema(CHUNKS).parquet(path)
    sizes = chunks.select("part", "chunk", "n_ids")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("size"))  # one row for each task that wrote
    parts = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_inside", F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).join(parts, "part")
    starts = starts.select("part", "chunk", (F.col("_inside") + F.col("part_start")).alias("start"))

    def decode(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            for row in batch.to_pylist():
                data = unpack(row["packed"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(begins + row["start"], pa.int64()),
                        pa.array([data[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
                    ],
                    names=["doc_id", "start", "token_ids"],
                )

    return chunks.join(starts, ["part", "chunk"]).mapInArrow(decode, "doc_id long, start long, token_ids binary")
