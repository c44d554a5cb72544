"""WARC archives: pages written as records and read back, long payloads in segments.

A page is an HTTP response in chunked transfer framing. A block beyond ``SEGMENT_BYTES``
continues in further records. A page whose payload occurs earlier is a revisit record without a
payload of its own. Reading groups continuation records by their origin, orders them by
segment number, checks the total length, removes the framing and checks the digest.

Spark's text source writes the archives: a record is a line that ends with the blank lines
WARC asks for. So any store works and a lost executor leaves no partial archive. Archives
are compressed as a whole, so each is read in order by one task, record by record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.batches import slices

SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 16 << 10
_VERSION = b"WARC/1.1\r\n"
_END = b"\r\n\r\n"
_RESPONSE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_RECORD = {
    "type": "string", "page_id": "long", "refers_to": "long", "digest": "string",
    "origin": "string", "segment": "int", "total": "long", "block": "binary",
}


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    pieces = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*pieces, b""])


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; trailers and chunk extensions are skipped."""
    pieces, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(pieces)
        pieces.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size
        if len(pieces[-1]) != size or body[at - 2 : at] != b"\r\n":
            raise ValueError("a chunk ends before its declared size")


def _record(kind: str, fields: dict[str, object], block: bytes) -> bytes:
    named = {"WARC-Type": kind, **fields, "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in named.items() if value is not None)
    return _VERSION + lines.encode() + b"\r\n" + block


def page_records(
    page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, segment_bytes: int = SEGMENT_BYTES
) -> Iterator[bytes]:
    """The records of one page, each without the blank lines that end it."""
    name = uuid.uuid4().urn
    fields = {
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record("revisit", fields | {"WARC-Profile": profile, "Refers-To-Page-ID": refers_to}, b"")
        return
    block = _RESPONSE + chunked(payload)
    pieces = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(pieces) > 1:
        fields["WARC-Segment-Number"] = 1
    yield _record("response", fields, pieces[0])
    for number, piece in enumerate(pieces[1:], 2):
        more = {
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Segment-Origin-ID": f"<{name}>",
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(pieces) else None,
        }
        yield _record("continuation", more, piece)


def write(pages: DataFrame, path: str, min_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``; null html is an empty payload).

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    smallest page_id is a response and the others revisit it. Rows without a page_id are
    always responses.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    repeated = (
        keyed.where((F.octet_length("payload") >= min_revisit_bytes) & F.col("page_id").isNotNull())
        .groupBy("sha1")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    refers_to = F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to")
    rows = keyed.join(repeated, "sha1", "left").select("page_id", "url", "payload", refers_to)

    def records(batches: Iterable[pa.RecordBatch]):
        for piece in slices(batches, "payload"):
            found = [r for row in piece.to_pylist() for r in page_records(**row, segment_bytes=segment_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["value"])

    lines = rows.mapInArrow(records, "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", _END.decode()).option("compression", "gzip").text(path)


def parse(pieces: Iterable[bytes]) -> Iterator[dict]:
    """Records from archives that were cut at every version line, which is left out of the pieces.

    A payload may hold the same bytes as a version line; the declared length tells, and the
    parts are joined again. Raises an error if a record is followed by anything but blank lines.
    """
    held: list[bytes] = []
    size = needed = 0
    for piece in pieces:
        if not held:
            if not piece.strip():
                continue
            start = piece.index(_END) + 4
            fields = dict(line.split(": ", 1) for line in piece[: start - 4].decode().split("\r\n"))
            needed = start + int(fields["Content-Length"])
        else:
            piece = _VERSION + piece
        held.append(piece)
        size += len(piece)
        if size >= needed:
            record = b"".join(held)
            if record[needed:].strip(b"\r\n"):
                raise ValueError(f"record {fields.get('WARC-Record-ID')} is longer than its declared length")
            yield {"fields": fields, "block": record[start:needed]}
            held, size = [], 0
    if held:
        raise ValueError("an archive ends within a record")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives at ``path``."""
    # The line reader can miss a separator that may begin within itself or within the bytes before it,
    # as one with the blank lines would; only the first byte of a version line is a W.
    lines = spark.read.option("lineSep", _VERSION.decode()).text(path).select(F.col("value").cast("binary"))
    number = lambda text: int(text) if text is not None else None

    def records(batches: Iterable[pa.RecordBatch]):
        rows, held = [], 0
        for record in parse(v for batch in batches for v in batch.column("value").to_pylist()):
            get = record["fields"].get
            rows.append(
                (get("WARC-Type"), number(get("Page-ID")), number(get("Refers-To-Page-ID")),
                 get("WARC-Payload-Digest", "").removeprefix("sha1:"),
                 get("WARC-Segment-Origin-ID", get("WARC-Record-ID")), number(get("WARC-Segment-Number")),
                 number(get("WARC-Segment-Total-Length")), record["block"])
            )
            held += len(record["block"])
            if held > 4 << 20:
                yield batch_of(rows)
                rows, held = [], 0
        if rows:
            yield batch_of(rows)

    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}

    def batch_of(rows):
        columns = [pa.array(c, kinds[k]) for c, k in zip(zip(*rows), _RECORD.values())]
        return pa.RecordBatch.from_arrays(columns, names=list(_RECORD))

    return lines.mapInArrow(records, ", ".join(f"{n} {k}" for n, k in _RECORD.items()))


def read(spark: SparkSession, path: str) -> DataFrame:
    """Pages of the archives at ``path``: ``page_id``, ``record_type``, ``refers_to``, ``payload_digest``
    and ``payload`` (null for revisits). Only pages in several segments are shuffled.

    Raises an error if a segment is missing or a payload does not match its digest.
    """
    records = read_records(spark, path)
    part = F.struct("segment", "block")
    whole = records.where("segment is null").withColumn("parts", F.array(part)).drop("origin", "segment", "block")
    first = F.col("segment") == 1
    joined = (
        records.where("segment is not null")
        .groupBy("origin")
        .agg(
            *(F.max(F.when(first, F.col(c))).alias(c) for c in ("type", "page_id", "refers_to", "digest")),
            F.max("total").alias("total"),
            F.sort_array(F.collect_list(part)).alias("parts"),
        )
        .drop("origin")
    )

    def payload_of(row: dict) -> bytes | None:
        if row["type"] == "revisit":
            return None
        block = b"".join(p["block"] for p in row["parts"])
        if len(row["parts"]) > 1 and len(block) != row["total"]:
            raise ValueError(f"page {row['page_id']}: segments hold {len(block)} bytes of {row['total']}")
        head, body = block.split(_END, 1)
        payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
        if digest(payload) != row["digest"]:
            raise ValueError(f"page {row['page_id']}: the payload does not match its digest")
        return payload

    def finish(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            payloads = [payload_of(row) for row in batch.to_pylist()]
            kept = [batch.column(c) for c in ("page_id", "type", "refers_to", "digest")]
            names = ["page_id", "record_type", "refers_to", "payload_digest", "payload"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(payloads, pa.binary())], names=names)

    schema = "page_id long, record_type string, refers_to long, payload_digest string, payload binary"
    return whole.unionByName(joined).mapInArrow(finish, schema)
