"""Exact deduplication by naming blocks, in DataFrame operations only.

Texts are cut into blocks of fixed size. Each distinct block gets an integer name from
sorted order; neighbouring names are then paired and each distinct pair named in turn, until
one name stands for the whole text. Two texts are equal exactly if their names are equal.

Only distinct blocks are shuffled with their content, combined in each task first. They serve
to prove that no two contents share a 128-bit code; from then on the code stands for the
block. Should two contents ever share one, other hash seeds are tried. All other shuffles
carry a few integers for each document, and joins on repeated keys can be split by Spark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.tables import Workspace, integer_names

BLOCK_BYTES = 32 << 10
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and everything else as it is; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER)
    )


def block_code(block: Column, seed: int) -> Column:
    """A 128-bit code of a block, as two longs."""
    return F.struct(
        F.xxhash64(F.lit(2 * seed), block).alias("high"), F.xxhash64(F.lit(2 * seed + 1), block).alias("low")
    )


def find_copies(
    docs: DataFrame,
    text: str = "text",
    row: str | None = None,
    block_bytes: int = BLOCK_BYTES,
    code: Callable[[Column, int], Column] = block_code,
) -> DataFrame:
    """One row for each row of ``docs``: which row of its group of equal texts stays.

    Columns: ``doc_id``, ``keep_id`` (the largest doc_id of the group), ``group_size``,
    ``kept``, ``text_sha256`` (of the normalised text in UTF-8) and, if ``row`` names a unique
    long column of ``docs``, that column. Texts are equal if they are the same after
    ``lower_ascii``; null counts as empty. Where the largest doc_id occurs on several rows of
    a group, one of them stays. Null ids rank lowest.
    """
    work = Workspace(docs.sparkSession, "exact")
    normal = F.encode(lower_ascii(F.col(text)), "UTF-8")
    last = F.greatest(F.floor((F.octet_length("_text") - 1) / block_bytes), F.lit(0)).cast("int")
    blocks = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.substr("_text", i * block_bytes + 1, F.lit(block_bytes))
    )
    number = F.col(row) if row else F.monotonically_increasing_id()
    source = docs.select("doc_id", number.alias("_row"), normal.alias("_text"))

    seed = 0
    while True:
        contents = source.select(F.explode(blocks).alias("block")).distinct()
        codes = work.keep(contents.groupBy(code(F.col("block"), seed).alias("code")).agg(F.count("*").alias("contents")))
        if codes.where("contents > 1").isEmpty():
            break
        seed += 1

    rows = work.keep(
        source.select(
            "doc_id",
            "_row",
            F.sha2("_text", 256).alias("text_sha256"),
            F.transform(blocks, lambda b: code(b, seed)).alias("codes"),
        )
    )
    flat = codes.select("code.high", "code.low")
    names = integer_names(flat, ["high", "low"], "name")
    pieces = rows.select("_row", F.size("codes").alias("blocks"), F.posexplode("codes").alias("pos", "code"))
    level = work.keep(
        pieces.select("_row", "blocks", "pos", "code.high", "code.low").join(names, ["high", "low"]).drop("high", "low")
    )
    identities = level.where("blocks = 1").select("_row", "blocks", "name")
    level = level.where("blocks > 1")
    most = level.agg(F.max("blocks")).first()[0] or 1
    for _ in range((most - 1).bit_length()):
        side = F.col("pos") % 2
        pairs = level.groupBy("_row", "blocks", F.floor(F.col("pos") / 2).cast("int").alias("pos")).agg(
            F.max(F.when(side == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        pairs = work.keep(pairs)
        names = integer_names(pairs, ["left", "right"], "name")
        level = work.keep(pairs.join(names, ["left", "right"]).drop("left", "right"))
    identities = identities.unionByName(level.select("_row", "blocks", "name"))

    named = work.keep(rows.drop("codes").join(identities, "_row"))
    best = F.max(F.struct("doc_id", "_row")).alias("best")
    # Read from a table, the join below can split the rows of a large group among tasks.
    groups = work.keep(named.groupBy("blocks", "name").agg(best, F.count("*").alias("group_size")))
    found = named.join(groups, ["blocks", "name"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("_row") == F.col("best._row")).alias("kept"),
        "text_sha256",
        "_row",
    )
    return found.withColumnRenamed("_row", row) if row else found.drop("_row")


COPIES_SQL = f"""
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), '{_UPPER}', '{_LOWER}') AS text FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""
