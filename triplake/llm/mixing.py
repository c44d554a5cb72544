"""Mixing sources to target weights by systematic sampling, in DataFrame operations only.

Each source gets a share of the mix by weight, up to a limit on how often its words may be
repeated; what it cannot take goes to the others. Within a source every document expects the
same number of copies. Documents are lined up by size, the expected copies are summed along
the line from one random offset, and a document is taken once for each integer that its part
of the sum crosses. So every document is taken the expected number of times, rounded up or
down, and large and small ones are taken evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.tables import Workspace, running_total

WEIGHTS = (3, 1, 2)
TOTAL_PERCENT = 150
MAX_REPEATS = 2


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the control characters 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_percent: float = TOTAL_PERCENT,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """Target of each source, from ``sizes`` (columns ``source``, ``source_size``, one row a source).

    Sources take the ``weights`` in turn, ordered by code point with null last, and share
    ``total_percent`` % of all sizes by them. A target stops at ``max_repeats`` times the
    source's size and the excess is shared among the others. Windows run over one row for
    each source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.col("_n") - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    # The source that reaches its limit first comes first.
    line = Window.orderBy(F.col("_limit") / F.col("_weight"), "_n")
    before, rest = line.rowsBetween(Window.unboundedPreceding, -1), line.rowsBetween(0, Window.unboundedFollowing)
    goal = total_percent / 100 * F.sum("source_size").over(everything)
    level = (goal - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(rest)
    free = F.when(~F.col("_full"), F.col("_weight"))
    taken = F.coalesce(F.sum(F.when(F.col("_full"), F.col("_limit"))).over(everything), F.lit(0.0))
    return (
        sizes.withColumn("_n", F.row_number().over(order))
        .withColumn("_weight", turn)
        .withColumn("_limit", max_repeats * F.col("source_size").cast("double"))
        .withColumn("_full", F.col("_limit") / F.col("_weight") <= level)
        .withColumn(
            "target",
            F.when(F.col("_full"), F.col("_limit")).otherwise(
                F.col("_weight") * (goal - taken) / F.sum(free).over(everything)
            ),
        )
        .select("source", "source_size", "target", F.col("_n").alias("source_no"))
    )


def plan_mix(
    docs: DataFrame,
    text: str = "text",
    row: str | None = None,
    weights: tuple[float, ...] = WEIGHTS,
    total_percent: float = TOTAL_PERCENT,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """One row for each row of ``docs``: how many copies the mix takes.

    Columns: ``doc_id``, ``size`` in words (0 for null and empty texts), ``source_size``,
    ``target`` of its source, ``copies``, ``taken`` (copies * size) and, if ``row`` names a
    unique long column, that column. The same documents and ``seed`` give the same mix. Null
    is a source of its own; repeated rows are drawn one by one.
    """
    work = Workspace(docs.sparkSession, "mixing")
    number = F.col(row) if row else F.monotonically_increasing_id()
    sized = work.keep(docs.select("doc_id", number.alias("_row"), "source", word_count(F.col(text)).alias("size")))
    sources = work.keep(
        targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_percent, max_repeats)
    )
    # At most one row for each source; nulls are a source too.
    drawn = (
        sized.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).drop("source")
    ).withColumn("_one", F.lit(1))
    order = [F.col("size"), F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id"), F.col("_row")]
    placed = running_total(work, drawn, "source_no", order, "_one", "_place")

    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # A multiple of 2**-20, so that adding whole numbers to it is exact.
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_no"), F.lit(1 << 20)) / (1 << 20)
    crossed = F.floor(offset + each * F.col("_place")) - F.floor(offset + each * (F.col("_place") - 1))
    out = placed.withColumn("copies", F.least(crossed, F.ceil(each)).cast("int")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
        "_row",
    )
    return out.withColumnRenamed("_row", row) if row else out.drop("_row")
