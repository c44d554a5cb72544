"""Trips that were sent again with clock times a few seconds off."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.operators.components import components
from triplake.sources.workspace import Workspace

GROUP = ("fleet", "vendor_id", "pickup_zone", "dropoff_zone")
#: Cells along each side of a block.
BLOCK_CELLS = 8


def near_equal_trips(trips: DataFrame, seconds: int = 5) -> DataFrame:
    """Groups of two or more trips linked by chains of near-equal ones.

    ``trips`` has the columns of ``GROUP`` and ``pickup_datetime`` and ``dropoff_datetime`` in whole seconds; trips
    without either time are left out. Equal rows are one trip, NULL equal to NULL. Two trips of a vendor and pair of
    zones are near-equal if both times are at most ``seconds`` apart.

    Times are cut into cells of ``seconds`` + 1. All trips of a cell are near-equal, so it is one node however often
    a trip was sent, and holds a bounded number of different ones. Cells meet in square blocks. A cell goes to its own
    block, and to others only if it borders on them, so a busy pair of zones is spread over many small blocks.
    """
    work = Workspace(trips.sparkSession, "near-equal")
    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    origin = F.lit("2000-01-01").cast("timestamp_ntz")
    known = trips.where(start.isNotNull() & end.isNotNull())
    timed = known.withColumns({"p": F.timestamp_diff("SECOND", origin, start), "d": F.timestamp_diff("SECOND", origin, end)})
    cell = {c: F.floor(F.col(t) / (seconds + 1)) for c, t in (("x", "p"), ("y", "d"))}
    cells = timed.withColumns(cell).groupBy(*GROUP, "x", "y").agg(
        F.collect_set(F.struct("p", "d")).alias("times")
    )
    cells = work.keep(cells.withColumn("node", F.monotonically_increasing_id()))

    def block(x: int, y: int):
        """The block of the cell that lies so many steps away."""
        return F.struct(*(F.floor((F.col(c) + n) / BLOCK_CELLS).alias(c) for c, n in (("x", x), ("y", y))))

    # Half of the neighbours are enough: the others see this cell as theirs.
    reached = F.explode(F.array_distinct(F.array(*(block(*step) for step in ((0, 1), (1, -1), (1, 0), (1, 1))))))
    looking = cells.select(*GROUP, "node", "times", reached.alias("block")).select("*", "block.*").alias("a")
    placed = cells.select(*GROUP, "node", "times", block(0, 0).alias("block")).select("*", "block.*").alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in (*GROUP, "x", "y")]

    def near(a, b):
        return (F.abs(a["p"] - b["p"]) <= seconds) & (F.abs(a["d"] - b["d"]) <= seconds)

    linked = F.exists("a.times", lambda a: F.exists("b.times", lambda b: near(a, b)))
    pairs = looking.drop("block").join(placed.drop("block"), same).where((F.col("a.node") != F.col("b.node")) & linked)
    edges = pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    joined = cells.join(components(work, edges), "node", "left").where("component is not null or size(times) > 1")
    groups = joined.groupBy(F.coalesce("component", "node").alias("component")).agg(
        F.first(F.struct(*GROUP)).alias("group"), F.min(F.array_min("times")).alias("first"), F.max(F.array_max("times")["p"]).alias("last"),
        F.sum(F.size("times")).alias("trips"),
    )

    def clock(seconds: str):
        return origin + F.make_dt_interval(secs=F.col(seconds))

    return groups.select(
        "group.*",
        clock("first.p").alias("first_pickup"),
        clock("first.d").alias("first_dropoff"),
        clock("last").alias("last_pickup"),
        "trips",
    )
