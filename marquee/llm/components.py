"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.storage import checkpointed_step, shuffles_freed


def connected_components(edges: DataFrame) -> DataFrame:
    """`node, root` for every node of the `a, b` edges; root is the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to the larger ones, then to the smaller ones. Paths shrink about
    by half each time, and no node ever holds more than its own edges. Minima
    are aggregated before they are shuffled, and each round is checkpointed_step once.
    Edges that already point to their roots take a single round.
    """
    spark = edges.sparkSession
    edges = checkpointed_step(spark, edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _point_to_least(both, F.col("b") > F.col("a"))
        edges = checkpointed_step(spark, _point_to_least(edges, F.lit(True)))
        state = _state(edges)
        if state == before:
            roots = edges.select("b").distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                roots.select(F.col("b").alias("node"), F.col("b").alias("root")))
        before = state


def _state(edges: DataFrame) -> tuple:
    """A count and checksum that change with the edges."""
    with shuffles_freed(edges.sparkSession):
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _point_to_least(edges: DataFrame, moved) -> DataFrame:
    """Per node a, edges from its moved neighbours (and itself) to the least of its neighbours and itself."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("of"), F.least("least", "a").alias("least"))
    handed = edges.where(moved).join(least, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select(F.col("of").alias("a"), F.col("least").alias("b"))
    return handed.unionByName(own).where("a > b").distinct()
