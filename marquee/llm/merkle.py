"""A Merkle manifest of a dataset: one root hash, and for every row the proof that it belongs to it.

The rows of a group are the leaves of its tree, and the groups' roots are the
leaves of one upper tree. Levels are built by a slot pivot: conditional
aggregates spread the children of each parent into FANOUT columns, and hashing
their concatenation gives the parent. On the way back down, leaving out a child's
own slot yields its siblings. Every level is written once and has a third of the
rows below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.positions import with_position
from marquee.sources.storage import checkpointed

FANOUT = 3


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of the values in order, each as its UTF-8 byte count, ':' and itself, or '-' for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(steps, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))


def siblings(steps: Column) -> Column:
    """The digests of all siblings, from the leaf's level up, left to right, as one text."""
    return F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), "")


def _leaves(rows: DataFrame) -> DataFrame:
    """Add each row's `tree`, its `place` there from 0 and the tree's size, from rows with `group`, `rank` and `digest`.

    Rows are sorted over the whole cluster, so a group of any size is spread out.
    A tree is named by its first row; places come from one row per group and partition.
    """
    ranged = checkpointed(rows.sparkSession, rows.repartitionByRange("group", "rank", "digest").sortWithinPartitions(
        "group", "rank", "digest").withColumn("at", F.monotonically_increasing_id())).withColumn("part", F.shiftright("at", 33))
    of_group = Window.partitionBy("group")
    stretches = ranged.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        F.col("group").alias("of"), F.col("part").alias("in"), F.min("first").over(of_group).alias("tree"), F.sum("n").over(of_group).alias("size"),
        (F.sum("n").over(of_group.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return ranged.join(stretches, (F.col("part") == F.col("in")) & F.col("group").eqNullSafe(F.col("of"))).select(
        "row", "digest", "tree", "size", (F.col("at") + F.col("shift")).alias("place"))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels above the leaves, lowest first: `tree, place, run, below, size, digest`.

    `run` holds the digests of a node's children and `below` the number of nodes
    of its tree on their level. A tree that has come down to one node keeps it.
    """
    levels, most = [], nodes.agg(F.max("size")).first()[0] or 1
    while most > 1:
        slots = [F.max(F.when(F.col("place") % FANOUT == i, F.col("digest"))).alias(f"slot{i}") for i in range(FANOUT)]
        pivot = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(F.max("size").alias("below"), *slots)
        run = [f"slot{i}" for i in range(FANOUT)]
        nodes = checkpointed(nodes.sparkSession, pivot.select(
            "tree", "place", F.array(*run).alias("run"), "below", F.ceil(F.col("below") / FANOUT).alias("size"),
            F.when(F.col("below") > 1, F.sha2(F.concat_ws("", *run), 256)).otherwise(F.col("slot0")).alias("digest")))
        levels.append(nodes)
        most = -(-most // FANOUT)
    return levels


def _with_steps(paths: DataFrame, below: list[DataFrame]) -> DataFrame:
    """The lowest of the levels below `paths` (highest first) with each node's `steps` to the top, and its `subroot`.

    `paths` has both for the nodes it starts from.
    """
    slot = (F.col("place") % FANOUT).cast("int")
    step = F.struct(F.array_join(F.slice("around", F.lit(1), slot), "").alias("left"),
                    F.array_join(F.slice("around", slot + 2, F.lit(FANOUT)), "").alias("right"))
    steps = F.when(F.col("of") > 1, F.concat(F.array(step), F.col("above"))).otherwise(F.col("above"))
    for nodes in below:
        parents = paths.select("tree", F.col("place").alias("up"), F.col("run").alias("around"), F.col("below").alias("of"),
                               F.col("steps").alias("above"), "subroot")
        paths = nodes.withColumn("up", F.floor(F.col("place") / FANOUT)).join(parents, ["tree", "up"]).withColumn(
            "steps", steps).drop("up", "around", "of", "above")
    return paths


def manifest(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """One row per input row: `row, subroot, root, steps`.

    `leaf` names the column with each row's digest (see `leaf_hash`); other columns
    should be small, as they are carried along: `row` is the input row as a
    struct, so no name can clash. `steps` are the siblings at each level up to the
    root, `left` and `right` of the row's own digest (see `fold`, `siblings`).
    Leaves of a group ascend by `order`, groups by value, nulls first. Rows with
    the same order ascend by leaf, so repeated rows have equal leaves and any of
    them may take either place. An empty table has no rows and no root.
    """
    leaves = _leaves(rows.select(
        F.struct(*rows.columns).alias("row"), F.col(group).alias("group"), F.col(order).alias("rank"), F.col(leaf).alias("digest")))
    *lower, tops = [leaves, *_levels(leaves)]
    groups = with_position(tops.select("tree", "digest"), ["tree"], "nth").select(
        F.col("tree").alias("group_tree"), "digest", (F.col("nth") - 1).alias("place"), F.lit(0).alias("tree"),
        F.lit(tops.count()).cast("long").alias("size"))
    *upper, top = [groups, *_levels(groups)]
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    subroots = _with_steps(top.withColumns({"steps": no_steps, "subroot": F.lit("")}), upper[::-1]).select(
        F.col("group_tree").alias("tree"), F.col("digest").alias("subroot"), "steps")
    found = _with_steps(tops.join(checkpointed(rows.sparkSession, subroots), "tree"), lower[::-1])
    return found.select("row", "subroot", top.select("digest").scalar().alias("root"), "steps")
