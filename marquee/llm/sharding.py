"""Deal documents into shards of near-equal bytes, equal texts staying together.

Longest-processing-time scheduling: groups go, largest first, to the least
loaded shard, which a heap yields. Groups too small to matter one by one are
first bundled by hash, so the schedule handles a bounded number of items
whatever the corpus size.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.storage import checkpointed

#: Items of the schedule per shard; the last item dealt bounds the imbalance.
ITEMS_PER_SHARD = 1000
#: Rows numbered together when slots are given out.
ROWS_PER_BLOCK = 10_000


def longest_first(sizes: list[int], n_shards: int) -> list[int]:
    """The shard of each item: largest first, each to the least loaded shard."""
    heap = [(0, shard) for shard in range(n_shards)]
    shards = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + sizes[item], shard))
        shards[item] = shard
    return shards


GROUP = ["digest", "text_crc32", "size"]


def _group(text_col: str) -> list[Column]:
    """What equal texts have in common: hash, checksum, and size (UTF-8 bytes plus 1)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return [F.xxhash64(text).alias("digest"), F.crc32(text.cast("binary")).alias("text_crc32"), (F.octet_length(text) + 1).cast("long").alias("size")]


def _schedule(rows: DataFrame, n_shards: int, total: int) -> Callable[[DataFrame], DataFrame]:
    """How to add `shard` to rows with the GROUP columns, scheduled over all of `rows`.

    A group with more than 1/ITEMS_PER_SHARD of a shard's fair share is an item
    of its own; the rest are bundled by hash. Both lists have at most about
    ITEMS_PER_SHARD * n_shards entries, which bounds what is broadcast.
    """
    n_items = ITEMS_PER_SHARD * n_shards
    heavy = F.col("bytes") > max(1, total // n_items)
    items = (
        rows.groupBy(*GROUP).agg(F.sum("size").alias("bytes")).groupBy(
            *(F.when(heavy, F.col(c)).alias(c) for c in GROUP),
            F.when(~heavy, F.pmod("digest", F.lit(n_items))).alias("bundle"),
        ).agg(F.sum("bytes").alias("bytes")).orderBy("bundle", *GROUP).collect()
    )
    shards = longest_first([i.bytes for i in items], n_shards)
    schema = "digest long, text_crc32 long, size long, bundle long, own_shard int"
    plan = rows.sparkSession.createDataFrame(
        [(i.digest, i.text_crc32, i["size"], i.bundle, s) for i, s in zip(items, shards, strict=True)], schema)
    alone = plan.where("bundle IS NULL").drop("bundle")
    bundled = plan.where("bundle IS NOT NULL").select("bundle", F.col("own_shard").alias("bundle_shard"))
    return lambda found: (
        found.join(F.broadcast(alone), GROUP, "left")
        .withColumn("bundle", F.pmod("digest", F.lit(n_items)))
        .join(F.broadcast(bundled), "bundle", "left")
        .withColumn("shard", F.coalesce("own_shard", "bundle_shard")).drop("bundle", "own_shard", "bundle_shard"))


def shard_documents(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: `doc_id, size, text_crc32, shard, slot`.

    `size` is the text's UTF-8 bytes plus 1 and `slot` counts from 0 in each
    shard without gaps. A null text counts as empty; all empty texts form one
    group. Rows with null or repeated ids each keep their own row and slot.
    An empty table gives an empty result. Other columns are ignored.
    """
    rows = checkpointed(docs.sparkSession, docs.select(F.col(id_col).alias("doc_id"), *_group(text_col)))
    total = rows.agg(F.sum("size"), F.count("*")).first()
    dealt = _schedule(rows, n_shards, total[0] or 0)(rows).withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(total[1] // ROWS_PER_BLOCK + 1)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return dealt.join(offsets, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col("offset") + F.row_number().over(within) - 1).cast("long").alias("slot"))


def deal_documents(docs: DataFrame, n_shards: int, text_col: str = "text") -> DataFrame:
    """The input rows, all columns kept, with their `shard` (which replaces a column of that name).

    Null and empty texts form one group. Texts aren't shuffled: the schedule goes
    to them. Writing the result with `partitionBy("shard")` gives the shards.
    """
    group = docs.select(*_group(text_col))
    total = group.agg(F.sum("size")).first()[0] or 0
    kept = [c for c in docs.columns if c != "shard"]
    rows = docs.select(F.struct(*kept).alias("row"), *_group(text_col))
    return _schedule(group, n_shards, total)(rows).select("row.*", "shard")
