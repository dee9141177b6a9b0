"""Mix sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order, up to three times over.
A copy's virtual finish time is the words its source has sent by then divided
by the source's target. Copies of all sources are taken by rising finish time
until the total budget is used, which brings each source near its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.storage import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
#: Rows whose order is settled together.
ROWS_PER_BLOCK = 10_000


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """`source, source_size, target` from `source, source_size` (one row per source).

    Sources ordered by code point, null last, take the weights in turn. Targets
    share the sum of all sizes by weight; none exceeds max_repeats times its
    source's size, and what is cut there is shared by weight among the others.
    That fixes one level L with target = least of max_repeats * size, L * weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    everything = Window.partitionBy()
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn(
        "full_at", max_repeats * F.col("source_size") / F.col("weight"))
    level = (
        F.sum("source_size").over(everything)
        - max_repeats * F.coalesce(F.sum("source_size").over(earlier), F.lit(0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
    levels = weighed.withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"])
    return levels.select("source", "source_size", F.least(
        (max_repeats * F.col("source_size")).cast("double"), F.col("level") * F.col("weight")).alias("target"))


def shuffle_key(id_col: str, text_col: str, seed: int) -> Column:
    """A row's place in the shuffled order; it depends on the row alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 1)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per input row: `doc_id, place, size, source_size, target, copies, taken`.

    `size` counts words, `copies` says how often the mix takes the document and
    `taken` the words that makes. `place` is the row's shuffle key: rows equal
    in id and text share it and get the same number of copies. A null text has
    size 0 and is never taken; a null source is a source like any other. An
    empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = checkpointed(spark, docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        shuffle_key(id_col, text_col, seed).alias("place")))
    budget, n_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    bits = (n_rows // ROWS_PER_BLOCK + 1).bit_length()
    rows = rows.withColumn("block", F.shiftright("place", 63 - bits))

    # Words sent before each block of each source, and the source's target.
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("words"))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ledger = checkpointed(spark, blocks.select(
        "source", "block", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("sent_before")
    ).alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source"))).select(
        F.col("b.source").alias("of_source"), F.col("block").alias("of_block"), "sent_before", "source_size", "target"))

    within = Window.partitionBy("source", "block").orderBy("place")  # equal places are peers
    sent = rows.join(
        ledger, rows.source.eqNullSafe(ledger.of_source) & (rows.block == ledger.of_block)
    ).withColumn("sent", F.col("sent_before") + F.sum("size").over(within))
    sent = checkpointed(spark, sent.select("doc_id", "place", "size", "source_size", "target", "sent"))
    finish = F.transform(
        F.sequence(F.lit(0), F.lit(max_repeats - 1)),
        lambda turn: (turn * F.col("source_size") + F.col("sent")) / F.col("target"))
    cut = _budget_cut(sent.where("size > 0").select("size", F.explode(finish).alias("finish")), budget, n_rows)
    copies = F.when(F.col("size") > 0, F.size(F.filter(finish, lambda at: at <= F.lit(cut)))).otherwise(0)
    return sent.withColumn("copies", copies).select(
        "doc_id", "place", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), "copies",
        (F.col("size") * F.col("copies")).alias("taken"))


def _budget_cut(copies: DataFrame, budget: int, n_rows: int) -> float:
    """The finish time up to which copies, by rising time, fit into the budget.

    Copies are summed by time span first; only the span in which the budget
    ends is then sorted.
    """
    n_spans = n_rows // ROWS_PER_BLOCK + 64
    spans = copies.groupBy(F.floor(F.col("finish") * n_spans).alias("span")).agg(F.sum("size").alias("words"))
    up_to = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, 0)
    last = spans.withColumn("total", F.sum("words").over(up_to)).where(F.col("total") > budget).orderBy("span").first()
    if last is None:
        return float("inf")
    room = budget - (last.total - last.words)
    inside = copies.where(F.floor(F.col("finish") * n_spans) == last.span).groupBy("finish").agg(F.sum("size").alias("size"))
    fits = inside.withColumn("total", F.sum("size").over(Window.orderBy("finish"))).where(F.col("total") <= room)
    at = fits.agg(F.max("finish")).first()[0]
    return float(at) if at is not None else last.span / n_spans - 1e-12


def repeat_by_mix(docs: DataFrame, seed: int = 17, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The input rows, all columns kept, each as often as the mix takes it.

    Null and empty texts are never taken. Rows equal in id and text are taken
    equally often.
    """
    mixed = mix_sources(docs, seed=seed, id_col=id_col, text_col=text_col, **options)
    copies = mixed.where("copies > 0").groupBy("place").agg(F.max("copies").alias("copies"))
    placed = docs.select(F.struct(*docs.columns).alias("row"), shuffle_key(id_col, text_col, seed).alias("place")).join(copies, "place")
    return placed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
