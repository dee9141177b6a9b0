"""Global positions and running totals without a single-partition window.

A window ordered over a whole table runs in one task. Instead the rows are
range-partitioned on the order, frozen with a reliable checkpoint (range
bounds are sampled and could change if the plan ran twice), totalled per
partition, and each partition's offset is the sum of the partitions before
it: a table with one row per partition, small by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.storage import shared_dir


def running_before(
    df: DataFrame,
    order: Sequence[Column | str],
    weight: Column | str | None = None,
    name: str = "before",
) -> DataFrame:
    """Add ``name``: the total weight of all rows strictly before each row.

    The order should be total (unique per row); rows tied on it get totals in
    an arbitrary but consistent tie order. ``weight`` defaults to 1 per row,
    which makes ``before + 1`` the row's 1-based position.
    """
    spark = df.sparkSession
    shared_dir(spark)
    w = F.lit(1).cast("bigint") if weight is None else (
        F.col(weight) if isinstance(weight, str) else weight
    ).cast("bigint")
    ranged = (
        df.withColumn("_w", w)
        .repartitionByRange(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_part = ranged.groupBy("_part").agg(F.sum("_w").alias("_part_total"))
    offsets = per_part.select(
        "_part",
        F.coalesce(
            F.sum("_part_total").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        ranged.withColumn("_in_part", F.coalesce(F.sum("_w").over(within), F.lit(0)))
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_in_part")).cast("bigint"))
        .drop("_w", "_part", "_offset", "_in_part")
    )


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in a total order.

    Rows are range-partitioned and sorted within each partition in the same
    stage; a row's index inside its partition is then read off
    ``monotonically_increasing_id`` (partition index in the upper bits, row
    index in the lower 33), so no second shuffle or window is needed. The
    frame is checkpointed before the ids are used, since range bounds are
    sampled and could differ if the plan ran again.
    """
    spark = df.sparkSession
    shared_dir(spark)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright(F.col("_mono"), 33))
    )
    per_part = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_part_total"))
    offsets = per_part.select(
        "_part",
        F.coalesce(
            F.sum("_part_total").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    in_part = F.col("_mono") - F.shiftleft(F.col("_part"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + in_part + 1).cast("bigint"))
        .drop("_mono", "_part", "_offset")
    )
