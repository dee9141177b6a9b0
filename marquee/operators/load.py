"""Insert-only merge of cleaned movie lines into the stored movie table.

A movie's identity is its ``unique_key`` text. Within a batch the first line
in source order wins; it is appended only when no stored row has exactly that
key. Appended rows get dense ids above every stored id, rising with source
order. Source order is ``src_order``: (landed_at, src_file, src_line).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.keys import unique_key
from marquee.operators.positions import with_position
from marquee.schema import STORED_COLUMN_NAMES

SOURCE_ORDER = ["landed_at", "src_file", "src_line"]


def source_order() -> Column:
    """Struct that sorts lines in source order."""
    return F.struct(*[F.col(c) for c in SOURCE_ORDER])


def with_unique_key(df: DataFrame, year_style: str = "float") -> DataFrame:
    """Add (or replace) ``unique_key`` from title, year and director."""
    return df.withColumn(
        "unique_key",
        unique_key(F.col("movie_title"), F.col("title_year"), F.col("director_name"), year_style),
    )


def dedup_first(df: DataFrame, key: str = "unique_key", order: Column | None = None) -> DataFrame:
    """Keep the first row per key in ``order`` (default source order).

    Written as a ``min_by`` aggregation so each map task keeps one row per
    key before the shuffle: a key holding a large share of all lines costs
    one row per task, not a sort of all its lines in one task.
    """
    order = source_order() if order is None else order
    payload = [c for c in df.columns if c != key]
    first = F.min_by(F.struct(*payload), order).alias("_first")
    return df.groupBy(key).agg(first).select(key, "_first.*")


def distinct_keys(stored: DataFrame, key: str = "unique_key") -> DataFrame:
    """The set of non-NULL keys already stored."""
    return stored.select(key).where(F.col(key).isNotNull()).distinct()


def new_rows(batch: DataFrame, stored: DataFrame, key: str = "unique_key") -> DataFrame:
    """Batch rows whose key equals no stored key (left anti-join, repeats kept).

    The stored side grows with the table, so no broadcast is forced; adaptive
    execution picks broadcast or sort-merge from runtime sizes and splits
    skewed batch partitions.
    """
    return batch.join(distinct_keys(stored, key), key, "left_anti")


def known_rows(batch: DataFrame, stored: DataFrame, key: str = "unique_key") -> DataFrame:
    """Batch rows whose key is already stored, with ``stored_id`` (lowest id of that key)."""
    ids = stored.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("id").alias("stored_id"))
    return batch.join(ids, key)


def max_id(stored: DataFrame) -> Column:
    """Scalar subquery: the highest stored id, 0 for an empty table."""
    return stored.select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()


def assign_ids(new: DataFrame, stored: DataFrame, order: Column | None = None) -> DataFrame:
    """Give rows ids max(stored id)+1, +2, ... in ``order`` (default source order), no gaps."""
    positioned = with_position(new, SOURCE_ORDER if order is None else [order], "_position")
    return positioned.withColumn("id", max_id(stored) + F.col("_position")).drop("_position")


def rows_to_append(clean: DataFrame, stored: DataFrame, year_style: str = "float") -> DataFrame:
    """The rows an insert-only load appends, in the 30 stored columns.

    ``clean`` holds cleaned lines with their source order columns. Steps:
    key, first row per key (map-side combined), anti-join against stored keys
    (each key is now distinct, so a hot key cannot skew the join), then dense
    ids in source order. The result keeps ``src_file`` of the winning line.
    """
    keyed = with_unique_key(clean, year_style)
    first = dedup_first(keyed)
    fresh = new_rows(first, stored)
    with_ids = assign_ids(fresh, stored)
    return with_ids.select(*STORED_COLUMN_NAMES, "src_file", "landed_at")
