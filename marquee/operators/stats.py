"""Summary statistics, exact and approximate quantiles, and correlations.

Columns are unpivoted to a long (column_name, value) form so that one
aggregation covers every column: no job per column. Exact quantiles come
from cumulative counts over the distinct values of each column, computed
with range partitioning (see :mod:`marquee.operators.positions`), so no
single task holds all values of a column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.positions import running_before

QUARTILES = (0.25, 0.5, 0.75)


def unpivot(df: DataFrame, cols: Sequence[str], value_type: str = "double", keep: Sequence[str] = ()) -> DataFrame:
    """Long form: one row per (row, column) with column_name and value."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
        for c in cols
    ])
    return df.select(*keep, F.inline(pairs))


def column_names_frame(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column name, with its position; keeps empty columns in reports."""
    spark = df.sparkSession
    return spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, column_order int")


def value_ranks(long: DataFrame, group: str = "column_name", value: str = "value") -> DataFrame:
    """Distinct non-NULL values per group with count and cumulative position.

    Columns: group, value, n (rows with the value), below (rows of the group
    with a smaller value), total (non-NULL rows of the group).
    """
    counts = long.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    cum = running_before(counts, [group, value], "n", "_before")
    starts = cum.groupBy(group).agg(
        F.min("_before").alias("_start"), F.sum("n").alias("total")
    )
    return cum.join(starts, group).select(
        group, value, "n", (F.col("_before") - F.col("_start")).alias("below"), "total"
    )


def _covers(rank: Column) -> Column:
    """True on the distinct-value row whose cumulative interval holds ``rank``."""
    return (F.col("below") <= rank) & (rank < F.col("below") + F.col("n"))


def exact_quantiles(long: DataFrame, qs: Sequence[float] = QUARTILES, group: str = "column_name", value: str = "value") -> DataFrame:
    """Per group, quantiles interpolated linearly at position q*(count-1) from 0.

    Each quantile needs the values at two ranks; the row covering a rank is
    found by its cumulative-count interval, in one aggregation per group.
    """
    ranked = value_ranks(long, group, value)
    aggs = []
    for i, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("total") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [
            F.max(F.when(_covers(lo), F.col(value))).alias(f"_lo{i}"),
            F.max(F.when(_covers(hi), F.col(value))).alias(f"_hi{i}"),
            F.max(pos - lo).alias(f"_frac{i}"),
        ]
    per_group = ranked.groupBy(group).agg(*aggs)
    out = [
        (F.col(f"_lo{i}") + F.col(f"_frac{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{i}")
        for i in range(len(qs))
    ]
    return per_group.select(group, *out)


def _moments(long: DataFrame) -> DataFrame:
    return long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def _summary(df: DataFrame, cols: Sequence[str], quartiles: DataFrame, long: DataFrame) -> DataFrame:
    names = column_names_frame(df, cols)
    joined = names.join(_moments(long), "column_name", "left").join(quartiles, "column_name", "left")
    return joined.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min",
        F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"),
        "max",
    )


def quartiles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact interpolated quartiles per column: column_name, q0 (p25), q1 (p50), q2 (p75)."""
    return exact_quantiles(unpivot(df, cols).where(F.col("value").isNotNull()))


def summary_stats(df: DataFrame, cols: Sequence[str], quarts: DataFrame | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column.

    ``quarts`` may pass quartiles already computed by :func:`quartiles`.
    """
    long = unpivot(df, cols).where(F.col("value").isNotNull())
    return _summary(df, cols, quartiles(df, cols) if quarts is None else quarts, long)


def summary_stats_approx(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """As :func:`summary_stats` with quartiles from ``percentile_approx``.

    Each quartile is a value of the column whose rank is within count/accuracy
    of the exact one; memory per column is bounded by ``accuracy``.
    """
    long = unpivot(df, cols).where(F.col("value").isNotNull())
    approx = long.groupBy("column_name").agg(
        F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q")
    ).select("column_name", *[F.col("_q")[i].alias(f"q{i}") for i in range(3)])
    return _summary(df, cols, approx, long)


def pearson(x: Column, y: Column) -> Column:
    """Pearson coefficient over rows where both are non-NULL; NULL if either is constant."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlation_matrix(df: DataFrame, cols: Sequence[str] = ("budget", "gross", "imdb_score"), name: str = "corr") -> DataFrame:
    """One row per ordered pair of columns with their pairwise-complete Pearson coefficient.

    A single aggregation computes every pair (no job per pair).
    """
    cols = list(cols)
    aggs = {}
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs[(a, b)] = pearson(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}")
    one = df.agg(*aggs.values())
    cells = []
    for a in cols:
        for b in cols:
            key = (a, b) if (a, b) in aggs else (b, a)
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"{key[0]}__{key[1]}").alias(name)))
    return one.select(F.inline(F.array(*cells)))


def rank_correlation(df: DataFrame, cols: Sequence[str] = ("budget", "gross", "imdb_score")) -> DataFrame:
    """Spearman coefficients over rows complete in all columns, ties at mean rank.

    Ranks come from cumulative counts of distinct values (range-partitioned),
    joined back on the value; then the Pearson matrix of the rank columns.
    """
    cols = list(cols)
    complete = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna(how="any")
    ranks = value_ranks(unpivot(complete, cols))
    avg_rank = (F.col("below") + (F.col("n") + 1) / 2.0).alias("_rank")
    ranked = complete
    for c in cols:
        r = ranks.where(F.col("column_name") == c).select(F.col("value").alias(c), avg_rank.alias(f"_rank_{c}"))
        ranked = ranked.join(r, c)
    rank_cols = ranked.select(*[F.col(f"_rank_{c}").alias(c) for c in cols])
    return correlation_matrix(rank_cols, cols, "spearman")
