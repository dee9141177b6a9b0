"""Data profiling of any DataFrame: totals, completeness, cardinality, shape,
histograms, frequent values, text summaries, missing patterns and alerts.

Every report is computed for all columns at once from an unpivoted long form
(column_name, value), with map-side combining before each shuffle, so the
cost is a few jobs per report whatever the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import has_non_ascii
from marquee.operators.stats import column_names_frame, exact_quantiles, unpivot


def _as_text(df: DataFrame, col: str):
    """Exact text of a value for distinct counting (-0.0 folded into 0.0)."""
    dtype = df.schema[col].dataType.typeName()
    c = F.col(col)
    if dtype in ("double", "float"):
        c = c + F.lit(0.0)
    return c.cast("string")


def _long_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value")) for c in cols
    ])
    return df.select(F.inline(pairs))


def profile_overview(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows, columns, NULL cells and duplicate rows (NULL equals NULL).

    One shuffle: rows are grouped on all columns (identical rows combine
    map-side), then one global aggregation over the groups.
    """
    missing = sum((F.col(c).isNull().cast("bigint") for c in cols), F.lit(0).cast("bigint"))
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).withColumn("_missing", missing)
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.lit(len(cols)).cast("bigint").alias("n_columns"),
        F.coalesce(F.sum(F.col("_n") * F.col("_missing")), F.lit(0)).cast("bigint").alias("missing_cells"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, n) for every column and value, NULL included."""
    return _long_text(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def profile_columns(df: DataFrame, cols: Sequence[str], counts: DataFrame | None = None) -> DataFrame:
    """Per column: NULL count, NULL share of all rows, exact distinct non-NULL values.

    ``counts`` may pass what :func:`value_counts` gives for these columns.
    """
    counts = value_counts(df, cols) if counts is None else counts
    per_col = counts.groupBy("column_name").agg(
        F.sum("n").alias("_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_missing"),
        F.count("value").alias("n_distinct"),
    )
    return column_names_frame(df, cols).join(per_col, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("n_missing"), F.lit(0)).cast("bigint").alias("n_missing"),
        F.try_divide(F.col("n_missing").cast("double"), F.col("_rows").cast("double")).alias("missing_share"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
    )


def profile_columns_approx(df: DataFrame, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Exact NULL counts and HyperLogLog++ distinct estimates in one aggregation."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_m{i}"))
        aggs.append(F.approx_count_distinct(_as_text(df, c), rsd).alias(f"_d{i}"))
    one = df.agg(*aggs)
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_m{i}").cast("bigint").alias("n_missing"),
            F.try_divide(F.col(f"_m{i}").cast("double"), F.col("_rows").cast("double")).alias("missing_share"),
            F.col(f"_d{i}").cast("bigint").alias("n_distinct_approx"),
        )
        for i, c in enumerate(cols)
    ])
    return one.select(F.inline(cells))


def profile_numeric(df: DataFrame, cols: Sequence[str], quarts: DataFrame | None = None) -> DataFrame:
    """Zeros, negatives, interquartile range, population skewness and excess kurtosis.

    skewness = m3 / m2^1.5 and kurtosis = m4 / m2^2 - 3 over population
    central moments, from Spark's one-pass moment aggregates; both are NULL
    when the column is constant or empty. ``quarts`` may pass quartiles
    already computed by :func:`marquee.operators.stats.quartiles`.
    """
    long = unpivot(df, cols).where(F.col("value").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count_if(F.col("value") == 0).alias("n_zero"),
        F.count_if(F.col("value") < 0).alias("n_negative"),
        F.var_pop("value").alias("_m2"),
        F.skewness("value").alias("_skew"),
        F.kurtosis("value").alias("_kurt"),
    )
    quart = (
        exact_quantiles(long, (0.25, 0.75))
        if quarts is None
        else quarts.select("column_name", "q0", F.col("q2").alias("q1"))
    )
    joined = (
        column_names_frame(df, cols)
        .join(moments, "column_name", "left")
        .join(quart, "column_name", "left")
    )
    usable = F.col("_m2").isNotNull() & (F.col("_m2") != 0)
    return joined.select(
        "column_name",
        F.coalesce(F.col("n_zero"), F.lit(0)).cast("bigint").alias("n_zero"),
        F.coalesce(F.col("n_negative"), F.lit(0)).cast("bigint").alias("n_negative"),
        (F.col("q1") - F.col("q0")).alias("iqr"),
        F.when(usable, F.col("_skew")).alias("skewness"),
        F.when(usable, F.col("_kurt")).alias("kurtosis"),
    )


def profile_histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bins between each column's minimum and maximum.

    bin = 1 + floor(bins * (x - lo) / (hi - lo)), ``bins`` for x = hi, 1 when
    lo = hi. The per-column bounds are one row per column (broadcast).
    """
    long = unpivot(df, cols).where(F.col("value").isNotNull())
    bounds = long.groupBy("column_name").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    x, lo, hi = F.col("value"), F.col("_lo"), F.col("_hi")
    binned = F.when(lo == hi, F.lit(1)).when(x == hi, F.lit(bins)).otherwise(
        1 + F.floor(F.lit(float(bins)) * (x - lo) / (hi - lo))
    )
    return (
        long.join(F.broadcast(bounds), "column_name")
        .groupBy("column_name", binned.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def profile_top_values(df: DataFrame, cols: Sequence[str], k: int = 10, counts: DataFrame | None = None) -> DataFrame:
    """The k most frequent non-NULL values per column, ties by value.

    The rank filter lets Spark keep only the top k per column in each task
    before the shuffle (window group limit), so a column of unique values
    does not flow into one task. ``counts`` may pass what :func:`value_counts`
    gives for these columns.
    """
    counts = (value_counts(df, cols) if counts is None else counts).where(F.col("value").isNotNull())
    order = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return (
        counts.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= k)
        .select("column_name", "value", F.col("n").cast("bigint").alias("n"), F.col("position").cast("int"))
    )


def profile_top_values_approx(df: DataFrame, cols: Sequence[str], k: int = 10, support: float = 0.005) -> DataFrame:
    """Frequent values per column from a one-pass frequent-items sketch.

    ``freqItems`` returns, per column, at most 1/support candidates that
    include every value above the support share; the candidates are then
    counted exactly in one pass. A value whose count beats the k-th count by
    more than twice the support share is therefore always reported.
    """
    sketch = df.select(*[_as_text(df, c).alias(c) for c in cols]).stat.freqItems(list(cols), support)
    row = sketch.first()
    candidates = [
        (c, v) for c in cols for v in (row[f"{c}_freqItems"] or []) if v is not None
    ]
    spark = df.sparkSession
    cand = spark.createDataFrame(candidates, "column_name string, value string")
    long = _long_text(df, cols).where(F.col("value").isNotNull())
    counted = long.join(F.broadcast(cand), ["column_name", "value"]).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_approx")
    )
    order = Window.partitionBy("column_name").orderBy(F.desc("n_approx"), F.asc("value"))
    return (
        counted.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= k)
        .select("column_name", "value", F.col("n_approx").cast("bigint"), F.col("position").cast("int"))
    )


def profile_text(df: DataFrame, cols: Sequence[str], counts: DataFrame | None = None) -> DataFrame:
    """Per text column: min, mean and max length in code points, non-ASCII values.

    ``counts`` may pass what :func:`value_counts` gives for these columns.
    """
    if counts is None:
        counts = _long_text(df, cols).withColumn("n", F.lit(1).cast("bigint"))
    length = F.length("value")
    per_col = counts.where(F.col("value").isNotNull()).groupBy("column_name").agg(
        F.min(length).cast("bigint").alias("min_len"),
        (F.sum(length * F.col("n")).cast("double") / F.sum("n")).alias("avg_len"),
        F.max(length).cast("bigint").alias("max_len"),
        F.sum(F.when(has_non_ascii(F.col("value")), F.col("n"))).alias("n_non_ascii"),
    )
    return column_names_frame(df, cols).join(per_col, "column_name", "left").select(
        "column_name", "min_len", "avg_len", "max_len",
        F.coalesce(F.col("n_non_ascii"), F.lit(0)).cast("bigint").alias("n_non_ascii"),
    )


def profile_missing_patterns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per set of NULL columns, named in column order and joined by ','."""
    pattern = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return df.groupBy(pattern.alias("missing_columns")).agg(F.count(F.lit(1)).alias("n"))


def _share(count_col: str, rows):
    return F.try_divide(F.col(count_col).cast("double"), rows.cast("double"))


def profile_alerts(
    df: DataFrame,
    cols: Sequence[str],
    numeric: Sequence[str],
    threshold: float = 0.05,
    columns: DataFrame | None = None,
) -> DataFrame:
    """(column_name, alert) for constant, unique, often-missing and often-zero columns.

    'constant': one distinct non-NULL value; 'unique': no NULL and as many
    distinct values as rows; 'missing' / 'zeros': NULL or zero share of all
    rows above ``threshold`` (zeros only for ``numeric`` columns).
    """
    rows = df.select(F.count(F.lit(1))).scalar()
    joined = profile_columns(df, cols) if columns is None else columns
    numeric = [c for c in numeric if c in cols]
    if numeric:
        zeros = df.agg(*[F.count_if(F.col(c) == 0).alias(c) for c in numeric]).select(
            F.inline(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_zero")) for c in numeric
            ]))
        )
        joined = joined.join(zeros, "column_name", "left")
    else:
        joined = joined.withColumn("n_zero", F.lit(None).cast("bigint"))
    flags = F.array(
        F.when(F.col("n_distinct") == 1, F.lit("constant")),
        F.when((F.col("n_missing") == 0) & (F.col("n_distinct") == rows), F.lit("unique")),
        F.when(_share("n_missing", rows) > threshold, F.lit("missing")),
        F.when(_share("n_zero", rows) > threshold, F.lit("zeros")),
    )
    return joined.select("column_name", F.explode(F.array_compact(flags)).alias("alert"))
