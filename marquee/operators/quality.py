"""Data-quality reports over the feed and the stored table.

Late files, movies the feed re-sends most, distinct movies per month,
movies stored under two key styles, and movies whose keys differ only in
case or surrounding white space.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.keys import utc_date, utc_month
from marquee.functions.text import strip_unicode
from marquee.operators.load import source_order
from marquee.schema import NUMERIC_COLUMNS


class Range(NamedTuple):
    """Plausible values of a column, bounds included unless ``above`` shuts out the lower one."""

    low: float = 0.0
    high: float = float("inf")
    above: bool = False


#: Plausible ranges of the stored table's numeric columns.
PLAUSIBLE: dict[str, Range] = {
    **{c: Range() for c in NUMERIC_COLUMNS},
    "duration": Range(above=True), "imdb_score": Range(0.0, 10.0), "aspect_ratio": Range(1.0, 4.0),
}


def implausible_values(stored: DataFrame, ranges: Mapping[str, Range] = PLAUSIBLE) -> DataFrame:
    """Values outside their column's range: column_name, value and n, the rows holding it.

    NULL and NaN are missing, not implausible. All columns are judged in one scan,
    and only values outside their range go on to be counted.
    """
    outside = []
    for name, r in ranges.items():
        value = F.col(name).cast("double")
        low = value <= r.low if r.above else value < r.low
        outside.append(F.when(~F.isnan(value) & (low | (value > r.high)), F.struct(F.lit(name).alias("column_name"), value.alias("value"))))
    return stored.select(F.inline(F.array_compact(F.array(*outside)))).groupBy("column_name", "value").agg(F.count("*").alias("n"))


def late_files(files: DataFrame, rows: DataFrame, min_lag_days: int = 2) -> DataFrame:
    """Files whose business date is ``min_lag_days`` or more before their UTC landing day.

    Lines are counted per file (map-side combined) and joined to the late
    files only.
    """
    lag = F.datediff(utc_date(F.col("landed_at")), F.col("batch_date")).cast("int")
    late = files.select("src_file", "batch_date", "landed_at", lag.alias("lag_days")).where(
        F.col("lag_days") >= min_lag_days
    )
    lines = rows.groupBy("src_file").agg(F.count(F.lit(1)).alias("n_lines"))
    return late.join(lines, "src_file", "left").select(
        "src_file", "batch_date", "landed_at", "lag_days",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
    )


def most_resent_movies(keyed_clean: DataFrame, k: int = 10) -> DataFrame:
    """Keys with most cleaned lines, with the vote counts of their first and last line.

    ``min_by``/``max_by`` over the source order combine map-side, so the
    trending movie holding a large share of lines costs one row per task.
    """
    order = source_order()
    return (
        keyed_clean.groupBy("unique_key")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min_by("num_voted_users", order).alias("first_votes"),
            F.max_by("num_voted_users", order).alias("last_votes"),
        )
        .orderBy(F.desc("n_lines"), "unique_key")
        .limit(k)
    )


def monthly_distinct_movies(keyed_clean: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per UTC landing month: exact line count and a HyperLogLog++ distinct-key estimate."""
    return keyed_clean.groupBy(utc_month(F.col("landed_at")).alias("landing_month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("unique_key", rsd).alias("n_movies_approx"),
    )


def key_style_conflicts(movies: DataFrame) -> DataFrame:
    """Movies (exact title, year, director) stored in more than one row, with ids and keys."""
    keys_sorted = F.transform(
        F.array_sort(F.collect_list(F.struct(F.col("unique_key").isNull().alias("k_null"), F.col("unique_key").alias("k")))),
        lambda s: s["k"],
    )
    return (
        movies.where(F.col("movie_title").isNotNull() & F.col("title_year").isNotNull() & F.col("director_name").isNotNull())
        .groupBy("movie_title", "title_year", "director_name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_list("id")).alias("ids"),
            keys_sorted.alias("keys"),
        )
        .where(F.col("n_rows") > 1)
    )


def _norm(col: str):
    """Text without surrounding Unicode white space, lower-cased."""
    return F.lower(strip_unicode(F.col(col)))


def key_variants(movies: DataFrame) -> DataFrame:
    """Movies whose title or director differ only by case or surrounding white space."""
    return (
        movies.where(F.col("movie_title").isNotNull() & F.col("title_year").isNotNull() & F.col("director_name").isNotNull())
        .select(
            _norm("movie_title").alias("norm_title"), "title_year",
            _norm("director_name").alias("norm_director"), "id", "unique_key",
        )
        .groupBy("norm_title", "title_year", "norm_director")
        .agg(
            F.count_distinct("unique_key").alias("n_keys"),
            F.array_sort(F.collect_list("id")).alias("ids"),
        )
        .where(F.col("n_keys") > 1)
    )


def stored_key_duplicates(movies: DataFrame) -> DataFrame:
    """Stored unique_key values held by more than one row, with their ids.

    The loader treats a stored key as unique; this audit finds keys that
    break that (Parquet enforces nothing). Counts combine map-side; only the
    ids of keys held more than once are gathered.
    """
    counts = (
        movies.where(F.col("unique_key").isNotNull())
        .groupBy("unique_key")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )
    repeated = movies.select("unique_key", "id").join(counts.select("unique_key"), "unique_key", "left_semi")
    return counts.join(
        repeated.groupBy("unique_key").agg(F.array_sort(F.collect_list("id")).alias("ids")), "unique_key"
    ).select("unique_key", "n_rows", "ids")
