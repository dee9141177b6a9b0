"""Analytics over the stored movie table: the nine hand-written SQL queries,
the exploration queries and a few catalog summaries.

Every function takes the stored table as a DataFrame and returns a
DataFrame; thresholds and k are parameters. Ties in top-k lists are broken by
the group key or id, ascending, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.keys import main_genre

ACTOR_SLOTS_AS_WRITTEN = (1, 2, 1)
ACTOR_SLOTS_FULL_CAST = (1, 2, 3)


def titles_and_years(movies: DataFrame) -> DataFrame:
    return movies.select("movie_title", "title_year")


def high_rated(movies: DataFrame, above: float = 8.0) -> DataFrame:
    """Movies scored strictly above ``above``, highest first."""
    return (
        movies.where(F.col("imdb_score") > F.lit(above))
        .select("id", "movie_title", "imdb_score")
        .orderBy(F.desc("imdb_score"), "id")
    )


def movie_count(movies: DataFrame) -> DataFrame:
    return movies.agg(F.count(F.lit(1)).alias("movie_count"))


def top_countries(movies: DataFrame, k: int = 5) -> DataFrame:
    """The k countries with most movies; NULL counts as one country."""
    return (
        movies.groupBy("country")
        .agg(F.count(F.lit(1)).alias("movie_count"))
        .orderBy(F.desc("movie_count"), F.asc_nulls_first("country"))
        .limit(k)
    )


def prolific_directors(movies: DataFrame, above: int = 5) -> DataFrame:
    """Directors (NULL is one group) with more than ``above`` movies, most first."""
    return (
        movies.groupBy("director_name")
        .agg(F.count(F.lit(1)).alias("movie_count"))
        .where(F.col("movie_count") > above)
        .orderBy(F.desc("movie_count"), F.asc_nulls_first("director_name"))
    )


def top_gross_per_minute(movies: DataFrame, k: int = 5) -> DataFrame:
    """Highest gross / duration; zero duration gives NULL, which sorts last."""
    return (
        movies.where(F.col("gross").isNotNull() & F.col("duration").isNotNull())
        .select(
            "id",
            "movie_title",
            F.try_divide(F.col("gross"), F.col("duration")).alias("gross_per_minute"),
        )
        .orderBy(F.desc_nulls_last("gross_per_minute"), "id")
        .limit(k)
    )


def score_ranks(movies: DataFrame) -> DataFrame:
    """Rank of each (country, imdb_score) pair within its country.

    rank = 1 + rows of the same country with a strictly higher score; NULL
    scores rank after all others. Computed on one row per (country, score)
    pair, so a country holding most of the table is a handful of rows here,
    not one task sorting most of the table.
    """
    pairs = (
        movies.where(F.col("country").isNotNull())
        .groupBy("country", "imdb_score")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    higher = Window.partitionBy("country").orderBy(F.desc_nulls_last("imdb_score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return pairs.select(
        "country",
        "imdb_score",
        (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("bigint").alias("rank_in_country"),
    )


def _ranked(movies: DataFrame, ranks: DataFrame) -> DataFrame:
    rows = movies.where(F.col("country").isNotNull()).select("id", "movie_title", "country", "imdb_score")
    return rows.join(
        ranks,
        (rows["country"] == ranks["country"]) & rows["imdb_score"].eqNullSafe(ranks["imdb_score"]),
    ).select(rows["id"], rows["movie_title"], rows["country"], rows["imdb_score"], ranks["rank_in_country"])


def rank_in_country(movies: DataFrame) -> DataFrame:
    """Rank movies by score within their country; ties share a rank and leave gaps."""
    return _ranked(movies, score_ranks(movies)).orderBy("country", "rank_in_country", "id")


def top_movies_per_country(movies: DataFrame, k: int = 3) -> DataFrame:
    """Rows of rank_in_country with rank at most k, ties kept."""
    ranks = score_ranks(movies).where(F.col("rank_in_country") <= k)
    return _ranked(movies, ranks).select("id", "country", "imdb_score", "rank_in_country")


def _per_year(movies: DataFrame) -> DataFrame:
    return (
        movies.where(F.col("title_year").isNotNull())
        .groupBy("title_year")
        .agg(F.count(F.lit(1)).alias("movie_count"))
    )


def movies_per_year(movies: DataFrame) -> DataFrame:
    return _per_year(movies).orderBy("title_year")


def year_totals(movies: DataFrame) -> DataFrame:
    """Per year count and the query's window sum, partitioned by the year itself.

    As written the window is partitioned by the group key, so cume_movies
    equals movie_count; :func:`year_running_total` is the intended total.
    """
    per_year = _per_year(movies)
    return per_year.select(
        "title_year",
        "movie_count",
        F.sum("movie_count").over(Window.partitionBy("title_year")).cast("bigint").alias("cume_movies"),
    ).orderBy("title_year")


def year_running_total(movies: DataFrame) -> DataFrame:
    """Per year count and the running total over all years up to it.

    The ordered window runs over one row per distinct year, which is small.
    """
    running = Window.orderBy("title_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _per_year(movies).select(
        "title_year",
        "movie_count",
        F.sum("movie_count").over(running).cast("bigint").alias("cume_movies"),
    ).orderBy("title_year")


def actor_credits(movies: DataFrame, slots: Sequence[int] = ACTOR_SLOTS_AS_WRITTEN) -> DataFrame:
    """One row per (actor slot, movie) with the movie's gross, NULL names dropped.

    One scan stacks the slots (a repeated slot is allowed, as in the query
    as written, where slot 1 appears twice).
    """
    credits = F.array(*[
        F.struct(F.col(f"actor_{s}_name").alias("actor_name"), F.col("gross").alias("gross"))
        for s in slots
    ])
    return movies.select(F.inline(credits)).where(F.col("actor_name").isNotNull())


def actor_totals(movies: DataFrame, slots: Sequence[int] = ACTOR_SLOTS_AS_WRITTEN) -> DataFrame:
    """Per actor: credits with a known gross and their gross sum."""
    return (
        actor_credits(movies, slots)
        .where(F.col("gross").isNotNull())
        .groupBy("actor_name")
        .agg(F.count(F.lit(1)).alias("appearances"), F.sum("gross").alias("total_gross"))
    )


def top_actor(movies: DataFrame, k: int = 1, slots: Sequence[int] = ACTOR_SLOTS_AS_WRITTEN) -> DataFrame:
    """Actors with the highest total gross, ties by name."""
    return actor_totals(movies, slots).orderBy(F.desc("total_gross"), "actor_name").limit(k)


def top_actor_full_cast(movies: DataFrame, k: int = 1) -> DataFrame:
    """As :func:`top_actor`, with each of the three actor slots counted once."""
    return top_actor(movies, k, ACTOR_SLOTS_FULL_CAST)


def top_grossing(movies: DataFrame, k: int = 10) -> DataFrame:
    return movies.select("id", "movie_title", "gross").orderBy(F.desc_nulls_last("gross"), "id").limit(k)


def top_directors(movies: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent non-NULL directors, ties by name."""
    return (
        movies.where(F.col("director_name").isNotNull())
        .groupBy("director_name")
        .agg(F.count(F.lit(1)).alias("movie_count"))
        .orderBy(F.desc("movie_count"), "director_name")
        .limit(k)
    )


def with_main_genre(movies: DataFrame) -> DataFrame:
    return movies.withColumn("main_genre", main_genre(F.col("genres")))


def avg_score_by_genre(movies: DataFrame) -> DataFrame:
    """Mean score per main genre (unknown and zero-filled scores included), highest first."""
    return (
        with_main_genre(movies)
        .groupBy("main_genre")
        .agg(F.avg("imdb_score").alias("avg_score"))
        .orderBy(F.desc_nulls_last("avg_score"), "main_genre")
    )


def genre_year_counts(movies: DataFrame) -> DataFrame:
    return (
        with_main_genre(movies)
        .where(F.col("title_year").isNotNull())
        .groupBy("main_genre", "title_year")
        .agg(F.count(F.lit(1)).alias("movie_count"))
    )


def director_summary(movies: DataFrame) -> DataFrame:
    """Per non-NULL director: movies, mean score, total gross, first and last year."""
    return (
        movies.where(F.col("director_name").isNotNull())
        .groupBy("director_name")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.avg("imdb_score").alias("avg_score"),
            F.sum("gross").alias("total_gross"),
            F.min("title_year").alias("first_year"),
            F.max("title_year").alias("last_year"),
        )
    )


def budget_gross_density(movies: DataFrame, bins_per_decade: int = 4) -> DataFrame:
    """Joint budget-gross counts on log-log axes; values of 0 or less are left out."""
    b = F.lit(float(bins_per_decade))
    return (
        movies.where((F.col("budget") > 0) & (F.col("gross") > 0))
        .groupBy(
            F.floor(b * F.log10("budget")).cast("bigint").alias("budget_bin"),
            F.floor(b * F.log10("gross")).cast("bigint").alias("gross_bin"),
        )
        .agg(F.count(F.lit(1)).alias("movie_count"))
    )


def list_movies(movies: DataFrame, limit: int = 15) -> DataFrame:
    """The ``limit`` lowest-id rows; a negative limit gives every row."""
    ordered = movies.orderBy("id")
    return ordered if limit < 0 else ordered.limit(limit)
