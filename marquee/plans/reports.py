"""Multi-section report jobs: the SQL report, the exploration report and the
profiling report.

Each report runs its sections as one Spark application and returns them as
one DataFrame of (section, row) pairs, where ``row`` is the section row as a
JSON object; the rows are small aggregates, the inputs are whole tables.
Charts of the exploration job are given as their data series (yearly counts,
budget-gross density, correlation matrix), ready for any plotting tool.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import analytics as A
from marquee.operators import profile as P
from marquee.operators import stats as S
from marquee.operators.untyped import profile_text_columns
from marquee.schema import MOVIE_COLUMN_NAMES, NUMERIC_COLUMNS, STORED_COLUMN_NAMES, TEXT_COLUMNS
from marquee.sources.csv_files import read_any_csv
from marquee.sources.exports import write_json_rows
from marquee.sources.storage import commit_folder, make_dirs, staging_path, written_once


def combine_sections(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Union of sections as (section, row JSON); NULL fields are kept."""
    parts = [
        df.select(
            F.lit(name).alias("section"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("row"),
        )
        for name, df in sections.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sql_report_sections(movies: DataFrame) -> dict[str, DataFrame]:
    """The nine hand-written SQL queries over the stored table."""
    return {
        "titles_and_years": A.titles_and_years(movies),
        "high_rated": A.high_rated(movies).select("movie_title", "imdb_score"),
        "movie_count": A.movie_count(movies),
        "top_countries": A.top_countries(movies),
        "prolific_directors": A.prolific_directors(movies),
        "top_gross_per_minute": A.top_gross_per_minute(movies).select("movie_title", "gross_per_minute"),
        "rank_in_country": A.rank_in_country(movies).select("movie_title", "country", "imdb_score", "rank_in_country"),
        "year_totals": A.year_totals(movies),
        "top_actor": A.top_actor(movies),
    }


def exploration_sections(movies: DataFrame) -> dict[str, DataFrame]:
    """Preview, summary, top lists, genre scores, yearly counts, spread and correlations."""
    numeric = ["id", *NUMERIC_COLUMNS]
    return {
        "preview": A.list_movies(movies.select(*STORED_COLUMN_NAMES), 5),
        "summary": S.summary_stats(movies, numeric),
        "top_grossing": A.top_grossing(movies),
        "top_directors": A.top_directors(movies),
        "avg_score_by_genre": A.avg_score_by_genre(movies),
        "movies_per_year_chart": A.movies_per_year(movies),
        "budget_gross_density_chart": A.budget_gross_density(movies),
        "correlation_heatmap": S.correlation_matrix(movies),
    }


def profile_sections(df: DataFrame) -> dict[str, DataFrame]:
    """A full profile of the 28 movie columns of ``df``.

    The values of every column are counted once, and these counts, the
    quartiles and the per-column totals are shared by the sections that need
    them.
    """
    cols = [c for c in MOVIE_COLUMN_NAMES if c in df.columns]
    numeric = [c for c in NUMERIC_COLUMNS if c in cols]
    text = [c for c in TEXT_COLUMNS if c in cols]
    quarts = S.quartiles(df, numeric).checkpoint(eager=True)
    counts = written_once(df.sparkSession, P.value_counts(df, cols))
    text_counts = counts.where(F.col("column_name").isin(text))
    columns = P.profile_columns(df, cols, counts).checkpoint(eager=True)
    return {
        "overview": P.profile_overview(df, cols),
        "columns": columns,
        "numeric_summary": S.summary_stats(df, numeric, quarts),
        "numeric_shape": P.profile_numeric(df, numeric, quarts),
        "histogram": P.profile_histogram(df, numeric),
        "top_values": P.profile_top_values(df, text, counts=text_counts),
        "text": P.profile_text(df, text, text_counts),
        "correlation": S.correlation_matrix(df),
        "rank_correlation": S.rank_correlation(df),
        "missing_patterns": P.profile_missing_patterns(df, cols),
        "alerts": P.profile_alerts(df, cols, numeric, columns=columns),
    }


def profile_csv(spark: SparkSession, csv_path: str, report_path: str) -> DataFrame:
    """Profile headered CSV files of any columns and write the report as Parquet; a missing path is an error."""
    profile_text_columns(read_any_csv(spark, csv_path)).write.parquet(report_path)
    return spark.read.parquet(report_path)


def write_report(spark, sections: Mapping[str, DataFrame], root: str) -> str:
    """Write every section as JSON lines under one new version folder of ``root``.

    The sections are staged together and published with one rename, so a
    reader sees a whole report or the previous one. Returns the version path.
    """
    make_dirs(spark, root)
    version = f"v-{int(time.time() * 1000):016d}-{uuid.uuid4().hex[:8]}"
    staging = staging_path(root, version)
    for name, df in sections.items():
        write_json_rows(df, f"{staging}/{name}")
    final = f"{root.rstrip('/')}/{version}"
    commit_folder(spark, staging, final)
    return final
