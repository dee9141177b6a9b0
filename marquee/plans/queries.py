"""Named jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

A data folder holds the landing tables (``feed_files``, ``feed_rows``), the
stored movie table (``movie_catalog``) and the lookup log
(``lookup_requests``). Jobs that write (a cleaned CSV folder, a load into the
stored table, an export) work on a fresh copy of the stored table in a new
folder under the session's shared checkpoint folder, never on the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import analytics as A
from marquee.operators import clean as C
from marquee.operators import load as L
from marquee.operators import lookups as LK
from marquee.operators import profile as P
from marquee.operators import quality as Q
from marquee.operators import refresh as RF
from marquee.operators import star
from marquee.operators import stats as S
from marquee.operators import untyped as U
from marquee.plans import etl
from marquee.plans import reports as R
from marquee.plans import upkeep
from marquee.schema import (
    LINE_COLUMN_NAMES,
    MOVIE_COLUMN_NAMES,
    NUMERIC_COLUMNS,
    STORED_COLUMN_NAMES,
    STORED_SCHEMA,
    TEXT_COLUMNS,
)
from marquee.sources import exports as X
from marquee.sources import movie_table, tables
from marquee.sources.csv_files import read_movie_csv, write_movie_csv
from marquee.sources.storage import checkpointed, new_workspace, written_once
from marquee.streaming import ingest as ST
from marquee.streaming import lookups as SL


# ---------------------------------------------------------------- landing side

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_lines(tables.feed_rows(spark, data_dir), tables.feed_files(spark, data_dir))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_lines(_lines(spark, data_dir))


def _keyed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.with_unique_key(_clean(spark, data_dir))


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.header_names(tables.feed_files(spark, data_dir))


def check_feed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_headers(tables.feed_files(spark, data_dir))


def extract_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.extract_movies(_lines(spark, data_dir))


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_failures(tables.feed_rows(spark, data_dir))


def drop_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_missing_keys(C.extract_movies(_lines(spark, data_dir)))


def fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.fill_numeric(C.extract_movies(_lines(spark, data_dir))).select(
        "src_file", "src_line", "budget", "gross", "imdb_score"
    )


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_movies(_lines(spark, data_dir))


def quarantine_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    quarantine = new_workspace(spark, "quarantined-lines")
    C.quarantine_missing_keys(_lines(spark, data_dir)).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def with_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed_clean(spark, data_dir).select("src_file", "src_line", "unique_key")


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.dedup_first(_keyed_clean(spark, data_dir)).select(
        "unique_key", "src_file", "src_line", "num_voted_users"
    )


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.new_rows(_keyed_clean(spark, data_dir), tables.movie_catalog(spark, data_dir)).select(
        "src_file", "src_line", "unique_key"
    )


def skipped_known_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.known_rows(_keyed_clean(spark, data_dir), tables.movie_catalog(spark, data_dir)).select(
        "src_file", "src_line", "unique_key", "stored_id"
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.distinct_keys(tables.movie_catalog(spark, data_dir))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = L.rows_to_append(_clean(spark, data_dir), tables.movie_catalog(spark, data_dir))
    return rows.select("unique_key", "id")


def _seeded_table(spark: SparkSession, data_dir: str, name: str) -> movie_table.MovieTable:
    """A stored table that starts from the data folder's catalog (read-only, not copied)."""
    return movie_table.open_table(
        spark, new_workspace(spark, name), tables.table_path(data_dir, "movie_catalog")
    )


def load_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _seeded_table(spark, data_dir, "load-new-movies")
    result = etl.load_new_movies(spark, _clean(spark, data_dir), table)
    return result.appended


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _seeded_table(spark, data_dir, "run-etl")
    cleaned = new_workspace(spark, "run-etl-cleaned-csv")
    result = etl.run_etl(
        spark, tables.feed_rows(spark, data_dir), tables.feed_files(spark, data_dir),
        table, cleaned, until="load", rejected_path=new_workspace(spark, "run-etl-rejected-files"),
    )
    return result.table.select(*STORED_COLUMN_NAMES)


def update_stored_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after stored movies got their latest known values and unseen ones were appended."""
    done = upkeep.update_table(
        spark, tables.feed_rows(spark, data_dir), tables.feed_files(spark, data_dir), _seeded_table(spark, data_dir, "update-movies"))
    return done.table.read(spark)


def rebuild_movie_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after a reset and a load of every landed file."""
    done = upkeep.rebuild_table(
        spark, tables.feed_rows(spark, data_dir), tables.feed_files(spark, data_dir), _seeded_table(spark, data_dir, "rebuild-movies"),
        rejected_path=new_workspace(spark, "rebuild-rejected-files"))
    return done.table.read(spark)


def repair_movie_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table with keys in one style and each movie once."""
    done = upkeep.repair_table(spark, _seeded_table(spark, data_dir, "repair-movies"), new_workspace(spark, "removed-movies"))
    return done.table.read(spark)


def withdraw_files(spark: SparkSession, data_dir: str, source: str = "partner_upload") -> DataFrame:
    """The stored table after a load of all files and the withdrawal of those of one source."""
    rows, files = tables.feed_rows(spark, data_dir), tables.feed_files(spark, data_dir)
    table = _seeded_table(spark, data_dir, "withdraw-files")
    etl.load_new_movies(spark, _clean(spark, data_dir), table)
    done = upkeep.withdraw_files(
        spark, rows, files, table, files.where(F.col("source") == source), new_workspace(spark, "withdrawn-movies"))
    return done.table.read(spark)


def track_movie_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which values every movie of the feed had from when to when."""
    path = new_workspace(spark, "movie-history")
    lines = C.drop_missing_keys(_lines(spark, data_dir).where("file_valid"))
    RF.history(L.with_unique_key(lines)).write.parquet(path)
    return spark.read.parquet(path)


def run_etl_until_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = new_workspace(spark, "transform-cleaned-csv")
    result = etl.run_etl(
        spark, tables.feed_rows(spark, data_dir), tables.feed_files(spark, data_dir),
        None, cleaned, until="transform",
    )
    return result.clean.select(*LINE_COLUMN_NAMES)


def save_cleaned_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_workspace(spark, "cleaned-csv")
    write_movie_csv(_clean(spark, data_dir), path)
    return read_movie_csv(spark, path).select(*MOVIE_COLUMN_NAMES)


def daily_refresh_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _seeded_table(spark, data_dir, "daily-refresh")
    files = tables.feed_files(spark, data_dir)
    lines = checkpointed(spark, C.parse_lines(tables.feed_rows(spark, data_dir), files))
    etl.load_new_movies(spark, C.clean_lines(lines), table, load_id="backfill")
    lineage = etl.appended_lineage(spark, table, "backfill")
    return etl.daily_counts(lines, files, lineage)


def infer_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type that each landed file's own fields give to each column of its header."""
    return U.feed_schemas(tables.feed_rows(spark, data_dir), tables.feed_files(spark, data_dir))


def late_files(spark: SparkSession, data_dir: str, min_lag_days: int = 2) -> DataFrame:
    return Q.late_files(tables.feed_files(spark, data_dir), tables.feed_rows(spark, data_dir), min_lag_days)


# ---------------------------------------------------------------- catalog side

def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.movie_catalog(spark, data_dir)


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _catalog(spark, data_dir).select(*STORED_COLUMN_NAMES)


def catalog_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored numeric values outside their column's plausible range, counted."""
    return Q.implausible_values(_catalog(spark, data_dir))


def titles_and_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.titles_and_years(_catalog(spark, data_dir))


def high_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.high_rated(_catalog(spark, data_dir))


def movie_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.movie_count(_catalog(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_countries(_catalog(spark, data_dir))


def prolific_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.prolific_directors(_catalog(spark, data_dir))


def top_gross_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_gross_per_minute(_catalog(spark, data_dir))


def rank_in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rank_in_country(_catalog(spark, data_dir))


def top_movies_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_movies_per_country(_catalog(spark, data_dir))


def year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.year_totals(_catalog(spark, data_dir))


def year_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.year_running_total(_catalog(spark, data_dir))


def movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.movies_per_year(_catalog(spark, data_dir))


def actor_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.actor_credits(_catalog(spark, data_dir))


def actor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.actor_totals(_catalog(spark, data_dir))


def top_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_actor(_catalog(spark, data_dir))


def top_actor_full_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_actor_full_cast(_catalog(spark, data_dir))


def top_grossing(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_grossing(_catalog(spark, data_dir))


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_directors(_catalog(spark, data_dir))


def with_main_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.with_main_genre(_catalog(spark, data_dir)).select("id", "main_genre")


def avg_score_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.avg_score_by_genre(_catalog(spark, data_dir))


def genre_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.genre_year_counts(_catalog(spark, data_dir))


def director_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.director_summary(_catalog(spark, data_dir))


def budget_gross_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.budget_gross_density(_catalog(spark, data_dir))


def list_movies(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    return A.list_movies(_catalog(spark, data_dir).select(*STORED_COLUMN_NAMES), limit)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.fill_defaults(_catalog(spark, data_dir)).select("id", "gross", "budget", "content_rating")


# ---------------------------------------------------------------- statistics

_NUMERIC_WITH_ID = ["id", *NUMERIC_COLUMNS]
_DATA_COLUMNS = MOVIE_COLUMN_NAMES


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.summary_stats(_catalog(spark, data_dir), _NUMERIC_WITH_ID)


def summary_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.summary_stats_approx(_catalog(spark, data_dir), _NUMERIC_WITH_ID)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.correlation_matrix(_catalog(spark, data_dir))


def profile_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rank_correlation(_catalog(spark, data_dir))


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_overview(_catalog(spark, data_dir), _DATA_COLUMNS)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_columns(_catalog(spark, data_dir), _DATA_COLUMNS)


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_columns_approx(_catalog(spark, data_dir), _DATA_COLUMNS)


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_numeric(_catalog(spark, data_dir), NUMERIC_COLUMNS)


def profile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_histogram(_catalog(spark, data_dir), NUMERIC_COLUMNS)


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_top_values(_catalog(spark, data_dir), TEXT_COLUMNS)


def profile_top_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_top_values_approx(_catalog(spark, data_dir), TEXT_COLUMNS)


def profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_text(_catalog(spark, data_dir), TEXT_COLUMNS)


def profile_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_missing_patterns(_catalog(spark, data_dir), _DATA_COLUMNS)


def profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_alerts(_catalog(spark, data_dir), _DATA_COLUMNS, NUMERIC_COLUMNS)


# ---------------------------------------------------------------- quality

def key_style_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.key_style_conflicts(_catalog(spark, data_dir))


def key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.key_variants(_catalog(spark, data_dir))


def most_resent_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.most_resent_movies(_keyed_clean(spark, data_dir))


def monthly_distinct_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.monthly_distinct_movies(_keyed_clean(spark, data_dir))


# ---------------------------------------------------------------- lookups and exports

def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.lookup_requests(spark, data_dir)


def title_search(spark: SparkSession, data_dir: str, text: str = "lighthouse") -> DataFrame:
    return LK.title_search(catalog_scan(spark, data_dir), text)


def find_movies(spark: SparkSession, data_dir: str, title: str | None = "lighthouse", director: str | None = "oduya") -> DataFrame:
    """Stored movies by title and director."""
    return LK.find_movies(catalog_scan(spark, data_dir), title, director)


def serve_title_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return LK.serve_title_lookups(_requests(spark, data_dir), _catalog(spark, data_dir))


def serve_movie_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return LK.serve_movie_lists(_requests(spark, data_dir), _catalog(spark, data_dir))


def export_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = _catalog(spark, data_dir)
    path = new_workspace(spark, "movie-records")
    X.write_json_lines(movies.select(LK.movie_record(movies).alias("value")), path)
    records = X.read_json_lines(spark, path)
    return records.select(F.get_json_object("record", "$.id").cast("bigint").alias("id"), "record")


def export_lookup_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_workspace(spark, "lookup-responses")
    X.write_json_rows(LK.lookup_responses(_requests(spark, data_dir), _catalog(spark, data_dir)), path)
    return X.read_json_rows(spark, path, "request_id bigint, status int, body string")


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored table as related tables; returns who and what each movie is linked to."""
    root = new_workspace(spark, "star-schema")
    for name, table in star.star_schema(_catalog(spark, data_dir)).items():
        table.write.parquet(f"{root}/{name}")
    return star.named_links({name: spark.read.parquet(f"{root}/{name}") for name in (*star.NAME_TABLES, "links")})


def layout_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_workspace(spark, "catalog-by-year")
    X.write_version(spark, root, catalog_scan(spark, data_dir), ["title_year"], ["country", "genres"])
    return X.read_current(spark, root, STORED_SCHEMA)


# ---------------------------------------------------------------- streaming

def _stream_path(data_dir: str, name: str) -> str:
    """A table's path as a glob: streams read a single file only by a pattern, a folder by either."""
    folder, _, leaf = tables.table_path(data_dir, name).rpartition("/")
    return f"{folder}/{{{leaf}}}"


def ingest_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _seeded_table(spark, data_dir, "stream-table")
    work = new_workspace(spark, "stream-ingest")
    ST.ingest_landing_stream(
        spark, _stream_path(data_dir, "feed_rows"), tables.table_path(data_dir, "feed_files"), table,
        f"{work}/file-log", f"{work}/checkpoint",
    )
    return ST.stored_table(spark, table).select(*STORED_COLUMN_NAMES)


def ingest_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _seeded_table(spark, data_dir, "stream-table")
    work = new_workspace(spark, "stream-ingest")
    ST.ingest_landing_stream(
        spark, _stream_path(data_dir, "feed_rows"), tables.table_path(data_dir, "feed_files"), table,
        f"{work}/file-log", f"{work}/checkpoint",
    )
    return ST.file_log(spark, f"{work}/file-log", tables.feed_files(spark, data_dir))


def stream_title_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_workspace(spark, "stream-lookups")
    SL.stream_title_lookups(
        spark, _stream_path(data_dir, "lookup_requests"), lambda: _catalog(spark, data_dir), f"{work}/answers",
        f"{work}/checkpoint",
    )
    return SL.read_answers(spark, f"{work}/answers")


# ---------------------------------------------------------------- reports

def sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.combine_sections(R.sql_report_sections(_catalog(spark, data_dir)))


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.combine_sections(R.exploration_sections(_catalog(spark, data_dir)))


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = written_once(spark, clean_movies(spark, data_dir))
    return R.combine_sections(R.profile_sections(cleaned))


def stored_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.stored_key_duplicates(_catalog(spark, data_dir))


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.file_audit(_lines(spark, data_dir), tables.feed_files(spark, data_dir))
