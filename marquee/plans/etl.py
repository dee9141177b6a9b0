"""The batch ETL: extract landed lines, validate, clean, save, load.

``run_etl`` is one Spark application doing what the nightly job does: it
types every landed line, rejects files whose header fails validation, cleans
the rest, writes the cleaned CSV folder and appends unseen movies to the
stored table. Each step is a DataFrame function; the cleaned frame is
persisted once because two sinks (CSV and table) read it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.keys import utc_date
from marquee.operators import clean as C
from marquee.operators.load import rows_to_append
from marquee.sources import movie_table
from marquee.sources.csv_files import write_movie_csv
from marquee.sources.storage import path_exists

LINEAGE = movie_table.ORIGIN
LINEAGE_SCHEMA = "id bigint, unique_key string, src_file string, landed_at timestamp"


@dataclass
class LoadResult:
    """What one load appended: the rows (as committed) and how many."""

    appended: DataFrame
    n_appended: int
    committed: bool


@dataclass
class EtlResult:
    lines: DataFrame
    clean: DataFrame | None
    rejected_files: DataFrame
    load: LoadResult | None
    table: DataFrame | None


def load_new_movies(
    spark: SparkSession,
    clean: DataFrame,
    table: "movie_table.MovieTable | str",
    load_id: str | None = None,
    year_style: str = "float",
) -> LoadResult:
    """Append cleaned lines whose key is not yet stored; report how many.

    ``clean`` carries the source order columns (landed_at, src_file,
    src_line). The new rows are computed against the table as it is, written
    to a hidden staging folder and published by one rename, then counted from
    the published files (recounting the anti-join after the append would
    give 0). A load id committed before is not written again, and a rerun
    under a new id finds every key stored and appends nothing.
    """
    load_id = load_id or uuid.uuid4().hex
    table = movie_table.as_table(table)
    if path_exists(spark, movie_table.load_path(spark, table.path, load_id)):
        committed = False
    else:
        stored = table.read(spark)
        rows = rows_to_append(movie_table.without_withdrawn(spark, table.path, clean), stored, year_style)
        committed = movie_table.append_load(spark, table.path, rows, load_id, LINEAGE)
    appended = movie_table.read_load(spark, table.path, load_id)
    return LoadResult(appended, appended.count(), committed)


def appended_lineage(spark: SparkSession, table: "movie_table.MovieTable | str", load_id: str) -> DataFrame:
    """id, unique_key, source file and landing time of each row of one load."""
    return movie_table.read_load(spark, movie_table.as_table(table).path, load_id, LINEAGE_SCHEMA)


def rejected_files(files: DataFrame) -> DataFrame:
    """Files whose header fails validation, with the reason."""
    return C.check_headers(files).where(~F.col("valid"))


def run_etl(
    spark: SparkSession,
    rows: DataFrame,
    files: DataFrame,
    table: "movie_table.MovieTable | str | None",
    cleaned_csv_path: str | None,
    until: str = "load",
    load_id: str | None = None,
    rejected_path: str | None = None,
) -> EtlResult:
    """Run the batch ETL up to ``until``: 'extract', 'transform' or 'load'.

    'extract' types the lines and writes nothing. 'transform' also cleans and
    writes the cleaned CSV folder, leaving the stored table untouched. 'load'
    also appends unseen movies to ``table`` (a path or a MovieTable). Both write
    the files with an invalid header, and the reason, to ``rejected_path`` if given.
    """
    if until not in ("extract", "transform", "load"):
        raise ValueError(f"until must be 'extract', 'transform' or 'load', not {until!r}")
    lines = C.parse_lines(rows, files)
    rejected = rejected_files(files)
    if until == "extract":
        return EtlResult(lines, None, rejected, None, None)
    if rejected_path is not None:
        rejected.write.parquet(rejected_path)
        rejected = spark.read.parquet(rejected_path)
    clean = C.clean_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    if cleaned_csv_path is not None:
        write_movie_csv(clean, cleaned_csv_path)
    if until == "transform":
        return EtlResult(lines, clean, rejected, None, None)
    if table is None:
        raise ValueError("a load needs the stored table")
    table = movie_table.as_table(table)
    result = load_new_movies(spark, clean, table, load_id)
    return EtlResult(lines, clean, rejected, result, table.read(spark))


def daily_counts(lines: DataFrame, files: DataFrame, lineage: DataFrame) -> DataFrame:
    """Per landing day: files, lines, cleaned lines and movies newly stored.

    Loading all days at once in source order appends the same rows, with the
    same ids, as loading day after day in date order: each key is appended by
    its first line, which belongs to the earliest day that sends it. So the
    per-day inserts are read off one load's lineage.
    """
    day = utc_date(F.col("landed_at")).alias("landing_day")
    n_files = files.groupBy(day).agg(F.count(F.lit(1)).alias("n_files"))
    n_rows = lines.groupBy(day).agg(F.count(F.lit(1)).alias("n_rows"))
    n_clean = C.clean_lines(lines).groupBy(day).agg(F.count(F.lit(1)).alias("n_clean"))
    n_inserted = lineage.groupBy(day).agg(F.count(F.lit(1)).alias("n_inserted"))
    return (
        n_files.join(n_rows, "landing_day", "left")
        .join(n_clean, "landing_day", "left")
        .join(n_inserted, "landing_day", "left")
        .select(
            "landing_day",
            F.col("n_files").cast("bigint").alias("n_files"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_clean", "n_inserted")],
        )
    )


def file_counts(lines: DataFrame, files: DataFrame, lineage: DataFrame) -> DataFrame:
    """Per landed file: header valid, lines, cleaned lines, movies newly stored."""
    checked = C.check_headers(files).select("src_file", "valid")
    n_rows = lines.groupBy("src_file").agg(F.count(F.lit(1)).alias("n_rows"))
    n_clean = C.clean_lines(lines).groupBy("src_file").agg(F.count(F.lit(1)).alias("n_clean"))
    n_inserted = lineage.groupBy("src_file").agg(F.count(F.lit(1)).alias("n_inserted"))
    return (
        checked.join(n_rows, "src_file", "left")
        .join(n_clean, "src_file", "left")
        .join(n_inserted, "src_file", "left")
        .select(
            "src_file",
            "valid",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_clean", "n_inserted")],
        )
    )


def refresh_day(
    spark: SparkSession,
    rows: DataFrame,
    files: DataFrame,
    table: "movie_table.MovieTable | str",
    day: str,
    cleaned_csv_path: str | None = None,
) -> EtlResult:
    """The scheduled daily job: run the ETL over the files landed on one UTC day.

    Rerunning a day appends only movies that aren't stored yet, such as those of
    files that landed after its last run. Days must run in date order for ids to
    follow source order.
    """
    day_files = files.where(utc_date(F.col("landed_at")) == F.lit(day).cast("date"))
    day_rows = rows.join(day_files.select("src_file"), "src_file", "left_semi")
    return run_etl(spark, day_rows, day_files, table, cleaned_csv_path, "load", f"day-{day}-{uuid.uuid4().hex[:12]}")


def run_etl_from_csv(
    spark: SparkSession,
    landing_root: str,
    files: DataFrame,
    table: "movie_table.MovieTable | str | None",
    cleaned_csv_path: str | None,
    until: str = "load",
    load_id: str | None = None,
) -> EtlResult:
    """:func:`run_etl` over landed CSV files, each read with its own header.

    ``files`` is the landing manifest (src_file relative to ``landing_root``,
    landed_at, header).
    """
    from marquee.sources.landing_csv import read_landed_csv

    rows = read_landed_csv(spark, landing_root, files)
    return run_etl(spark, rows, files, table, cleaned_csv_path, until, load_id)


def file_audit(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per landed file: header problems and what cleaning did with its lines.

    Columns: src_file, valid, missing_required, has_collision, n_rows (lines,
    repeats counted), n_quarantined (lines of a valid file dropped for a
    missing title, year or director), n_clean. One aggregation over the lines.
    """
    keys_present = F.col("movie_title").isNotNull() & F.col("title_year").isNotNull() & F.col("director_name").isNotNull()
    per_file = lines.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("file_valid") & ~keys_present).alias("n_quarantined"),
        F.count_if(F.col("file_valid") & keys_present).alias("n_clean"),
    )
    return C.check_headers(files).join(per_file, "src_file", "left").select(
        "src_file", "valid", "missing_required", "has_collision",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_quarantined", "n_clean")],
    )
