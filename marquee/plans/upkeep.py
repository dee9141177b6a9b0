"""Jobs that replace the stored movie table as a whole: update, rebuild, repair and withdrawal.

Each prepares the new contents beside the old ones and publishes them at once, so
a job that dies midway leaves the table as it was. A job that finds nothing to
change publishes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import clean as C
from marquee.operators import refresh
from marquee.operators.load import with_unique_key
from marquee.operators.positions import with_position
from marquee.plans import etl
from marquee.schema import STORED_COLUMN_NAMES
from marquee.sources import movie_table
from marquee.sources.storage import checkpointed, discard_folder, written_once


@dataclass
class Upkeep:
    """The table after the job, and how many rows it changed in which way."""

    table: movie_table.MovieTable
    counts: dict[str, int] = field(default_factory=dict)


def _changes(marked: DataFrame) -> dict[str, int]:
    """How many rows have each mark in their ``change`` column."""
    return {r.change: r["count"] for r in marked.where("change IS NOT NULL").groupBy("change").count().collect()}


def _replace(
    spark: SparkSession, table: movie_table.MovieTable, rows: DataFrame, origin: tuple[str, ...] = (), counts: dict[str, int] | None = None
) -> Upkeep:
    """Make ``rows`` the table's contents unless their ``change`` column marks no row.

    ``origin`` columns are stored with them. The marks are counted in what was
    written, unless the caller has their ``counts``.
    """
    replaced = movie_table.current_folder(spark, table.path)
    staging = movie_table.new_version(spark, table.path)
    movie_table.append_load(spark, staging, rows, "rewritten", ("change", *origin))
    if counts is None:
        counts = _changes(movie_table.read_load(spark, staging, "rewritten", "change string"))
    if counts:
        movie_table.publish_version(spark, table.path, staging, replaced)
    else:
        discard_folder(spark, staging)
    return Upkeep(table, counts)


def update_table(spark: SparkSession, rows: DataFrame, files: DataFrame, table: "movie_table.MovieTable | str") -> Upkeep:
    """Give stored movies the latest known values of the landed lines and append unseen movies.

    ``counts`` has the rows 'updated' and 'appended'. Running it again on the same
    lines changes nothing.
    """
    table = movie_table.as_table(table)
    numbered = with_position(files, ["landed_at", "src_file"], "file_number")
    lines = C.drop_missing_keys(C.parse_lines(rows, numbered, ["file_number"]).where("file_valid"))
    latest = written_once(spark, refresh.latest_values(with_unique_key(lines), F.struct("file_number", "src_line")))
    stored = table.read(spark)
    return _replace(spark, table, refresh.refreshed(stored, latest).unionByName(refresh.unseen(stored, latest)))


def rebuild_table(
    spark: SparkSession,
    rows: DataFrame,
    files: DataFrame,
    table: "movie_table.MovieTable | str",
    cleaned_csv_path: str | None = None,
    rejected_path: str | None = None,
) -> Upkeep:
    """Start the table anew from the landed files alone, as if nothing had ever been stored.

    ``counts`` has the rows 'loaded' and the files 'rejected' for their header
    (written with the reason to ``rejected_path`` if given).
    """
    table = movie_table.as_table(table)
    replaced = movie_table.current_folder(spark, table.path)
    staging = movie_table.new_version(spark, table.path)
    result = etl.run_etl(spark, rows, files, staging, cleaned_csv_path, rejected_path=rejected_path)
    counts = {"loaded": result.load.n_appended, "rejected": result.rejected_files.count()}
    movie_table.publish_version(spark, table.path, staging, replaced)
    return Upkeep(table, counts)


def repair_table(spark: SparkSession, table: "movie_table.MovieTable | str", removed_path: str, year_style: str = "float") -> Upkeep:
    """Write all keys in one year style and keep each movie once, under its lowest id.

    The other rows go to ``removed_path`` with the ``kept_id`` of their movie.
    ``counts`` has the rows 'rekeyed' and 'removed'. Repairing again changes nothing.
    """
    table = movie_table.as_table(table)
    marked = refresh.one_row_per_movie(table.read(spark), year_style)
    surplus = F.coalesce(F.col("change") == "surplus", F.lit(False))
    marked.where(surplus).select(*STORED_COLUMN_NAMES, "kept_id").write.parquet(removed_path)
    removed = spark.read.parquet(removed_path).count()
    stay = marked.where(~surplus)
    if removed:
        # Rows that stay are rewritten even if none of them changes.
        stay = stay.withColumn("change", F.coalesce("change", F.lit("kept")))
    done = _replace(spark, table, stay)
    return Upkeep(table, {"rekeyed": done.counts.get("rekeyed", 0), "removed": removed})


def withdraw_files(
    spark: SparkSession, rows: DataFrame, files: DataFrame, table: "movie_table.MovieTable | str", withdrawn: DataFrame, removed_path: str
) -> Upkeep:
    """Undo what the ``withdrawn`` files (`src_file`) put into the table.

    Movies that a remaining file also sends take its values; the others go to
    ``removed_path``. Later loads skip the withdrawn files. ``counts`` has the
    rows 'removed' and 'changed'; withdrawing again changes nothing. Rows whose
    file is not on record stay: those of the base, and those rewritten by an
    update or repair.
    """
    table = movie_table.as_table(table)
    withdrawn = checkpointed(spark, withdrawn.select("src_file").distinct())
    movie_table.withdraw(spark, table.path, withdrawn)
    lines = C.clean_lines(C.parse_lines(rows, files.join(withdrawn, "src_file", "left_anti")))
    lines = with_unique_key(movie_table.without_withdrawn(spark, table.path, lines))
    marked = refresh.without_files(table.read_with_origin(spark), withdrawn, lines)
    counts = _changes(marked)
    gone = F.coalesce(F.col("change") == "removed", F.lit(False))
    marked.where(gone).select(*STORED_COLUMN_NAMES, "src_file").write.parquet(removed_path)
    if counts:
        _replace(spark, table, marked.where(~gone), movie_table.ORIGIN, counts)
    return Upkeep(table, {change: counts.get(change, 0) for change in ("removed", "changed")})
