"""Landed-file ingest as a Structured Streaming job.

Landed data lines arrive as files in a landing folder (one row per data
line: src_file, src_line and the 28 raw text columns). Each micro-batch is
cleaned and loaded exactly like the batch ETL; the stored table itself is
the state, so no watermark is needed: keys never expire.

Exactly once: each micro-batch commits its load and its record (an
all-or-nothing folder rename) under the stream's id and the batch number, so a
batch replayed after a failure finds its commits and writes nothing twice. A
stream with a renewed checkpoint has another id, so its batches are never taken
for earlier ones. Lines are remembered by file and line number: a line delivered
again contributes nothing, and the rest of a file may arrive in later batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators import clean as C
from marquee.plans import etl
from marquee.schema import MOVIE_COLUMN_NAMES
from marquee.sources import movie_table
from marquee.sources.storage import batch_name, commit_folder, make_dirs, path_exists, staging_path

RAW_LINE_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("src_line", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in MOVIE_COLUMN_NAMES]
)
FILE_LOG_SCHEMA = "src_file string, valid boolean, n_rows bigint, n_clean bigint, n_inserted bigint"
#: A record has a row of counts per file, and a row with `src_line` per line read.
RECORD_SCHEMA = f"{FILE_LOG_SCHEMA}, src_line bigint"


def _records(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(log_path)


def read_file_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Per batch and processed file: header validity, lines, cleaned lines, movies stored."""
    return _records(spark, log_path).where("src_line IS NULL").drop("src_line")


def ingest_batch(
    spark: SparkSession,
    batch: DataFrame,
    name: str,
    manifest: DataFrame,
    table: movie_table.MovieTable,
    log_path: str,
) -> None:
    """Clean and load one micro-batch of landed lines; count each line once."""
    log_entry = os.path.join(log_path, name)
    if path_exists(spark, log_entry):
        return
    seen = _records(spark, log_path).where("src_line IS NOT NULL").select("src_file", "src_line").distinct()
    fresh = batch.join(seen, ["src_file", "src_line"], "left_anti")
    lines = C.parse_lines(fresh, manifest).persist()
    try:
        load_id = f"stream-{name}"
        etl.load_new_movies(spark, C.clean_lines(lines), table, load_id)
        lineage = etl.appended_lineage(spark, table, load_id)
        batch_files = manifest.join(lines.select("src_file").distinct(), "src_file", "left_semi")
        counts = etl.file_counts(lines, batch_files, lineage)
        record = counts.unionByName(lines.select("src_file", "src_line").distinct(), allowMissingColumns=True)
        staging = staging_path(log_path, name)
        record.write.mode("overwrite").parquet(staging)
        commit_folder(spark, staging, log_entry)
    finally:
        lines.unpersist()


def ingest_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    manifest_path: str,
    table: "movie_table.MovieTable | str",
    log_path: str,
    checkpoint_path: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
):
    """Start the ingest over all files available now; returns the finished query.

    ``landing_dir`` holds Parquet files of raw lines; ``manifest_path`` the
    table of landed files with their headers and landing times.
    """
    make_dirs(spark, log_path)
    table = movie_table.as_table(table)
    reader = spark.readStream.schema(RAW_LINE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.parquet(landing_dir)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        manifest = spark.read.parquet(manifest_path)
        ingest_batch(spark, batch, batch_name(spark, batch_id), manifest, table, log_path)

    query = (
        lines.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def ingest_landed_csv_stream(
    spark: SparkSession,
    landing_root: str,
    manifest_path: str,
    table: "movie_table.MovieTable | str",
    log_path: str,
    checkpoint_path: str,
    multi_line: bool = True,
    file_glob: str = "*.csv",
    max_files_per_trigger: int | None = None,
    width: int | None = None,
):
    """Ingest landed CSV files as they arrive, each read with its own header.

    The stream reads header-less CSV records with their file metadata; each
    micro-batch turns its files' records into raw lines (header row dropped,
    lines numbered, fields placed by the file's header from the manifest at
    ``manifest_path``) and then cleans and loads them as :func:`ingest_batch`
    does. ``width`` bounds the fields per record (default: the widest header
    in the manifest when the stream starts).
    """
    from marquee.sources.landing_csv import (
        csv_reader,
        header_width,
        lines_from_records,
        with_record_metadata,
    )

    make_dirs(spark, log_path)
    table = movie_table.as_table(table)
    width = width or header_width(spark.read.parquet(manifest_path))
    reader = csv_reader(spark.readStream, width, multi_line, file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.csv(landing_root).select("*", "_metadata")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        manifest = spark.read.parquet(manifest_path)
        rows = lines_from_records(with_record_metadata(batch, landing_root, width), manifest)
        ingest_batch(spark, rows, batch_name(spark, batch_id), manifest, table, log_path)

    query = (
        records.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def stored_table(spark: SparkSession, table: "movie_table.MovieTable | str") -> DataFrame:
    return movie_table.as_table(table).read(spark)


def file_log(spark: SparkSession, log_path: str, manifest: DataFrame | None = None) -> DataFrame:
    """One row per processed file; with ``manifest``, one per landed file.

    A landed file with no data line never reaches the stream; given the
    manifest it is reported with its header validity and zero counts.
    """
    logged = read_file_log(spark, log_path).groupBy("src_file").agg(
        F.first("valid").alias("valid"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_clean").cast("bigint").alias("n_clean"),
        F.sum("n_inserted").cast("bigint").alias("n_inserted"),
    )
    if manifest is None:
        return logged
    checked = C.check_headers(manifest).select("src_file", F.col("valid").alias("_valid"))
    return checked.join(logged, "src_file", "left").select(
        "src_file",
        F.coalesce(F.col("valid"), F.col("_valid")).alias("valid"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_clean", "n_inserted")],
    )
