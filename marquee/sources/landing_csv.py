"""Reading landed movie CSV files, each with its own header, in one Spark read.

Landed files do not share a header: names vary in case and padding, order
is shuffled and optional columns may be absent. Spark's CSV reader names
columns from one header, so the files are read without a header instead:
every line becomes an array of raw fields, the first line of each file is
recognised as its header, and each canonical column takes the field at the
position that file's header gives it (through a per-file name-to-position
map joined from the landing manifest). No file list or header passes through
the driver beyond the widest header's length.

Output: the raw-lines shape of the landing table (src_file, src_line, the 28
movie columns as raw text), ready for :func:`marquee.operators.clean.parse_lines`.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import normalize_name
from marquee.schema import MOVIE_COLUMN_NAMES


def header_width(manifest: DataFrame) -> int:
    """Fields in the widest landed header (one scalar aggregate)."""
    return manifest.select(F.max(F.size("header"))).first()[0] or 0


def field_schema(width: int) -> T.StructType:
    return T.StructType([T.StructField(f"_f{i}", T.StringType()) for i in range(width)])


def csv_reader(reader, width: int, multi_line: bool = True, file_glob: str = "*.csv"):
    """A batch or stream reader of header-less CSV records of ``width`` text fields."""
    return (
        reader.schema(field_schema(width))
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true" if multi_line else "false")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_glob)
    )


def with_record_metadata(raw: DataFrame, landing_root: str, width: int) -> DataFrame:
    """Records with their file (relative to ``landing_root``), block and fields.

    ``raw`` must still carry the file source's ``_metadata`` column.
    """
    root = _escape_regex(_strip_scheme(landing_root.rstrip("/") + "/"))
    path = F.regexp_replace(F.col("_metadata.file_path"), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))  # Spark gives paths URL-encoded
    return raw.select(
        F.regexp_replace(path, "^" + root, "").alias("src_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.array(*[F.col(f"_f{i}") for i in range(width)]).alias("_fields"),
    )


def lines_from_records(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Raw lines from CSV records: drop each file's header, number its lines,
    and take each canonical column from the position its file's header gives.

    ``records`` has src_file, _block and _fields, in file order within each
    task (as a file scan produces them).
    """
    ordered = records.withColumn("_row", F.monotonically_increasing_id())
    # One task reads a block in order, so a record's place in it is its row id less the lowest one.
    blocks = ordered.groupBy("src_file", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("src_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        "src_file", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")
    )
    names = F.transform("header", normalize_name)
    # First position of each normalized name; a file whose names collide is
    # rejected by header validation, this only keeps the map well formed.
    distinct = F.array_distinct(names)
    positions = manifest.select(
        "src_file",
        F.map_from_arrays(
            distinct, F.transform(distinct, lambda n: F.array_position(names, n).cast("int"))
        ).alias("_pos"),
    )
    with_line = ordered.join(starts, ["src_file", "_block"]).withColumn(
        "_line", F.col("_row") + F.col("_shift")
    ).where(F.col("_line") > 0)
    joined = with_line.join(positions, "src_file")
    cols = [
        F.try_element_at("_fields", F.try_element_at("_pos", F.lit(c))).alias(c)
        for c in MOVIE_COLUMN_NAMES
    ]
    return joined.select("src_file", F.col("_line").cast("bigint").alias("src_line"), *cols)


def read_landed_csv(
    spark: SparkSession,
    landing_root: str,
    manifest: DataFrame,
    multi_line: bool = True,
    file_glob: str = "*.csv",
) -> DataFrame:
    """Raw lines of every CSV file under ``landing_root`` listed in ``manifest``.

    ``manifest`` has ``src_file`` (the path relative to ``landing_root``) and
    ``header`` (the file's raw header names). ``multi_line`` lets a quoted
    value hold a newline; each file is then read by one task. Fields beyond
    a file's header are ignored; missing trailing fields and empty fields
    are NULL (typing reads an empty field as missing either way).
    """
    width = header_width(manifest)
    raw = csv_reader(spark.read, width, multi_line, file_glob).csv(landing_root)
    return lines_from_records(with_record_metadata(raw, landing_root, width), manifest)


def _strip_scheme(path: str) -> str:
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path)


def _escape_regex(text: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in text)
