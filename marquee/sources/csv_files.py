"""Headered CSV folders of movie rows that read back to the same values.

The writer quotes per RFC 4180 (a quote inside a value is doubled), keeps
leading and trailing spaces, and writes NULL as an empty field. The reader
treats the file as multi-line (a quoted value may hold a newline), reads
every value as text and types it with the feed's parsing rules, so a value
reads back exactly as it was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.parse import parse_column, parse_double, parse_text, parse_whole
from marquee.schema import MOVIE_COLUMN_NAMES, MOVIE_TYPES, RAW_MOVIE_SCHEMA

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


def write_movie_csv(df: DataFrame, path: str) -> None:
    """Write the 28 movie columns as one headered CSV folder, replacing any earlier one."""
    write_csv(df.select(*MOVIE_COLUMN_NAMES), path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write any frame of plain columns as one headered CSV folder; NULL becomes an empty field.

    Values are written as Spark prints them, so none loses digits to a date format.
    """
    (
        df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_movie_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a movie CSV folder in canonical column order into typed columns.

    ``multi_line`` allows quoted newlines; each file is then read by one task,
    so parallelism comes from the number of part files.
    """
    raw = (
        spark.read.schema(RAW_MOVIE_SCHEMA)
        .options(**_CSV_OPTIONS)
        .option("multiLine", "true" if multi_line else "false")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return raw.select(*[parse_column(c, F.col(c)).alias(c) for c in MOVIE_COLUMN_NAMES])


def read_any_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Every column of headered CSV files that share a header, as text; a missing path is an error."""
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true" if multi_line else "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_typed_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Every column of headered CSV files, names normalized, in the type that all its values have.

    Types are inferred from the whole input, not a sample, so the files are read twice.
    """
    from marquee.operators.clean import normalize_columns
    from marquee.operators.untyped import infer_types

    raw = normalize_columns(read_any_csv(spark, path, multi_line))
    parse = {"bigint": parse_whole, "double": parse_double, "string": parse_text}
    return raw.select(*[parse[kind](F.col(f"`{name}`")).alias(name) for name, kind in infer_types(raw).items()])


def read_csv_with_header(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV files sharing one header into the 28 typed movie columns.

    Header names are normalized (strip, lower-case, spaces to '_'; two names
    that normalize alike are an error); movie columns the header lacks are
    NULL and other columns are dropped. For a landing area whose files have
    different headers, use :func:`marquee.sources.landing_csv.read_landed_csv`.
    """
    from marquee.operators.clean import normalize_columns

    raw = normalize_columns(read_any_csv(spark, path, multi_line))
    return raw.select(*[
        (parse_column(c, F.col(c)) if c in raw.columns else F.lit(None).cast(MOVIE_TYPES[c])).alias(c)
        for c in MOVIE_COLUMN_NAMES
    ])
