"""Small hand-built inputs for tests. All names and values are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.schema import MOVIE_COLUMN_NAMES, STORED_SCHEMA

FILE_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("source", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
])
ROW_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("src_line", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in MOVIE_COLUMN_NAMES]
)


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def feed_files(spark: SparkSession, files: list[tuple]) -> DataFrame:
    """files: (src_file, landed_at, header) or (src_file, landed_at, header, batch_date)."""
    rows = []
    for f in files:
        name, landed, header = f[0], f[1], f[2]
        batch = f[3] if len(f) > 3 else landed.date()
        rows.append((name, landed, batch, "crawler", list(header)))
    return spark.createDataFrame(rows, FILE_SCHEMA)


def feed_rows(spark: SparkSession, lines: list[tuple[str, int, dict]]) -> DataFrame:
    """lines: (src_file, src_line, {column: raw text}); other columns NULL."""
    return spark.createDataFrame(
        [(f, n, *[vals.get(c) for c in MOVIE_COLUMN_NAMES]) for f, n, vals in lines], ROW_SCHEMA
    )


def movie(title: str | None, year: str | None, director: str | None, **extra: str) -> dict:
    vals = {"movie_title": title, "title_year": year, "director_name": director,
            "budget": "100", "gross": "200", "imdb_score": "7.0"}
    vals.update(extra)
    return vals


def catalog(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Stored-table rows from dicts of column values; missing columns NULL."""
    names = [f.name for f in STORED_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], STORED_SCHEMA)
