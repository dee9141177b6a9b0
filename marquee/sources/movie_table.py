"""The stored movie table: a folder of Parquet loads with all-or-nothing appends.

Layout: ``<table>/load-<id>/part-*.parquet``, one sub-folder per committed
load. A table may also start from a read-only base: an existing Parquet
table whose rows come first and are never rewritten, so adopting an existing
catalog costs no copy. A load is written to a hidden staging folder and published by a single
folder rename, so readers see either all of a load or none of it, and a load
id committed once is never written again. Parquet enforces no uniqueness;
the loader owns it (see :mod:`marquee.operators.load`).

Jobs that rewrite rows replace the table as a whole: the new contents are
prepared in a hidden folder and published as ``<table>/version-<n>`` by one
rename. Until then readers see the old contents; afterwards the newest version is
the table, later loads go into it, and the base no longer counts. Older versions
stay on disk. There is one writer at a time.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schema import STORED_COLUMN_NAMES, STORED_SCHEMA
from marquee.sources.storage import (
    commit_folder,
    list_dirs,
    make_dirs,
    path_exists,
    staging_path,
)

#: What loads of landed files record for each row besides the table's columns.
ORIGIN = ("src_file", "landed_at")
ORIGIN_SCHEMA = T.StructType([*STORED_SCHEMA.fields, T.StructField("src_file", T.StringType()), T.StructField("landed_at", T.TimestampType())])


def conform(df: DataFrame, lineage: tuple[str, ...] = ()) -> DataFrame:
    """The 30 stored columns by name and type, then any ``lineage`` columns.

    Absent table columns become NULL; other columns are dropped.
    """
    cols = []
    for field in STORED_SCHEMA.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols, *lineage)


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder with the table's loads: its newest version, or ``path`` itself before any."""
    versions = [d for d in list_dirs(spark, path) if d.startswith("version-")]
    return os.path.join(path, versions[-1]) if versions else path


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Every committed row of the stored table (staging folders are hidden)."""
    return (
        spark.read.schema(STORED_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(current_folder(spark, path))
    )


def new_version(spark: SparkSession, path: str) -> str:
    """A hidden, empty folder in which the table's next contents are prepared."""
    staging = staging_path(path, "version")
    make_dirs(spark, staging)
    return staging


def publish_version(spark: SparkSession, path: str, staging: str, replaced: str) -> None:
    """Make prepared contents the table, in place of the ``replaced`` folder they were made from."""
    number = int(replaced.rsplit("version-", 1)[1]) + 1 if replaced != path else 1
    if current_folder(spark, path) != replaced or not commit_folder(
            spark, staging, os.path.join(path, f"version-{number:09d}")):
        raise RuntimeError(f"{path} was replaced by another job in the meantime")


@dataclass(frozen=True)
class MovieTable:
    """A stored movie table: committed loads under ``path``, after an optional ``base``."""

    path: str
    base: str | None = None

    def read_with_origin(self, spark: SparkSession) -> DataFrame:
        """The table's rows with the file each came from, where its load recorded one."""
        loads = spark.read.schema(ORIGIN_SCHEMA).option("recursiveFileLookup", "true").parquet(current_folder(spark, self.path))
        if self.base is None or current_folder(spark, self.path) != self.path:
            return loads
        return loads.unionByName(spark.read.schema(STORED_SCHEMA).parquet(self.base), allowMissingColumns=True)

    def read(self, spark: SparkSession) -> DataFrame:
        loads = read_table(spark, self.path)
        if self.base is None or current_folder(spark, self.path) != self.path:
            return loads
        base = spark.read.schema(STORED_SCHEMA).parquet(self.base).select(*STORED_COLUMN_NAMES)
        return base.unionByName(loads)


def as_table(table: "MovieTable | str") -> MovieTable:
    return table if isinstance(table, MovieTable) else MovieTable(table)


def open_table(spark: SparkSession, path: str, base: str | None = None) -> MovieTable:
    """A table whose loads go to ``path`` (created if absent) after the rows of ``base``."""
    make_dirs(spark, path)
    return MovieTable(path, base)


def create_table(spark: SparkSession, path: str, initial: DataFrame | None = None) -> None:
    """Create the table folder, optionally seeded with existing rows."""
    make_dirs(spark, path)
    if initial is not None and not path_exists(spark, load_path(spark, path, "initial")):
        append_load(spark, path, conform(initial), "initial")


def committed_loads(spark: SparkSession, path: str) -> list[str]:
    return [d for d in list_dirs(spark, current_folder(spark, path)) if d.startswith("load-")]


def load_path(spark: SparkSession, path: str, load_id: str) -> str:
    return os.path.join(current_folder(spark, path), f"load-{load_id}")


def append_load(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    load_id: str,
    lineage: tuple[str, ...] = (),
) -> bool:
    """Append ``rows`` as load ``load_id``; False when that load was committed before.

    ``lineage`` columns (such as the source file of each row) are stored in
    the load's files next to the 30 table columns; table readers, which read
    with the table schema, do not see them.
    """
    final = load_path(spark, path, load_id)
    if path_exists(spark, final):
        return False
    staging = staging_path(path, load_id)
    conform(rows, lineage).write.mode("overwrite").parquet(staging)
    return commit_folder(spark, staging, final)


def read_load(spark: SparkSession, path: str, load_id: str, lineage_schema: str | None = None) -> DataFrame:
    """One committed load; with ``lineage_schema`` (DDL) its lineage columns too."""
    reader = spark.read
    if lineage_schema is None:
        return reader.schema(STORED_SCHEMA).parquet(load_path(spark, path, load_id)).select(
            *STORED_COLUMN_NAMES
        )
    return reader.schema(lineage_schema).parquet(load_path(spark, path, load_id))


def _withdrawn_path(path: str) -> str:
    return os.path.join(path, "_withdrawn", "files")


def withdraw(spark: SparkSession, path: str, files: DataFrame) -> None:
    """Remember files (`src_file`) that no later load may take movies from."""
    files.select("src_file").write.mode("append").parquet(_withdrawn_path(path))


def without_withdrawn(spark: SparkSession, path: str, lines: DataFrame) -> DataFrame:
    """The lines of files that were not withdrawn from the table."""
    if not path_exists(spark, _withdrawn_path(path)):
        return lines
    return lines.join(spark.read.schema("src_file string").parquet(_withdrawn_path(path)), "src_file", "left_anti")
