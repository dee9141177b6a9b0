"""JSON-lines exports and versioned table rewrites.

Exports write one JSON object per line and return what was written, read
back from the files. A table rewrite (such as a new physical layout) goes to
a new version folder published by one rename; readers take the newest
committed version, so they see either the old table or the new one whole.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.storage import commit_folder, list_dirs, make_dirs, staging_path


def write_json_lines(records: DataFrame, path: str) -> None:
    """Write a single string column of JSON objects, one per line, replacing ``path``."""
    records.write.mode("overwrite").text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "record")


def write_json_rows(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines (every column a key, NULLs kept)."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_rows(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_version(
    spark: SparkSession,
    root: str,
    df: DataFrame,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> str:
    """Write ``df`` as a new version of the table at ``root`` and publish it.

    Rows are range-partitioned on (partition columns, sort columns) so each
    task writes a contiguous, balanced slice even when one partition value
    holds most rows, then sorted within each task; every file is therefore
    sorted by the sort columns within its partition value.
    """
    make_dirs(spark, root)
    version = f"v-{int(time.time() * 1000):016d}-{uuid.uuid4().hex[:8]}"
    staging = staging_path(root, version)
    keys = [*partition_by, *sort_by]
    out = df.repartitionByRange(*keys).sortWithinPartitions(*keys) if keys else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    final = f"{root.rstrip('/')}/{version}"
    commit_folder(spark, staging, final)
    return final


def current_version(spark: SparkSession, root: str) -> str:
    versions = [d for d in list_dirs(spark, root) if d.startswith("v-")]
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    return f"{root.rstrip('/')}/{versions[-1]}"


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest committed version, read with the table schema."""
    return spark.read.schema(schema).parquet(current_version(spark, root)).select(
        *[F.col(f.name) for f in schema.fields]
    )
