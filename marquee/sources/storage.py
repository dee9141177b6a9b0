"""Shared working folders and all-or-nothing folder commits.

Jobs that write (checkpoints, cleaned CSV folders, stored-table loads) work
under the cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.
Only where that setting is absent (a local session, as in tests) is a private
temporary folder chosen instead.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Whether a query's shuffle files are removed when it ends, not when memory is next cleared.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not (sc.master == "local" or sc.master.startswith("local[")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="marquee-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries on frames that are made in here leave no shuffle files.

    Otherwise these stay until the session happens to clear its memory, and
    over the many steps of a long job they take far more disk than the input.
    """
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def checkpointed(spark: SparkSession, df):
    """``df`` written once to the shared checkpoint folder and read from there.

    Cuts the lineage of a frame that several later jobs read, so they do not
    each recompute it, and survives the loss of executors.
    """
    shared_dir(spark)
    return df.checkpoint(eager=True)


def checkpointed_step(spark: SparkSession, df):
    """As :func:`checkpointed`, and the step's shuffle files go as soon as it is written.

    Not for frames that build on persisted ones, which may need those files again.
    """
    with shuffles_freed(spark):
        return checkpointed(spark, df.select("*"))


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def written_once(spark: SparkSession, df):
    """As :func:`checkpointed`, but kept as compressed columns.

    For wide frames: they take far less disk, and each later job reads only
    the columns it uses.
    """
    path = new_workspace(spark, "frame")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible sub-folders of a folder (none if it is absent)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        if status.isDirectory():
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                names.append(name)
    return sorted(names)


def commit_folder(spark: SparkSession, staging: str, final: str) -> bool:
    """Publish a fully written folder under its final name in one rename.

    Readers skip folders whose names start with '_' or '.', so data written
    to a staging folder stays invisible until this rename. Returns False when
    ``final`` already exists (an earlier attempt committed it).
    """
    fs, src = _fs_path(spark, staging)
    _, dst = _fs_path(spark, final)
    if fs.exists(dst):
        return False
    if not fs.rename(src, dst):
        raise OSError(f"could not commit {staging} as {final}")
    return True


def discard_folder(spark: SparkSession, staging: str) -> None:
    """Remove a staging folder that this run made and will not publish."""
    fs, hpath = _fs_path(spark, staging)
    fs.delete(hpath, True)


def staging_path(parent: str, label: str) -> str:
    """A hidden staging folder inside ``parent``."""
    return os.path.join(parent, f"_staging-{label}-{uuid.uuid4().hex[:12]}")


def batch_name(spark: SparkSession, batch_id: int) -> str:
    """A name for a running micro-batch that no other stream's batch has."""
    stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
    return f"{stream_id}-{batch_id:012d}"
