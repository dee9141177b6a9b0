"""Answering title lookup requests as they arrive, as a Structured Streaming job.

Requests are read as a stream of files; each micro-batch is answered against
the stored movie table (a static DataFrame) with the batch lookup operator
and committed under its batch id, so a replayed batch writes nothing twice
and a restart continues from the last committed batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.operators.lookups import serve_title_lookups
from marquee.sources.storage import batch_name, commit_folder, make_dirs, path_exists, staging_path

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("route", T.StringType()),
    T.StructField("limit_param", T.LongType()),
    T.StructField("title_param", T.StringType()),
])
ANSWER_SCHEMA = "request_id bigint, movie_id bigint, found boolean"


def answer_batch(spark: SparkSession, batch: DataFrame, name: str, movies: DataFrame, out_path: str) -> None:
    """Answer the requests of one micro-batch that have no stored answer yet."""
    final = os.path.join(out_path, name)
    if path_exists(spark, final):
        return
    answered = read_answers(spark, out_path).select("request_id").distinct()
    staging = staging_path(out_path, name)
    open_requests = batch.join(answered, "request_id", "left_anti")
    serve_title_lookups(open_requests, movies).write.mode("overwrite").parquet(staging)
    commit_folder(spark, staging, final)


def stream_title_lookups(
    spark: SparkSession,
    requests_dir: str,
    movies: Callable[[], DataFrame],
    out_path: str,
    checkpoint_path: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
):
    """Answer every request file available now; returns the finished query.

    ``movies`` returns the stored table; it is called per batch so each
    batch sees the table as it then is.
    """
    make_dirs(spark, out_path)
    reader = spark.readStream.schema(REQUEST_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    requests = reader.parquet(requests_dir)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        answer_batch(spark, batch, batch_name(spark, batch_id), movies(), out_path)

    query = (
        requests.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_answers(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(ANSWER_SCHEMA).option("recursiveFileLookup", "true").parquet(out_path)
