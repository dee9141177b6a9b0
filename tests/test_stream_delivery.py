"""Streams lose no line however the landing data are delivered."""

import os
import shutil

from pyspark.sql import functions as F

from marquee.plans import queries
from marquee.schema import STORED_COLUMN_NAMES
from marquee.sources import movie_table, tables
from marquee.sources.storage import new_workspace
from marquee.streaming import ingest, lookups
from tests.builders import catalog


def _sorted(df):
    return sorted(map(tuple, df.select(*STORED_COLUMN_NAMES).collect()), key=str)


def test_split_files_and_renewed_checkpoint(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    rows, manifest = tables.feed_rows(spark, data), tables.table_path(data, "feed_files")
    landing, work = new_workspace(spark, "t-split"), new_workspace(spark, "t-split-work")
    table = movie_table.open_table(spark, new_workspace(spark, "t-split-table"), tables.table_path(data, "movie_catalog"))
    for part in range(4):  # every source file lies in all parts; a new checkpoint from the third on
        rows.where(F.col("src_line") % 4 == part).coalesce(1).write.mode("append").parquet(landing)
        ingest.ingest_landing_stream(
            spark, landing, manifest, table, f"{work}/log", f"{work}/checkpoint-{part // 2}", max_files_per_trigger=1)
    keys = {r.unique_key for r in ingest.stored_table(spark, table).collect()}
    assert keys == {r.unique_key for r in queries.run_etl(spark, data).select("unique_key").collect()}
    counted = ingest.file_log(spark, f"{work}/log").agg(F.sum("n_rows")).first()[0]
    assert counted == queries.ingest_file_counts(spark, data).agg(F.sum("n_rows")).first()[0]


def test_folder_tables_give_the_same_results(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    for name in ("feed_files", "movie_catalog"):
        shutil.copy(os.path.join(data, f"{name}.parquet"), tmp_path)
    for name in ("feed_rows", "lookup_requests"):
        spark.read.parquet(os.path.join(data, f"{name}.parquet")).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    assert _sorted(queries.ingest_landing_stream(spark, str(tmp_path))) == _sorted(queries.ingest_landing_stream(spark, data))
    answers = [sorted(map(tuple, queries.stream_title_lookups(spark, d).collect())) for d in (str(tmp_path), data)]
    assert answers[0] == answers[1] != []


def test_requests_of_all_files_get_the_answers_of_single_searches(spark):
    # Titles and requests are made up; the texts share their beginning.
    movies = catalog(spark, [{"id": i + 1, "movie_title": f"The Film {i}"} for i in range(30)])
    texts = ["the film 2", "THE FILM 29", "the%m 7", "the film x", "film 1", "the film 2"]
    incoming, work = new_workspace(spark, "t-similar"), new_workspace(spark, "t-similar-work")
    for i, text in enumerate(texts):
        spark.createDataFrame([(i, None, "title", None, text)], lookups.REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
    lookups.stream_title_lookups(spark, incoming, lambda: movies, f"{work}/out", f"{work}/checkpoint", max_files_per_trigger=3)
    answers = {r.request_id: r.movie_id for r in lookups.read_answers(spark, f"{work}/out").collect()}
    assert answers == {0: 3, 1: 30, 2: 8, 3: None, 4: 2, 5: 3}
