"""Streaming ingest and lookups, whole ETL runs, exports and layout rewrites."""

import json
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators import analytics as A
from marquee.operators import lookups as LK
from marquee.plans import etl
from marquee.schema import MOVIE_COLUMN_NAMES, STORED_COLUMN_NAMES, STORED_SCHEMA
from marquee.sources import exports as X
from marquee.sources import movie_table, tables
from marquee.sources.csv_files import read_movie_csv, write_movie_csv
from marquee.sources.storage import new_workspace
from marquee.streaming import ingest as ST
from marquee.streaming import lookups as SL
from tests.builders import catalog, feed_files, feed_rows, movie, ts

FULL = list(MOVIE_COLUMN_NAMES)


def _sorted(df):
    return sorted(tuple(r) for r in df.select(*STORED_COLUMN_NAMES).collect())


def test_stream_in_pieces_with_restart_equals_batch_run(spark, small_dir):
    files = tables.feed_files(spark, small_dir)
    rows = tables.feed_rows(spark, small_dir)
    catalog_df = tables.movie_catalog(spark, small_dir)

    batch_table = new_workspace(spark, "t-batch")
    movie_table.create_table(spark, batch_table, catalog_df)
    etl.run_etl(spark, rows, files, batch_table, None)
    expected = _sorted(movie_table.read_table(spark, batch_table))

    landing = new_workspace(spark, "t-landing")
    order = files.select("src_file", F.row_number().over(Window.orderBy("landed_at", "src_file")).alias("k"))
    ranked = rows.join(order, "src_file")
    half = files.count() // 2
    stream_table = new_workspace(spark, "t-stream")
    movie_table.create_table(spark, stream_table, catalog_df)
    work = new_workspace(spark, "t-work")
    manifest = tables.table_path(small_dir, "feed_files")
    ranked.where(F.col("k") <= half).drop("k").write.mode("append").parquet(landing)
    ST.ingest_landing_stream(spark, landing, manifest, stream_table, f"{work}/log", f"{work}/ckpt", file_glob="*.parquet")
    ranked.where(F.col("k") > half).drop("k").write.mode("append").parquet(landing)
    ranked.where(F.col("k") == 1).drop("k").write.mode("append").parquet(landing)
    ST.ingest_landing_stream(spark, landing, manifest, stream_table, f"{work}/log", f"{work}/ckpt", file_glob="*.parquet")
    assert _sorted(movie_table.read_table(spark, stream_table)) == expected

    log = ST.file_log(spark, f"{work}/log")
    assert log.count() == files.count()
    appended = movie_table.read_table(spark, stream_table).count() - catalog_df.count()
    assert log.agg(F.sum("n_inserted")).first()[0] == appended


def test_stream_lookups_survive_restart(spark, small_dir):
    movies = tables.movie_catalog(spark, small_dir)
    requests = tables.lookup_requests(spark, small_dir)
    incoming = new_workspace(spark, "t-requests")
    work = new_workspace(spark, "t-lookups")
    requests.where(F.col("request_id") % 2 == 0).write.mode("append").parquet(incoming)
    SL.stream_title_lookups(spark, incoming, lambda: movies, f"{work}/out", f"{work}/ckpt")
    requests.where(F.col("request_id") % 2 == 1).write.mode("append").parquet(incoming)
    SL.stream_title_lookups(spark, incoming, lambda: movies, f"{work}/out", f"{work}/ckpt")
    got = sorted(tuple(r) for r in SL.read_answers(spark, f"{work}/out").collect())
    expected = sorted(tuple(r) for r in LK.serve_title_lookups(requests, movies).collect())
    assert got == expected


def test_until_transform_writes_csv_and_leaves_table(spark, small_dir):
    table = new_workspace(spark, "t-untouched")
    movie_table.create_table(spark, table, tables.movie_catalog(spark, small_dir))
    before = movie_table.read_table(spark, table).count()
    out = new_workspace(spark, "t-csv")
    result = etl.run_etl(spark, tables.feed_rows(spark, small_dir), tables.feed_files(spark, small_dir), table, out, until="transform")
    assert read_movie_csv(spark, out).count() == result.clean.count()
    assert movie_table.read_table(spark, table).count() == before
    extract = etl.run_etl(spark, tables.feed_rows(spark, small_dir), tables.feed_files(spark, small_dir), None, None, until="extract")
    assert extract.clean is None and extract.lines.count() == tables.feed_rows(spark, small_dir).count()


def test_csv_round_trip_of_awkward_values(spark):
    # Values are made up to exercise quoting.
    values = [movie('He said "hi", twice', "2001", " padded  ", plot_keywords="line1\nline2", genres="a|b"),
              movie("Trail ", "2002", "D", language=None, gross="1.5E+12")]
    files = feed_files(spark, [("f.csv", ts(1), FULL)])
    rows = feed_rows(spark, [("f.csv", i + 1, v) for i, v in enumerate(values)])
    from marquee.operators import clean as C
    clean = C.clean_movies(C.parse_lines(rows, files)).select(*MOVIE_COLUMN_NAMES)
    path = new_workspace(spark, "t-roundtrip")
    write_movie_csv(clean, path)
    write_movie_csv(clean, path)
    assert sorted(map(tuple, read_movie_csv(spark, path).collect())) == sorted(map(tuple, clean.collect()))


def test_json_records_keep_nulls(spark):
    movies = catalog(spark, [{"id": 1, "movie_title": "Ä \"q\"", "gross": 2.5}])
    path = new_workspace(spark, "t-json")
    X.write_json_lines(movies.select(LK.movie_record(movies).alias("value")), path)
    record = json.loads(X.read_json_lines(spark, path).first().record)
    assert set(record) == set(STORED_COLUMN_NAMES) and record["country"] is None
    assert record["movie_title"] == "Ä \"q\"" and record["gross"] == 2.5


def test_layout_rewrite_prunes_partitions(spark, small_dir):
    root = new_workspace(spark, "t-layout")
    movies = tables.movie_catalog(spark, small_dir).select(*STORED_COLUMN_NAMES)
    X.write_version(spark, root, movies, ["title_year"], ["country", "genres"])
    X.write_version(spark, root, movies, ["title_year"], ["country", "genres"])
    table = X.read_current(spark, root, STORED_SCHEMA)
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, movies.collect()))
    plan = table.where(F.col("title_year") == 2001)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(title_year" in plan
    assert table.where(F.col("title_year").isNull()).count() == movies.where(F.col("title_year").isNull()).count()


def test_reports_run(spark, small_dir):
    from marquee.plans import queries
    for job in (queries.sql_report, queries.exploration_report):
        sections = {r.section for r in job(spark, small_dir).select("section").distinct().collect()}
        assert len(sections) >= 8
    assert A.movie_count(tables.movie_catalog(spark, small_dir)).first().movie_count > 0


def test_command_line_runs_the_etl_and_a_query(spark, small_dir, tmp_path):
    from marquee.__main__ import main

    table = str(tmp_path / "table")
    base = tables.table_path(small_dir, "movie_catalog")
    assert main(["run-etl", "--data", small_dir, "--table", table, "--base", base, "--until", "load"]) == 0
    loaded = movie_table.open_table(spark, table, base).read(spark).count()
    assert loaded > tables.movie_catalog(spark, small_dir).count()
    out = str(tmp_path / "ranks")
    assert main(["query", "rank_in_country", "--data", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["query", "no_such_query", "--data", small_dir, "--out", out]) == 2


def test_layout_files_are_sorted_within_each_year(spark, small_dir, tmp_path):
    import glob

    import pyarrow.parquet as pq

    root = str(tmp_path / "layout")
    movies = tables.movie_catalog(spark, small_dir).select(*STORED_COLUMN_NAMES)
    version = X.write_version(spark, root, movies, ["title_year"], ["country", "genres"])
    files = glob.glob(os.path.join(version.replace("file:", ""), "title_year=*", "*.parquet"))
    assert files
    for f in files:
        t = pq.read_table(f, columns=["country", "genres"]).to_pylist()
        keys = [((r["country"] is not None, r["country"] or ""), (r["genres"] is not None, r["genres"] or "")) for r in t]
        assert keys == sorted(keys), f


def test_report_sections_are_written_together(spark, small_dir, tmp_path):
    from marquee.__main__ import main

    out = str(tmp_path / "reports")
    assert main(["report", "sql", "--data", small_dir, "--out", out]) == 0
    versions = [d for d in os.listdir(out) if d.startswith("v-")]
    assert len(versions) == 1
    sections = sorted(os.listdir(os.path.join(out, versions[0])))
    assert "rank_in_country" in sections and "top_actor" in sections and len(sections) == 9
    top = spark.read.json(os.path.join(out, versions[0], "top_actor")).collect()
    assert len(top) == 1 and top[0].actor_name


def test_profile_report_has_every_section(spark, data_root):
    from marquee.plans import queries

    data = os.path.join(data_root, "sf0.001")
    sections = {r.section for r in queries.profile_report(spark, data).select("section").distinct().collect()}
    assert sections == {
        "overview", "columns", "numeric_summary", "numeric_shape", "histogram", "top_values",
        "text", "correlation", "rank_correlation", "missing_patterns", "alerts",
    }
