"""Updating, rebuilding and repairing the stored table. All movies are made up."""

import duckdb
import pytest
from pyspark.sql import functions as F

from marquee.operators import clean, refresh
from marquee.operators.load import with_unique_key
from marquee.operators.positions import with_position
from marquee.plans import etl, queries, upkeep
from marquee.schema import MOVIE_COLUMN_NAMES
from marquee.sources import movie_table, tables
from marquee.sources.storage import new_workspace
from tests.builders import catalog, feed_files, feed_rows, movie, ts
from tests.oracle_compare import normalized, spark_rows

HEADER = MOVIE_COLUMN_NAMES


def stored_table(spark, rows):
    path = new_workspace(spark, "t-upkeep")
    movie_table.create_table(spark, path, catalog(spark, rows))
    return path


def contents(spark, path):
    return {r.id: r for r in movie_table.read_table(spark, path).collect()}


@pytest.fixture
def feed(spark):
    files = feed_files(spark, [("b.csv", ts(2), HEADER), ("a.csv", ts(1), HEADER), ("bad.csv", ts(3), ["movie_title"])])
    rows = feed_rows(spark, [
        ("a.csv", 1, movie("Old", "2001", "Ann", gross="500", country="Utopia", num_voted_users="10")),
        ("b.csv", 1, movie("Old", "2001", "Ann", gross="NA", budget="0", country="None", num_voted_users="20")),
        ("a.csv", 2, movie("New", "2002", "Bo", gross="7", imdb_score="null", language="Xish")),
        ("b.csv", 2, movie("New", "2002", "Bo", gross="9", imdb_score="", language="")),
        ("b.csv", 2, movie("New", "2002", "Bo", gross="9", imdb_score="", language="")),
        ("a.csv", 3, movie("First", "2003", "Cy")), ("a.csv", 4, movie("Keyless", None, "Cy")),
        ("bad.csv", 1, movie("Old", "2001", "Ann", gross="1"))])
    return rows, files


STORED = [
    {"id": 4, "movie_title": "Old", "title_year": 2001, "director_name": "Ann", "gross": 1.0, "color": "Color", "unique_key": "Old_2001.0_Ann"},
    {"id": 9, "movie_title": "Other", "gross": 3.0, "unique_key": None}, {"id": 7, "movie_title": "Apart", "unique_key": "Apart_2001.0_Ann"}]


def test_update_takes_latest_known_values_and_appends_unseen_movies(spark, feed):
    path = stored_table(spark, STORED)
    before = contents(spark, path)
    assert upkeep.update_table(spark, *feed, path).counts == {"updated": 1, "appended": 2}
    after = contents(spark, path)
    assert sorted(after) == [4, 7, 9, 10, 11] and after[7] == before[7] and after[9] == before[9]
    old, new, first = after[4], after[10], after[11]
    assert (old.gross, old.budget, old.country, old.num_voted_users, old.color) == (500.0, 0.0, "Utopia", 20, "Color")
    assert (new.movie_title, new.gross, new.imdb_score, new.language, new.country) == ("New", 9.0, 0.0, "Xish", None)
    assert first.unique_key == "First_2003.0_Cy"

    folder = movie_table.current_folder(spark, path)
    assert upkeep.update_table(spark, *feed, path).counts == {}
    assert movie_table.current_folder(spark, path) == folder and contents(spark, path) == after


def test_rebuild_forgets_what_was_stored(spark, feed):
    path = stored_table(spark, STORED)
    reader = movie_table.read_table(spark, path)
    done = upkeep.rebuild_table(spark, *feed, path)
    assert done.counts == {"loaded": 3, "rejected": 1}
    first = contents(spark, path)
    assert [(i, first[i].unique_key, first[i].gross) for i in sorted(first)] == [
        (1, "Old_2001.0_Ann", 500.0), (2, "New_2002.0_Bo", 7.0), (3, "First_2003.0_Cy", 200.0)]
    assert reader.count() == 3  # opened before, so it still reads the old rows
    upkeep.rebuild_table(spark, *feed, path)
    assert contents(spark, path) == first


def test_loads_go_on_after_a_rebuild(spark, feed):
    rows, files = feed
    base = new_workspace(spark, "t-base")
    catalog(spark, STORED).write.parquet(base)
    table = movie_table.open_table(spark, new_workspace(spark, "t-upkeep"), base)
    upkeep.rebuild_table(spark, rows.where("src_line = 1"), files, table)
    assert table.read(spark).count() == 1
    assert etl.run_etl(spark, rows, files, table, None).load.n_appended == 2
    assert sorted(r.id for r in table.read(spark).collect()) == [1, 2, 3]


def test_repair_keeps_each_movie_once(spark):
    same = {"movie_title": "Old", "title_year": 2001, "director_name": "Ann"}
    path = stored_table(spark, [
        {"id": 5, **same, "gross": 2.0, "unique_key": "Old_2001.0_Ann"}, {"id": 2, **same, "gross": 1.0, "unique_key": "Old_2001_Ann"},
        {"id": 8, **same, "unique_key": None}, {"id": 1, **same, "movie_title": "old", "unique_key": "wrong"},
        {"id": 3, **same, "title_year": None, "unique_key": "Old_2001.0_Ann"}, {"id": 4, **same, "title_year": None, "unique_key": None}])
    removed = new_workspace(spark, "t-removed")
    assert upkeep.repair_table(spark, path, removed).counts == {"rekeyed": 2, "removed": 2}
    after = contents(spark, path)
    assert {i: (r.unique_key, r.gross) for i, r in after.items()} == {
        2: ("Old_2001.0_Ann", 1.0), 1: ("old_2001.0_Ann", None), 3: ("Old_2001.0_Ann", None), 4: (None, None)}
    assert sorted((r.id, r.kept_id, r.gross) for r in spark.read.parquet(removed).collect()) == [(5, 2, 2.0), (8, 2, None)]

    folder = movie_table.current_folder(spark, path)
    assert upkeep.repair_table(spark, path, new_workspace(spark, "t-removed")).counts == {"rekeyed": 0, "removed": 0}
    assert movie_table.current_folder(spark, path) == folder


KNOWN = """
WITH known AS (
  SELECT *, (landed_at, src_file, src_line) AS place, movie_title || '_' || title_year || '.0_' || director_name AS unique_key
  FROM lines WHERE file_valid AND movie_title IS NOT NULL AND title_year IS NOT NULL AND director_name IS NOT NULL
), latest AS (
  SELECT unique_key, min(place) AS place, {latest} FROM known GROUP BY unique_key
), news AS (
  SELECT *, row_number() OVER (ORDER BY place) AS nth FROM latest WHERE {unseen}
)"""
UPDATED = KNOWN + """
SELECT id, {merged}, m.unique_key FROM movie_catalog m LEFT JOIN latest l ON m.unique_key = l.unique_key
UNION ALL SELECT (SELECT max(id) FROM movie_catalog) + nth, {filled}, unique_key FROM news"""
REBUILT = KNOWN + "SELECT nth, {filled}, unique_key FROM news"


@pytest.mark.parametrize("job", ["update", "rebuild"])
def test_whole_table_equals_sql_over_the_typed_lines(spark, small_dir, tmp_path, job):
    rows, files = tables.feed_rows(spark, small_dir), tables.feed_files(spark, small_dir)
    clean.parse_lines(rows, files).write.parquet(str(tmp_path / "lines"))
    pick = "arg_max({0}, place) FILTER ({0} IS NOT NULL) AS {0}" if job == "update" else "arg_min(struct_pack(v := {0}), place).v AS {0}"
    amounts = ("budget", "gross", "imdb_score")
    sql = (UPDATED if job == "update" else REBUILT).format(
        latest=", ".join(pick.format(c) for c in MOVIE_COLUMN_NAMES),
        unseen="unique_key NOT IN (SELECT unique_key FROM movie_catalog WHERE unique_key IS NOT NULL)" if job == "update" else "true",
        merged=", ".join(f"coalesce(l.{c}, m.{c}) AS {c}" for c in MOVIE_COLUMN_NAMES),
        filled=", ".join(f"coalesce({c}, 0.0)" if c in amounts else c for c in MOVIE_COLUMN_NAMES))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW lines AS SELECT * FROM read_parquet('{tmp_path}/lines/*.parquet')")
    con.execute(f"CREATE VIEW movie_catalog AS SELECT * FROM read_parquet('{small_dir}/movie_catalog.parquet')")
    want = con.execute(sql).fetchall()
    found = (queries.update_stored_movies if job == "update" else queries.rebuild_movie_table)(spark, small_dir)
    assert normalized(spark_rows(found)[1]) == normalized(want)


def test_history_has_a_version_per_change(spark):
    files = feed_files(spark, [("a.csv", ts(1), HEADER), ("b.csv", ts(2), HEADER), ("b2.csv", ts(2), HEADER), ("c.csv", ts(3), HEADER), ("d.csv", ts(4), HEADER)])
    rows = feed_rows(spark, [
        ("a.csv", 1, movie("Old", "2001", "Ann", gross="", country="Utopia")), ("b.csv", 1, movie("Old", "2001", "Ann", gross="5")),
        ("b2.csv", 1, movie("Old", "2001", "Ann", gross="6")), ("c.csv", 1, movie("Old", "2001", "Ann", gross="", country="NA")),
        ("d.csv", 1, movie("Old", "2001", "Ann", gross="0")), ("d.csv", 1, movie("Old", "2001", "Ann", gross="0")), ("d.csv", 2, movie("New", "2001", "Ann"))])
    lines = clean.drop_missing_keys(clean.parse_lines(rows, files))
    found = refresh.history(with_unique_key(lines)).orderBy("unique_key", "version").collect()
    days = {r.landed_at: i for i, r in enumerate(files.select("landed_at").distinct().orderBy("landed_at").collect(), 1)}
    assert [(r.unique_key[:3], r.version, days[r.valid_from], days.get(r.valid_to), r.gross, r.country) for r in found] == [
        ("New", 1, 4, None, 200.0, None), ("Old", 1, 1, 2, 0.0, "Utopia"), ("Old", 2, 2, 4, 6.0, "Utopia"), ("Old", 3, 4, None, 0.0, "Utopia")]


def test_last_version_has_the_values_an_update_stores(spark, small_dir):
    newest = queries.track_movie_history(spark, small_dir).where("valid_to IS NULL").select("unique_key", *MOVIE_COLUMN_NAMES)
    lines = with_unique_key(clean.drop_missing_keys(clean.parse_lines(
        tables.feed_rows(spark, small_dir), tables.feed_files(spark, small_dir)).where("file_valid")))
    latest = clean.fill_numeric(refresh.latest_values(lines)).select("unique_key", *MOVIE_COLUMN_NAMES)
    assert newest.count() > 0 and newest.exceptAll(latest).isEmpty() and latest.exceptAll(newest).isEmpty()


def test_withdrawn_files_leave_no_trace(spark, feed):
    rows, files = feed
    base = new_workspace(spark, "t-base")
    catalog(spark, [{**STORED[0], "unique_key": "Kept_2001.0_Ann"}]).write.parquet(base)
    table = movie_table.open_table(spark, new_workspace(spark, "t-withdraw"), base)
    etl.run_etl(spark, rows, files, table, None)
    faulty, removed = files.where("src_file = 'a.csv'"), new_workspace(spark, "t-withdrawn")
    assert upkeep.withdraw_files(spark, rows, files, table, faulty, removed).counts == {"removed": 1, "changed": 2}
    after = {r.id: (r.unique_key, r.gross) for r in table.read(spark).collect()}
    assert after == {4: ("Kept_2001.0_Ann", 1.0), 5: ("Old_2001.0_Ann", 0.0), 6: ("New_2002.0_Bo", 9.0)}
    assert [r.unique_key for r in spark.read.parquet(removed).collect()] == ["First_2003.0_Cy"]

    assert upkeep.withdraw_files(spark, rows, files, table, faulty, new_workspace(spark, "t-withdrawn")).counts == {"removed": 0, "changed": 0}
    assert etl.run_etl(spark, rows, files, table, None).load.n_appended == 0  # the withdrawn file is skipped
    assert {r.id: (r.unique_key, r.gross) for r in table.read(spark).collect()} == after


def test_withdrawal_looks_up_rows_of_withdrawn_files_only(spark, feed):
    rows, files = feed
    lines = with_unique_key(clean.clean_lines(clean.parse_lines(rows, files.where("src_file <> 'a.csv'"))))
    sent, old = {"landed_at": ts(1), "src_file": "a.csv"}, "Old_2001.0_Ann"
    stored = spark.createDataFrame([tuple({**r, **sent, **o}.get(f.name) for f in movie_table.ORIGIN_SCHEMA) for r, o in [
        ({"id": 1, "unique_key": old}, {"src_file": None}), ({"id": 2, "unique_key": old}, {"src_file": "b.csv"}),
        ({"id": 3, "unique_key": old}, {}), ({"id": 3, "unique_key": old}, {}), ({"id": 4}, {}), ({"id": 5}, {"src_file": None}),
    ]], movie_table.ORIGIN_SCHEMA)
    found = refresh.without_files(stored, spark.createDataFrame([("a.csv",)], "src_file string"), lines)
    assert sorted((r.id, r.change or "", r.src_file or "", r.movie_title or "") for r in found.collect()) == [
        (1, "", "", ""), (2, "", "b.csv", ""), (3, "changed", "b.csv", "Old"), (3, "changed", "b.csv", "Old"), (4, "removed", "a.csv", ""), (5, "", "", "")]
    assert "hashpartitioning(unique_key" not in found._jdf.queryExecution().executedPlan().toString()


def test_withdrawal_equals_a_load_of_the_remaining_files(spark, small_dir):
    files = tables.feed_files(spark, small_dir).where("source <> 'partner_upload'")
    lines = clean.clean_lines(clean.parse_lines(tables.feed_rows(spark, small_dir), files))
    table = movie_table.open_table(spark, new_workspace(spark, "t-remaining"), tables.table_path(small_dir, "movie_catalog"))
    etl.load_new_movies(spark, lines, table)
    want, found = table.read(spark).drop("id"), queries.withdraw_files(spark, small_dir).drop("id")
    assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()


def test_latest_values_by_file_number_equal_those_by_source_order(spark, feed):
    rows, files = feed
    numbered = with_position(files, ["landed_at", "src_file"], "file_number")
    lines = with_unique_key(clean.drop_missing_keys(clean.parse_lines(rows, numbered, ["file_number"]).where("file_valid")))
    short = refresh.latest_values(lines, F.struct("file_number", "src_line"))
    assert sorted(map(str, short.collect())) == sorted(map(str, refresh.latest_values(lines).collect()))
