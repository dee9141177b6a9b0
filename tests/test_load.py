"""Keys, first-occurrence dedup, dense ids and the insert-only load."""

from pyspark.sql import functions as F

from marquee.operators import clean as C
from marquee.operators import load as L
from marquee.operators.positions import with_position
from marquee.plans import etl
from marquee.schema import MOVIE_COLUMN_NAMES
from marquee.sources import movie_table
from marquee.sources.storage import new_workspace
from tests.builders import catalog, feed_files, feed_rows, movie, ts

FULL = list(MOVIE_COLUMN_NAMES)


def test_unique_key_styles(spark):
    df = spark.createDataFrame(
        [("Movie1", 2000, "Director1"), (None, None, None), ("A_B ", 2009, " d")],
        "movie_title string, title_year bigint, director_name string",
    )
    got = [r.unique_key for r in L.with_unique_key(df).collect()]
    assert got == ["Movie1_2000.0_Director1", "None_nan_None", "A_B _2009.0_ d"]
    assert L.with_unique_key(df, "int").first().unique_key == "Movie1_2000_Director1"


def test_positions_match_brute_force(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5003).repartition(13)
    got = {r.k: r.position for r in with_position(df, ["k"]).collect()}
    expected = {k: i + 1 for i, k in enumerate(sorted(got))}
    assert got == expected


def _feed(spark):
    files = feed_files(spark, [("late.csv", ts(3), FULL), ("early.csv", ts(1), FULL), ("tie.csv", ts(1), FULL)])
    rows = feed_rows(spark, [
        ("early.csv", 2, movie("A", "2000", "D", num_voted_users="10")),
        ("early.csv", 1, movie("B", "2001", "D", num_voted_users="5")),
        ("tie.csv", 1, movie("A", "2000", "D", num_voted_users="99")),
        ("late.csv", 1, movie("A", "2000", "D", num_voted_users="500")),
        ("late.csv", 2, movie("C", "2002", "D")),
        ("late.csv", 2, movie("C", "2002", "D")),
        ("late.csv", 3, movie("Known", "1999", "D")),
    ])
    return files, rows


def test_first_row_in_source_order_wins(spark):
    files, rows = _feed(spark)
    keyed = L.with_unique_key(C.clean_lines(C.parse_lines(rows, files)))
    got = {r.unique_key: (r.src_file, r.src_line, r.num_voted_users) for r in L.dedup_first(keyed).collect()}
    assert got["A_2000.0_D"] == ("early.csv", 2, 10)
    assert got["B_2001.0_D"] == ("early.csv", 1, 5)


def test_load_appends_unseen_keys_once_with_rising_ids(spark):
    files, rows = _feed(spark)
    table = new_workspace(spark, "test-load")
    stored = catalog(spark, [
        {"id": 7, "movie_title": "Known", "title_year": 1999, "director_name": "D", "unique_key": "Known_1999.0_D"},
        {"id": 3, "movie_title": "Known", "title_year": 1999, "director_name": "D", "unique_key": "Known_1999_D"},
    ])
    movie_table.create_table(spark, table, stored)
    clean = C.clean_lines(C.parse_lines(rows, files))
    first = etl.load_new_movies(spark, clean, table)
    got = [(r.id, r.unique_key) for r in first.appended.orderBy("id").collect()]
    assert first.n_appended == 3
    assert got == [(8, "B_2001.0_D"), (9, "A_2000.0_D"), (10, "C_2002.0_D")]
    again = etl.load_new_movies(spark, clean, table)
    assert again.n_appended == 0
    assert movie_table.read_table(spark, table).count() == 5
    replay = etl.load_new_movies(spark, clean, table, load_id=_load_id(spark, table))
    assert not replay.committed and movie_table.read_table(spark, table).count() == 5


def test_rerunning_a_day_loads_files_that_landed_after_its_first_run(spark):
    header = ["movie_title", "title_year", "director_name", "budget", "gross", "imdb_score"]
    files = feed_files(spark, [("morning.csv", ts(1, 8), header), ("evening.csv", ts(1, 20), header), ("next.csv", ts(2), header)])
    rows = feed_rows(spark, [
        ("morning.csv", 1, movie("A", "2000", "D")), ("evening.csv", 1, movie("A", "2000", "D")),
        ("evening.csv", 2, movie("B", "2001", "D")), ("next.csv", 1, movie("C", "2002", "D"))])
    table = new_workspace(spark, "test-refresh-day")
    movie_table.create_table(spark, table)
    landed = files.where("src_file = 'morning.csv'")
    assert etl.refresh_day(spark, rows, landed, table, "2026-01-01").load.n_appended == 1
    assert etl.refresh_day(spark, rows, files, table, "2026-01-01").load.n_appended == 1
    assert etl.refresh_day(spark, rows, files, table, "2026-01-01").load.n_appended == 0
    assert etl.refresh_day(spark, rows, files, table, "2026-01-02").load.n_appended == 1
    stored = movie_table.read_table(spark, table).orderBy("id").collect()
    assert [r.unique_key for r in stored] == ["A_2000.0_D", "B_2001.0_D", "C_2002.0_D"]


def test_a_run_records_the_files_it_rejects(spark):
    header = ["movie_title", "title_year", "director_name", "budget", "gross", "imdb_score"]
    files = feed_files(spark, [("good.csv", ts(1), header), ("no_score.csv", ts(1), header[:-1])])
    rows = feed_rows(spark, [("good.csv", 1, movie("A", "2000", "D")), ("no_score.csv", 1, movie("B", "2001", "D"))])
    path, table = new_workspace(spark, "test-rejected"), new_workspace(spark, "test-rejecting-run")
    movie_table.create_table(spark, table)
    result = etl.run_etl(spark, rows, files, table, None, rejected_path=path)
    assert [r.src_file for r in spark.read.parquet(path).collect()] == ["no_score.csv"]
    assert result.load.n_appended == 1


def _load_id(spark, table):
    loads = [d for d in movie_table.committed_loads(spark, table) if d != "load-initial"]
    return loads[0][len("load-"):]


def test_known_rows_and_new_rows_partition_the_batch(spark):
    files, rows = _feed(spark)
    keyed = L.with_unique_key(C.clean_lines(C.parse_lines(rows, files)))
    stored = catalog(spark, [{"id": 1, "unique_key": "A_2000.0_D"}, {"id": 2, "unique_key": None}])
    known = L.known_rows(keyed, stored).collect()
    new = L.new_rows(keyed, stored).collect()
    assert len(known) + len(new) == keyed.count()
    assert {r.stored_id for r in known} == {1}


def test_year_styles_give_two_keys(spark):
    df = spark.createDataFrame([("M", 2009, "D")], "movie_title string, title_year bigint, director_name string")
    a = L.with_unique_key(df, "float").first().unique_key
    b = L.with_unique_key(df, "int").first().unique_key
    assert a != b
