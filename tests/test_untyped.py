"""Columns without a schema. All file contents are made up."""

import math

import pytest
from pyspark.errors import AnalysisException

from marquee.operators import quality, untyped
from marquee.sources.csv_files import read_any_csv, read_typed_csv, write_csv
from tests.builders import catalog, feed_files, feed_rows, ts

CSV = '''Movie Title,Seats, Price ,Big.Number,Note,Empty
"A, ""quoted"" one",12,1.50,9007199254740993,,NA
B,+7,1.5,9007199254740992,"two
lines",
B,NA, 2e0 ,9007199254740993,x,null
'''


@pytest.fixture
def csv_path(tmp_path):
    (tmp_path / "any.csv").write_text(CSV, encoding="utf-8")
    return str(tmp_path / "any.csv")


def test_typed_read_keeps_every_column(spark, csv_path):
    df = read_typed_csv(spark, csv_path)
    assert dict(df.dtypes) == {"movie_title": "string", "seats": "bigint", "price": "double", "big.number": "bigint", "note": "string", "empty": "double"}
    assert [tuple(r) for r in df.collect()] == [
        ('A, "quoted" one', 12, 1.5, 9007199254740993, None, None), ("B", 7, 1.5, 9007199254740992, "two\nlines", None),
        ("B", None, 2.0, 9007199254740993, "x", None)]
    with pytest.raises(AnalysisException):
        read_typed_csv(spark, csv_path + ".missing")


def test_profile_of_any_csv(spark, csv_path, tmp_path):
    found = untyped.profile_text_columns(read_any_csv(spark, csv_path))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        "Movie Title": ("text", 0, 2, 2, None, None, None), "Seats": ("number", 1, 2, 1, 9.5, 7.0, 12.0),
        " Price ": ("number", 0, 2, 2, pytest.approx(5 / 3), 1.5, 2.0),
        "Big.Number": ("number", 0, 2, 2, pytest.approx(9007199254740992.0), 9007199254740992.0, 9007199254740992.0),
        "Note": ("text", 1, 2, 1, None, None, None), "Empty": (None, 3, 0, 0, None, None, None)}
    (tmp_path / "head.csv").write_text("a,b\n")
    assert [tuple(r) for r in untyped.profile_text_columns(read_any_csv(spark, str(tmp_path / "head.csv"))).orderBy("column_name").collect()] == [
        ("a", None, 0, 0, 0, None, None, None), ("b", None, 0, 0, 0, None, None, None)]


def test_profile_reads_its_input_once(spark, csv_path):
    found = untyped.profile_text_columns(read_any_csv(spark, csv_path))
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan csv") == 1


def test_profile_of_columns_with_numbers_texts_and_gaps(spark):
    rows = [("1", "1", None, "-0"), ("1.0", "01", "", "0.0"), ("x", "1.0", "NA", None), ("x", None, None, "1e999"), ("NA", " 1 ", "null", "7"), (None, "2", "NA", "7.0")]
    found = untyped.profile_text_columns(spark.createDataFrame([*rows, rows[2]], "mixed string, numbers string, empty string, wide string"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        "mixed": ("text", 2, 3, 3, None, None, None), "numbers": ("number", 1, 2, 5, pytest.approx(7 / 6), 1.0, 2.0),
        "empty": (None, 7, 0, 0, None, None, None), "wide": ("number", 2, 3, 2, math.inf, 0.0, math.inf)}


def test_written_tables_read_back_as_text(spark, tmp_path):
    df = spark.sql("SELECT 1.10BD AS d, timestamp'2026-01-02 03:04:05.678901' AS t, ' \"x\\\\ ' AS s, CAST(NULL AS int) AS `n.o`")
    write_csv(df, str(tmp_path / "out"))
    assert [tuple(r) for r in read_any_csv(spark, str(tmp_path / "out")).collect()] == [("1.10", "2026-01-02 03:04:05.678901", ' "x\\ ', None)]


def test_each_file_gives_its_own_types(spark):
    files = feed_files(spark, [("a.csv", ts(1), ["Movie Title", " GROSS ", "extra", "gross"]), ("b.csv", ts(1), ["gross", "duration", "budget"]),
                               ("none.csv", ts(1), ["gross"])])
    rows = feed_rows(spark, [
        ("a.csv", 1, {"movie_title": "12", "gross": " 5 "}), ("a.csv", 2, {"movie_title": "x", "gross": "-7"}), ("a.csv", 2, {"movie_title": "x"}),
        ("b.csv", 1, {"gross": "1.0", "duration": "9223372036854775808", "budget": "NA"}), ("b.csv", 2, {"gross": "2", "duration": "", "budget": None})])
    found = untyped.feed_schemas(rows, files).orderBy("src_file", "position").collect()
    assert [tuple(r) for r in found] == [
        ("a.csv", 1, "movie_title", "string", 0), ("a.csv", 2, "gross", "bigint", 1), ("a.csv", 3, "extra", "double", 3), ("a.csv", 4, "gross", "bigint", 1),
        ("b.csv", 1, "gross", "double", 0), ("b.csv", 2, "duration", "double", 1), ("b.csv", 3, "budget", "double", 2), ("none.csv", 1, "gross", "double", 0)]


def test_ranges_are_a_parameter(spark):
    stored = catalog(spark, [{"id": 1, "duration": 0.0, "imdb_score": -3.0, "gross": 0.0}, {"id": 2, "duration": math.nan, "imdb_score": -3.0},
                             {"id": 3, "duration": 511.0, "aspect_ratio": 16.0, "title_year": -1}, {"id": 4}])
    found = {tuple(r) for r in quality.implausible_values(stored).collect()}
    assert found == {("duration", 0.0, 1), ("imdb_score", -3.0, 2), ("aspect_ratio", 16.0, 1), ("title_year", -1.0, 1)}
    assert [tuple(r) for r in quality.implausible_values(stored, {"duration": quality.Range(0, 400)}).collect()] == [("duration", 511.0, 1)]
