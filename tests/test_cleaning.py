"""Header checks, typed extraction and cleaning on small made-up feeds."""

import pytest
from pyspark.sql import functions as F

from marquee.operators import clean as C
from marquee.schema import MOVIE_COLUMN_NAMES, REQUIRED_COLUMNS
from tests.builders import feed_files, feed_rows, movie, ts

FULL = list(MOVIE_COLUMN_NAMES)


def test_header_names_are_normalized(spark):
    files = feed_files(spark, [("a.csv", ts(1), [" Movie Title ", "A  B", "LANGUAGE", "title year "])])
    got = [r.column_name for r in C.header_names(files).orderBy("position").collect()]
    assert got == ["movie_title", "a__b", "language", "title year"]


def test_normalize_columns_renames_and_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "` Movie Title ` int, `A  B` int")
    assert C.normalize_columns(df).columns == ["movie_title", "a__b"]
    clash = spark.createDataFrame([(1, 2)], "`Movie Title` int, `movie_title` int")
    with pytest.raises(ValueError):
        C.normalize_columns(clash)


def test_header_check_reports_missing_and_collisions(spark):
    no_budget = [c for c in FULL if c != "budget"]
    files = feed_files(spark, [
        ("ok.csv", ts(1), FULL),
        ("optional.csv", ts(1), [c for c in FULL if c not in ("genres", "country")]),
        ("nobudget.csv", ts(1), no_budget),
        ("clash.csv", ts(1), FULL + [" Movie Title"]),
    ])
    got = {r.src_file: r for r in C.check_headers(files).collect()}
    assert got["ok.csv"].valid and got["optional.csv"].valid
    assert got["nobudget.csv"].missing_required == ["budget"] and not got["nobudget.csv"].valid
    assert got["clash.csv"].has_collision and not got["clash.csv"].valid
    assert got["ok.csv"].missing_required == []
    assert REQUIRED_COLUMNS[0] == "movie_title"


def _lines(spark, values, header=FULL):
    files = feed_files(spark, [("f.csv", ts(1), header)])
    rows = feed_rows(spark, [("f.csv", i + 1, v) for i, v in enumerate(values)])
    return C.parse_lines(rows, files)


def test_typed_parsing_of_numbers_and_tokens(spark):
    values = [
        movie("T1", "2009.0", "D", gross="NA", budget="1.234560E+07", duration=" 90 ", language="None"),
        movie("T2", "2009", "D", gross="$1,200,000", budget="12 000", duration="approx. 90", num_voted_users="7.5"),
        movie("T3", " NA ", "D", gross="-nan", imdb_score="-3", aspect_ratio="16"),
    ]
    rows = {r.movie_title: r for r in _lines(spark, values).collect()}
    assert rows["T1"].title_year == 2009 and rows["T1"].gross is None
    assert rows["T1"].budget == 12345600.0 and rows["T1"].duration == 90.0
    assert rows["T1"].language is None
    assert rows["T2"].title_year == 2009 and rows["T2"].gross is None and rows["T2"].budget is None
    assert rows["T2"].duration is None and rows["T2"].num_voted_users is None
    assert rows["T3"].title_year is None and rows["T3"].imdb_score == -3.0 and rows["T3"].aspect_ratio == 16.0


def test_text_is_kept_verbatim(spark):
    titles = ["Léon: The Professional", "千と千尋の神隠し", "Паразиты", "🚀 Starship", "Trail ", " NA "]
    values = [movie(t, "2000", "D") for t in titles]
    got = sorted(r.movie_title for r in C.clean_movies(_lines(spark, values)).collect())
    assert got == sorted(titles)


def test_column_absent_from_header_is_null(spark):
    header = [c for c in FULL if c != "genres"]
    got = _lines(spark, [movie("T", "2000", "D", genres="Drama")], header).collect()[0]
    assert got.genres is None


def test_cleaning_drops_missing_keys_and_fills_without_clamping(spark):
    values = [
        movie("Movie1", "2000", "Director1", gross="100000", budget="50000", imdb_score="7.0", content_rating="PG"),
        movie("Movie2", "2001", "Director2", gross="", budget="NA", imdb_score="-3"),
        movie(None, None, None, gross="50000", budget="20000"),
        movie("Movie4", "2003", "n/a"),
    ]
    lines = _lines(spark, values)
    clean = {r.movie_title: r for r in C.clean_movies(lines).collect()}
    assert set(clean) == {"Movie1", "Movie2"}
    assert clean["Movie2"].gross == 0.0 and clean["Movie2"].budget == 0.0
    assert clean["Movie2"].imdb_score == -3.0 and clean["Movie2"].content_rating is None
    quarantined = {r.src_line: r.missing for r in C.quarantine_missing_keys(lines).collect()}
    assert quarantined == {3: ["movie_title", "title_year", "director_name"], 4: ["director_name"]}


def test_fill_numeric_names_an_absent_column(spark):
    df = spark.createDataFrame([(1.0,)], "gross double")
    with pytest.raises(KeyError, match="budget"):
        C.fill_numeric(df)


def test_invalid_files_contribute_nothing(spark):
    files = feed_files(spark, [("good.csv", ts(1), FULL), ("bad.csv", ts(2), [c for c in FULL if c != "imdb_score"])])
    rows = feed_rows(spark, [("good.csv", 1, movie("A", "2000", "D")), ("bad.csv", 1, movie("B", "2000", "D"))])
    got = [r.movie_title for r in C.clean_movies(C.parse_lines(rows, files)).collect()]
    assert got == ["A"]


def test_parse_failures_counts_rejected_raw_values(spark):
    rows = feed_rows(spark, [
        ("f.csv", 1, movie("A", "2000", "D", budget="TBD", duration=" NA ")),
        ("f.csv", 2, movie("B", "2000.5", "D", budget="TBD", gross="NA")),
    ])
    got = {(r.column_name, r.raw_value): r.n for r in C.parse_failures(rows).collect()}
    assert got == {("budget", "TBD"): 2, ("duration", " NA "): 1, ("title_year", "2000.5"): 1}


def test_missing_token_list_is_complete():
    from marquee.schema import MISSING_TOKENS
    assert {"", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None", "<NA>",
            "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"} == set(MISSING_TOKENS)


def test_extraction_is_narrow(spark):
    lines = _lines(spark, [movie("A", "2000", "D")])
    plan = C.clean_movies(lines).select(F.col("movie_title"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
