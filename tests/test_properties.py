"""Property tests: typed parsing against a plain Python rule, and piecewise loads."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions.parse import parse_double, parse_whole
from marquee.operators import clean as C
from marquee.plans import etl
from marquee.schema import MISSING_TOKENS, MOVIE_COLUMN_NAMES
from marquee.sources import movie_table
from marquee.sources.storage import new_workspace
from tests.builders import catalog, feed_files, feed_rows, movie, ts

NUMBER = re.compile(r"\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*")


def brute_double(raw):
    if raw is None or raw in MISSING_TOKENS:
        return None
    m = NUMBER.fullmatch(raw)
    return float(m.group(1)) if m else None


def brute_whole(raw):
    v = brute_double(raw)
    if v is None or math.isinf(v) or v != math.floor(v) or abs(v) >= 9.2e18:
        return None
    text = NUMBER.fullmatch(raw).group(1)
    return int(text) if re.fullmatch(r"[+-]?\d+", text) else int(v)


raw_values = st.one_of(
    st.sampled_from(MISSING_TOKENS + [" NA ", "1.234560E+07", "2009.0", "$1,200,000", "12 000", "—", "?", "-3", ".5", "5.", "1e5", "e5", "+-1"]),
    st.text(alphabet="0123456789.eE+- x", max_size=8),
    st.none(),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(raw_values, min_size=1, max_size=30))
def test_number_reading_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = df.select(parse_double(F.col("raw")).alias("d"), parse_whole(F.col("raw")).alias("w")).collect()
    for v, row in zip(values, got):
        assert row.d == brute_double(v), v
        if not (brute_double(v) is not None and abs(brute_double(v)) > 2**53):
            assert row.w == brute_whole(v), v


FULL = list(MOVIE_COLUMN_NAMES)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    picks=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3)), min_size=1, max_size=14),
    cut=st.integers(0, 4),
)
def test_loading_in_pieces_equals_loading_whole(spark, picks, cut):
    # Movies and files are made up for the test; files land one hour apart.
    names = [f"f{i}.csv" for i in range(4)]
    files = feed_files(spark, [(n, ts(1, i), FULL) for i, n in enumerate(names)])
    lines = [(names[f], i + 1, movie(f"M{m}", "2000", "D", num_voted_users=str(i))) for i, (m, f) in enumerate(picks)]
    rows = feed_rows(spark, lines)
    stored = catalog(spark, [{"id": 10, "unique_key": "M0_2000.0_D"}])

    whole = new_workspace(spark, "p-whole")
    movie_table.create_table(spark, whole, stored)
    etl.run_etl(spark, rows, files, whole, None)

    pieces = new_workspace(spark, "p-pieces")
    movie_table.create_table(spark, pieces, stored)
    early, late = names[:cut], names[cut:]
    for part in (early, late):
        if part:
            part_files = files.where(F.col("src_file").isin(part))
            part_rows = rows.where(F.col("src_file").isin(part))
            etl.run_etl(spark, part_rows, part_files, pieces, None)

    def content(path):
        return sorted((r.id, r.unique_key, r.num_voted_users) for r in movie_table.read_table(spark, path).collect())

    assert content(whole) == content(pieces)
    lines_typed = C.clean_lines(C.parse_lines(rows, files))
    assert len(content(whole)) == 1 + lines_typed.where(F.col("movie_title") != "M0").select("movie_title").distinct().count()


def brute_like_first(titles, text):
    """Lowest id whose lower-cased title contains the lower-cased text as a LIKE pattern."""
    if text is None:
        return None
    parts = []
    for ch in text.lower():
        parts.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    pattern = re.compile("".join(parts), re.DOTALL)
    hits = [i for i, t in titles if t is not None and pattern.search(t.lower())]
    return min(hits) if hits else None


TITLES = [(3, "The Lighthouse"), (5, "Été \\ Nights"), (8, "ЖАР птица"), (9, "a_b%c"), (12, None),
          (15, "the end"), (21, ""), (30, "Lighthouse Keeper"), (31, "x")]
search_texts = st.one_of(
    st.none(),
    st.text(alphabet="theLIGHousé%_\\жЖa bc", max_size=7),
    st.sampled_from(["", "%", "_", "__", "a\\_b", "%c", "light%keep", "ЖАР"]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(search_texts, min_size=1, max_size=12), heavy=st.sampled_from([0, 10_000]))
def test_batch_title_lookups_match_brute_force(spark, texts, heavy):
    # Titles and search texts are made up for the test.
    from marquee.operators import lookups as LK

    movies = catalog(spark, [{"id": i, "movie_title": t} for i, t in TITLES])
    requests = spark.createDataFrame(
        [(i, "title", None, t) for i, t in enumerate(texts)],
        "request_id bigint, route string, limit_param bigint, title_param string",
    )
    before = LK.HEAVY_POSTINGS
    LK.HEAVY_POSTINGS = heavy
    try:
        got = {r.request_id: r.movie_id for r in LK.serve_title_lookups(requests, movies).collect()}
    finally:
        LK.HEAVY_POSTINGS = before
    for i, t in enumerate(texts):
        assert got[i] == brute_like_first(TITLES, t), t


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    lines=st.lists(
        st.tuples(st.integers(0, 2), st.integers(1, 4), st.integers(0, 4), st.integers(0, 99)),
        min_size=1, max_size=16,
    ),
    hours=st.lists(st.integers(0, 2), min_size=3, max_size=3),
    stored_movies=st.sets(st.integers(0, 4), max_size=2),
)
def test_appended_rows_match_a_plain_simulation(spark, lines, hours, stored_movies):
    # Files, movies and vote counts are made up; files may land at the same hour.
    # A line logged twice is an exact copy, as the landing table promises.
    from marquee.operators.load import rows_to_append

    first_seen = {}
    for f, line, m, v in lines:
        first_seen.setdefault((f, line), (m, v))
    lines = [(f, line, *first_seen[(f, line)]) for f, line, _, _ in lines]

    names = ["c.csv", "a.csv", "b.csv"]
    files = feed_files(spark, [(n, ts(1, h), FULL) for n, h in zip(names, hours)])
    rows = feed_rows(spark, [
        (names[f], line, movie(f"M{m}", "2000", "D", num_voted_users=str(v))) for f, line, m, v in lines
    ])
    stored = catalog(spark, [{"id": 100 + m, "unique_key": f"M{m}_2000.0_D"} for m in stored_movies])
    clean = C.clean_lines(C.parse_lines(rows, files))
    got = sorted((r.id, r.unique_key, r.num_voted_users) for r in rows_to_append(clean, stored).collect())

    order = sorted(
        ((hours[f], names[f], line, m, v) for f, line, m, v in lines),
        key=lambda t: (t[0], t[1], t[2]),
    )
    seen, expected = set(f"M{m}_2000.0_D" for m in stored_movies), []
    next_id = max([100 + m for m in stored_movies], default=0) + 1
    first = {}
    for h, n, line, m, v in order:
        first.setdefault(f"M{m}_2000.0_D", (h, n, line, v))
    for key, (h, n, line, v) in sorted(first.items(), key=lambda kv: kv[1][:3]):
        if key in seen:
            continue
        expected.append((next_id, key, v))
        next_id += 1
    assert got == sorted(expected)
