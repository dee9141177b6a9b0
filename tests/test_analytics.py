"""Edge cases of the SQL, exploration and lookup queries on made-up rows."""

from marquee.operators import analytics as A
from marquee.operators import lookups as LK
from tests.builders import catalog


def _cat(spark, rows):
    return catalog(spark, [dict(id=i + 1, **r) for i, r in enumerate(rows)])


def test_high_rated_is_strict(spark):
    movies = _cat(spark, [{"imdb_score": 8.0}, {"imdb_score": 8.1}, {"imdb_score": None}])
    assert [r.imdb_score for r in A.high_rated(movies).collect()] == [8.1]


def test_prolific_threshold_is_strict(spark):
    rows = [{"director_name": "Five"}] * 5 + [{"director_name": "Six"}] * 6
    got = A.prolific_directors(_cat(spark, rows)).collect()
    assert [(r.director_name, r.movie_count) for r in got] == [("Six", 6)]


def test_ranks_share_and_leave_gaps(spark):
    rows = [{"country": "X", "imdb_score": s} for s in (9.0, 9.0, 8.0, None)] + [{"country": None, "imdb_score": 9.9}]
    got = sorted((r.imdb_score is None, r.imdb_score, r.rank_in_country) for r in A.rank_in_country(_cat(spark, rows)).collect())
    assert [g[2] for g in got] == [3, 1, 1, 4]
    top = A.top_movies_per_country(_cat(spark, rows), 1).collect()
    assert len(top) == 2


def test_year_totals_as_written_and_running(spark):
    rows = [{"title_year": y} for y in (2000, 2000, 2001, None)]
    written = [(r.title_year, r.movie_count, r.cume_movies) for r in A.year_totals(_cat(spark, rows)).collect()]
    running = [(r.title_year, r.movie_count, r.cume_movies) for r in A.year_running_total(_cat(spark, rows)).collect()]
    assert written == [(2000, 2, 2), (2001, 1, 1)]
    assert running == [(2000, 2, 2), (2001, 1, 3)]


def test_actor_slots_as_written_and_full_cast(spark):
    movies = _cat(spark, [{"gross": 10.0, "actor_1_name": "A", "actor_2_name": "B", "actor_3_name": "C"}])
    written = {r.actor_name: r.total_gross for r in A.actor_totals(movies).collect()}
    full = {r.actor_name: r.total_gross for r in A.actor_totals(movies, A.ACTOR_SLOTS_FULL_CAST).collect()}
    assert written == {"A": 20.0, "B": 10.0}
    assert full == {"A": 10.0, "B": 10.0, "C": 10.0}


def test_zero_duration_sorts_last(spark):
    movies = _cat(spark, [{"gross": 100.0, "duration": 0.0}, {"gross": 10.0, "duration": 5.0}])
    got = [(r.id, r.gross_per_minute) for r in A.top_gross_per_minute(movies).collect()]
    assert got == [(2, 2.0), (1, None)]


def test_list_limits(spark):
    movies = _cat(spark, [{}] * 4)
    assert A.list_movies(movies, 0).count() == 0
    assert A.list_movies(movies, -1).count() == 4
    assert [r.id for r in A.list_movies(movies, 2).collect()] == [1, 2]


def test_main_genre(spark):
    movies = _cat(spark, [{"genres": None}, {"genres": ""}, {"genres": "Drama|Crime"}, {"genres": "Music"}])
    got = [r.main_genre for r in A.with_main_genre(movies).orderBy("id").collect()]
    assert got == ["unknown", "", "Drama", "Music"]


def test_top_countries_counts_null_as_a_country(spark):
    rows = [{"country": None}] * 3 + [{"country": "B"}] * 2 + [{"country": "A"}] * 2
    got = [(r.country, r.movie_count) for r in A.top_countries(_cat(spark, rows), 2).collect()]
    assert got == [(None, 3), ("A", 2)]


def test_title_search_rules(spark):
    # Titles and search texts are made up for the test.
    movies = _cat(spark, [
        {"movie_title": "Паразиты"},
        {"movie_title": "Movie One"},
        {"movie_title": "c:\\films"},
        {"movie_title": "Café Nights"},
        {"movie_title": None},
    ])
    assert LK.title_search(movies, "паразиты").first().id == 1
    assert LK.title_search(movies, "m_vie").first().id == 2
    assert LK.title_search(movies, "c:\\f").first().id == 3
    assert LK.title_search(movies, "CAFÉ").first().id == 4
    assert LK.title_search(movies, "absent title").count() == 0
    assert LK.title_search(movies, "%").first().id == 1


def test_batch_lookups_equal_single_searches(spark):
    movies = _cat(spark, [
        {"movie_title": "The Lighthouse"}, {"movie_title": "Lighthouse Keeper"}, {"movie_title": "ab"},
        {"movie_title": "Ab"}, {"movie_title": "x"}, {"movie_title": ""}, {"movie_title": "Cafe\u0301"},
    ])
    texts = ["lighthouse", "LIGHT%KEEP", "ab", "b", "_", "__", "___", "%", "", "nothing", "a_", "e\u0301", "é", None]
    requests = spark.createDataFrame(
        [(i, "title", None, t) for i, t in enumerate(texts)],
        "request_id bigint, route string, limit_param bigint, title_param string",
    )
    got = {r.request_id: r.movie_id for r in LK.serve_title_lookups(requests, movies).collect()}
    for i, t in enumerate(texts):
        single = LK.title_search(movies, t).collect() if t is not None else []
        assert got[i] == (single[0].id if single else None), t


def test_list_requests(spark):
    movies = catalog(spark, [{"id": i} for i in (5, 9, 11, 20)])
    requests = spark.createDataFrame(
        [(1, "list", None, None), (2, "list", 0, None), (3, "list", -1, None), (4, "list", 2, None), (5, "list", 1000, None)],
        "request_id bigint, route string, limit_param bigint, title_param string",
    )
    got = {r.request_id: (r.n_returned, r.last_id) for r in LK.serve_movie_lists(requests, movies).collect()}
    assert got == {1: (4, 20), 2: (0, None), 3: (4, 20), 4: (2, 9), 5: (4, 20)}


def test_list_requests_beyond_top_k_use_positions(spark, monkeypatch):
    monkeypatch.setattr(LK, "TOP_K_LIMIT", 1)
    movies = catalog(spark, [{"id": i} for i in (5, 9, 11, 20)])
    requests = spark.createDataFrame(
        [(1, "list", 3, None), (2, "list", -1, None), (3, "list", 0, None)],
        "request_id bigint, route string, limit_param bigint, title_param string",
    )
    got = {r.request_id: (r.n_returned, r.last_id) for r in LK.serve_movie_lists(requests, movies).collect()}
    assert got == {1: (3, 11), 2: (4, 20), 3: (0, None)}


def test_common_searches_scan_titles_by_id_windows(spark, monkeypatch):
    # Titles are made up for the test; most hold the gram "the".
    monkeypatch.setattr(LK, "HEAVY_POSTINGS", 2)
    rows = [{"movie_title": f"The Film {i}"} for i in range(40)] + [{"movie_title": "Other Thing"}]
    movies = catalog(spark, [dict(id=i * 150 + 7, **r) for i, r in enumerate(rows)])
    texts = ["the", "film 3", "thing", "the film 39", "the none", "%the%"]
    requests = spark.createDataFrame(
        [(i, "title", None, t) for i, t in enumerate(texts)],
        "request_id bigint, route string, limit_param bigint, title_param string",
    )
    got = {r.request_id: r.movie_id for r in LK.serve_title_lookups(requests, movies).collect()}
    for i, t in enumerate(texts):
        single = LK.title_search(movies, t).collect()
        assert got[i] == (single[0].id if single else None), t


def test_titles_are_cut_alike_however_many_texts_are_searched(spark):
    # Titles and texts are made up; all share their beginning.
    titled = spark.createDataFrame([(i, f"the film {i:03}") for i in range(60)], "id bigint, lt string")
    cuts = [LK._places(spark.createDataFrame([(f"the film {i:03}",) for i in range(n)], "part string"), titled).count() for n in (10, 60)]
    assert cuts == [60, 60]


def test_equal_titles_are_cut_once_and_few_other_cuts_are_grouped(spark, monkeypatch):
    # Titles and texts are made up; case alone tells some titles apart.
    cuts, places = [], LK._places
    monkeypatch.setattr(LK, "_places", lambda *args: cuts.append(places(*args)) or cuts[-1])
    movies = _cat(spark, [{"movie_title": t} for t in ["The Film 1", "THE FILM 1", "the film 2"] * 20])
    texts = spark.createDataFrame([("the film 2",), ("The Film 9",), ("FILM 1",)], "text string")
    assert {r.text: r.movie_id for r in LK.resolve_titles(texts, movies).collect()} == {"the film 2": 3, "The Film 9": None, "FILM 1": 1}
    assert cuts[0].count() == 4
    parts = spark.createDataFrame([("the film 2",), ("film 1",)], "part string")
    assert sorted(r.part for r in LK._likely_parts(cuts[0], parts).collect()) == ["film 1", "the film 2"]


def test_searches_with_wildcards_inside_equal_single_searches(spark, monkeypatch):
    # Titles are made up for the test.
    movies = catalog(spark, [{"id": i * 900 + 1, "movie_title": f"The {w} House {i}"} for i, w in enumerate(["Old", "Új", "", "100%", "a.b", "夜明けの"] * 3)])
    texts = ["the%house", "THE%17", "%ú_ house%", "100%", "a_b%9", "o%z", "夜_けの%house 1", "_%", "%_e o%1%", "a.b", "house 1_%"]
    requests = spark.createDataFrame(
        [(i, "title", None, t) for i, t in enumerate(texts)], "request_id bigint, route string, limit_param bigint, title_param string")
    for heavy in (1, 10_000):
        monkeypatch.setattr(LK, "HEAVY_POSTINGS", heavy)
        got = {r.request_id: r.movie_id for r in LK.serve_title_lookups(requests, movies).collect()}
        for i, t in enumerate(texts):
            single = LK.title_search(movies, t).collect()
            assert got[i] == (single[0].id if single else None), t


def test_only_movies_that_are_found_become_records(spark):
    movies = _cat(spark, [{"movie_title": "Found"}, {"movie_title": "Never asked for"}])
    requests = spark.createDataFrame([(1, "title", "found"), (2, "title", "lost")], "request_id bigint, route string, title_param string")
    responses = LK.lookup_responses(requests, movies)
    assert {r.request_id: r.status for r in responses.collect()} == {1: 200, 2: 404}
    assert "LeftSemi" in responses._jdf.queryExecution().optimizedPlan().toString()
