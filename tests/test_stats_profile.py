"""Statistics and profiling: exact values on tiny inputs, bounds for the approximate ones."""

import math

from pyspark.sql import functions as F

from marquee.operators import profile as P
from marquee.operators import stats as S
from marquee.plans import queries
from marquee.schema import MOVIE_COLUMN_NAMES, NUMERIC_COLUMNS, TEXT_COLUMNS


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = S.summary_stats(df, ["x"]).first()
    assert (r["count"], r.p25, r.p50, r.p75, r["min"], r["max"]) == (4, 1.75, 2.5, 4.75, 1.0, 10.0)


def test_single_value_and_empty_column(spark):
    df = spark.createDataFrame([(5.0, None)], "x double, y double")
    got = {r.column_name: r for r in S.summary_stats(df, ["x", "y"]).collect()}
    assert got["x"].std is None and got["x"].p25 == 5.0 and got["x"].p75 == 5.0
    assert got["y"]["count"] == 0 and got["y"].mean is None and got["y"].p50 is None


def test_pairwise_pearson(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 4.0), (2.0, 5.0, 4.0), (3.0, 6.0, 4.0), (None, 50.0, 4.0), (9.0, None, 4.0)], "a double, b double, c double"
    )
    got = {(r.col_a, r.col_b): r.corr for r in S.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert math.isclose(got[("a", "b")], 0.960769, abs_tol=1e-6)
    assert got[("a", "b")] == got[("b", "a")]
    assert got[("a", "c")] is None and got[("c", "c")] is None
    assert math.isclose(got[("a", "a")], 1.0)


def test_spearman_uses_mean_ranks(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 2.0), (4.0, 3.0)], "a double, b double")
    got = {(r.col_a, r.col_b): r.spearman for r in S.rank_correlation(df, ["a", "b"]).collect()}
    ra, rb = [1, 2, 3, 4], [1.5, 1.5, 3, 4]
    ma, mb = sum(ra) / 4, sum(rb) / 4
    cov = sum((x - ma) * (y - mb) for x, y in zip(ra, rb))
    expected = cov / math.sqrt(sum((x - ma) ** 2 for x in ra) * sum((y - mb) ** 2 for y in rb))
    assert math.isclose(got[("a", "b")], expected)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0, 3.0), (5.0, 3.0), (10.0, 3.0), (9.99, None)], "x double, c double")
    got = {(r.column_name, r.bin): r.n for r in P.profile_histogram(df, ["x", "c"]).collect()}
    assert got == {("x", 1): 1, ("x", 6): 1, ("x", 10): 2, ("c", 1): 3}


def test_overview_counts_duplicates_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "x int, y string")
    r = P.profile_overview(df, ["x", "y"]).first()
    assert (r.n_rows, r.n_columns, r.missing_cells, r.duplicate_rows) == (3, 2, 2, 1)


def test_alerts(spark):
    df = spark.createDataFrame([(1, 0.0, "k", None), (1, 0.0, "j", None), (1, 2.0, "i", 1.0)], "c int, z double, u string, m double")
    got = {(r.column_name, r.alert) for r in P.profile_alerts(df, ["c", "z", "u", "m"], ["c", "z", "m"]).collect()}
    assert got == {("c", "constant"), ("u", "unique"), ("m", "missing"), ("m", "constant"), ("z", "zeros")}


def test_missing_patterns(spark):
    df = spark.createDataFrame([(None, None), (1, None), (1, 2)], "a int, b int")
    got = {r.missing_columns: r.n for r in P.profile_missing_patterns(df, ["a", "b"]).collect()}
    assert got == {"a,b": 1, "b": 1, "": 1}


def test_text_lengths_in_code_points(spark):
    df = spark.createDataFrame([("🚀",), ("é",), ("abc",), (None,)], "t string")
    r = P.profile_text(df, ["t"]).first()
    assert (r.min_len, r.max_len, r.n_non_ascii) == (1, 3, 2)


def test_approximate_reports_stay_within_bounds(spark, small_dir):
    movies = queries.catalog_scan(spark, small_dir)
    exact = {r.column_name: r for r in P.profile_columns(movies, MOVIE_COLUMN_NAMES).collect()}
    for r in P.profile_columns_approx(movies, MOVIE_COLUMN_NAMES).collect():
        e = exact[r.column_name].n_distinct
        assert r.n_missing == exact[r.column_name].n_missing
        assert (r.n_distinct_approx == 0) == (e == 0)
        assert abs(r.n_distinct_approx - e) <= 0.05 * e

    cols = ["id", *NUMERIC_COLUMNS]
    approx = {r.column_name: r for r in S.summary_stats_approx(movies, cols).collect()}
    for c in cols:
        values = sorted(v[0] for v in movies.select(F.col(c).cast("double")).collect() if v[0] is not None)
        n = len(values)
        for q, got in ((0.25, approx[c].p25), (0.5, approx[c].p50), (0.75, approx[c].p75)):
            below = sum(1 for v in values if v < got)
            at_or_below = sum(1 for v in values if v <= got)
            assert got in values and below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n

    top = P.profile_top_values(movies, TEXT_COLUMNS, k=10_000_000).collect()
    counts = {}
    for r in top:
        counts.setdefault(r.column_name, {})[r.value] = r.n
    for r in P.profile_top_values_approx(movies, TEXT_COLUMNS).collect():
        true = counts[r.column_name][r.value]
        total = sum(counts[r.column_name].values())
        assert abs(r.n_approx - true) <= 0.01 * total
    for c, vals in counts.items():
        total = sum(vals.values())
        kth = sorted(vals.values(), reverse=True)[min(9, len(vals) - 1)]
        reported = {r.value for r in P.profile_top_values_approx(movies, [c]).collect()}
        for v, n in vals.items():
            if n > kth + 0.02 * total:
                assert v in reported


def test_shared_value_counts_give_the_same_profile(spark):
    df = spark.createDataFrame([("é", None), ("é", None), ("abc", None), (None, None)], "a string, b string")
    cols = ["a", "b"]
    counts = P.value_counts(df, cols)
    for alone, shared in (
        (P.profile_columns(df, cols), P.profile_columns(df, cols, counts)),
        (P.profile_top_values(df, cols), P.profile_top_values(df, cols, counts=counts)),
        (P.profile_text(df, cols), P.profile_text(df, cols, counts)),
    ):
        assert sorted(map(str, shared.collect())) == sorted(map(str, alone.collect())) != []
