"""Plan shape: no Python evaluation, no ordered window over whole row-level inputs,
and the same results whatever the shuffle partition count."""

import os

import pytest

from marquee.plans import queries

READ_ONLY = [
    "extract_movies", "clean_movies", "dedup_first", "new_rows", "skipped_known_rows",
    "most_resent_movies", "monthly_distinct_movies", "parse_failures", "late_files",
    "rank_in_country", "top_movies_per_country", "year_running_total", "top_actor",
    "summary_stats", "profile_columns", "profile_top_values", "profile_rank_correlation",
    "serve_title_lookups", "serve_movie_lists", "key_style_conflicts", "key_variants",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_evaluation(spark, data_root, name):
    df = getattr(queries, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, node


@pytest.mark.parametrize("name", ["rank_in_country", "year_running_total", "top_movies_per_country"])
def test_unpartitioned_windows_sit_on_aggregates(spark, data_root, name):
    df = getattr(queries, name)(spark, os.path.join(data_root, "sf0.001"))
    lines = _plan(df).splitlines()
    for i, line in enumerate(lines):
        if "Window [" in line and "], [], [" in line:
            below = "\n".join(lines[i + 1:i + 8])
            assert "HashAggregate" in below, line


@pytest.mark.parametrize("name", ["rank_in_country", "dedup_first", "summary_stats", "serve_title_lookups"])
def test_results_do_not_depend_on_partition_count(spark, data_root, name):
    data = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, getattr(queries, name)(spark, data).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, getattr(queries, name)(spark, data).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
