"""Queries without reference SQL: JSON exports round-trip to the stored rows, and
the monthly distinct estimate stays within its bound of the exact count."""

import json
import math

from pyspark.sql import functions as F

from marquee.functions.keys import utc_month
from marquee.plans import queries
from marquee.schema import STORED_COLUMN_NAMES
from marquee.sources import tables


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-12)
    return a == b


def test_json_records_round_trip(spark, small_dir):
    records = {r.id: json.loads(r.record) for r in queries.export_json_records(spark, small_dir).collect()}
    stored = queries.catalog_scan(spark, small_dir).collect()
    assert len(records) == len(stored)
    for row in stored:
        rec = records[row.id]
        assert list(rec) == STORED_COLUMN_NAMES
        for c in STORED_COLUMN_NAMES:
            assert _same(rec[c], row[c]), (row.id, c)


def test_lookup_responses_match_served_ids(spark, small_dir):
    served = {r.request_id: r.movie_id for r in queries.serve_title_lookups(spark, small_dir).collect()}
    stored = {r.id: r for r in queries.catalog_scan(spark, small_dir).collect()}
    responses = queries.export_lookup_responses(spark, small_dir).collect()
    assert {r.request_id for r in responses} == set(served)
    for r in responses:
        body = json.loads(r.body)
        if served[r.request_id] is None:
            assert (r.status, body) == (404, {"detail": "Movie not found."})
        else:
            assert r.status == 200 and body["id"] == served[r.request_id]
            row = stored[body["id"]]
            assert all(_same(body[c], row[c]) for c in STORED_COLUMN_NAMES)


def test_monthly_distinct_estimate_within_two_percent(spark, small_dir):
    got = {r.landing_month: r for r in queries.monthly_distinct_movies(spark, small_dir).collect()}
    keyed = queries.with_unique_key(spark, small_dir).join(
        tables.feed_files(spark, small_dir).select("src_file", "landed_at"), "src_file"
    )
    exact = keyed.groupBy(utc_month(F.col("landed_at")).alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("unique_key").alias("d")
    ).collect()
    assert len(exact) == len(got)
    for e in exact:
        g = got[e.m]
        assert g.n_lines == e.n
        assert abs(g.n_movies_approx - e.d) <= 0.02 * e.d
