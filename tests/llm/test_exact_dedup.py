import hashlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import exact_dedup


@given(st.lists(st.integers(0, 2**64 - 1), max_size=60, unique=True))
@settings(max_examples=200, deadline=None)
def test_codes_round_trip(values):
    values = np.array(sorted(values), np.uint64)
    assert exact_dedup.decode(exact_dedup.encode(values)).tolist() == values.tolist()


def test_code_of_evenly_spread_values_is_short():
    values = np.sort(np.random.default_rng(1).integers(0, 2**64, 100_000, dtype=np.uint64))
    assert len(exact_dedup.encode(values)) < 0.8 * values.nbytes


def test_matches_grouping_by_text(make_docs):
    rng = np.random.default_rng(5)
    rows = [(i, f"text {rng.integers(60)}") for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, " "), (None, "text 1"), (None, "alone"), (1003, "é" * 50_000)]
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(make_docs(rows)).collect() if r.doc_id is not None}
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    assert len(got) == len(rows) - 2
    for i, text in rows:
        if i is None:
            continue
        ids = groups[text or ""]
        keep = max(x for x in ids if x is not None)
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(ids), i == keep)
        assert got[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_one_of_repeated_rows_stays(make_docs):
    got = exact_dedup.exact_duplicates(make_docs([(1, "a"), (1, "a"), (1, "a"), (None, "b"), (None, "b")])).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in got) == [(0, False), (0, True), (1, False), (1, False), (1, True)]


def test_empty_table(make_docs):
    assert exact_dedup.exact_duplicates(make_docs([])).count() == 0


def test_several_owners_agree_with_one(spark, make_docs, monkeypatch):
    monkeypatch.setattr(exact_dedup, "PRINTS_PER_OWNER", 40)
    prints = spark.createDataFrame([((i * 0x9E3779B97F4A7C15 % 2**64) - 2**63,) for j in (1, 2) for i in range(0, 300, j)], "p long")
    got = {r[0] for r in exact_dedup.repeated_fingerprints(prints).collect()}
    assert got == {(i * 0x9E3779B97F4A7C15 % 2**64) - 2**63 for i in range(0, 300, 2)}
