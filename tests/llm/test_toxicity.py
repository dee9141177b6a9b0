"""The words that mark toxic texts here are made up for the tests."""

import itertools

import numpy as np
import pytest

from marquee.llm import toxicity


def brute_force(scores, moves):
    """Marginals of state 1 by summing over all state paths."""
    total, ones = 0.0, np.zeros(len(scores))
    for path in itertools.product((0, 1), repeat=len(scores)):
        weight = np.exp(sum(moves[2 * a + b] + b * s for a, b, s in zip((0, *path), path, scores, strict=False)))
        total += weight
        ones += weight * np.array(path)
    return ones / total


def test_marginals_equal_path_sums(monkeypatch):
    monkeypatch.setattr(toxicity, "CHUNK", 3)
    rng = np.random.default_rng(2)
    lengths = [4, 0, 1, 9, 3, 0, 7]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    scores, moves = rng.normal(0, 2, bounds[-1]), rng.normal(0, 1, 4)
    got, joint = toxicity.marginals(scores, bounds, moves)
    for a, b in itertools.pairwise(bounds):
        if b > a:
            assert got[a:b] == pytest.approx(brute_force(scores[a:b], moves))
    assert joint.sum(0) == pytest.approx(np.ones(len(scores)))


def corpus(n, seed):
    rng = np.random.default_rng(seed)
    common = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]
    bad, rows = ["zorgle", "quixnak", "vompish"], []
    for i in range(n):
        words = list(rng.choice(common, rng.integers(5, 80)))
        if i % 5 == 0:
            for w in rng.choice(bad, rng.integers(1, 4)):
                words.insert(rng.integers(len(words)), w + str(rng.choice(["", ".", "ly", "ness"])))
        rows.append((i, " ".join(words)))
    return rows


def test_held_out_documents_and_spans(spark, make_docs):
    docs = make_docs(corpus(600, 3))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (9999, 1), (3, None)], "doc_id long, toxic int")
    tagger = toxicity.fit_from_labels(docs, labels)
    got = toxicity.tag_documents(docs, tagger).where("doc_id >= 400").collect()
    right = [(r.toxicity >= 0.7) == (r.doc_id % 5 == 0) for r in got]
    assert np.mean(right) > 0.97
    for r in got:
        assert all(r.text[s.start : s.end].startswith(("zorgle", "quixnak", "vompish")) for s in r.toxic_spans)
    long_clean = " ".join(t for i, t in corpus(600, 3) if i % 5) * 10
    odd = toxicity.tag_documents(make_docs([(1, None), (2, ""), (3, long_clean), (None, "zorgle"), (3, "zorgle")]), tagger).collect()
    assert sorted((r.doc_id or 0, r.toxicity >= 0.7) for r in odd) == [(0, True), (1, False), (2, False), (3, False), (3, True)]
    assert set(odd[0].asDict()) == {*docs.columns, "toxicity", "toxic_spans"}


def test_without_labels_nothing_is_toxic(spark, make_docs):
    docs = make_docs([(1, "a b"), (2, None)])
    tagger = toxicity.fit_from_labels(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert tagger is None
    assert [r.toxicity for r in toxicity.tag_documents(docs, tagger).collect()] == [0.0, 0.0]
    assert toxicity.tag_documents(make_docs([]), tagger).count() == 0
