import re

import numpy as np
import pytest

from marquee.llm import repeats


def brute_force(rows, size):
    """Kept words per row, with every window looked up among those of smaller ids."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    first = {}
    order = [(i is None, i or 0) for i, _ in rows]
    for place, ws in zip(order, words, strict=True):
        for j in range(len(ws) - size + 1):
            key = tuple(ws[j : j + size])
            first[key] = min(first.get(key, place), place)
    out = []
    for (i, _), place, ws in zip(rows, order, words, strict=True):
        gone = {k for j in range(len(ws) - size + 1) if first[tuple(ws[j : j + size])] < place for k in range(j, j + size)}
        out.append((i, len(ws), " ".join(w for k, w in enumerate(ws) if k not in gone)))
    return out


@pytest.mark.parametrize("at_once", [50, 1_000_000])
def test_matches_brute_force(make_docs, monkeypatch, at_once):
    monkeypatch.setattr(repeats, "WORDS_AT_ONCE", at_once)
    rng = np.random.default_rng(at_once)
    passages = [list(rng.choice(["a", "b", "c", "dé"], rng.integers(10, 40))) for _ in range(12)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(rng.integers(0, 5)):
            passage = passages[rng.integers(len(passages))]
            words += passage[rng.integers(4) : len(passage) - rng.integers(4)] + [f"x{rng.integers(10**6)}"] * rng.integers(0, 3)
        rows.append((int(rng.permutation(150)[0]) * 1000 + i, " ".join(words)))
    rows += [(None, rows[5][1]), (None, rows[5][1]), (7_000_000, None), (7_000_001, ""), (7_000_002, " a\n"), (rows[9][0], rows[9][1]),
             (8_000_000, "same " * 3000), (8_000_001, "same " * 30)]
    got = repeats.remove_repeats(make_docs(rows, 4)).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[2])
    assert sorted(((r.doc_id, r.n_words, r.kept_text) for r in got), key=key) == sorted(brute_force(rows, 13), key=key)


def test_short_repeats_can_stay_and_empty_table(make_docs):
    shared = " ".join(f"w{i}" for i in range(20))
    got = repeats.remove_repeats(make_docs([(1, shared), (2, "x " + shared)]), min_words=21).collect()
    assert [r.repeats for r in got] == [[], []]
    assert repeats.remove_repeats(make_docs([])).count() == 0


def test_windows_that_differ_in_one_word_are_no_repeats(spark):
    docs = spark.range(300_000).selectExpr("id AS doc_id", "concat('a b c d e f g h i j k l w', id) AS text")
    assert repeats.remove_repeats(docs).where("size(repeats) > 0").count() == 0
