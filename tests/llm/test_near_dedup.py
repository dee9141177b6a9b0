import itertools
import re

import numpy as np

from marquee.llm import near_dedup
from marquee.llm.components import connected_components


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def smallest_reachable(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def near_texts(seed, groups=25, copies=8):
    rng = np.random.default_rng(seed)
    vocabulary = [f"w{i}" for i in range(4000)]
    texts = []
    for _ in range(groups):
        base = list(rng.choice(vocabulary, rng.integers(3, 120)))
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.integers(0, 1 + len(words) // 15)):
                words[rng.integers(len(words))] = str(rng.choice(vocabulary))
            texts.append(" ".join(words))
    return texts


def test_components_equal_brute_force(make_docs):
    for size in (2, 5):
        rows = [*enumerate(near_texts(size)), (900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, "É one"), (906, "é one")]
        sets = {i: shingles(t, size) for i, t in rows}
        linked = [(a, b) for a, b in itertools.combinations(sets, 2)
                  if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        want = smallest_reachable(sets, linked)
        got = near_dedup.near_duplicates(make_docs(rows, 4), shingle_words=size).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), want[i], want[i] == i) for i in sets}


def test_near_copies_among_many_texts_with_one_template(make_docs):
    rng = np.random.default_rng(4)
    template = [f"t{i}" for i in range(150)]
    rows = []
    for i in range(600):
        own = [f"own{i}x{j}" for j in range(22)]
        rows.append((i, " ".join(template + own)))
        if i % 5 == 0:
            own[rng.integers(22)] = "changed"
            rows.append((10_000 + i, " ".join(template + own)))
    want = {i: i % 10_000 for i, _ in rows}
    got = near_dedup.near_duplicates(make_docs(rows), shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == want


def test_one_of_repeated_rows_stays(make_docs):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "x y z"), (2, None), (2, None), (3, "q " * 60_000)]
    got = near_dedup.near_duplicates(make_docs(rows)).collect()
    assert len(got) == 7 and sum(r.kept for r in got) == 5
    assert near_dedup.near_duplicates(make_docs([])).count() == 0


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 50), (-7, 100), (60, 60)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: -7, 50: -7, -7: -7}


def test_few_pairs_are_confirmed_among_texts_with_one_template(make_docs, monkeypatch):
    """Four times the documents may not bring much more than four times the pairs, and no link is lost."""
    listed, all_pairs = [], near_dedup._pairs_apart
    monkeypatch.setattr(near_dedup, "_pairs_apart", lambda *args: listed.append(all_pairs(*args)) or listed[-1])
    rng = np.random.default_rng(8)
    template, drawn = [f"t{i}" for i in range(150)], [f"d{i}" for i in range(40)]
    rows = [(i, " ".join([*template, *rng.choice(drawn, 24)])) for i in range(1000)]
    for n in (250, 1000):
        sets = {i: shingles(t, 2) for i, t in rows[:n]}
        linked = [(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        got = near_dedup.near_duplicates(make_docs(rows[:n]), shingle_words=2, together=2).collect()
        assert {r.doc_id: r.component_id for r in got} == smallest_reachable(sets, linked)
    few, many = (pairs.count() for pairs in listed)
    assert many < 6 * few


def test_null_ids_come_last_and_clashing_columns_stay(make_docs):
    docs = make_docs([(None, "a b c"), (7, "A b c"), (None, "d")]).withColumnsRenamed({"score": "key", "size": "row"})
    got = near_dedup.keep_one_of_each(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text, r.key) for r in got.collect()) == [(0, "d", "x"), (7, "A b c", "x")]
