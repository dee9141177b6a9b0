from collections import defaultdict

import pytest

from marquee.llm import mixing


def plain_targets(sizes, weights, most):
    """Share the total by weight; cut what exceeds the limit and share it among the rest, until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, capped = float(sum(sizes.values())), {}
    while True:
        free = [s for s in names if s not in capped]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s] + 1e-9]
        if not over:
            return capped | share
        for s in over:
            capped[s] = float(most * sizes[s])
            left -= capped[s]


@pytest.mark.parametrize("counts", [[30, 30, 30], [2, 300, 40, 1, 90, 7], [200], [1, 1, 400, 1, 1]])
def test_sources_come_near_their_targets(make_docs, counts):
    rows = [(1000 * s + i, "w " * (1 + (i * 7 + s) % 20), None if s == 3 else f"s{s}") for s, n in enumerate(counts) for i in range(n)]
    got = mixing.mix_sources(make_docs(rows)).collect()
    source = {i: s for i, _, s in rows}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        assert r.taken <= 3 * r["size"]
    want = plain_targets(sizes, (5, 2, 1), 3)
    for r in got:
        assert r.target == pytest.approx(want[source[r.doc_id]])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 20 + 1e-6  # one document at most
    assert sum(taken.values()) <= sum(sizes.values())


def test_reruns_agree_whatever_the_partitions(make_docs):
    rows = [(i, "a b c " * (i % 9), f"s{i % 4}") for i in range(200)]
    run = lambda parts: sorted(map(tuple, mixing.mix_sources(make_docs(rows, parts)).collect()))
    assert run(2) == run(7)


def test_odd_rows(make_docs):
    rows = [(1, None, "a"), (2, "", "a"), (3, " \t\n", None), (None, "x y", None), (None, "x y", None), (4, "x y z", "b")]
    got = mixing.mix_sources(make_docs(rows)).collect()
    assert len(got) == 6
    assert {r.doc_id: r["size"] for r in got if r.doc_id} == {1: 0, 2: 0, 3: 0, 4: 2}
    assert len({r.taken for r in got if r.doc_id is None}) == 1
    assert mixing.mix_sources(make_docs([])).count() == 0
    assert [r.taken for r in mixing.mix_sources(make_docs([(1, None)])).collect()] == [0]
