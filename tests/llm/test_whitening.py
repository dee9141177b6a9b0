import numpy as np
import pytest

from marquee.llm import characteristic, whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def make(spark, vectors):
    return spark.createDataFrame([(i, v, "x", None) for i, v in vectors], SCHEMA).repartition(3)


def test_whitened_vectors_match_a_plain_decomposition(spark):
    rng = np.random.default_rng(3)
    plain = (rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6)) * [1, 1, 1, 0.1, 5, 1] + 40).astype(np.float32)
    odd = [None, [], [1.0] * 5, [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5, [None] + [0.0] * 5]
    rows = [(i, v.tolist()) for i, v in enumerate(plain)] + [(0, plain[0].tolist()), (None, plain[1].tolist())]
    got = whitening.whiten(make(spark, rows + [(1000 + i, v) for i, v in enumerate(odd)]), components=4).collect()
    assert len(got) == 402 * 4 and {r.n for r in got} == {402}

    x = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 1024)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:4]
    want = (x - x.mean(0)) @ axes[:, order] / np.sqrt(values[order])
    exact = [sum((402 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(0), strict=True)) for row in x]
    for component in range(4):
        mine = {r.vec_id: r for r in got if r.component == component + 1}
        sign = np.sign(mine[5].whitened * want[5, component])
        for i in range(400):
            assert mine[i].whitened * sign == pytest.approx(want[i, component], abs=1e-9)
            assert int(mine[i].deviation) == exact[i]
        assert mine[5].explained == pytest.approx(values[order[component]] / values.sum(), rel=1e-9)
        assert mine[5].identity_error < 1e-9


def test_vectors_that_hardly_vary(spark):
    assert whitening.whiten(make(spark, [])).collect() == []
    assert whitening.whiten(make(spark, [(1, None), (2, [])])).collect() == []
    assert whitening.whiten(make(spark, [(1, [0.5, 1.0]), (2, [0.5, 1.0])])).collect() == []
    line = whitening.whiten(make(spark, [(1, [0.0, 0.0]), (2, [1e30, 1e30])])).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in line) == [(1, 1, 1.0), (2, 1, 1.0)]


@pytest.mark.parametrize("top", [9, 2**20, 2**39])
def test_products_are_exact(top):
    x = np.random.default_rng(top).integers(-top, top, (50, 3))
    assert whitening._gram(x).tolist() == [[sum(int(a) * int(b) for a, b in zip(x[:, i], x[:, j])) for j in range(3)] for i in range(3)]


def test_polynomial_and_roots_of_known_matrices():
    assert characteristic.characteristic_polynomial([[2, 0, 0], [0, 2, 0], [0, 0, 5]]) == [-20, 24, -9, 1]
    assert characteristic.characteristic_polynomial([[0, 0], [0, 0]]) == [0, 0, 1]
    unit = 2**characteristic.ROOT_BITS
    assert characteristic.largest_roots([-20, 24, -9, 1], 5) == [5 * unit, 2 * unit, 2 * unit]
    (root,) = characteristic.largest_roots([0, -2 * 3, 1], 5)
    assert root == 6 * unit
    rng = np.random.default_rng(1)
    a = rng.integers(-9, 9, (9, 7))
    found = characteristic.characteristic_polynomial((a.T @ a).tolist())
    assert np.allclose(np.array(found, float), np.poly((a.T @ a).astype(float))[::-1], rtol=1e-9)


def test_equal_variances_get_axes_at_right_angles():
    values, axes = characteristic.principal_axes([[3, 0, 0, 0], [0, 3, 0, 0], [0, 0, 3, 0], [0, 0, 0, 1]], 4)
    assert values.tolist() == [3, 3, 3, 1]
    assert np.abs(axes @ axes.T - np.eye(4)).max() < 1e-14
