"""Principal axes of an integer covariance matrix by its exact characteristic polynomial.

The polynomial is found modulo many primes, from the matrix in Hessenberg form,
and put together by the Chinese remainder theorem. All of its roots are real, so
the sign changes of its coefficients, once moved to a point, count the roots
beyond that point exactly; halving intervals isolates each root to any precision.
An axis spans the null space of the matrix less its root, found by inverse
iteration in long decimals. The matrix has one row per dimension, whatever the
number of vectors behind it.
"""

from __future__ import annotations

from decimal import Decimal, localcontext
from functools import reduce
from math import prod

import numpy as np

#: Binary places to which roots are isolated, and decimal digits in which axes are found.
ROOT_BITS, DIGITS = 128, 90


def _is_prime(n: int) -> bool:
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):  # these decide every number below 3.2e9
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_beyond(bound: int) -> list[int]:
    """The largest 31-bit primes whose product exceeds `bound`."""
    found, product, n = [], 1, 2**31 - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def _hessenberg(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Similar matrices without entries below the first subdiagonal, one for each prime."""
    each, size = np.arange(len(p)), a.shape[1]
    mod = p[:, None, None]
    for k in range(1, size - 1):
        pivot = k + (a[:, k:, k - 1] != 0).argmax(1)
        a[each, k], a[each, pivot] = a[each, pivot], a[each, k]
        a[each, :, k], a[each, :, pivot] = a[each, :, pivot], a[each, :, k]
        inverse = np.array([pow(int(x), -1, int(q)) if x else 0 for x, q in zip(a[:, k, k - 1], p, strict=True)], np.int64)
        factors = a[:, k + 1 :, k - 1] * inverse[:, None] % p[:, None]
        a[:, k + 1 :] = (a[:, k + 1 :] - factors[:, :, None] * a[:, None, k] % mod) % mod
        a[:, :, k] = (a[:, :, k] + (a[:, :, k + 1 :] * factors[:, None] % mod).sum(2)) % p[:, None]
    return a


def characteristic_polynomial(matrix: list[list[int]]) -> list[int]:
    """Exact coefficients of det(x - matrix), constant first, for a symmetric matrix without negative roots."""
    size = len(matrix)
    largest = (1 + sum(matrix[i][i] for i in range(size)) // size + 1) ** size
    primes = primes_beyond(2 * largest)
    p = np.array(primes, np.int64)
    h = _hessenberg(np.array([[[x % q for x in row] for row in matrix] for q in primes], np.int64), p)
    minors = np.zeros((len(p), size + 1, size + 1), np.int64)  # polynomials of the leading blocks
    minors[:, 0, 0] = 1
    below = np.ones((len(p), 0), np.int64)  # products of subdiagonal entries down to the current row
    for k in range(size):
        if k:
            below = np.concatenate([below, np.ones((len(p), 1), np.int64)], 1) * h[:, k, k - 1, None] % p[:, None]
        weights = np.concatenate([below * h[:, :k, k] % p[:, None], h[:, k, k, None]], 1)
        minors[:, k + 1, 1:] = minors[:, k, :-1]
        minors[:, k + 1] -= (minors[:, : k + 1] * weights[:, :, None] % p[:, None, None]).sum(1)
        minors[:, k + 1] %= p[:, None]
    product = prod(primes)
    units = [product // q * pow(product // q, -1, q) for q in primes]
    found = [sum(int(r) * u for r, u in zip(minors[:, size, i], units, strict=True)) % product for i in range(size + 1)]
    return [c - product if c > product // 2 else c for c in found]


def roots_beyond(polynomial: list[int], point: int) -> int:
    """How many roots exceed `point`, for a polynomial with only real roots."""
    moved = list(polynomial)
    for i in range(len(moved) - 1):
        for j in range(len(moved) - 2, i - 1, -1):
            moved[j] += point * moved[j + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The `count` largest positive roots times 2**ROOT_BITS, rounded up, repeated as often as they occur."""
    size = len(polynomial) - 1
    scaled = [c << ROOT_BITS * (size - i) for i, c in enumerate(polynomial)]
    count, found, high = min(count, roots_beyond(scaled, 0)), [], 2
    while roots_beyond(scaled, high):
        high *= high
    for nth in range(1, count + 1):
        low, top, alone = 0, found[-1] if found else high, False
        while top - low > 1:
            middle = (low + top) // 2
            if alone:  # between its neighbours, a root is where the sign changes
                value = reduce(lambda total, c: total * middle + c, reversed(scaled), 0)
                below = value * (-1) ** (nth - 1) < 0
            else:
                below = roots_beyond(scaled, middle) >= nth
            low, top = (middle, top) if below else (low, middle)
            alone = alone or roots_beyond(scaled, low) == nth and roots_beyond(scaled, top) == nth - 1
        found.append(top)
    return found


def _solver(matrix: list[list[Decimal]]):
    """Solve for many right-hand sides by elimination with row exchange; a pivot of zero counts as the least step."""
    size, rows, steps = len(matrix), [list(r) for r in matrix], []
    least = max(abs(x) for r in rows for x in r).scaleb(-DIGITS) or Decimal(1)
    for k in range(size):
        pivot = max(range(k, size), key=lambda i: abs(rows[i][k]))
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k][k] = rows[k][k] or least
        factors = [rows[i][k] / rows[k][k] for i in range(k + 1, size)]
        for i, f in enumerate(factors, k + 1):
            rows[i][k:] = [x - f * y for x, y in zip(rows[i][k:], rows[k][k:], strict=True)]
        steps.append((pivot, factors))

    def solve(side: list[Decimal]) -> list[Decimal]:
        x = list(side)
        for k, (pivot, factors) in enumerate(steps):
            x[k], x[pivot] = x[pivot], x[k]
            for i, f in enumerate(factors, k + 1):
                x[i] -= f * x[k]
        for k in reversed(range(size)):
            x[k] = (x[k] - sum(a * b for a, b in zip(rows[k][k + 1 :], x[k + 1 :], strict=True))) / rows[k][k]
        return x

    return solve


def _unit(vector: list[Decimal], others: list[list[Decimal]]) -> tuple[list[Decimal], Decimal]:
    """The part of a vector at right angles to `others`, at length 1, and its share of the vector's length."""
    length = sum(x * x for x in vector).sqrt()
    vector = [x / length for x in vector]
    for other in others:
        along = sum(a * b for a, b in zip(vector, other, strict=True))
        vector = [a - along * b for a, b in zip(vector, other, strict=True)]
    rest = sum(x * x for x in vector).sqrt()
    return ([x / rest for x in vector] if rest else vector), rest


def principal_axes(matrix: list[list[int]], count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues and their unit eigenvectors (one per row) of a covariance matrix of integers.

    Equal eigenvalues get axes at right angles within their common space; each
    axis has its largest entry positive. There are fewer than `count` where the
    matrix has a lower rank.
    """
    if not matrix or not any(matrix[i][i] for i in range(len(matrix))):
        return np.zeros(0), np.zeros((0, len(matrix)))
    roots = largest_roots(characteristic_polynomial(matrix), count)
    axes: list[list[Decimal]] = []
    with localcontext() as context:
        context.prec = DIGITS
        values = [Decimal(r) / 2**ROOT_BITS for r in roots]
        starts = np.random.default_rng(7).standard_normal((len(matrix) + count, len(matrix)))
        for value in values:
            solve = _solver([[Decimal(x) - (value if i == j else 0) for j, x in enumerate(row)] for i, row in enumerate(matrix)])
            for start in starts:
                axis, _ = _unit([Decimal(float(x)) for x in start], axes)
                axis, _ = _unit(solve(axis), [])
                axis, rest = _unit(solve(axis), axes)
                if rest > Decimal("1e-9"):
                    break
            axes.append(axis)
        found = np.array([[float(x) for x in axis] for axis in axes])
        largest = found[np.arange(len(found)), np.abs(found).argmax(1)]
        return np.array([float(v) for v in values]), found * np.sign(largest)[:, None]
