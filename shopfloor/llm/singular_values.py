"""Singular values and right singular vectors of a small square matrix, by
Householder bidiagonalisation, the shifted quotient-difference algorithm and
twisted factorisations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

EPS = np.finfo(float).eps


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of an upper bidiagonal matrix, and the
    orthogonal ``v`` for which ``r @ v`` has the same singular values and
    ``v`` times its right singular vectors are those of ``r``."""
    a, n = r.astype(float), len(r)
    v = np.eye(n)

    def mirror(x: np.ndarray) -> np.ndarray:
        """The unit vector whose reflection turns ``x`` to its first axis; zeros if it lies there."""
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(u)
        return u / size if size and np.any(x[1:]) else np.zeros_like(u)

    for k in range(n - 1):
        u = mirror(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        u = mirror(a[k, k + 1 :])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ u, u)
        v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def dqds_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One transformation; None where ``shift`` exceeds the smallest value."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        t = q[i + 1] / new_q[i] if new_q[i] > 0 else 1.0
        new_e[i] = e[i] * t
        d = d * t - shift
    new_q[-1] = d
    return (new_q, new_e) if d >= 0 else None


def squared_values(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Squared singular values, falling, of a bidiagonal matrix with squared
    entries ``q`` and ``e``. Each keeps its relative accuracy: nothing is subtracted but shifts."""
    found: list[float] = []
    parts = [(q.astype(float), e.astype(float), 0.0)]
    while parts:
        q, e, moved = parts.pop()
        while len(q) > 1:
            small = np.flatnonzero(e <= EPS**2 * (moved + np.minimum(q[:-1], q[1:])))
            if len(small):  # the matrix falls apart here
                cut = small[-1] + 1
                parts.append((q[:cut], e[: cut - 1], moved))
                q, e = q[cut:], e[cut:]
                continue
            if q[0] < q[-1]:  # small entries at the end let it converge fast
                q, e = turned(q, e)
            # The smaller value of the last two rows, lowered until it lies below all values.
            a, b, c = q[-2], q[-1], e[-1]
            total = a + b + c
            shift = 2 * a * b / (total + np.sqrt(max(0.0, total**2 - 4 * a * b))) if total else 0.0
            shift *= 1 - 4 * EPS
            for _ in range(6):
                if step := dqds_step(q, e, shift):
                    break
                shift /= 4
            else:
                shift, step = 0.0, dqds_step(q, e, 0.0)
            (q, e), moved = step, moved + shift
        found += [moved + x for x in q]
    return np.sort(found)[::-1]


def turned(q: np.ndarray, e: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same values, with rows and columns in opposite order."""
    return q[::-1].copy(), e[::-1].copy()


def twisted(a: np.ndarray, b: np.ndarray, value: float) -> Iterator[np.ndarray]:
    """Unit eigenvectors for ``value`` of the squared bidiagonal matrix with
    diagonal ``a`` and superdiagonal ``b``, best first. The matrix is factorised
    from the top and from the bottom; each vector starts where the two meet,
    and the best is that with the least remainder there."""
    n, tiny = len(a), EPS**2 * value
    safe = lambda x: x if abs(x) > tiny else tiny  # never zero
    off = a[:-1] * b  # beside the diagonal
    s, p, down, up = np.empty(n), np.empty(n), np.empty(n - 1), np.empty(n - 1)
    s[0], p[-1] = -value, a[-1] ** 2 - value
    for i in range(n - 1):
        pivot = safe(s[i] + a[i] ** 2)
        down[i] = off[i] / pivot
        s[i + 1] = s[i] * b[i] ** 2 / pivot - value
    for i in range(n - 2, -1, -1):
        p[i + 1] = safe(p[i + 1])
        pivot = safe(p[i + 1] + b[i] ** 2)
        up[i] = off[i] / pivot
        p[i] = p[i + 1] * a[i] ** 2 / pivot - value
    for k in np.argsort(np.abs(s + p + value), kind="stable"):
        z = np.zeros(n)
        z[k] = 1
        for i in range(k - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(k, n - 1):
            z[i + 1] = -up[i] * z[i]
        yield z / np.linalg.norm(z)


def bidiagonal_vectors(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A column for each of ``values``. Where values lie so close that their
    vectors come out alike, the next best ones are taken, at right angles to those before."""
    made = np.empty((len(a), 0))
    for value in values:
        best, length = None, 0.0
        for z in twisted(a, b, value):
            for _ in range(2):
                z = z - made @ (made.T @ z)
            if (size := np.linalg.norm(z)) > length:
                best, length = z / size, size
            if length > 0.1:
                break
        made = np.column_stack([made, best])
    return made


def leading_directions(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of ``r`` and, as columns,
    their right singular vectors; fewer where the rank is less."""
    a, b, v = bidiagonal(r)
    values = squared_values(a**2, b**2)
    count = min(count, int((values > len(r) * EPS * values[0]).sum())) if len(values) and values[0] > 0 else 0
    return values[:count], v @ bidiagonal_vectors(a, b, values[:count])
