"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is brought to tridiagonal form by Householder reflections. Sturm counts tell how
many eigenvalues lie below a number, so bisection finds each of the largest by itself.
Inverse iteration gives the vectors; those whose eigenvalues lie close together are kept
orthogonal to each other.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues nearer to each other than this share of the matrix' norm form a cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the reflections (unit vectors, a row each) that lead to them."""
    a, n = np.array(matrix, float), len(matrix)
    reflections = np.zeros((max(n - 2, 0), n))
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        size = np.linalg.norm(v)
        v[0] += np.copysign(size, v[0])
        if not (length := np.linalg.norm(v)):
            continue
        v /= length
        reflections[k, k + 1 :] = v
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        p -= (v @ p) * v
        rest -= 2 * (np.outer(v, p) + np.outer(p, v))
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_below(diagonal: np.ndarray, beside: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix are smaller than each ``x``: the negative pivots of its factorisation."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot = diagonal[0] - x
    count = (pivot < 0).astype(np.int64)
    for d, e in zip(diagonal[1:], beside):
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        pivot = d - x - e * e / pivot
        count += pivot < 0
    return count


def largest_values(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of the tridiagonal matrix, largest first, by bisection to the last bit."""
    n = len(diagonal)
    around = np.abs(np.concatenate(([0], beside))) + np.abs(np.concatenate((beside, [0])))
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    low, high = low - np.spacing(np.abs(low)), high + np.spacing(np.abs(high))
    below = n - 1 - np.arange(k)  # so many eigenvalues are smaller
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, beside, middle) > below
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _solve(diagonal: np.ndarray, beside: np.ndarray, x: float, right: np.ndarray, floor: float) -> np.ndarray:
    """Solve (T - x) y = right by elimination with row exchanges; pivots are at least ``floor``."""
    n = len(diagonal)
    main, upper, second, y = diagonal - x, np.append(beside, 0.0), np.zeros(n), right.copy()
    for k in range(n - 1):
        if abs(beside[k]) > abs(main[k]):
            factor = main[k] / beside[k]
            main[k], upper[k], second[k], main[k + 1], upper[k + 1] = (
                beside[k], main[k + 1], upper[k + 1], upper[k] - factor * main[k + 1], -factor * upper[k + 1])
            y[k], y[k + 1] = y[k + 1], y[k] - factor * y[k + 1]
        else:
            main[k] = main[k] if abs(main[k]) > floor else floor
            factor = beside[k] / main[k]
            main[k + 1] -= factor * upper[k]
            y[k + 1] -= factor * y[k]
    for k in range(n - 1, -1, -1):
        after = upper[k] * y[k + 1] if k + 1 < n else 0.0
        after += second[k] * y[k + 2] if k + 2 < n else 0.0
        y[k] = (y[k] - after) / (main[k] if abs(main[k]) > floor else floor)
    return y


def leading(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, largest first, and their unit eigenvectors as columns."""
    k = min(k, len(matrix))
    if not k:
        return np.empty(0), np.empty((len(matrix), 0))
    diagonal, beside, reflections = tridiagonal(matrix)
    norm = np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0)
    values = largest_values(diagonal, beside, k)
    draw, vectors, first = np.random.default_rng(0), np.zeros((len(matrix), k)), 0
    for j in range(k):
        if j and values[j - 1] - values[j] > CLUSTER * norm:
            first = j
        y = draw.normal(size=len(matrix))
        for _ in range(6):
            y = _solve(diagonal, beside, values[j], y / np.linalg.norm(y), max(np.finfo(float).eps * norm, np.finfo(float).tiny))
            y /= np.abs(y).max()
            for _ in range(2):
                y -= vectors[:, first:j] @ (vectors[:, first:j].T @ y)
        vectors[:, j] = y / np.linalg.norm(y)
    for v in reflections[::-1]:
        vectors -= 2 * np.outer(v, v @ vectors)
    return values, vectors
