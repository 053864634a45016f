"""Largest eigenvalues of a symmetric matrix by contour integration, checked by inertia counts."""

from __future__ import annotations

import numpy as np

NODES = 8             # quadrature points on the upper half of a contour
MOST_IN_INTERVAL = 8  # eigenvalues that one contour encloses, unless they lie too close together
_PIVOT = (1 + 17 ** 0.5) / 8
_GOLDEN = (5 ** 0.5 - 1) / 2  # intervals are cut here, as eigenvalues like round numbers


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are larger than ``shift``.

    By Sylvester's law a symmetric factorisation of the shifted matrix has as
    many positive pivots.  Pivots are picked from the whole rest of the matrix; where its
    diagonal is too small, two rows are eliminated together, and such a pair
    has one positive and one negative eigenvalue.
    """
    rest = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(rest):
        size = np.abs(rest)
        diagonal = size.diagonal().copy()
        np.fill_diagonal(size, 0)
        at = int(diagonal.argmax())
        if diagonal[at] >= _PIVOT * size.max():
            pivots = [at]
            positive += rest[at, at] > 0
        else:
            pivots = list(np.unravel_index(size.argmax(), size.shape))
            positive += 1
        if not diagonal[at] and not size.any():
            break
        others = np.setdiff1d(np.arange(len(rest)), pivots)
        side = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivots, pivots)], side.T)
    return int(positive)


def project(matrix: np.ndarray, low: float, high: float, block: np.ndarray, nodes: int = NODES) -> np.ndarray:
    """The part of ``block`` that lies along eigenvectors with eigenvalues between ``low`` and ``high``.

    That is the integral of the resolvent around the interval: a weighted sum
    of solutions with complex shifts on a circle.  The matrix is real, so the
    upper half of the circle is enough.
    """
    places, weights = np.polynomial.legendre.leggauss(nodes)
    centre, radius = (low + high) / 2, (high - low) / 2
    steps = radius * np.exp(1j * np.pi / 2 * (1 - places))
    shifted = (centre + steps)[:, None, None] * np.eye(len(matrix)) - matrix
    solved = np.linalg.solve(shifted, np.broadcast_to(block, (nodes, *block.shape)))
    return np.einsum("n,nij->ij", weights * steps, solved).real / 2


def within(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` eigenvectors whose eigenvalues lie between ``low`` and ``high``, as columns.

    A random block is projected and the matrix reduced to it
    (Rayleigh-Ritz), again until the residuals are as small as rounding.  If
    that yields fewer than ``count``, the block was too narrow and is doubled;
    a block as wide as the matrix holds them all.
    """
    size, width = len(matrix), 2 * count + 2
    enough = 4 * size * np.finfo(float).eps * np.linalg.norm(matrix, 2)
    while True:
        width = min(width, size)
        vectors = np.random.default_rng(size).normal(size=(size, width))
        for _ in range(20):
            basis, _ = np.linalg.qr(project(matrix, low, high, vectors) if width < size else vectors)
            values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
            vectors = basis @ turned
            inside = (values > low) & (values <= high)
            residual = np.abs(matrix @ vectors[:, inside] - vectors[:, inside] * values[inside]).max(initial=0)
            if inside.sum() == count and residual <= enough:
                return vectors[:, inside]
        if width == size:
            raise ArithmeticError(f"{count} eigenvalues expected between {low} and {high}, found {inside.sum()}")
        width *= 2


def _intervals(matrix: np.ndarray, low: float, high: float, count: int, narrow: float) -> list[tuple[float, float, int]]:
    if count <= MOST_IN_INTERVAL or high - low < narrow:
        return [(low, high, count)] if count else []
    cut = low + _GOLDEN * (high - low)
    upper = count_above(matrix, cut) - count_above(matrix, high)
    return _intervals(matrix, low, cut, count - upper, narrow) + _intervals(matrix, cut, high, upper, narrow)


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """(values, vectors as columns) of the largest eigenvalues above 0, at most ``wanted``, falling.

    The spectrum is cut where an inertia count finds enough eigenvalues above, and
    what lies above is divided into intervals with a known number in each, so
    none can be missed.  Values that differ from 0 only by rounding are left
    out.  Every vector's largest entry is positive.
    """
    top = np.abs(matrix).sum(axis=0).max(initial=0.0) * 1.01
    if not top:
        return np.zeros(0), np.zeros((len(matrix), 0))
    low, high = top * len(matrix) * 4 * np.finfo(float).eps, top
    found = count_above(matrix, low)
    narrow = 1e-9 * top
    while found > 2 * wanted and high - low > narrow:
        cut = low + (1 - _GOLDEN) * (high - low)
        above = count_above(matrix, cut)
        low, high, found = (cut, high, above) if above >= wanted else (low, cut, found)
    parts = [within(matrix, *interval) for interval in _intervals(matrix, low, top, found, narrow)]
    basis, _ = np.linalg.qr(np.hstack([np.zeros((len(matrix), 0)), *parts]))
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    vectors = (basis @ turned)[:, ::-1][:, :wanted]
    largest = np.abs(vectors).argmax(axis=0)
    return values[::-1][:wanted], vectors * np.sign(vectors[largest, np.arange(vectors.shape[1])])
