"""The largest eigenpairs of a covariance matrix by contour integration (FEAST).

The spectrum is cut into intervals.  A quadrature of the resolvent along a
circle around an interval projects random vectors onto the eigenvectors inside
it, and Rayleigh-Ritz extracts them.  Inertia counts tell beforehand how many
eigenvalues each interval holds, so that none can be missed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Points of the quadrature on the upper half of a circle (the lower half mirrors it).
POINTS = 16
ROUNDS = 60


def inertia(matrix: np.ndarray) -> Callable[[float], int]:
    """A function that counts the eigenvalues above a shift.

    By Sylvester's law the pivots of ``matrix - shift`` have the signs of its
    eigenvalues.  They are taken from a tridiagonal form, where they are stable.
    """
    a = matrix.copy()
    size = len(a)
    for k in range(size - 2):
        x = a[k + 1:, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(x)
        if length == 0:
            continue
        v = x / length
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        w = p - (v @ p) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
    diagonal, squares = np.diag(a).tolist(), [0.0, *(np.diag(a, -1) ** 2).tolist()]
    tiny = np.finfo(float).tiny + np.finfo(float).eps ** 2 * float(np.abs(matrix).max(initial=0.0))

    def above(shift: float) -> int:
        count, pivot = 0, 1.0
        for d, e2 in zip(diagonal, squares, strict=True):
            pivot = d - shift - e2 / pivot
            if abs(pivot) < tiny:
                pivot = -tiny
            count += pivot > 0
        return count

    return above


def middle_of_gap(above: Callable[[float], int], point: float, low: float, high: float) -> float:
    """The middle of the gap between eigenvalues (within the bounds) that holds the point."""
    count = above(point)

    def edge(outside: float) -> float:
        inside = point
        if above(outside) == count:
            return outside
        for _ in range(30):
            middle = (inside + outside) / 2
            inside, outside = (middle, outside) if above(middle) == count else (inside, middle)
        return inside

    return (edge(low) + edge(high)) / 2


def intervals(above: Callable[[float], int], low: float, high: float) -> list[tuple[float, float]]:
    """The interval cut in halves until each is narrow for its height; empty ones are left out."""
    if above(low) == above(high):
        return []
    if high - low <= 0.1 * high:
        return [(low, high)]
    middle = middle_of_gap(above, (low + high) / 2, low, high)
    return intervals(above, low, middle) + intervals(above, middle, high)


def eigenpairs_inside(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between the bounds, and their unit eigenvectors as columns."""
    size = len(matrix)
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (1 - nodes))
    centre, radius, scale = (low + high) / 2, (high - low) / 2, np.abs(matrix).sum(axis=1).max()
    shifted = [(centre + radius * turn) * np.eye(size) - matrix for turn in turns]
    rng, width = np.random.default_rng(0), min(size, count + max(4, count // 2))
    block, best, stuck = rng.standard_normal((size, width)), None, 0
    for number in range(ROUNDS):
        projected = sum(weight / 2 * (radius * turn * np.linalg.solve(system, block.astype(complex))).real
                        for weight, turn, system in zip(weights, turns, shifted, strict=True))
        basis = np.linalg.qr(projected)[0]
        values, small = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ small
        inside = (values > low) & (values < high)
        if inside.sum() == count:
            error = np.linalg.norm(matrix @ block[:, inside] - block[:, inside] * values[inside], axis=0).max()
            stuck = stuck + 1 if best is not None and error > best[0] / 2 else 0
            if best is None or error < best[0]:
                best = error, values[inside], block[:, inside]
            if best[0] < 1e-15 * scale or stuck == 3 and best[0] < 1e-10 * scale:
                return best[1:]
        elif number % 10 == 9 and width < size:  # eigenvalues right outside the interval take up room
            width = min(size, 2 * width)
            block = np.column_stack([block, rng.standard_normal((size, width - block.shape[1]))])
    if best is None or best[0] > 1e-9 * scale:
        raise ArithmeticError(f"eigenvalues between {low} and {high} did not converge")
    return best[1:]


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Directions without variance (an eigenvalue within rounding of 0) are left out.
    """
    above, trace = inertia(matrix), float(np.trace(matrix))
    floor = 1e-12 * trace
    wanted = min(wanted, above(floor)) if trace > 0 else 0
    if wanted <= 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    top, under = 1.01 * trace, floor
    while top - under > 0.02 * top:
        middle = (top + under) / 2
        top, under = (top, middle) if above(middle) else (middle, under)
    low, high = floor, top
    while above(low) != wanted and high - low > 1e-8 * top:
        middle = (low + high) / 2
        low, high = (middle, high) if above(middle) >= wanted else (low, middle)
    low = middle_of_gap(above, low, -floor, top)
    found = [eigenpairs_inside(matrix, a, b, above(a) - above(b)) for a, b in intervals(above, low, top)]
    basis = np.linalg.qr(np.column_stack([vectors for _, vectors in found]))[0]
    values, small = np.linalg.eigh(basis.T @ matrix @ basis)
    if len(values) != above(low):
        raise ArithmeticError(f"found {len(values)} of {above(low)} eigenvalues")
    order = np.argsort(-values)[:wanted]
    return values[order], basis @ small[:, order]
