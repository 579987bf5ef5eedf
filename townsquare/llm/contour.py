"""Leading eigenpairs of a symmetric matrix by contour integration (the FEAST method).

The wanted part of the spectrum is cut into intervals at its widest gaps. For each interval, solves with
complex shifts around it project a random subspace onto the interval's eigenvectors, and a small
Rayleigh-Ritz problem takes them apart. The inertia of shifted matrices says how many eigenvalues lie
in an interval, so that none is missed.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues in an interval, unless more of them lie too close together to be told apart.
INTERVAL_VALUES = 12
#: Points of the trapezoidal rule on the upper half of each contour. The lower half is its mirror image.
CONTOUR_POINTS = 8
#: Relative distance below which eigenvalues belong to one interval.
CLUSTER = 1e-7
#: Share of the largest eigenvalue, per dimension, up to which an eigenvalue may be a rounding error.
ZERO = 1e-13
#: Rounds of projection before an interval counts as failed; a handful is usual.
MAX_ROUNDS = 200


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder reflections)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive pivots of the shifted matrix (Sylvester's inertia)."""
    tiny = np.finfo(float).tiny ** 0.5
    count, pivot = np.zeros(len(shifts), int), np.ones(len(shifts))
    for value, squared in zip(diagonal, [0.0, *(off * off)]):
        pivot = value - shifts - squared / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot > 0
    return count


def positions(diagonal: np.ndarray, off: np.ndarray) -> np.ndarray:
    """Where the eigenvalues lie, largest first, found by halving intervals and counting what is above."""
    reach = np.abs(diagonal) + np.abs([0.0, *off]) + np.abs([*off, 0.0])
    low, high = np.full(len(diagonal), -reach.max()), np.full(len(diagonal), reach.max())
    for _ in range(48):
        middle = (low + high) / 2
        above = count_above(diagonal, off, middle) > np.arange(len(diagonal))
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def intervals(places: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """Ranges of eigenvalue numbers (largest first) that hold the first `wanted`, cut at wide gaps."""
    gaps = np.append(places[:-1] - places[1:], np.inf)
    apart = gaps > CLUSTER * np.abs(places).max()
    cuts, start = [], 0
    while start < wanted:
        first = min(start + INTERVAL_VALUES, wanted) - 1  # the last interval has to reach `wanted`
        choices = np.flatnonzero(apart[first : first + INTERVAL_VALUES]) + first
        end = choices[np.argmax(gaps[choices])] if len(choices) else first + np.flatnonzero(apart[first:])[0]
        cuts.append((start, int(end) + 1))
        start = int(end) + 1
    return cuts


def project(matrix: np.ndarray, low: float, high: float, inside: int) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues between two bounds, `inside` in number, and their eigenvectors as columns."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    angles = np.pi * (np.arange(CONTOUR_POINTS) + 0.5) / CONTOUR_POINTS
    turns = radius * np.exp(1j * angles)
    inverses = [(turn, np.linalg.inv((centre + turn) * np.eye(size) - matrix)) for turn in turns]
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * inside + 8)))
    scale, best = np.abs(matrix).sum(1).max(), np.inf
    for _ in range(MAX_ROUNDS):
        filtered = sum((turn * (inverse @ basis)).real for turn, inverse in inverses) / CONTOUR_POINTS
        basis = np.linalg.qr(filtered)[0]
        values, mixing = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mixing
        found = (values > low) & (values < high)
        error = np.linalg.norm(matrix @ basis[:, found] - basis[:, found] * values[found], axis=0).max(initial=0) / scale
        if found.sum() == inside and error < 1e-13 and error >= best / 2:  # no longer getting better
            return values[found][::-1], basis[:, found][:, ::-1]
        best = min(best, error) if found.sum() == inside else np.inf
    raise ArithmeticError(f"{found.sum()} of {inside} eigenvalues between {low} and {high} were found")


def leading(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a positive semidefinite matrix, falling, and unit eigenvectors as columns.

    Fewer than `wanted` are returned where the others are zero up to rounding. The entry of largest
    magnitude of each eigenvector is positive, so the result doesn't depend on chance.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.empty(0), np.empty((size, 0))
    diagonal, off = tridiagonal(matrix / scale)
    places = positions(diagonal, off)
    wanted = min(wanted, int((places > ZERO * size * places[0]).sum()))
    values, vectors = [], []
    for start, end in intervals(places, wanted):
        margin = places[0] * 0.1
        high = (places[start - 1] + places[start]) / 2 if start else places[0] + margin
        low = (places[end - 1] + places[end]) / 2 if end < size else places[-1] - margin
        inside = int(np.diff(count_above(diagonal, off, np.array([high, low])))[0])
        found = project(matrix / scale, low, high, inside)
        values.append(found[0]), vectors.append(found[1])
    if not values:
        return np.empty(0), np.empty((size, 0))
    vectors = np.hstack(vectors)[:, :wanted]
    signs = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(wanted)])
    return np.concatenate(values)[:wanted] * scale, vectors * signs
