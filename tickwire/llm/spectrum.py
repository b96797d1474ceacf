"""Spectra of covariance matrices that grow row by row, for use inside tasks."""

from __future__ import annotations

import numpy as np

_HALVINGS = 54


def _secular_roots(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(z_j^2 / (pole_j - x)), one right of every pole; returned with root_i - pole_j for all pairs.

    Each root is taken as a distance from the nearer of its two poles, so
    that the differences keep their digits where a root almost meets a pole.
    """
    squares = z * z
    gaps = np.append(np.diff(poles), squares.sum())
    middle = poles + gaps / 2
    right = 1 + (squares / (poles - middle[:, None])).sum(1) < 0
    right[-1] = False  # the last interval ends in no pole
    origin = np.where(right, np.append(poles[1:], 0), poles)
    offsets = poles - origin[:, None]
    low, high = np.where(right, -gaps / 2, 0), np.where(right, 0, np.where(np.arange(len(poles)) == len(poles) - 1, gaps, gaps / 2))
    for _ in range(_HALVINGS):
        step = (low + high) / 2
        below = 1 + (squares / (offsets - step[:, None])).sum(1) < 0
        low, high = np.where(below, step, low), np.where(below, high, step)
    step = (low + high) / 2
    return origin + step, step[:, None] - offsets


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) of a symmetric matrix after adding ``row`` times its transpose.

    Deflation first: a vector that the row doesn't touch keeps its place, and
    of two with one eigenvalue a rotation leaves only one touched. The rest
    follow from the roots of the secular equation; their vectors are built
    from the row for which these roots are exact, which keeps them orthogonal.
    """
    z = row @ vectors
    length = np.sqrt(z @ z)
    slack = 8 * np.finfo(float).eps * max(values[-1], length * length)
    touched = np.abs(z) * length > slack
    if not touched.any():
        return values, vectors
    vectors, last = vectors.copy(), None
    for j in np.flatnonzero(touched):
        if last is not None and values[j] - values[last] <= slack:
            size = np.hypot(z[last], z[j])
            c, s = z[j] / size, z[last] / size
            vectors[:, [last, j]] = vectors[:, [last, j]] @ np.array([[c, s], [-s, c]])
            z[last], z[j], touched[last] = 0.0, size, False
        last = j
    poles, z = values[touched], z[touched]
    roots, beyond = _secular_roots(poles, z)
    count = len(poles)
    others = np.ones((count, count))  # for each pole, its distance to the other poles, in the order of the roots beside them
    apart = poles[:, None] - poles
    earlier = np.tri(count, k=-1, dtype=bool).T
    others[earlier] = apart[earlier]
    others[:-1][~earlier[:-1]] = apart[1:][~earlier[:-1]]
    fitted = np.sqrt(np.abs((beyond / others).prod(0))) * np.sign(z)
    turned = fitted / beyond
    turned /= np.linalg.norm(turned, axis=1)[:, None]
    values, vectors[:, touched] = values.copy(), vectors[:, touched] @ turned.T
    values[touched] = roots
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Count, mean, and the eigendecomposition of the scatter around that mean, for the rows seen so far."""

    def __init__(self, width: int) -> None:
        self.count, self.mean = 0, np.zeros(width)
        self.values, self.vectors = np.zeros(width), np.eye(width)

    def _absorb(self, count: int, mean: np.ndarray, centred: np.ndarray) -> None:
        """Take in ``count`` rows by their mean and rows with the same scatter around it, one update for each."""
        total = self.count + count
        shift = mean - self.mean
        for row in [*centred, shift * np.sqrt(self.count * count / total)]:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)
        self.count, self.mean = total, self.mean + shift * (count / total)

    def add(self, rows: np.ndarray) -> None:
        """Take in a block of rows. More rows than columns are first replaced by the triangular factor of the block,
        which has the same scatter: the updates then cost the same however many rows the block has."""
        if len(rows):
            centred = rows - rows.mean(0)
            self._absorb(len(rows), rows.mean(0), np.linalg.qr(centred, "r") if len(rows) > rows.shape[1] else centred)

    def merge(self, other: Spectrum) -> None:
        """Take in another spectrum, one update for each of its vectors."""
        if other.count:
            self._absorb(other.count, other.mean, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)

    def packed(self) -> np.ndarray:
        return np.concatenate(([self.count], self.mean, self.values, self.vectors.ravel()))

    @classmethod
    def unpacked(cls, numbers: np.ndarray, width: int) -> Spectrum:
        found = cls(width)
        count, found.mean, found.values, vectors = np.split(np.asarray(numbers, float), [1, 1 + width, 1 + 2 * width])
        found.count, found.vectors = int(count[0]), vectors.reshape(width, width)
        return found
