"""Eigenvalues and eigenvectors kept up to date while vectors are added.

Adding ``weight * v v'`` to a matrix of known eigenvalues moves each of them to a
root of the secular equation, which lies between it and the next one. All roots
are found at once, as distances from the nearest old eigenvalue, so that close
ones keep their digits; the new eigenvectors are worked out from the roots alone,
which keeps them at right angles.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)), as index of a pole and distance from it.

    ``poles`` ascend without ties and ``weights`` are positive.
    """
    n = len(poles)
    at = np.arange(n)
    above = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (poles + above) / 2
    # the function rises from pole to pole: its sign half way tells the nearer one
    left = 1 + (weights / (poles - middle[:, None])).sum(axis=1) >= 0
    left[-1] = True
    pole = np.where(left, at, at + 1)
    from_pole = poles - poles[pole][:, None]
    half = (above - poles) / np.where(at == n - 1, 1, 2)
    low, high = np.where(left, 0, -half), np.where(left, half, 0)
    x = (low + high) / 2
    next_pole = above - poles[pole]
    lower = (at <= at[:, None]).astype(float)
    for _ in range(80):
        gap = from_pole - x[:, None]
        terms = weights / gap
        f = 1 + terms.sum(axis=1)
        done = np.abs(f) <= 4 * EPS * n * (1 + np.abs(terms).sum(axis=1))
        if done.all():
            break
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        # two simple fractions, one for each side, with the value and slopes of the sums
        slopes = terms / gap
        below = np.einsum("ij,ij->i", slopes, lower)
        beyond = slopes.sum(axis=1) - below
        g, h = gap[at, at], next_pole - x
        c = f - g * below - h * beyond
        a = (g + h) * f - g * h * (below + beyond)
        b = g * h * f
        root = np.sqrt(np.abs(a * a - 4 * b * c))
        with np.errstate(divide="ignore", invalid="ignore"):
            new = x + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            new[-1] = x[-1] + g[-1] + g[-1] ** 2 * below[-1] / c[-1]  # no pole above the last root
        inside = (new > low) & (new < high)
        x = np.where(done, x, np.where(inside, new, (low + high) / 2))
    return pole, x


def rank_one_update(values: np.ndarray, basis: np.ndarray, v: np.ndarray,
                    weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) after adding ``weight * v v'``.

    Directions that ``v`` does not touch, and all but one of those that share an
    eigenvalue, are left out of the secular equation.
    """
    z = basis.T @ v
    size = weight * (z @ z)
    if not size > 0:
        return values, basis
    small = 8 * EPS * max(np.abs(values).max(), size)
    active = np.flatnonzero(weight * np.abs(z) * np.sqrt(z @ z) > small)
    if (np.diff(values[active]) <= small).any():
        basis, apart = basis.copy(), []
        for i in active:
            if apart and values[i] - values[apart[-1]] <= small:
                last = apart.pop()
                both = np.hypot(z[last], z[i])
                c, s = z[i] / both, z[last] / both
                one, other = basis[:, last].copy(), basis[:, i].copy()
                basis[:, last], basis[:, i] = c * one - s * other, s * one + c * other
                z[i] = both
            apart.append(i)
        active = np.array(apart)
    if not len(active):
        return values, basis
    poles = values[active]
    pole, x = secular_roots(poles, weight * z[active] ** 2)
    gap = poles - poles[pole][:, None] - x[:, None]  # old minus new eigenvalue, a row for each new one
    apart = poles - poles[:, None]
    np.fill_diagonal(apart, 1)
    exact = np.sqrt(np.abs(np.prod(gap / apart, axis=0)))
    turned = np.copysign(exact, z[active]) / gap
    turned /= np.sqrt((turned ** 2).sum(axis=1))[:, None]
    values, updated = values.copy(), basis.copy()
    values[active] = poles[pole] + x
    updated[:, active] = basis[:, active] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], updated[:, order]


@dataclass
class Spectrum:
    """Count and mean of some vectors, and the spectrum of their scatter around it."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width), np.zeros(width), np.eye(width))

    def _shift(self, step: np.ndarray, n: int) -> None:
        """Take in the distance ``step`` to the mean of ``n`` more vectors."""
        total = self.n + n
        if self.n:
            self.values, self.basis = rank_one_update(self.values, self.basis, step, self.n * n / total)
        self.mean = self.mean + step * (n / total)
        self.n = total

    def add(self, vector: np.ndarray) -> None:
        self._shift(vector - self.mean, 1)

    def merge(self, other: Spectrum) -> None:
        """Take in another spectrum, one of its directions after the other."""
        if other.n:
            for value, direction in zip(other.values, other.basis.T):
                if value > 0:
                    self.values, self.basis = rank_one_update(self.values, self.basis, direction, value)
            self._shift(other.mean - self.mean, other.n)
