"""Numerical routines for the two-sided Grubbs test (Grubbs 1969, Technometrics 11(1))."""

import math
from statistics import NormalDist

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(48)
_critical_value_cache: dict[tuple[int, float], float] = {}


def critical_value(n: int, alpha: float) -> float:
    """Return the outlier threshold for ``n`` values, in sample standard deviations from the mean.

    With t the upper ``alpha / 2n`` quantile of Student's t at ``n - 2`` degrees of freedom, this
    is ``(n - 1) / sqrt(n) * sqrt(t^2 / (n - 2 + t^2))``. Returns infinity for fewer than three
    values, which cannot contain an outlier.
    """
    if n < 3:
        return math.inf
    if (n, alpha) not in _critical_value_cache:
        angle = _student_angle(alpha / (2 * n), n - 2)
        _critical_value_cache[n, alpha] = (n - 1) / math.sqrt(n) * math.sin(angle)
    return _critical_value_cache[n, alpha]


def _student_angle(tail_prob: float, dof: int) -> float:
    """Return ``atan(t / sqrt(dof))``, where t is the upper ``tail_prob`` quantile of Student's t.

    The angle has a density proportional to ``cos ** (dof - 1)``, which is smooth and
    log-concave, so quadrature and Newton's method on the log of the tail converge in a few steps.
    """

    def density(angle):
        return np.exp(-0.5 * (dof - 1) * np.log1p(np.tan(angle) ** 2))

    def integrate_tail(angle: float) -> float:
        half_width = min(math.pi / 2 - angle, 10 / math.sqrt(dof)) / 2
        return half_width * float(_WEIGHTS @ density(angle + half_width * (_NODES + 1)))

    target_mass = 2 * tail_prob * integrate_tail(0.0)
    angle = math.atan(-NormalDist().inv_cdf(tail_prob) / math.sqrt(dof))
    step = angle
    while abs(step) > 1e-13 * angle:
        mass = integrate_tail(angle)
        step = min(
            math.log(mass / target_mass) * mass / density(angle),
            (math.pi / 2 - angle) / 2,
        )
        angle += step
    return angle


def find_inlier_range(values: np.ndarray, counts: np.ndarray, alpha: float) -> slice:
    """Run the iterated test on ascending distinct ``values`` and return the slice of inliers."""
    start, stop = 0, len(values)
    while stop - start > 1:
        weights = counts[start:stop]
        n = int(weights.sum())
        scaled = values[start:stop] / max(abs(values[start]), abs(values[stop - 1]))
        distance = scaled - (scaled * weights).sum() / n
        std_dev = math.sqrt((distance * distance * weights).sum() / (n - 1))
        threshold = critical_value(n, alpha) * std_dev
        if -distance[0] <= threshold and distance[-1] <= threshold:
            break
        start += np.count_nonzero(distance < -threshold)
        stop -= np.count_nonzero(distance > threshold)
    return slice(start, stop)


def survivors(
    series: np.ndarray, values: np.ndarray, counts: np.ndarray, alpha: float
) -> np.ndarray:
    """Return a boolean inlier mask from the iterated test, vectorized over many short series.

    The entries of each series must be contiguous. Duplicate values are allowed.
    """
    is_inlier = np.ones(len(values), bool)
    active_idx = np.arange(len(values))
    while len(active_idx):
        active = values[active_idx]
        weights = counts[active_idx]
        is_first = np.append(True, series[active_idx[1:]] != series[active_idx[:-1]])
        starts = np.flatnonzero(is_first)
        group_ids = np.cumsum(is_first) - 1
        n, scale = np.add.reduceat(weights, starts), np.maximum.reduceat(
            np.abs(active), starts
        )
        scaled = active / np.where(scale > 0, scale, 1)[group_ids]
        distance = scaled - (np.add.reduceat(scaled * weights, starts) / n)[group_ids]
        sum_squares = np.add.reduceat(distance * distance * weights, starts)
        std_dev = np.where(
            sum_squares > 0, np.sqrt(sum_squares / np.maximum(n - 1, 1)), np.inf
        )
        threshold = std_dev * [critical_value(size, alpha) for size in n.tolist()]
        is_outlier = np.abs(distance) > threshold[group_ids]
        is_inlier[active_idx[is_outlier]] = False
        active_idx = active_idx[
            ~is_outlier & np.logical_or.reduceat(is_outlier, starts)[group_ids]
        ]
    return is_inlier
