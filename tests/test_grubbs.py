"""Test outlier fences against the standard Grubbs test, which removes one value at a time."""

import math
import random
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, frame
from tillcast.operators.grubbs import compute_grubbs_fences
from tillcast.operators.grubbs_math import critical_value, find_inlier_range


def reference_grubbs(values, alpha=0.05):
    """Return the sorted inliers. On a tie in distance from the mean, remove the earliest value."""
    values = list(values)
    while len(values) >= 3 and min(values) < max(values):
        mean = statistics.mean(values)
        farthest = max(values, key=lambda value: abs(value - mean))
        if abs(farthest - mean) / statistics.stdev(values) <= critical_value(
            len(values), alpha
        ):
            break
        values.remove(farthest)
    return sorted(values)


@pytest.mark.parametrize(
    ("n", "expected"),
    [
        (3, 1.15430),
        (8, 2.12665),
        (10, 2.28995),
        (30, 2.90847),
        (100, 3.38408),
        (896, 4.01277),
    ],
)
def test_critical_values_match_reference_tables(n, expected):
    assert critical_value(n, 0.05) == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("alpha", [0.5, 0.05, 1e-6])
def test_critical_values_match_closed_forms(alpha):
    expected_n3 = 2 / math.sqrt(3) * math.cos(math.pi * alpha / 6)
    assert critical_value(3, alpha) == pytest.approx(expected_n3, rel=1e-12)
    assert critical_value(4, alpha) == pytest.approx(1.5 * (1 - alpha / 4), rel=1e-12)


@pytest.mark.parametrize("n", [10**9, 10**13])
def test_critical_values_approach_normal_quantile_for_large_n(n):
    normal_quantile = -statistics.NormalDist().inv_cdf(0.05 / (2 * n))
    assert critical_value(n, 0.05) == pytest.approx(normal_quantile, rel=1e-7)


@settings(max_examples=400, deadline=None)
@given(
    usual=st.lists(st.integers(-2, 2), min_size=1, max_size=80),
    unusual=st.lists(
        st.sampled_from([-3000, -60, -9, 9, 10, 60, 400, 3000, 10**9]), max_size=8
    ),
    alpha=st.sampled_from([0.01, 0.05, 0.5]),
)
def test_bulk_outlier_removal_matches_reference(usual, unusual, alpha):
    values, counts = np.unique(
        np.array(unusual + usual, dtype=float), return_counts=True
    )
    inlier_range = find_inlier_range(values, counts, alpha)
    assert np.repeat(
        values[inlier_range], counts[inlier_range]
    ).tolist() == reference_grubbs(unusual + usual, alpha)


def test_fences_match_reference_for_regular_and_hot_keys(spark, any_limits):
    rng = random.Random(3)
    groups = {
        "spike": [100, 102, 98, 101, 99, 103, 97, 100, 101, 1000],
        "masked": [4.6, 4.6, 4.5, 4.6, 4.7, 4.6, 4.5, 0, 0, 6.9],
        "rare flag": [0] * 200 + [1] * 9,
        "both sides": [-50, 50] + [-1, 0, 1] * 10,
        "layers": [rng.gauss(0, 1) for _ in range(60)] + [30, -1e4, 1e300],
        "constant": [0.1] * 30,
        "three": [5, 5, 6],
        "one": [7],
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    rows += [
        (name, invalid)
        for name in ("spike", "nothing")
        for invalid in (None, math.nan, math.inf)
    ]
    expected = []
    for name, values in groups.items():
        inliers = reference_grubbs(values)
        expected.append(
            (
                name,
                "x",
                float(inliers[0]),
                float(inliers[-1]),
                len(values) - len(inliers),
            )
        )

    fences_df = compute_grubbs_fences(
        frame(spark, "name STRING, x DOUBLE", rows), ["name"], ["x"]
    )
    assert_same_rows(fences_df.collect(), expected)
