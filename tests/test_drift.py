"""Test Kolmogorov-Smirnov distances against a reference implementation."""

import random

from tests.support import assert_same_rows, frame
from tillcast.operators.drift import compute_ks_distances

COUNTS_SCHEMA = "series STRING, period STRING, value DOUBLE, n BIGINT"


def test_ks_distance_is_max_difference_between_empirical_cdfs(spark, any_limits):
    rng = random.Random(5)
    counts = [
        (
            "mixed",
            rng.choice(["then", "now", "soon"]),
            rng.randrange(12) / 4,
            rng.randrange(10**15),
        )
        for _ in range(60)
    ]
    counts += [
        ("apart", "then", 1.0, 3),
        ("apart", "now", 2.0, 1),
        ("apart", "soon", 1.0, 7),
    ]
    counts += [
        ("zero", "then", -0.0, 1),
        ("zero", "now", 0.0, 1),
        ("new", "now", 1.0, 2),
    ]

    def count_up_to(limit, *sample_key):
        return sum(
            n
            for *key, value, n in counts
            if tuple(key) == sample_key and value <= limit
        )

    def build_expected_row(series, period):
        n_base = count_up_to(9, series, "then")
        n_values = count_up_to(9, series, period)
        cdf_diffs = [
            abs(
                count_up_to(value, series, "then") / n_base
                - count_up_to(value, series, period) / n_values
            )
            for _, _, value, _ in counts
            if n_base and n_values
        ]
        return series, period, n_base, n_values, max(cdf_diffs, default=None)

    actual_df = compute_ks_distances(
        frame(spark, COUNTS_SCHEMA, counts), "period", "then", ["now", "soon"]
    )
    names = {row[0] for row in counts}
    assert_same_rows(
        actual_df.collect(),
        [build_expected_row(n, p) for n in names for p in ("now", "soon")],
    )
