"""Test batched outlier detection across many small groups."""

import math
import random

import numpy as np
import pytest

from tests.support import configured, frame
from tillcast.operators import grubbs
from tillcast.operators.grubbs import compute_grubbs_fences
from tillcast.operators.grubbs_math import find_inlier_range, survivors


@pytest.mark.parametrize("order", ["store", "amount"])
def test_map_side_aggregation_gives_same_fences_in_any_row_order(spark, order):
    rng = random.Random(1)
    edge_cases = [None, math.nan, math.inf, -math.inf, -0.0, 0.0, 90.0]
    rows = [
        (n % 5, round(rng.gauss(9, 1), 1), rng.choice([None, 1, 2])) for n in range(300)
    ]
    rows += [(1, amount, 70) for amount in edge_cases] + [
        (8, None, None),
        (9, 1.0, None),
    ]
    df = frame(spark, "store INT, amount DOUBLE, visits INT", rows).repartition(3)
    df = df.sortWithinPartitions(order)
    columns = ["amount", "visits"]
    # A floating-point key falls back to native Spark grouping.
    expected_df = compute_grubbs_fences(
        df.withColumn("store", df.store * 1.0), ["store"], columns
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        for clustered in (False, True):
            actual = compute_grubbs_fences(
                df, ["store"], columns, clustered=clustered
            ).collect()
            assert sorted(actual) == sorted(expected_df.collect())
    assert len(actual) == 11 and any(row.n_outliers for row in actual)


@pytest.mark.filterwarnings("error")
def test_batched_inliers_match_per_series_inliers():
    rng = np.random.default_rng(1)
    samples = [
        np.round(rng.standard_t(2, size), 1) for size in rng.integers(1, 80, 300)
    ]
    samples += map(
        np.array, ([0.0] * 5, [0.1] * 7, [0.0, 1.0], [1e300, -1e300, *range(30)])
    )
    weights = [rng.integers(1, 4, len(sample)) for sample in samples]
    expected = []
    for sample, counts in zip(samples, weights):
        distinct, inverse = np.unique(sample, return_inverse=True)
        inliers = distinct[
            find_inlier_range(distinct, np.bincount(inverse, counts), 0.05)
        ]
        expected += np.isin(sample, inliers).tolist()
    series_ids = np.repeat(range(len(samples)), list(map(len, samples)))
    actual = survivors(
        series_ids, np.concatenate(samples), np.concatenate(weights), 0.05
    )
    assert actual.tolist() == expected and not all(expected)


def test_many_stores_are_batched_into_few_calls(spark, monkeypatch):
    n_stores = 300
    n_days = 40
    n_calls = spark.sparkContext.accumulator(0)

    def counting_wrapper(*args):
        n_calls.add(1)
        return survivors(*args)

    monkeypatch.setattr(grubbs, "survivors", counting_wrapper)
    store_days = [(store, day) for store in range(n_stores) for day in range(n_days)]
    rows = [
        (store, store + (day % 3 if day else 99), day % 2) for store, day in store_days
    ]
    df = frame(spark, "store INT, amount INT, promo INT", rows)
    actual = compute_grubbs_fences(
        df, ["store"], ["amount", "promo"], clustered=True
    ).collect()
    amount_fences = [
        (store, "amount", store, store + 2, 1) for store in range(n_stores)
    ]
    promo_fences = [(store, "promo", 0, 1, 0) for store in range(n_stores)]
    assert sorted(actual) == sorted(amount_fences + promo_fences)
    assert 0 < n_calls.value < 10
