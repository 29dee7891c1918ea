"""Test DataFrame operators against brute-force results, with and without hot keys."""

import math
import random
import statistics
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, configured, force_large_table_paths, frame
from tillcast.operators import skew
from tillcast.operators.categories import build_dictionary, encode
from tillcast.operators.histogram import compute_histograms
from tillcast.operators.ordering import with_row_number, with_running_total
from tillcast.operators.quantiles import (
    QUARTILES,
    compute_group_medians,
    quantiles_from_counts,
)
from tillcast.operators.rolling import with_rolling_medians
from tillcast.operators.runs import merge_spans, find_date_runs, to_single_day_spans
from tillcast.operators.skew import HotKeys, lookup

SCHEMA = "key BIGINT, id BIGINT, x DOUBLE"


def make_groups():
    rng = random.Random(1)
    values = [None, None, -3.0, 0.0, 0.5, *map(float, range(20))]
    large_group = rng.choices(values, k=70) + [None] * 9
    groups = {1: large_group, 2: [4.0], 3: [None] * 6, 4: [1.0, None, 2.0]}
    ids = iter(sorted(rng.sample(range(10**15), 200)))
    return {key: [(key, next(ids), x) for x in xs] for key, xs in groups.items()}


GROUPS = make_groups()
ROWS = [row for group in GROUPS.values() for row in group]


@pytest.fixture
def rows(spark):
    return frame(spark, SCHEMA, random.Random(2).sample(ROWS, len(ROWS)))


def median(values):
    non_null = [value for value in values if value is not None]
    return statistics.median(non_null) if non_null else None


def test_row_numbers_are_sequential_within_each_group(rows, any_limits):
    expected = [
        (*row, n) for group in GROUPS.values() for n, row in enumerate(group, start=1)
    ]
    assert_same_rows(with_row_number(rows, "n", ["key"], ["id"]).collect(), expected)


def test_row_numbers_are_global_without_partition_keys(rows, any_limits):
    expected = [(*row, n) for n, row in enumerate(reversed(ROWS), start=1)]
    assert_same_rows(with_row_number(rows, "n", [], [F.desc("id")]).collect(), expected)


def test_running_totals(rows, any_limits):
    expected = []
    for group in GROUPS.values():
        sums = list(accumulate(row_id % 7 for _, row_id, _ in group))
        expected += [
            (*row, running_total, sums[-1]) for row, running_total in zip(group, sums)
        ]
    totals_df = with_running_total(rows, F.col("id") % 7, ["key"], ["id"])
    assert_same_rows(totals_df.collect(), expected)


def test_medians_ignore_nulls_and_keep_all_null_groups(rows, any_limits):
    measures = {"all": F.col("x"), "positive": F.when(F.col("x") > 0, F.col("x"))}
    expected = [
        (
            key,
            median(x for *_, x in group),
            median(x for *_, x in group if x and x > 0),
            len(group),
        )
        for key, group in GROUPS.items()
    ]
    medians_df = compute_group_medians(
        rows, ["key"], measures, alongside={"n": F.count("*")}
    )
    assert_same_rows(medians_df.collect(), expected)


def test_quantiles_interpolate_linearly(spark, any_limits):
    samples = {key: [x for *_, x in GROUPS[key] if x is not None] for key in (1, 2, 4)}
    counts = [
        (key, x, n) for key, xs in samples.items() for x, n in Counter(xs).items()
    ]
    counts_df = frame(spark, "key BIGINT, value DOUBLE, n BIGINT", counts)
    probabilities = {"least": 0.0, **QUARTILES, "odd": 0.937, "greatest": 1.0}
    expected = [
        (key, *np.quantile(xs, [*probabilities.values()]))
        for key, xs in samples.items()
    ]
    assert_same_rows(
        quantiles_from_counts(counts_df, ["key"], probabilities).collect(), expected
    )


@pytest.mark.parametrize("size", [1, 3, 7])
def test_rolling_medians_span_block_boundaries_and_fill_empty_windows(
    rows, any_limits, size
):
    expected = []
    for group in GROUPS.values():
        xs = [x for *_, x in group]
        window_medians = [
            median(xs[max(0, end - size) : end]) for end in range(1, len(xs) + 1)
        ]
        expected += [
            (*row, median(window_medians) if m is None else m)
            for row, m in zip(group, window_medians)
        ]
    smoothed_df = with_rolling_medians(rows, ["key"], ["id"], {"m": F.col("x")}, size)
    assert_same_rows(smoothed_df.collect(), expected)


def test_lookup_does_not_drop_or_duplicate_rows(spark, rows, any_limits):
    names = {1: "hot", 2: "small", 9: "unused"}
    lookup_df = frame(spark, "key INT, name STRING", list(names.items()))
    expected = [(*row, names.get(row[0])) for row in ROWS]
    assert_same_rows(lookup(rows, lookup_df, ["key"], ["id"]).collect(), expected)


def test_lookup_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(4000).withColumn("key", F.lit(1).cast("long"))
    lookup_df = frame(spark, "key BIGINT, name STRING", [(1, "hot")])
    with force_large_table_paths(spark, 50), configured(
        spark, {"spark.sql.shuffle.partitions": "16"}
    ):
        joined_df = lookup(skewed_df, lookup_df, ["key"], ["id"]).withColumn(
            "task", F.spark_partition_id()
        )
        partition_sizes = Counter(row.task for row in joined_df.collect())
    assert partition_sizes.total() == 4000
    assert max(partition_sizes.values()) < 4000 / 4


def test_isolated_hot_keys_use_broadcast_join(spark, rows, capsys):
    lookup_df = spark.range(50_000).select(
        F.col("id").alias("key"), F.xxhash64("id").alias("mark")
    )
    with force_large_table_paths(spark, 10), configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}
    ):
        joined_df = HotKeys.find(rows, ["key"]).apart(
            rows,
            lambda subset_df, hot_keys: lookup(
                subset_df, lookup_df, ["key"], ["id"], hot_keys
            ),
        )
        joined_df.explain()
        assert joined_df.where(F.col("mark") == F.xxhash64("key")).count() == len(ROWS)
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == plan.count("SortMergeJoin") == 1


def test_all_keys_are_treated_as_hot_when_hot_key_limit_is_exceeded(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 1)
    with force_large_table_paths(spark, 2):
        hot_keys = HotKeys.find(rows, ["key"])
        medians = compute_group_medians(
            rows, ["key"], {"m": F.col("x")}, hot=hot_keys
        ).collect()
    assert hot_keys.more_than_listed and len(hot_keys.pieces_by_hash) == 1
    assert rows.where(hot_keys.pieces() < 2).isEmpty()
    assert_same_rows(
        medians, [(key, median(x for *_, x in g)) for key, g in GROUPS.items()]
    )


def test_histogram_binning_is_exact_at_bin_edges(spark):
    series = {
        "edges": list(range(50)),
        "narrow": [2**63 - 1 - step for step in range(99)],
        "wide": [-(2**63), -1, 0, 2**63 - 1],
    }
    counts = [(name, value, 2) for name, values in series.items() for value in values]
    expected = Counter({("single", 25): 3})
    for name, value, n in counts:
        low, high = min(series[name]), max(series[name])
        expected[
            name, min(49, 1 + math.floor(Fraction(49 * (value - low), high - low)))
        ] += n

    counts_df = frame(
        spark, "series STRING, value BIGINT, n BIGINT", [*counts, ("single", 7, 3)]
    )
    bins = compute_histograms(counts_df, 49).collect()
    assert len(bins) == 4 * 49
    assert {
        (row.series, row.bin): row.n_values for row in bins if row.n_values
    } == expected


def test_histogram_handles_doubles_of_extreme_magnitude(spark):
    series = {"huge": [-1.7e308, 1e307, 1.7e308], "tiny": [0.0, 0.55e-20, 1e-20]}
    counts = [(name, value, 1) for name, values in series.items() for value in values]
    bins = compute_histograms(
        frame(spark, "series STRING, value DOUBLE, n BIGINT", counts), 10
    ).collect()
    assert sorted(row.bin for row in bins if row.n_values) == [1, 1, 6, 6, 10, 10]
    assert all(
        math.isfinite(row.lower_edge) and row.lower_edge < row.upper_edge
        for row in bins
    )


def test_dictionary_encodes_new_data_consistently(spark):
    initial_df = frame(
        spark, "kind STRING, size INT", [("c", 10), ("a", 9), (None, None), ("c", -1)]
    )
    dictionary = build_dictionary({"kind": initial_df, "size": initial_df})
    new_df = frame(
        spark,
        "id INT, kind STRING, size INT",
        [(1, "c", 10), (2, "b", 9), (3, None, 4)],
    )
    encoded_df = encode(new_df, dictionary, ["kind", "size"], ["id"])
    assert_same_rows(encoded_df.collect(), [(1, 1, 2), (2, -1, 1), (3, -1, -1)])


def test_find_date_runs_and_merge_spans_match_brute_force(spark):
    rng = random.Random(4)
    days = [date(2015, 12, 1) + timedelta(rng.randrange(90)) for _ in range(120)]
    expected = []
    for day in sorted(set(days)):
        start = expected.pop()[0] if day - timedelta(1) in days else day
        expected.append((start, day))

    df = frame(
        spark,
        "key INT, half INT, day DATE",
        [(1, n % 2, d) for n, d in enumerate(days)],
    )
    day_set_df = df.agg(F.collect_set("day").alias("days"))
    assert_same_rows(
        day_set_df.select(F.inline(find_date_runs(F.col("days")))).collect(), expected
    )
    partial_spans_df = merge_spans(
        to_single_day_spans(df, ["key", "half"], "day"), ["key", "half"]
    )
    assert_same_rows(
        merge_spans(partial_spans_df, ["key"]).drop("key").collect(), expected
    )
