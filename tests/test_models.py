"""Tests for boosting, tuning and ablation on small synthetic data with one informative feature."""

import json
import math
import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.tuning import TrainValidationSplit
from pyspark.sql import functions as F

from tests.support import assert_same_rows, frame
from tillcast.functions.metrics import log_error, sales_error
from tillcast.models import boosting
from tillcast.models.data import TrainingData, cached, rebalance_partitions, vectorize
from tillcast.models.evaluation import MetricEvaluator, score
from tillcast.models.forests import grow_forest
from tillcast.models.learners import BoostingSettings, ForestSettings
from tillcast.models.storage import ModelStore

INPUTS = ("signal", "noise", "constant")
SMALL_SETTINGS = BoostingSettings(
    max_depth=2, learning_rate=1, min_leaf_rows=1, max_round=40, patience=2
)


def make_observations(spark, seed, n_rows):
    rng = random.Random(seed)
    signals = [rng.randrange(8) for _ in range(n_rows)]
    rows = [
        (n, n % 7, 6 + signal / 4 + rng.gauss(0, 0.1), signal, rng.random(), None)
        for n, signal in enumerate(signals)
    ]
    schema = "id INT, store INT, label DOUBLE, signal INT, noise DOUBLE, constant INT"
    return frame(spark, schema, rows)


@pytest.fixture(scope="module")
def data(spark):
    train_df, validation_df = (
        vectorize(make_observations(spark, seed, 140), INPUTS) for seed in (1, 2)
    )
    with cached(train_df.coalesce(2)) as train_df, cached(
        validation_df.coalesce(1)
    ) as validation_df:
        yield TrainingData(train_df, validation_df, 140, 140)


@pytest.fixture(scope="module")
def fit(data):
    return boosting.boost(data.train, data.validation, SMALL_SETTINGS)


def test_vectorize_replaces_missing_and_infinite_values_with_zero(spark):
    df = frame(
        spark, "promo INT, precipitation_mm DOUBLE", [(None, math.inf), (1, math.nan)]
    )
    vectors = vectorize(df, df.columns).collect()
    assert [list(row.features) for row in vectors] == [[0, 0], [1, 0]]


def test_rebalance_produces_even_partitions_in_deterministic_order(spark):
    skewed_key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id"))
    rebalanced_df = rebalance_partitions(spark.range(4000).repartition(4, skewed_key))
    rows = rebalanced_df.select(F.spark_partition_id(), "id").collect()
    assert rows == sorted(rows) and sorted(row.id for row in rows) == list(range(4000))
    assert all(900 < size < 1100 for size in Counter(row[0] for row in rows).values())


def test_training_set_is_scored_once_across_refits(data, monkeypatch):
    calls = []

    def spy_error_curve(model, rows, metric, original=boosting._error_curve):
        calls.append((rows is data.train, model.getNumTrees))
        return original(model, rows, metric)

    monkeypatch.setattr(boosting, "_error_curve", spy_error_curve)
    settings = replace(
        SMALL_SETTINGS,
        learning_rate=0.1,
        row_share=1,
        input_share=1,
        patience=1,
        max_round=8,
    )
    fit = boosting.boost(data.train, data.validation, settings)
    assert calls == [(False, 4), (False, 8), (True, len(fit.scores))]


def test_boosting_stops_exactly_patience_rounds_after_best_round(fit):
    assert SMALL_SETTINGS.patience < fit.best_round
    assert (
        fit.model.getNumTrees
        == len(fit.scores)
        == fit.best_round + SMALL_SETTINGS.patience
    )
    assert len(fit.scores) < SMALL_SETTINGS.max_round


def test_patience_and_validation_set_only_affect_stopping_round(data):
    def dump_trees(fit):
        return [tree.toDebugString.partition("\n")[2] for tree in fit.model.trees]

    train_df = data.train.coalesce(1)
    settings = replace(SMALL_SETTINGS, learning_rate=0.3, patience=1)
    low_patience_fit = boosting.boost(train_df, data.validation, settings)
    high_patience_fit = boosting.boost(
        train_df, data.validation, replace(settings, patience=40)
    )
    mislabeled_fit = boosting.boost(
        train_df, data.validation.withColumn("label", F.lit(7.0)), settings
    )
    assert (
        len(mislabeled_fit.scores)
        < 4
        < len(low_patience_fit.scores)
        < len(high_patience_fit.scores)
        == 40
    )
    assert low_patience_fit.scores == pytest.approx(
        high_patience_fit.scores[: len(low_patience_fit.scores)], rel=1e-12
    )
    for fit in (low_patience_fit, high_patience_fit, mislabeled_fit):
        assert fit.model.treeWeights == [1] + [0.15] * (len(fit.scores) - 1)
        assert dump_trees(fit) == dump_trees(high_patience_fit)[: len(fit.scores)]


def test_error_curve_matches_truncated_model_scores(data, fit):
    for n_trees in (1, fit.best_round, len(fit.scores)):
        model = boosting.truncate_ensemble(fit.model, n_trees)
        errors = [score(model, df, sales_error) for df in (data.validation, data.train)]
        assert errors == pytest.approx(
            [fit.scores[n_trees - 1], fit.train_scores[n_trees - 1]]
        )


def test_early_stopped_model_round_trips_through_model_store(spark, fit, tmp_path):
    store = ModelStore(spark, tmp_path)
    store.save_boosted("Any name", fit, INPUTS)
    loaded = store.load("Any name")
    df = make_observations(spark, 3, 20)
    assert (loaded.scores, loaded.train_scores) == (fit.scores, fit.train_scores)
    expected_df = fit.best_model().transform(vectorize(df, INPUTS)).drop("features")
    reordered_df = df.select("id", "store", "label", *reversed(INPUTS))
    assert_same_rows(loaded.predict(reordered_df).collect(), expected_df.collect())

    debug_string = fit.model.toDebugString
    split_counts = {
        name: debug_string.count(f"If (feature {index} ")
        for index, name in enumerate(INPUTS)
    }
    assert dict(loaded.split_counts().collect()) == {
        name: n for name, n in split_counts.items() if n
    }


def test_parallel_subforests_merge_into_one_persistable_forest(spark, data, tmp_path):
    settings = ForestSettings(n_trees=5, min_leaf_rows=3)
    forest = grow_forest(data.train, data.n_train, settings)
    assert (forest.getNumTrees, forest.getMaxDepth()) == (5, settings.max_depth)
    assert len({tree.toDebugString.partition("\n")[2] for tree in forest.trees}) == 5
    rows = forest.transform(data.validation).collect()
    assert rows[0].prediction == pytest.approx(
        sum(tree.predict(rows[0].features) for tree in forest.trees) / 5
    )
    assert score(forest, data.validation, log_error) < 0.03
    store = ModelStore(spark, str(tmp_path))
    store.save_forest("deep", forest, INPUTS, 0.0)
    assert store.load("deep").model.transform(data.validation).collect() == rows


def test_metric_evaluator_works_with_mllib_tuning(data):
    tree = DecisionTreeRegressor()
    param_grid = [{tree.maxDepth: 0}, {tree.maxDepth: 3}]
    tuner = TrainValidationSplit(
        estimator=tree,
        estimatorParamMaps=param_grid,
        evaluator=MetricEvaluator(log_error),
        seed=1,
    )
    assert tuner.fit(data.train).bestModel.depth == 3
