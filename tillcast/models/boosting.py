"""Gradient boosting with early stopping on a custom metric.

MLlib's built-in early stopping supports neither patience nor custom metrics. Instead, a model is
fitted, evaluated after each tree and truncated at the early stopping round. If that round is not
reached, the model is refitted with the same seed and twice the rounds, which reproduces the same
trees and adds more. Patience and the validation set therefore affect only the number of trees.
Training on packed rows is incremental, so no tree is refitted and no round is evaluated twice.
"""

import logging
import re
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.metrics import Metric, sales_error
from tillcast.models.data import FEATURES, LABEL, PREDICTION, TrainingRows
from tillcast.models.growing import iter_boosted_trees
from tillcast.models.learners import BoostingSettings
from tillcast.models.packed import Binned, PackedRows, build_scoring_blocks
from tillcast.models.trees import build_mllib_gbt
from tillcast.sources.folders import materialize, working_tables
from tillcast.tuning import tuned

_PREDICTIONS_PER_BATCH = 250_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BoostedFit:
    """A boosted model truncated at the stopping round, with its per-round errors."""

    model: GBTRegressionModel
    scores: list[float]
    train_scores: list[float]

    @property
    def best_round(self) -> int:
        """The earliest round (one-based) with the lowest validation error."""
        return _best_round(self.scores)

    @property
    def best_score(self) -> float:
        """The validation error at the best round."""
        return min(self.scores)

    def best_model(self) -> GBTRegressionModel:
        """Return the model truncated at the best round."""
        return truncate_ensemble(self.model, self.best_round)


def boost(
    train: TrainingRows,
    validation: DataFrame,
    settings: BoostingSettings,
    metric: Metric = sales_error,
    track_train: bool = True,
) -> BoostedFit:
    """Fit boosted trees on ``train`` until ``metric`` on ``validation`` stops improving.

    If ``track_train`` is set, the much larger training set is also evaluated, but only once, using
    the truncated model.
    """
    if isinstance(train, PackedRows):
        return _boost_packed(train, validation, settings, metric, track_train)
    n_rounds = 2 * settings.patience
    while True:
        # Jump to max_round when close to it, since a slightly shorter fit would likely be repeated.
        n_rounds = (
            settings.max_round if 3 * n_rounds >= settings.max_round else 2 * n_rounds
        )
        model = settings.estimator(n_rounds).fit(train)
        scores = _error_curve(model, validation, metric)
        log.info(
            "Seed %d, %d trees: best error %.5f", settings.seed, n_rounds, min(scores)
        )
        stop_round = min(
            _early_stopping_round(scores, settings.patience), settings.max_round
        )
        if stop_round <= n_rounds:
            final_model = truncate_ensemble(model, stop_round)
            train_scores = (
                _error_curve(final_model, train, metric) if track_train else []
            )
            return BoostedFit(final_model, scores[:stop_round], train_scores)


def _boost_packed(
    train: PackedRows,
    validation: DataFrame,
    settings: BoostingSettings,
    metric: Metric,
    track_train: bool,
) -> BoostedFit:
    spark = validation.sparkSession
    binned_train = train.binned(settings.max_bins)
    fitted_trees = []
    scores = []
    stop_round = 1 + settings.patience
    with working_tables(spark), closing(iter_boosted_trees(train, settings)) as trees:
        blocks = build_scoring_blocks(
            validation, vector_to_array(FEATURES), binned_train.edges
        )
        binned_validation = Binned(materialize(blocks), binned_train.edges)
        while len(fitted_trees) < stop_round:
            # Each evaluation scans the validation set, so fit a few extra trees to amortize it.
            n_rounds = min(
                max(stop_round, 4 + len(fitted_trees) * 17 // 16), settings.max_round
            )
            fitted_trees += islice(trees, n_rounds - len(fitted_trees))
            model = build_mllib_gbt(spark, *zip(*fitted_trees))
            scores += _compute_packed_errors(
                model, binned_validation, metric, len(scores) + 1
            )
            log.info(
                "Seed %d, %d trees: best error %.5f",
                settings.seed,
                n_rounds,
                min(scores),
            )
            stop_round = min(
                _early_stopping_round(scores, settings.patience), settings.max_round
            )
    final_model = truncate_ensemble(model, stop_round)
    train_scores = (
        _compute_packed_errors(final_model, binned_train, metric, 1)
        if track_train
        else []
    )
    return BoostedFit(final_model, scores[:stop_round], train_scores)


def _compute_packed_errors(
    model: GBTRegressionModel, rows: Binned, metric: Metric, first_round: int
) -> list[float]:
    """Compute the error after each boosting round, starting at ``first_round``."""
    by_round = rows.predictions(model, first_round).groupBy("round")
    errors = by_round.agg(metric(F.col(LABEL), F.col(PREDICTION)))
    return [error for _, error in sorted(errors.collect())]


def fit_without_early_stopping(
    train: TrainingRows, settings: BoostingSettings
) -> GBTRegressionModel:
    """Fit all ``max_round`` trees, without early stopping."""
    if not isinstance(train, PackedRows):
        return settings.estimator().fit(train)
    with closing(iter_boosted_trees(train, settings)) as trees:
        return build_mllib_gbt(
            SparkSession.active(), *zip(*islice(trees, settings.max_round))
        )


def truncate_ensemble(model: GBTRegressionModel, n_trees: int) -> GBTRegressionModel:
    """Return a model with the first ``n_trees`` trees, or all trees if there are fewer."""
    if n_trees < 1:
        raise ValueError("A model needs at least one tree")
    if n_trees >= model.getNumTrees:
        return model
    # PySpark does not wrap the constructor that takes trees and weights.
    sc = SparkSession.active().sparkContext
    regression = sc._jvm.org.apache.spark.ml.regression
    trees = sc._gateway.new_array(regression.DecisionTreeRegressionModel, n_trees)
    weights = sc._gateway.new_array(sc._jvm.double, n_trees)
    sc._jvm.System.arraycopy(model._java_obj.trees(), 0, trees, 0, n_trees)
    sc._jvm.System.arraycopy(model._java_obj.treeWeights(), 0, weights, 0, n_trees)
    return GBTRegressionModel(
        regression.GBTRegressionModel(model.uid, trees, weights, model.numFeatures)
    )


def _best_round(scores: Sequence[float]) -> int:
    return scores.index(min(scores)) + 1


def _early_stopping_round(scores: Sequence[float], patience: int) -> int:
    """Return the early stopping round, assuming no improvement beyond the given scores."""
    best_round = 1
    for n_trees, score in enumerate(scores, start=1):
        if n_trees > best_round + patience:
            break
        if score < scores[best_round - 1]:
            best_round = n_trees
    return best_round + patience


def _build_leaf_table(model: GBTRegressionModel) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted leaf values of all trees as a flat array, and each tree's offset.

    A tree's debug string lists its leaves from left to right, matching MLlib's leaf indices.
    """
    leaf_values = [
        weight * np.array(re.findall(r"Predict: (\S+)", tree.toDebugString()), float)
        for tree, weight in zip(model._java_obj.trees(), model.treeWeights)
    ]
    return np.concatenate(leaf_values), np.cumsum([0, *map(len, leaf_values[:-1])])


def _error_curve(
    model: GBTRegressionModel, rows: DataFrame, metric: Metric
) -> list[float]:
    """Compute the error after each round in a single scan, evaluating each tree once per row."""
    leaf_table = rows.sparkSession.sparkContext.broadcast(_build_leaf_table(model))

    @F.arrow_udf("array<double>")
    def predict_staged(leaves: pa.Array) -> pa.Array:
        leaf_values, offsets = leaf_table.value
        contributions = leaf_values[
            leaves.flatten().to_numpy().reshape(-1, len(offsets)) + offsets
        ]
        return pa.ListArray.from_arrays(
            leaves.offsets, contributions.cumsum(axis=1).ravel()
        )

    predictions = predict_staged(vector_to_array("leaves").cast("array<int>"))
    errors = (
        model.transform(rows, {model.leafCol: "leaves"})
        .select(LABEL, F.posexplode_outer(predictions).alias("round", PREDICTION))
        .groupBy("round")
        .agg(metric(F.col(LABEL), F.col(PREDICTION)))
    )
    batch_size = max(1, _PREDICTIONS_PER_BATCH // model.getNumTrees)
    with tuned(
        rows.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
    ):
        curve = [error for _, error in sorted(errors.collect())]
    leaf_table.destroy()
    return curve
