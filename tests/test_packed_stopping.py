"""Tests for early stopping on packed rows."""

from dataclasses import replace

import pytest

from tests.support import list_scratch_tables
from tests.test_packed_training import (
    INPUTS,
    UNSAMPLED_SETTINGS,
    make_observations,
    pack,
    predictions,
)
from tillcast.functions.metrics import sales_error
from tillcast.models import growing
from tillcast.models.boosting import boost, truncate_ensemble
from tillcast.models.data import vectorize
from tillcast.models.evaluation import score
from tillcast.models.packed import Binned


def test_long_fit_trains_each_tree_once_and_matches_mllib(spark, monkeypatch):
    trained_tree_ids = []

    def spy_grow(rows, tree_ids, *args, original=growing._grow):
        trained_tree_ids.extend(tree_ids)
        return original(rows, tree_ids, *args)

    monkeypatch.setattr(growing, "_grow", spy_grow)
    vectors = vectorize(make_observations(spark, 1), INPUTS)
    settings = replace(UNSAMPLED_SETTINGS, max_depth=1, max_round=12, patience=2)
    with pack(make_observations(spark, 1)) as packed_rows:
        fit = boost(packed_rows, vectors, settings)
    assert trained_tree_ids == list(range(12)) and fit.train_scores == pytest.approx(
        fit.scores
    )
    mllib_model = settings.estimator().fit(vectors)
    assert predictions(fit.model, vectors) == pytest.approx(
        predictions(mllib_model, vectors)
    )


def test_each_round_is_scored_once_and_matches_vector_scoring(spark, monkeypatch):
    scored_rounds = []

    def spy_predictions(rows, model, first_round, original=Binned.predictions):
        scored_rounds.extend(range(first_round, model.getNumTrees + 1))
        return original(rows, model, first_round)

    monkeypatch.setattr(Binned, "predictions", spy_predictions)
    # Adding 0.5 puts values exactly on the split thresholds between the integer training values.
    validation_df = make_observations(spark, 2)
    validation_df = vectorize(
        validation_df.withColumn("signal", validation_df.signal + 0.5), INPUTS
    ).drop("id")
    settings = replace(UNSAMPLED_SETTINGS, max_depth=1, max_round=6)
    tables_before = list_scratch_tables(spark)
    with pack(make_observations(spark, 1)) as packed_rows:
        fit = boost(packed_rows, validation_df, settings, track_train=False)
    assert (
        scored_rounds == [1, 2, 3, 4, 5, 6]
        and list_scratch_tables(spark) == tables_before
    )
    errors = [
        score(truncate_ensemble(fit.model, n), validation_df, sales_error)
        for n in scored_rounds
    ]
    assert fit.scores == pytest.approx(errors)
