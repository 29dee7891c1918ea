"""End-to-end tests of training and forecasting jobs, evaluated on held-out sample data."""

import json
import math
from dataclasses import replace
from datetime import date
from functools import partial
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    read_exported_forecast,
    get_file_stats,
    frame,
    run_sql,
)
from tillcast.features.storage import open_matrix
from tillcast.models import suites
from tillcast.models.budgets import QUICK_BUDGET
from tillcast.models.learners import ForestSettings
from tillcast.models.trainer import Trainer
from tillcast.plans import forecasting, trials
from tillcast.plans.loading import load_panel_files
from tillcast.settings import DEFAULT_SETTINGS
from tillcast.sources.exports import read_published
from tillcast.sources.tables import SCHEMAS, read_table
from tillcast.streaming.sink import TriggerSettings


def reference_rmspe(pairs):
    return math.sqrt(fmean(((y - p) / y) ** 2 if y else 0 for y, p in pairs))


@pytest.fixture(scope="module")
def trainer(spark, sample_dir):
    return Trainer(spark, sample_dir, None, DEFAULT_SETTINGS)


@pytest.fixture(scope="module")
def held_out(sample_dir):
    """Map each validation row ID to its sales and its store's median positive sales."""
    _, rows = run_sql(
        sample_dir,
        """SELECT row_id, sales, median(sales) FILTER (sales > 0) OVER (PARTITION BY store)
           FROM store_days QUALIFY sale_date > DATE '2015-06-15' AND sales >= 0""",
    )
    return {row_id: (sales, store_median) for row_id, sales, store_median in rows}


@pytest.fixture(scope="module")
def store_median_error(held_out):
    return reference_rmspe(held_out.values())


@pytest.fixture(scope="module")
def check_forecast(sample_dir):
    """Return a check that a forecast is complete and mostly near known stores' median sales."""
    _, rows = run_sql(
        sample_dir,
        """SELECT id, CASE WHEN is_open = 1 THEN usual END
           FROM future_days LEFT JOIN (
               SELECT store, median(sales) AS usual FROM store_days WHERE sales > 0
               GROUP BY store HAVING count(*) >= 100
           ) USING (store)""",
    )
    median_by_id = dict(rows)

    def check(forecast, log_prediction_col="prediction"):
        assert sorted(row.id for row in forecast) == sorted(median_by_id)
        assert all(
            row.sales == int(math.exp(row[log_prediction_col]) - 1) for row in forecast
        )
        ratios = [
            row.sales / median_by_id[row.id] for row in forecast if median_by_id[row.id]
        ]
        assert fmean(1 / 1.5 <= ratio <= 1.5 for ratio in ratios) >= 0.85

    return check


def get_verified_score(rows, held_out, correction_factor):
    """Return a validation report's score after checking it against the report's rows."""
    expected = [(row_id, sales) for row_id, (sales, _) in held_out.items()]
    assert sorted((row.row_id, row.sales) for row in rows) == sorted(expected)
    (score,) = {row.score for row in rows}
    pairs = [
        (row.sales, correction_factor * math.expm1(row.prediction)) for row in rows
    ]
    assert score == pytest.approx(reference_rmspe(pairs), rel=1e-9)
    return score


def test_untuned_models_beat_global_median_baseline(spark, sample_dir, held_out):
    _, [(median, n_train)] = run_sql(
        sample_dir,
        """SELECT median(sales) FILTER (sales > 0), count(*) FILTER (sales >= 0 AND best > 0)
           FROM (SELECT *, max(sales) OVER (PARTITION BY store) AS best FROM store_days)
           WHERE sale_date <= DATE '2015-06-15'""",
    )
    baseline = reference_rmspe((sales, median) for sales, _ in held_out.values())
    results = trials.compare_models(spark, sample_dir).collect()
    assert [row.model for row in results] == ["linear", "forest", "boosted"]
    for row in results:
        assert (row.n_train, row.n_validation) == (n_train, len(held_out))
        assert 0 < row.score < row.baseline == pytest.approx(baseline)


def test_forest_is_saved_only_below_error_threshold(
    spark, sample_dir, trainer, held_out, store_median_error
):
    rows = trials.train_forest(spark, sample_dir).collect()
    assert get_verified_score(rows, held_out, 0.985) < min(0.15, store_median_error)
    assert rows[0].saved and trainer.model_name(QUICK_BUDGET.forest) in trainer.models

    stump_budget = replace(QUICK_BUDGET, forest=ForestSettings(n_trees=1, max_depth=1))
    stump_result = trials.train_forest(spark, sample_dir, budget=stump_budget).first()
    assert stump_result.score >= 0.15
    assert (
        not stump_result.saved
        and trainer.model_name(stump_budget.forest) not in trainer.models
    )


def test_boosted_model_predicts_with_best_iteration(
    spark, sample_dir, held_out, store_median_error
):
    rows = trials.train_boosted(spark, sample_dir).collect()
    assert get_verified_score(rows, held_out, 1) < store_median_error
    curve = trials.boosting_curve(spark, sample_dir).collect()
    (best,) = [row for row in curve if row.is_best]
    assert [row.n_trees for row in curve] == list(
        range(1, best.n_trees + best.patience + 1)
    )
    assert 5 <= len(curve) < best.max_round
    assert best == min(curve, key=lambda row: row.score)
    assert best.score < store_median_error and best.train_score < curve[0].train_score


def test_feature_importance_ranks_by_split_count(spark, sample_dir, trainer):
    rows = sorted(trials.feature_importance(spark, sample_dir).collect())
    assert [row.place for row in rows] == list(range(1, 11))
    assert rows == sorted(rows, key=lambda row: (-row.n_splits, row.feature))
    model = trainer.saved_boosted(QUICK_BUDGET.boosted).model
    assert {row.total_splits for row in rows} == {
        (model.totalNumNodes - model.getNumTrees) // 2
    }


def test_reloaded_models_reproduce_scores(
    spark, sample_dir, held_out, store_median_error
):
    rows = trials.rescore_saved_models(spark, sample_dir).collect()
    assert [row.model for row in rows] == ["forest", "boosted"]
    for row in rows:
        assert row.n_validation == len(held_out)
        assert (
            store_median_error > row.score == pytest.approx(row.score_before, rel=1e-9)
        )


@pytest.mark.parametrize("job", [trials.tune_forest, trials.tune_boosted])
def test_tuning_selects_lowest_mean_error_over_five_folds(spark, sample_dir, job):
    rows = job(spark, sample_dir).collect()
    assert [row[:2] for row in rows] == [
        (n, fold) for n in (1, 2) for fold in range(1, 6)
    ]
    means = {
        n: fmean(row.fold_score for row in rows if row.candidate == n) for n in (1, 2)
    }
    candidates = [json.loads(row.parameters) for row in rows]
    assert (
        len(
            {candidate.get("learning_rate", str(candidate)) for candidate in candidates}
        )
        == 2
    )
    for row in rows:
        assert 0 < row.fold_score < 0.2 and row.mean_score == pytest.approx(
            means[row.candidate]
        )
        assert row.is_best == (row.candidate == min(means, key=means.get))


def test_ablation_writes_one_row_per_feature_and_saves_no_model(
    spark, sample_dir, trainer
):
    shallow_budget = replace(
        QUICK_BUDGET, ablation=replace(QUICK_BUDGET.ablation, max_depth=2, max_round=1)
    )
    stats_before = get_file_stats(trainer.path("models"))
    rows = trials.feature_ablation(spark, sample_dir, budget=shallow_budget).collect()
    assert sorted(row.feature for row in rows) == sorted(trainer.matrix.inputs)
    assert len({row.score for row in rows}) > 1 == len({row.base_line for row in rows})
    assert all(
        row.delta == row.base_line - row.score and row.duration > 0 for row in rows
    )
    assert len({row.duration for row in rows}) == len(rows)
    assert "run_at" in read_published(spark, trainer.path("ablation")).columns
    assert get_file_stats(trainer.path("models")) == stats_before


def test_resumed_suite_skips_completed_seeds(
    spark, sample_dir, trainer, store_median_error, monkeypatch
):
    def train_suite(budget=QUICK_BUDGET):
        runs_df = trials.train_seed_ensemble(
            spark, sample_dir, budget=budget, suite="spring"
        )
        return runs_df.collect()

    completed_runs = train_suite(replace(QUICK_BUDGET, seeds=range(767, 769)))
    fitted_seeds = []

    def boost_spy(train, validation, settings, boost=suites.boost, **kwargs):
        fitted_seeds.append(settings.seed)
        return boost(train, validation, settings, **kwargs)

    monkeypatch.setattr(suites, "boost", boost_spy)
    runs = train_suite()
    assert fitted_seeds == [769] and set(completed_runs) < set(runs)
    assert len({run.score for run in runs}) == 3
    for run in runs:
        assert run.score < store_median_error and 1 <= run.ntree_limit <= run.max_round
        assert json.loads(run.parameters)["seed"] == run.random_state
    with pytest.raises(ValueError, match="other settings"):
        train_suite(
            replace(QUICK_BUDGET, member=replace(QUICK_BUDGET.member, max_depth=2))
        )


def test_single_forecast_respects_ntree_limit(
    spark, sample_dir, trainer, tmp_path, check_forecast
):
    full_rows = trials.single_forecast(spark, sample_dir, output=tmp_path).collect()
    check_forecast(full_rows)
    n_trees = trainer.saved_boosted(QUICK_BUDGET.boosted).model.getNumTrees
    assert {row.ntree_limit for row in full_rows} == {n_trees}
    exported = read_exported_forecast(tmp_path / "current")
    assert exported == {row.id: row.sales for row in full_rows}

    one_tree_rows = trials.single_forecast(spark, sample_dir, ntree_limit=1).collect()
    assert (
        len({row.prediction for row in one_tree_rows})
        <= 2**QUICK_BUDGET.boosted.max_depth
    )
    assert len({row.prediction for row in one_tree_rows}) < len(
        {row.prediction for row in full_rows}
    )


def test_ensemble_is_weighted_mean_of_top_runs(
    spark, sample_dir, tmp_path, check_forecast
):
    run_forecasts = trials.forecast_each_run(
        spark, sample_dir, output=tmp_path / "each"
    ).collect()
    runs = trials.train_seed_ensemble(spark, sample_dir).collect()
    export_dir = tmp_path / "each" / "current"
    for run in runs:
        run_rows = [
            row for row in run_forecasts if row.random_state == run.random_state
        ]
        check_forecast(run_rows)
        exported = read_exported_forecast(export_dir / f"part={run.random_state}")
        assert exported == {row.id: row.sales for row in run_rows}

    blended = trials.ensemble_forecast(
        spark, sample_dir, top=2, rank_by="train_score", output=tmp_path / "blend"
    ).collect()
    check_forecast(blended, "blend")
    members = sorted(runs, key=lambda run: run.train_score)[:2]
    weights = [(1 - run.score) / run.ntree_limit for run in members]
    predictions = {(row.random_state, row.id): row.prediction for row in run_forecasts}
    for row in blended:
        values = [predictions[run.random_state, row.id] for run in members]
        assert (row.lowest, row.highest, row.n_members) == (min(values), max(values), 2)
        assert row.blend == pytest.approx(fmean(values, weights), rel=1e-12)


def test_revised_plan_only_affects_rows_with_changed_features(
    spark, sample_dir, trainer, tmp_path
):
    old_sales = {
        row.id: row.sales
        for row in trials.ensemble_forecast(spark, sample_dir).collect()
    }
    stats_before = get_file_stats(trainer.workspace)
    future_df = read_table(spark, sample_dir, "future_days")
    is_promoted = F.col("sale_date").between("2015-08-10", "2015-08-23") & (
        F.col("store") % 2 == 0
    )
    new_row_df = frame(
        spark, SCHEMAS["future_days"], [(-1, 10**9, 1, date(2015, 8, 3), 1, 0, "0", 7)]
    )
    plan_df = future_df.withColumn(
        "promo", F.when(is_promoted, 1).otherwise(F.col("promo"))
    ).union(new_row_df)

    forecast_plan = partial(
        forecasting.forecast_revised_plan, spark, sample_dir, budget=QUICK_BUDGET
    )
    rows = {row.id: row for row in forecast_plan(plan_df, output=tmp_path).collect()}
    assert {key: row.old_sales for key, row in rows.items()} == {**old_sales, -1: None}
    assert read_exported_forecast(tmp_path / "current") == {
        key: r.new_sales for key, r in rows.items()
    }
    unchanged_rows = [row for row in rows.values() if not row.inputs_changed]
    assert (
        all(row.new_sales == row.old_sales for row in unchanged_rows)
        and rows[-1].inputs_changed
    )
    assert not any(row.inputs_changed for row in rows.values() if row.store % 2)
    new_promo_rows = [
        rows[day.id]
        for day in future_df.where(is_promoted & (future_df.promo == 0)).collect()
    ]
    assert all(row.inputs_changed and row.promo == 1 for row in new_promo_rows)
    assert sum(row.new_sales - row.old_sales for row in new_promo_rows) > 0
    assert stats_before and get_file_stats(trainer.workspace) == stats_before
    with pytest.raises(ValueError, match="an id of its own"):
        forecast_plan(plan_df.union(new_row_df))


def test_ensemble_selects_members_by_holdout_score(spark, sample_dir, tmp_path):
    runs = trials.train_seed_ensemble(spark, sample_dir).collect()
    worst_seed = max(runs, key=lambda run: run.score).random_state
    # Use the worst run's predictions as synthetic labels so that its holdout error is zero.
    predictions_df = trials.forecast_each_run(spark, sample_dir).where(
        F.col("random_state") == worst_seed
    )
    labels_path = str(tmp_path / "labels")
    predictions_df.withColumn("board", F.lit("private")).write.parquet(labels_path)
    with pytest.raises(ValueError, match="score_saved_suite"):
        trials.ensemble_forecast(spark, sample_dir, rank_by="private_score")

    scores = forecasting.score_saved_suite(
        spark, sample_dir, labels_path, budget=QUICK_BUDGET
    ).collect()
    assert [run.random_state for run in scores if run.private_score == 0] == [
        worst_seed
    ]
    assert {(run.n_public, run.n_private) for run in scores} == {
        (0, predictions_df.count())
    }
    ensemble_df = trials.ensemble_forecast(
        spark, sample_dir, top=1, rank_by="private_score"
    )
    assert_same_rows(
        ensemble_df["id", "blend"].collect(),
        predictions_df["id", "prediction"].collect(),
    )


def test_backtest_blends_runs_with_lowest_holdout_error(spark, sample_dir, tmp_path):
    _, days = run_sql(
        sample_dir,
        """SELECT row_id, sales, board, median(sales) FILTER (sales > 0) OVER (PARTITION BY store)
           FROM store_days LEFT JOIN holdout_rows USING (row_id)
           QUALIFY sale_date BETWEEN DATE '2014-08-01' AND DATE '2014-09-17'""",
    )
    private_rows = [
        day
        for day in days
        if day[2] == "private" and day[1] is not None and day[1] >= 0
    ]
    rows = trials.backtest_ensemble(spark, sample_dir, output=tmp_path).collect()
    runs = {row.random_state: row for row in rows}
    predictions = {(row.random_state, row.row_id): row.prediction for row in rows}
    assert len(runs) == 4 and len(rows) == len(predictions) == 4 * len(days)
    for seed, run in runs.items():
        pairs = [
            (sales, int(math.exp(predictions[seed, key]) - 1))
            for key, sales, *_ in private_rows
        ]
        assert run.private_score == pytest.approx(reference_rmspe(pairs))
        assert run.n_rounds == run.ntree_limit + run.patience

    members = sorted(runs.values(), key=lambda run: run.private_score)[:2]
    assert {run for run in runs.values() if run.is_member} == set(members)
    weights = [(1 - run.score) / run.ntree_limit for run in members]
    for row in rows:
        values = [predictions[run.random_state, row.row_id] for run in members]
        assert row.blend == pytest.approx(fmean(values, weights))
    blend = read_exported_forecast(tmp_path / "current")
    assert blend == {row.row_id: row.sales for row in rows}
    baseline_error = reference_rmspe(
        (sales, median) for _, sales, _, median in private_rows
    )
    assert (
        reference_rmspe((sales, blend[key]) for key, sales, *_ in private_rows)
        < baseline_error
    )


def test_forecast_from_files_covers_all_test_rows_and_rerun_skips_training(
    spark, sample_dir, tmp_path, monkeypatch
):
    panel_df = load_panel_files(spark, sample_dir)
    key_cols = ["file_name", "id", "store", "sale_date"]
    forecast_df = trials.forecast_from_files(spark, sample_dir, tmp_path)
    assert_same_rows(
        forecast_df[key_cols].collect(),
        panel_df.where("split = 'test'")[key_cols].collect(),
    )
    medians_df = (
        panel_df.where("sales > 0")
        .groupBy("store")
        .agg(F.median("sales").alias("usual"))
    )
    open_days_df = forecast_df.join(
        panel_df.where("is_open = 1"), key_cols, "semi"
    ).join(medians_df, "store")
    assert (
        fmean(1 / 1.5 <= row.sales / row.usual <= 1.5 for row in open_days_df.collect())
        >= 0.85
    )

    monkeypatch.delattr(suites, "boost")
    stats_before = get_file_stats(tmp_path / "from_files" / "matrices")
    rerun_df = trials.forecast_from_files(spark, sample_dir, tmp_path)
    assert_same_rows(rerun_df.collect(), forecast_df.collect())
    assert (
        stats_before
        and get_file_stats(tmp_path / "from_files" / "matrices") == stats_before
    )
    assert 0 < rerun_df.first().n_train <= panel_df.where("split = 'train'").count()


def test_ensemble_uses_equal_weights_when_no_run_has_usable_score(
    spark, sample_dir, monkeypatch
):
    def get_runs_with_inflated_errors(suite, original_runs=suites.Suite.runs):
        return original_runs(suite).withColumn("score", F.col("score") + 1)

    monkeypatch.setattr(suites.Suite, "runs", get_runs_with_inflated_errors)
    for row in trials.ensemble_forecast(spark, sample_dir, top=2).collect():
        assert row.blend == pytest.approx((row.lowest + row.highest) / 2)


def test_single_member_ensemble_matches_best_run_score(spark, sample_dir, held_out):
    results = sorted(trials.ensemble_size_trials(spark, sample_dir).collect())
    scores = [
        run.score for run in trials.train_seed_ensemble(spark, sample_dir).collect()
    ]
    assert [row[:2] for row in results] == [(n, len(held_out)) for n in (1, 2, 3)]
    assert results[0].score == pytest.approx(min(scores), rel=1e-3)
    assert results[-1].score < max(scores)


def test_streaming_forecasts_match_batch_forecasts(
    spark, sample_dir, trainer, check_forecast
):
    def run_stream():
        trigger = TriggerSettings(files_per_batch=1)
        return trials.stream_forecast(
            spark, sample_dir, trainer.workspace, trigger
        ).collect()

    streamed = run_stream()
    check_forecast(streamed)
    assert all(row.prediction == row.batch_prediction for row in streamed)
    assert_same_rows(run_stream(), streamed)


def test_training_raises_on_empty_history(spark, empty_dir):
    with pytest.raises(ValueError, match="Training needs days"):
        trials.train_boosted(spark, empty_dir)
