"""Scoring jobs: evaluate, rank and blend previous model runs using their stored predictions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.labels import blend_label
from tillcast.functions.metrics import (
    CORRECTION_FACTOR,
    from_log,
    rmspe,
    to_log,
    from_log_truncated,
)
from tillcast.functions.numbers import nan_to_null
from tillcast.models import blending
from tillcast.operators.ordering import top_per_group
from tillcast.sources.exports import export_forecast, publish_table, read_published
from tillcast.sources.folders import materialize
from tillcast.sources.run_table import RUN_KEY, RunTable
from tillcast.sources.tables import read_table
from tillcast.sources.versions import VersionedFolder
from tillcast.sources.workspace import state_path, workspace_path
from tillcast.tuning import get_shuffle_conf, tuned

_BOARD_COUNTS = [f"n_{leaderboard}" for leaderboard in blending.LEADERBOARDS]


def _read_suite_rows(
    spark: SparkSession, data_dir: str, table: str, suite: str | None
) -> DataFrame:
    df = read_table(spark, data_dir, table)
    return df if suite is None else df.where(F.col("suite") == suite)


def _read_runs(spark: SparkSession, data_dir: str, suite: str | None) -> DataFrame:
    return _read_suite_rows(spark, data_dir, "model_runs", suite).dropDuplicates(
        list(RUN_KEY)
    )


def _read_holdout_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    daily_df = read_table(spark, data_dir, "store_days")
    return blending.get_holdout_sales(
        daily_df, read_table(spark, data_dir, "holdout_rows")
    )


def _score_runs(
    spark: SparkSession, data_dir: str, suite: str | None, held_out: DataFrame
) -> DataFrame:
    """Return each model run with its public and private leaderboard scores."""
    predictions_df = blending.get_valid_predictions(
        _read_suite_rows(spark, data_dir, "run_predictions", suite)
    )
    scores_df = blending.compute_leaderboard_scores(predictions_df, held_out, RUN_KEY)
    runs_df = _read_runs(spark, data_dir, suite)
    return runs_df.join(scores_df, list(RUN_KEY), "left").fillna(0, _BOARD_COUNTS)


def _join_predictions_with_actuals(
    spark: SparkSession, data_dir: str, suite: str | None
) -> DataFrame:
    """Join valid predictions to ``store`` and actual ``sales``; add ``forecast`` in sales units."""
    predictions_df = _read_suite_rows(spark, data_dir, "run_predictions", suite)
    actuals_df = blending.get_actual_sales(
        read_table(spark, data_dir, "store_days"), predictions_df
    )
    return (
        blending.get_valid_predictions(predictions_df)
        .join(actuals_df.select("row_id", "store", "sales"), "row_id")
        .withColumn("forecast", from_log(F.col("prediction")))
    )


def run_registry(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    suite: str | None = None,
) -> DataFrame:
    """Append the input runs, optionally filtered by suite, to the run table and read them back.

    Runs already in the table are skipped. Without a workspace, the table starts empty.
    """
    run_table = RunTable(spark, state_path(spark, workspace, "runs"))
    run_table.append(_read_suite_rows(spark, data_dir, "model_runs", suite))
    return run_table.read(suite)


def score_model_suite(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    suite: str | None = None,
) -> DataFrame:
    """Score the runs of one or all suites on the public and private holdouts and save the scores.

    Scoring a single suite preserves the stored scores of the other suites.
    """
    scores_df = _score_runs(
        spark, data_dir, suite, _read_holdout_sales(spark, data_dir)
    ).select(*RUN_KEY, *_BOARD_COUNTS, "public_score", "private_score")
    output_path = workspace_path(spark, data_dir, workspace, "scores")
    if suite is not None and VersionedFolder(spark, output_path).find():
        scores_df = scores_df.unionByName(
            read_published(spark, output_path).where(F.col("suite") != suite)
        )
    n_predictions = _read_suite_rows(spark, data_dir, "run_predictions", suite).count()
    with tuned(spark, get_shuffle_conf(spark, n_predictions)):
        published_df = publish_table(scores_df, output_path, split_by="suite")
    return (
        published_df
        if suite is None
        else read_published(spark, output_path, part=suite)
    )


def top_models(
    spark: SparkSession,
    data_dir: str,
    suite: str | None = None,
    top: int = 9,
    rank_by: str = "private_score",
) -> DataFrame:
    """Select each suite's top runs by a holdout score, along with their blend weights.

    Runs without that score are not ranked. A run with an invalid validation score or tree count
    keeps its rank but gets no weight.
    """
    runs_df = _score_runs(spark, data_dir, suite, _read_holdout_sales(spark, data_dir))
    return blending.select_top_runs(runs_df, rank_by, top).select(
        "suite",
        "place",
        "random_state",
        "private_score",
        "score",
        "ntree_limit",
        "weight",
    )


def ensemble_blend(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    suite: str | None = None,
    top: int = 9,
    rank_by: str = "private_score",
    output: str | None = None,
) -> DataFrame:
    """Blend the stored predictions of each suite's top runs and export one forecast per suite.

    The weighted mean is computed on the log scale.
    """
    ranked_df = materialize(top_models(spark, data_dir, suite, top, rank_by))
    predictions_df = _read_suite_rows(spark, data_dir, "run_predictions", suite)
    forecast_df = materialize(
        blending.get_member_predictions(predictions_df, ranked_df)
        .groupBy("suite", "row_id")
        .agg(
            F.count("*").cast("int").alias("n_members"),
            blending.weighted_mean().alias("blend"),
        )
        .withColumn("sales", from_log_truncated(F.col("blend")))
    )
    output = output or workspace_path(
        spark, data_dir, workspace, "exports", "ensemble_blend"
    )
    export_forecast(forecast_df, output, id_column="row_id", split_by="suite")
    return forecast_df


def blend_size_trials(
    spark: SparkSession,
    data_dir: str,
    suite: str | None = None,
    top: int = 20,
    rank_by: str = "private_score",
) -> DataFrame:
    """Score blends of the best 1 to ``top`` runs to help choose the ensemble size.

    Returns one row per suite and ensemble size, with the error on both leaderboards.
    """
    holdout_df = materialize(_read_holdout_sales(spark, data_dir))
    runs_df = _score_runs(spark, data_dir, suite, holdout_df)
    n_ranked = F.max("place").over(Window.partitionBy("suite")).alias("n_ranked")
    top_runs_df = blending.select_top_runs(runs_df, rank_by, top)
    ranked_df = materialize(top_runs_df.select(*RUN_KEY, "place", "weight", n_ranked))
    predictions_df = _read_suite_rows(spark, data_dir, "run_predictions", suite)
    blends_df = blending.compute_cumulative_blends(
        blending.get_member_predictions(predictions_df, ranked_df)
    )
    scores_df = blending.compute_leaderboard_scores(
        blends_df, holdout_df, ["suite", "n_top"]
    )
    blend_sizes_df = ranked_df.select(
        "suite",
        F.col("place").alias("n_top"),
        blend_label(F.col("suite"), F.col("place")).alias("label"),
    )
    return blend_sizes_df.join(scores_df, ["suite", "n_top"], "left").fillna(
        0, _BOARD_COUNTS
    )


def prediction_errors(
    spark: SparkSession, data_dir: str, suite: str | None = None
) -> DataFrame:
    """Compute each run's three RMSPE metrics used for tuning, early stopping and model comparison.

    They are measured on log sales, on sales, and on sales after applying the correction factor.
    """
    sales = F.col("sales")
    forecast = F.col("forecast")
    grouped_by_run = _join_predictions_with_actuals(spark, data_dir, suite).groupBy(
        *RUN_KEY
    )
    return grouped_by_run.agg(
        F.count("*").alias("n_rows"),
        rmspe(to_log(sales), F.col("prediction")).alias("error_log"),
        rmspe(sales, forecast).alias("error_sales"),
        rmspe(sales, CORRECTION_FACTOR * forecast).alias("error_corrected"),
    )


def store_forecast_errors(
    spark: SparkSession, data_dir: str, suite: str | None = None
) -> DataFrame:
    """Compute store-level forecast error and bias; a positive ``bias`` means overforecasting.

    Returns one row per run and store. A low overall error can hide systematic bias in individual
    stores.
    """
    sales = F.col("sales")
    forecast = F.col("forecast")
    grouped = _join_predictions_with_actuals(spark, data_dir, suite).groupBy(
        *RUN_KEY, "store"
    )
    return grouped.agg(
        F.count("*").alias("n_rows"),
        rmspe(sales, forecast).alias("error"),
        F.avg(F.try_divide(forecast - sales, sales)).alias("bias"),
    )


def best_correction_factor(
    spark: SparkSession, data_dir: str, suite: str | None = None
) -> DataFrame:
    """Compare the fixed correction factor with the factor that minimizes each run's error.

    Let ``r = forecast / sales``. The squared error is quadratic in the factor, with its minimum at
    ``mean(r) / mean(r^2)``, where the mean loss per row is ``var(r) / mean(r^2)``.
    """
    sales = F.col("sales")
    forecast = F.col("forecast")
    ratio = F.try_divide(forecast, sales)
    mean_square = F.avg(ratio * ratio)
    corrected_error = rmspe(sales, CORRECTION_FACTOR * forecast)
    min_error = F.sqrt(
        F.try_divide(F.var_pop(ratio), mean_square) * F.count(ratio) / F.count("*")
    )
    grouped_by_run = _join_predictions_with_actuals(spark, data_dir, suite).groupBy(
        *RUN_KEY
    )
    return grouped_by_run.agg(
        F.count("*").alias("n_rows"),
        corrected_error.alias("error_corrected"),
        F.try_divide(F.avg(ratio), mean_square).alias("best_factor"),
        F.when(min_error.isNotNull(), F.least(min_error, corrected_error)).alias(
            "error_best"
        ),
    )


def penalized_model_rank(
    spark: SparkSession, data_dir: str, suite: str | None = None, top: int = 4
) -> DataFrame:
    """Rank each suite's runs by the worse of their validation and training errors.

    A validation error below the training error is probably due to chance. Runs missing either
    error rank last.
    """
    score = nan_to_null(F.col("score"))
    train_score = nan_to_null(F.col("train_score"))
    max_error = F.when(
        score.isNotNull() & train_score.isNotNull(), F.greatest(score, train_score)
    )
    runs_df = _read_runs(spark, data_dir, suite).withColumn("summary", max_error)
    ranked_df = top_per_group(
        runs_df, ["suite"], [F.asc_nulls_last("summary"), "random_state"], top
    )
    return ranked_df.select(
        "suite", "place", "random_state", "score", "train_score", "summary"
    )
