"""Backtest the blended forecast on a historical period with known actuals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.features.panel import TEST
from tillcast.functions.metrics import from_log_truncated
from tillcast.models import blending
from tillcast.models.budgets import FULL_BUDGET, Budget
from tillcast.models.trainer import Trainer
from tillcast.operators.skew import lookup
from tillcast.settings import FeatureSettings
from tillcast.sources.exports import export_forecast
from tillcast.sources.folders import materialize
from tillcast.sources.tables import read_table

PRIOR_YEAR_SETTINGS = FeatureSettings(cutoff=date(2014, 6, 15), as_of=date(2014, 8, 1))


def backtest_ensemble(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: FeatureSettings = PRIOR_YEAR_SETTINGS,
    horizon_days: int = 48,
    budget: Budget = FULL_BUDGET,
    suite: str | None = None,
    labels: str | None = None,
    top: int = 9,
    output: str | None = None,
) -> DataFrame:
    """Train a suite as of a past date, score it against actuals, and blend the best runs.

    Only reports before ``as_of`` are used as history. Reports in the next ``horizon_days`` are
    forecast with their actuals held out, then scored against the table at ``labels`` (``id``,
    ``board``, ``sales``), or ``holdout_rows`` by default. The ``top`` runs by stored private score
    form the exported blend.

    Returns one row per run and forecast report, with the run's metrics and the blended forecast.
    """
    if top >= len(budget.seeds):
        raise ValueError("Choosing members needs more runs than members")
    horizon_end = settings.as_of + timedelta(horizon_days - 1)
    trainer = Trainer(spark, data_dir, workspace, settings, replay_through=horizon_end)
    ensemble = trainer.trained_suite(budget, suite)
    predictions_df = ensemble.predict(
        ensemble.runs().collect(), trainer.matrix.split(TEST)
    )
    if labels:
        ensemble.score(predictions_df, spark.read.parquet(labels))
    else:
        store_days_df, holdout_df = (
            read_table(spark, data_dir, t) for t in ("store_days", "holdout_rows")
        )
        actuals_df = blending.get_holdout_sales(
            store_days_df, holdout_df
        ).withColumnRenamed("row_id", "id")
        ensemble.score(predictions_df, actuals_df)

    scored_df = ensemble.scored_runs()
    weights_df = blending.select_top_runs(scored_df, "private_score", top).select(
        "random_state", "weight"
    )
    runs_df = materialize(scored_df.join(weights_df, "random_state", "left"))
    run_predictions_df = lookup(predictions_df, runs_df, ["random_state"], ["id"])
    blend_df = materialize(
        run_predictions_df.where(
            F.col("weight").isNotNull() & blending.is_valid_prediction()
        )
        .groupBy("id")
        .agg(blending.weighted_mean().alias("blend"))
        .withColumn("sales", from_log_truncated(F.col("blend")))
    )
    export_forecast(blend_df, output or trainer.path("exports", "backtest_ensemble"))

    patience = F.get_json_object("parameters", "$.patience").cast("int")
    return run_predictions_df.join(blend_df, "id", "left").select(
        "random_state",
        F.col("id").alias("row_id"),
        *("prediction", "score", "ntree_limit"),
        patience.alias("patience"),
        F.least(F.col("ntree_limit") + patience, "max_round").alias("n_rounds"),
        *("public_score", "private_score"),
        F.lit(top).alias("n_top"),
        F.col("weight").isNotNull().alias("is_member"),
        *("blend", "sales"),
    )
