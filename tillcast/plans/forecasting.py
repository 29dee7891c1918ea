"""Forecasting jobs that apply saved models to future days and export ``Id,Sales`` CSV files.

Forecasts assume the store is open: closed days are not set to zero, and no correction factor is
applied. Models that have not been saved yet are trained first. The CSV files are written to the
``current`` subdirectory of the output location.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.features.matrix import assemble_future
from tillcast.features.panel import DAY_KEY, TEST, TRAIN, VALIDATION, ChainTables
from tillcast.functions.metrics import rmspe, from_log_truncated
from tillcast.models.blending import compute_cumulative_blends, weighted_mean
from tillcast.models.budgets import FULL_BUDGET, Budget
from tillcast.models.data import PREDICTION, get_labelled_rows
from tillcast.models.trainer import Trainer
from tillcast.plans.deliveries import ingest_deliveries
from tillcast.settings import DEFAULT_SETTINGS, FeatureSettings
from tillcast.sources.exports import export_forecast
from tillcast.sources.folders import materialize, materialize_in_batches, working_tables
from tillcast.sources.tables import table_path
from tillcast.sources.workspace import workspace_path
from tillcast.tuning import (
    SHUFFLE_CLEANUP_CONF,
    WIDE_ROW_CODEGEN_CONF,
    get_shuffle_conf,
    tuned,
)


def _blend_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the weighted mean and range of the ensemble members' predictions per ``id``."""
    min_prediction = F.min(PREDICTION)
    max_prediction = F.max(PREDICTION)
    # Clamp the mean: rounding error can push the mean of equal predictions just out of range.
    blend = F.least(F.greatest(weighted_mean(), min_prediction), max_prediction)
    return predictions.groupBy("id").agg(
        from_log_truncated(blend).alias("sales"),
        blend.alias("blend"),
        min_prediction.alias("lowest"),
        max_prediction.alias("highest"),
        F.count("*").cast("int").alias("n_members"),
    )


def single_forecast(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    budget: Budget = FULL_BUDGET,
    model_name: str | None = None,
    ntree_limit: int = 468,
    output: str | None = None,
) -> DataFrame:
    """Forecast every future store day with the first ``ntree_limit`` trees of one boosted model.

    Uses the budget's boosted model if ``model_name`` is omitted. Each row includes the number of
    trees used.
    """
    trainer = Trainer(spark, data_dir, workspace, settings)
    saved_model = trainer.saved_boosted(budget.boosted, model_name)
    n_trees = min(ntree_limit, saved_model.model.getNumTrees)
    predictions = saved_model.predict(trainer.matrix.split(TEST), n_trees)
    sales = from_log_truncated(F.col(PREDICTION)).alias("sales")
    forecast = materialize(predictions.select("id", sales, PREDICTION))
    export_forecast(forecast, output or trainer.path("exports", "single_forecast"))
    return forecast.withColumn("ntree_limit", F.lit(n_trees))


def ensemble_forecast(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    budget: Budget = FULL_BUDGET,
    suite: str | None = None,
    top: int = 9,
    rank_by: str = "score",
    output: str | None = None,
) -> DataFrame:
    """Forecast every future store day with a weighted blend of a suite's best saved models.

    The ensemble consists of the ``top`` runs with the lowest ``rank_by``, which is either a column
    of the run table or a score saved by ``score_saved_suite``.
    """
    trainer = Trainer(spark, data_dir, workspace, settings)
    ensemble = trainer.trained_suite(budget, suite)
    with tuned(spark, SHUFFLE_CLEANUP_CONF), working_tables(spark) as persist_result:
        predictions = ensemble.predict_with_best(
            trainer.matrix.split(TEST), rank_by, top
        )
        forecast = persist_result(_blend_predictions(predictions))
    export_forecast(forecast, output or trainer.path("exports", "ensemble_forecast"))
    return forecast


def _as_future_days(plan: DataFrame, reference_df: DataFrame) -> DataFrame:
    days = plan.select(
        *[F.col(name).cast(type_name) for name, type_name in reference_df.dtypes]
    )
    is_complete = F.col("store").isNotNull() & F.col("sale_date").isNotNull()
    n_rows, n_ids = days.agg(
        F.count("*"), F.count_distinct(F.when(is_complete, days.id))
    ).first()
    if n_ids != n_rows:
        raise ValueError(
            "Every row of a plan needs a store, a date and an id of its own"
        )
    return days


def forecast_revised_plan(
    spark: SparkSession,
    data_dir: str,
    plan: DataFrame | str,
    workspace: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    budget: Budget = FULL_BUDGET,
    suite: str | None = None,
    top: int = 9,
    rank_by: str = "score",
    output: str | None = None,
) -> DataFrame:
    """Forecast a revised plan of future days with the saved models and compare it to the baseline.

    ``plan`` is a DataFrame or Parquet path with the ``future_days`` columns. Its features are
    computed as in a full build, so a new promotion also affects the surrounding days. The stored
    matrix, category codes, models and runs are left unchanged, and the new forecast is exported.

    Returns one row per planned day, with ``new_sales`` and ``ensemble_forecast``'s ``old_sales``.
    Rows are joined on ``id``: new ids have null ``old_sales`` and are flagged ``inputs_changed``.
    """
    tables = ChainTables.read(spark, data_dir)
    plan = spark.read.parquet(plan) if isinstance(plan, str) else plan
    tables = replace(tables, future_days=_as_future_days(plan, tables.future_days))
    trainer = Trainer(spark, data_dir, workspace, settings)
    matrix = trainer.matrix
    ensemble = trainer.trained_suite(budget, suite)

    def predict_sales(df: DataFrame, output_column: str) -> DataFrame:
        blend = _blend_predictions(ensemble.predict_with_best(df, rank_by, top))
        return blend.select("id", F.col("sales").alias(output_column))

    inputs = F.struct(*matrix.inputs)
    n_days = tables.store_days.count()
    # Force a sort-merge join: the stored rows compress so well that Spark would broadcast them.
    baseline_inputs = (
        matrix.split(TEST).select("id", inputs.alias("before")).hint("merge")
    )
    spark_conf = (
        WIDE_ROW_CODEGEN_CONF | SHUFFLE_CLEANUP_CONF | get_shuffle_conf(spark, n_days)
    )
    with tuned(spark, spark_conf), working_tables(spark) as persist_result:
        planned = assemble_future(tables, matrix.rows, matrix.dictionary(), settings)
        revised = materialize(
            materialize_in_batches(
                planned.select("id", *DAY_KEY, *matrix.inputs), "store", n_days
            )
            .join(baseline_inputs, "id", "left")
            .withColumn("inputs_changed", ~inputs.eqNullSafe(F.col("before")))
            .drop("before")
        )
        forecast = persist_result(
            revised.select(
                "id", *DAY_KEY, "promo", "soon_promo", "was_promo", "inputs_changed"
            )
            .join(predict_sales(matrix.split(TEST), "old_sales"), "id", "left")
            .join(
                predict_sales(revised.where("inputs_changed"), "new_sales"),
                "id",
                "left",
            )
            .withColumn("new_sales", F.coalesce("new_sales", "old_sales"))
        )
    new_forecast = forecast.withColumnRenamed("new_sales", "sales")
    export_forecast(
        new_forecast, output or trainer.path("exports", "forecast_revised_plan")
    )
    return forecast


def score_saved_suite(
    spark: SparkSession,
    data_dir: str,
    labels: str,
    workspace: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    budget: Budget = FULL_BUDGET,
    suite: str | None = None,
) -> DataFrame:
    """Score a suite's saved models against actual sales for the future days and save the scores.

    ``labels`` is a Parquet table of ``id``, ``board`` (public or private) and ``sales``.
    """
    trainer = Trainer(spark, data_dir, workspace, settings)
    ensemble = trainer.trained_suite(budget, suite)
    predictions = ensemble.predict(
        ensemble.runs().collect(), trainer.matrix.split(TEST)
    )
    ensemble.score(predictions, spark.read.parquet(labels))
    return ensemble.scored_runs().select(
        "random_state",
        "score",
        "n_public",
        "n_private",
        "public_score",
        "private_score",
    )


def forecast_from_files(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files: str | None = None,
    weather_files: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    budget: Budget = FULL_BUDGET,
    top: int = 9,
    output: str | None = None,
) -> DataFrame:
    """Run the pipeline end to end: ingest files, build features, train, blend and export.

    Reads from the two directories, falling back to the raw line tables. Returns one row per valid
    line of the future files, with its source ``id``, if any. A rerun on the same files reuses the
    ingested tables, the matrix and the models.
    """
    workspace = workspace_path(spark, data_dir, workspace, "from_files")
    tables_dir = ingest_deliveries(spark, data_dir, workspace, files, weather_files)
    trainer = Trainer(spark, tables_dir, workspace, settings)
    ensemble = trainer.trained_suite(budget)
    blend = _blend_predictions(
        ensemble.predict_with_best(trainer.matrix.split(TEST), "score", top)
    )
    future_days = spark.read.parquet(table_path(tables_dir, "future_days"))
    source_cols = ["file_name", F.col("given_id").alias("id"), "store", "sale_date"]
    forecast = materialize(
        future_days.join(blend, "id").select(*source_cols, *blend.columns[1:])
    )
    export_forecast(forecast, output or trainer.path("exports", "forecast_from_files"))
    n_train = get_labelled_rows(trainer.matrix, TRAIN).count()
    return forecast.withColumn("n_train", F.lit(n_train).cast("long"))


def forecast_each_run(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    budget: Budget = FULL_BUDGET,
    suite: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export one forecast per saved model of a suite, so that each run can be scored later."""
    trainer = Trainer(spark, data_dir, workspace, settings)
    ensemble = trainer.trained_suite(budget, suite)
    predictions = ensemble.predict(
        ensemble.runs().collect(), trainer.matrix.split(TEST)
    )
    sales = from_log_truncated(F.col(PREDICTION)).alias("sales")
    forecasts = predictions.select("random_state", "id", sales, PREDICTION)
    output = output or trainer.path("exports", "forecast_each_run")
    export_forecast(forecasts, output, split_by="random_state")
    return forecasts


def evaluate_ensemble_sizes(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    budget: Budget = FULL_BUDGET,
    suite: str | None = None,
    top: int = 20,
    rank_by: str = "score",
) -> DataFrame:
    """Score ensembles of the best 1 to ``top`` saved models on the validation set to pick a size.

    That set also selected each model's best iteration, so scores are comparable but optimistic.
    """
    trainer = Trainer(spark, data_dir, workspace, settings)
    validation = get_labelled_rows(trainer.matrix, VALIDATION)
    ensemble = trainer.trained_suite(budget, suite)
    error = rmspe(F.col("sales"), from_log_truncated(F.col(PREDICTION)))
    with tuned(spark, SHUFFLE_CLEANUP_CONF), working_tables(spark) as persist_result:
        predictions = ensemble.predict_with_best(validation, rank_by, top)
        return persist_result(
            compute_cumulative_blends(predictions.withColumnRenamed("id", "row_id"))
            .join(validation.select(F.col("id").alias("row_id"), "sales"), "row_id")
            .groupBy("n_top")
            .agg(F.count("*").alias("n_rows"), error.alias("score"))
        )
