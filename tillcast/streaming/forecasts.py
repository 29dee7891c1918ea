"""Streaming inference on incoming feature rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.features.panel import TEST
from tillcast.functions.metrics import from_log_truncated
from tillcast.models.budgets import FULL_BUDGET, Budget
from tillcast.models.data import PREDICTION
from tillcast.models.storage import SavedModel
from tillcast.models.trainer import Trainer
from tillcast.settings import DEFAULT_SETTINGS, FeatureSettings
from tillcast.sources import folders
from tillcast.sources.versions import digest
from tillcast.sources.workspace import state_path
from tillcast.streaming.sink import AVAILABLE_NOW, TriggerSettings, run_stream


def forecast_stream(
    rows: DataFrame, model: SavedModel, location: str, pace: TriggerSettings
) -> DataFrame:
    """Append a forecast for each streamed feature row, and return the output table.

    Spark's file sink logs committed files, so a resumed run neither drops nor duplicates rows.
    """
    sales = from_log_truncated(F.col(PREDICTION)).alias("sales")
    forecasts = model.predict(rows).select("id", sales, PREDICTION)
    table_path = folders.join(location, "table")
    run_stream(
        forecasts.writeStream.format("parquet").option("path", table_path),
        location,
        pace,
    )
    return rows.sparkSession.read.schema(forecasts.schema).parquet(table_path)


def stream_forecast(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    budget: Budget = FULL_BUDGET,
    model_name: str | None = None,
) -> DataFrame:
    """Stream the test split through a saved model, and join the batch predictions for comparison."""
    trainer = Trainer(spark, data_dir, workspace, settings)
    matrix = trainer.matrix
    model = trainer.saved_boosted(budget.boosted, model_name)
    # Each combination of feature matrix and model gets its own checkpoint and output table.
    stream_name = f"forecast-{digest(matrix.folder, model.folder)}"
    test_stream = matrix.stream_split(TEST, pace.files_per_batch)
    forecasts = forecast_stream(
        test_stream, model, state_path(spark, workspace, "streams", stream_name), pace
    )
    batch_predictions = model.predict(matrix.split(TEST)).withColumnRenamed(
        PREDICTION, "batch_prediction"
    )
    return forecasts.join(batch_predictions.select("id", "batch_prediction"), "id")
