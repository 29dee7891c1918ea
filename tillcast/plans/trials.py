"""Smoke runs of the training jobs: all rows, but models small enough to finish in a minute.

Use them to validate new data or a new cluster before spending hours on full-size training. Each
function accepts the same options as the job it wraps.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.budgets import QUICK_BUDGET
from tillcast.models.learners import BoostingSettings
from tillcast.plans import backtesting, forecasting, training
from tillcast.streaming import forecasts

# Use a high learning rate and low patience so early stopping triggers before the round limit.
_EARLY_STOPPING_BOOSTING = BoostingSettings(
    max_depth=5, learning_rate=1.0, max_bins=64, patience=2
)
EARLY_STOPPING = replace(
    QUICK_BUDGET,
    boosted=_EARLY_STOPPING_BOOSTING,
    member=_EARLY_STOPPING_BOOSTING,
    seeds=range(767, 771),
)

_QUICK_OPTIONS = {"budget": QUICK_BUDGET}
_EARLY_STOPPING_OPTIONS = {"budget": EARLY_STOPPING}


def compare_models(spark: SparkSession, data_dir: str, *args, **options) -> DataFrame:
    """Compare the linear model with small random forest and gradient-boosted models."""
    return training.compare_models(spark, data_dir, *args, **_QUICK_OPTIONS | options)


def train_forest(spark: SparkSession, data_dir: str, *args, **options) -> DataFrame:
    """Train and evaluate a small random forest."""
    return training.train_forest(spark, data_dir, *args, **_QUICK_OPTIONS | options)


def train_boosted(spark: SparkSession, data_dir: str, *args, **options) -> DataFrame:
    """Train, evaluate and save a small gradient-boosted model."""
    return training.train_boosted(spark, data_dir, *args, **_QUICK_OPTIONS | options)


def feature_importance(
    spark: SparkSession, data_dir: str, *args, **options
) -> DataFrame:
    """Rank features by their importance in the small gradient-boosted model."""
    return training.feature_importance(
        spark, data_dir, *args, **_QUICK_OPTIONS | options
    )


def rescore_saved_models(
    spark: SparkSession, data_dir: str, *args, **options
) -> DataFrame:
    """Reload and re-evaluate the small saved models."""
    return training.rescore_saved_models(
        spark, data_dir, *args, **_QUICK_OPTIONS | options
    )


def train_seed_ensemble(
    spark: SparkSession, data_dir: str, *args, **options
) -> DataFrame:
    """Train a suite of three small models."""
    return training.train_seed_ensemble(
        spark, data_dir, *args, **_QUICK_OPTIONS | options
    )


def tune_forest(spark: SparkSession, data_dir: str, *args, **options) -> DataFrame:
    """Cross-validate two small random forests."""
    return training.tune_forest(spark, data_dir, *args, **_QUICK_OPTIONS | options)


def tune_boosted(spark: SparkSession, data_dir: str, *args, **options) -> DataFrame:
    """Cross-validate two learning rates for a small gradient-boosted model."""
    return training.tune_boosted(spark, data_dir, *args, **_QUICK_OPTIONS | options)


def feature_ablation(spark: SparkSession, data_dir: str, *args, **options) -> DataFrame:
    """Run leave-one-feature-out ablation with a few shallow trees."""
    return training.feature_ablation(spark, data_dir, *args, **_QUICK_OPTIONS | options)


def single_forecast(spark: SparkSession, data_dir: str, *args, **options) -> DataFrame:
    """Forecast with a small gradient-boosted model."""
    return forecasting.single_forecast(
        spark, data_dir, *args, **_QUICK_OPTIONS | options
    )


def ensemble_forecast(
    spark: SparkSession, data_dir: str, *args, **options
) -> DataFrame:
    """Forecast with an ensemble of models from the small suite."""
    return forecasting.ensemble_forecast(
        spark, data_dir, *args, **_QUICK_OPTIONS | options
    )


def forecast_each_run(
    spark: SparkSession, data_dir: str, *args, **options
) -> DataFrame:
    """Forecast with each model in the small suite."""
    return forecasting.forecast_each_run(
        spark, data_dir, *args, **_QUICK_OPTIONS | options
    )


def ensemble_size_trials(
    spark: SparkSession, data_dir: str, *args, **options
) -> DataFrame:
    """Evaluate ensemble sizes using the best models in the small suite."""
    return forecasting.evaluate_ensemble_sizes(
        spark, data_dir, *args, **_QUICK_OPTIONS | options
    )


def forecast_from_files(
    spark: SparkSession, data_dir: str, *args, **options
) -> DataFrame:
    """Run the pipeline from raw files to forecast with a small suite."""
    return forecasting.forecast_from_files(
        spark, data_dir, *args, **_QUICK_OPTIONS | options
    )


def stream_forecast(spark: SparkSession, data_dir: str, *args, **options) -> DataFrame:
    """Forecast from a stream of feature rows with a small gradient-boosted model."""
    return forecasts.stream_forecast(spark, data_dir, *args, **_QUICK_OPTIONS | options)


def boosting_curve(spark: SparkSession, data_dir: str, *args, **options) -> DataFrame:
    """Compute the error curve of shallow boosted trees up to early stopping."""
    return training.boosting_curve(
        spark, data_dir, *args, **_EARLY_STOPPING_OPTIONS | options
    )


def backtest_ensemble(
    spark: SparkSession, data_dir: str, *args, **options
) -> DataFrame:
    """Backtest four models with early stopping and ensemble the best two."""
    return backtesting.backtest_ensemble(
        spark, data_dir, *args, **_EARLY_STOPPING_OPTIONS | {"top": 2} | options
    )
