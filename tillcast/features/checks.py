"""Data quality checks for the assembled feature matrix."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.features.columns import CONSTANT_PER_STORE, INPUTS, TARGET
from tillcast.features.panel import TRAIN
from tillcast.operators.grubbs import compute_grubbs_fences
from tillcast.operators.profile import fault_counts
from tillcast.operators.skew import HotKeys
from tillcast.sources.folders import materialize

OUTLIER_COUNTS_SCHEMA = "store BIGINT, column_name STRING, n_outliers BIGINT"


class InvalidMatrixError(ValueError):
    """Raised when the matrix has missing or infinite values where a model requires finite ones."""


def check_values(matrix: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize missing and infinite counts for inputs and target. Only the target may be missing."""
    is_complete = (F.col("n_missing") == 0) | (F.col("column_name") == TARGET)
    passed = is_complete & (F.col("n_infinite") == 0)
    invalid_counts = fault_counts(matrix.select(*INPUTS, TARGET))
    return materialize(invalid_counts.withColumn("passed", passed), path)


def require_passed(report: DataFrame) -> None:
    """Raise ``InvalidMatrixError`` for the first failed column in a :func:`check_values` report."""
    position = F.array_position(F.lit([*INPUTS, TARGET]), F.col("column_name"))
    failure = report.where(~F.col("passed")).orderBy(position).first()
    if failure:
        raise InvalidMatrixError(
            f"{failure.column_name} has {failure.n_missing} missing "
            f"and {failure.n_infinite} infinite values"
        )


def count_outliers(
    matrix: DataFrame, alpha: float, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Count Grubbs outliers in the training split per store and input, omitting zero counts."""
    varying_inputs = [name for name in INPUTS if name not in CONSTANT_PER_STORE]
    train_df = matrix.where(F.col("split") == TRAIN)
    return (
        compute_grubbs_fences(
            train_df, ["store"], varying_inputs, alpha, hot_keys, clustered=True
        )
        .where(F.col("n_outliers") > 0)
        .select("store", F.col("series").alias("column_name"), "n_outliers")
    )


def summarize_outlier_counts(outlier_counts: DataFrame) -> DataFrame:
    """Aggregate per-store outlier counts by input column and add the grand total."""
    counts_by_input = outlier_counts.groupBy("column_name").agg(
        F.count("*").alias("n_stores"), F.sum("n_outliers").alias("n_outliers")
    )
    # The unpartitioned window is safe because only one row per model input remains.
    return counts_by_input.withColumn(
        "total_outliers", F.sum("n_outliers").over(Window.partitionBy())
    )
