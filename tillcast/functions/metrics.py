"""Log transforms for the target and percentage error metrics for model evaluation."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Percentage error penalizes overprediction more than underprediction, so scale forecasts down.
CORRECTION_FACTOR = 0.985

# An aggregate of target and prediction, both on the log scale. Lower is better.
Metric = Callable[[Column, Column], Column]


def to_log(sales: Column) -> Column:
    """Return ln(1 + sales), or null for negative sales."""
    return F.when(sales >= 0, F.log1p(sales))


def from_log(log_sales: Column) -> Column:
    """Convert a log-scale value back to sales."""
    return F.exp(log_sales) - 1


def from_log_truncated(log_sales: Column) -> Column:
    """Convert a log-scale value back to sales, truncating toward zero."""
    return from_log(log_sales).cast("long")


def squared_error(actual: Column, predicted: Column) -> Column:
    """Return the per-row squared relative error, or 0 where the actual value is 0."""
    relative_error = F.try_divide(actual - predicted, actual)
    return F.when(actual == 0, 0.0).otherwise(F.pow(relative_error, 2))


def rmspe(actual: Column, predicted: Column, condition: Column | None = None) -> Column:
    """Compute the root mean squared percentage error, optionally over rows matching ``condition``.

    Rows with an actual value of 0 contribute zero error but still count toward the mean.
    """
    error = squared_error(actual, predicted)
    return F.sqrt(F.avg(error if condition is None else F.when(condition, error)))


def log_error(target: Column, prediction: Column) -> Column:
    """Compute RMSPE on the log scale. Used for hyperparameter tuning."""
    return rmspe(target, prediction)


def sales_error(target: Column, prediction: Column) -> Column:
    """Compute RMSPE on the original sales scale. Used for early stopping."""
    return rmspe(from_log(target), from_log(prediction))


def corrected_error(target: Column, prediction: Column) -> Column:
    """Compute RMSPE on the sales scale with the correction factor applied. Used to compare models."""
    return rmspe(from_log(target), CORRECTION_FACTOR * from_log(prediction))


METRICS: dict[str, Metric] = {
    "log": log_error,
    "sales": sales_error,
    "corrected": corrected_error,
}


def round_score(score: Column) -> Column:
    """Round a score to 12 significant digits so distributed summation order cannot break ties."""
    return F.format_string("%.11e", score).try_cast("double")
