"""Evaluate models with any metric that can be written as an aggregate expression."""

from pyspark.ml import Model
from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.metrics import Metric
from tillcast.models.data import LABEL, PREDICTION, TrainingRows
from tillcast.models.packed import PackedRows


class MetricEvaluator(Evaluator):
    """An evaluator that lets MLlib tools such as ``CrossValidator`` minimise a :data:`Metric`."""

    def __init__(self, metric: Metric):
        super().__init__()
        self.metric = metric

    def _evaluate(self, dataset: DataFrame) -> float:
        return dataset.agg(self.metric(F.col(LABEL), F.col(PREDICTION))).first()[0]

    def isLargerBetter(self) -> bool:
        """Return False, since all metrics measure error."""
        return False


def score(model: Model, rows: DataFrame, metric: Metric) -> float:
    """Compute a model's error on labelled rows."""
    return MetricEvaluator(metric).evaluate(model.transform(rows))


def score_as_trained(
    model: Model, rows: TrainingRows, metric: Metric, max_bins: int
) -> float:
    """Compute :func:`score` on rows in the model's training format, packed or vectorized."""
    if isinstance(rows, PackedRows):
        predictions = rows.binned(max_bins).predictions(model, model.getNumTrees)
        return MetricEvaluator(metric).evaluate(predictions)
    return score(model, rows, metric)
