"""Column expressions for naming saved models and ensembles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.numbers import finite


def model_file(random_state: Column, model_type: Column, score: Column) -> Column:
    """Format a filename like ``412-boosted-0.11830.model``; null without a type or finite score."""
    is_valid = model_type.isNotNull() & finite(score).isNotNull()
    return F.when(
        is_valid, F.format_string("%d-%s-%.5f.model", random_state, model_type, score)
    )


def blend_label(suite: Column, n_top: Column) -> Column:
    """Format the label for an ensemble of a suite's best ``n_top`` runs."""
    return F.format_string("%s-ensemble-top-%d", suite, n_top)
