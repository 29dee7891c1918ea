"""Inspection jobs that profile the stored feature matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.features.columns import CALENDAR_INPUTS, CONSTANT_PER_STORE, MASTER_INPUTS
from tillcast.features.panel import TEST, TRAIN, VALIDATION
from tillcast.features.storage import StoredMatrix, open_matrix
from tillcast.functions.numbers import finite
from tillcast.operators.drift import compute_ks_distances
from tillcast.operators.histogram import compute_histograms
from tillcast.operators.profile import aggregate_per_column
from tillcast.operators.reshape import union_by_name, value_counts
from tillcast.settings import DEFAULT_SETTINGS, FeatureSettings
from tillcast.sources.folders import materialize
from tillcast.sources.records import create_arrow_dataframe

# Values that match to this many decimal places differ only due to floating-point summation order.
DRIFT_DECIMALS = 9


def input_ranges(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each feature's range and zero count to identify uninformative features."""
    matrix = open_matrix(spark, data_dir, workspace, settings)
    aggregates = {
        "n_zero": "count(if({value} = 0, 1, NULL))",
        "min_value": "double(min({value}))",
        "max_value": "double(max({value}))",
    }
    ranges = materialize(
        aggregate_per_column(matrix.rows.select(*matrix.inputs), aggregates)
    )
    return ranges.withColumn(
        "is_constant", F.col("min_value").eqNullSafe(F.col("max_value"))
    )


def input_histograms(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    columns: Sequence[str] = MASTER_INPUTS,
    bins: int = 10,
) -> DataFrame:
    """Compute histograms of numeric columns over the matrix rows that are passed to the models."""
    df = open_matrix(spark, data_dir, workspace, settings).rows
    series = {name: finite(F.col(name).cast("double")) for name in columns}
    return compute_histograms(value_counts(df, [], series), bins)


def _count_input_values(matrix: StoredMatrix) -> DataFrame:
    """Count the occurrences of each finite value per feature and split.

    Most features depend only on the store or the date. These low-cardinality combinations are
    pre-aggregated, so only the remaining features are unpivoted over the full matrix.
    """

    def to_finite_columns(names: list[str]) -> dict:
        return {name: finite(F.col(name).cast("double")) for name in names}

    store_inputs = [name for name in matrix.inputs if name in CONSTANT_PER_STORE]
    date_inputs = [name for name in matrix.inputs if name in CALENDAR_INPUTS]
    other_inputs = [
        name for name in matrix.inputs if name not in store_inputs + date_inputs
    ]
    store_counts = matrix.rows.groupBy("split", "store").agg(
        F.count("*").alias("count"),
        *[F.any_value(name).alias(name) for name in store_inputs]
    )
    date_counts = matrix.rows.groupBy("split", *date_inputs).count()
    parts = [
        value_counts(counts_df, ["split"], to_finite_columns(names), weight="count")
        for counts_df, names in (
            (store_counts, store_inputs),
            (date_counts, date_inputs),
        )
    ]
    return union_by_name(
        [*parts, value_counts(matrix.rows, ["split"], to_finite_columns(other_inputs))]
    )


def input_drift(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Measure feature drift in the validation and future splits relative to the training split.

    Returns one row per feature and non-training split. ``distance`` is the exact Kolmogorov-Smirnov
    distance: 0 for identical distributions, and 1 if the models must extrapolate on every row. Null
    and infinite values are excluded from it and reported as the missing share of each split.
    """
    matrix = open_matrix(spark, data_dir, workspace, settings)
    eval_splits = [VALIDATION, TEST]
    n_rows = dict(matrix.rows.groupBy("split").count().collect())
    counts = _count_input_values(matrix).withColumn(
        "value", F.round("value", DRIFT_DECIMALS)
    )
    spine_rows = [
        {"series": name, "split": split, "n_rows": n_rows.get(split)}
        for name in matrix.inputs
        for split in eval_splits
    ]
    n_train_rows = F.lit(n_rows.get(TRAIN)).cast("long")
    return (
        create_arrow_dataframe(
            spark, spine_rows, "series STRING, split STRING, n_rows BIGINT"
        )
        .join(
            compute_ks_distances(counts, "split", TRAIN, eval_splits),
            ["series", "split"],
            "left",
        )
        .fillna(0, ["n_base", "n_values"])
        .select(
            F.col("series").alias("column_name"),
            "split",
            F.col("n_base").alias("n_train_values"),
            "n_values",
            ((n_train_rows - F.col("n_base")) / n_train_rows).alias(
                "train_missing_share"
            ),
            ((F.col("n_rows") - F.col("n_values")) / F.col("n_rows")).alias(
                "missing_share"
            ),
            "distance",
        )
    )
