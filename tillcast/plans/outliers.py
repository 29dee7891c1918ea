"""Outlier jobs: detect and impute sales outliers, and count outliers per feature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.features import repair
from tillcast.features.checks import OUTLIER_COUNTS_SCHEMA, summarize_outlier_counts
from tillcast.features.panel import DAY_KEY, read_history
from tillcast.features.storage import open_matrix
from tillcast.settings import DEFAULT_SETTINGS, FeatureSettings
from tillcast.sources.exports import becoming_current, read_csv_fields
from tillcast.sources.folders import materialize
from tillcast.sources.workspace import workspace_path


def grubbs_flags(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the training days that fail a per-store Grubbs test on log sales or have zero sales.

    ``reason`` identifies which rule applied. Zero-sales days are included in the test, so they can
    mask a spike in a store that is often closed.
    """
    outliers_df = repair.find_outlier_days(
        read_history(spark, data_dir, settings.cutoff), settings
    )
    return outliers_df.select(F.col("id").alias("row_id"), *DAY_KEY, "sales", "reason")


def impute_outliers(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute sales on flagged training days with the store's median positive sales.

    Returns one row per history row. Validation days are never modified because they are used for
    model evaluation.
    """
    imputed_df = repair.repair_history(
        read_history(spark, data_dir, settings.cutoff), settings
    )
    return imputed_df.select(
        F.col("id").alias("row_id"),
        *DAY_KEY,
        "outlier",
        "sales",
        "sales_log",
        "customers"
    )


def top_outlier_stores(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    top: int = 10,
) -> DataFrame:
    """List the stores with the most imputed training days.

    ``n_zero`` counts the imputed days that simply had zero sales. These stores have the least
    reliable training data.
    """
    history_df = read_history(spark, data_dir, settings.cutoff)
    return repair.most_repaired_stores(
        history_df, repair.find_outlier_days(history_df, settings), top
    )


def repaired_monthly_means(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how imputation changes mean sales and whether zero-sales training days remain.

    Returns one row per month of the year, which reveals whether imputation flattened a seasonal
    peak such as December.
    """
    history_df = read_history(spark, data_dir, settings.cutoff)
    return repair.repair_effect_by_month(
        history_df, repair.repair_history(history_df, settings)
    )


def outlier_census(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Export Grubbs outlier counts per feature and store as CSV.

    The counts are computed when the feature matrix is built, so a stored matrix is not retested.
    """
    outlier_counts_df = open_matrix(spark, data_dir, workspace, settings).census()
    output = output or workspace_path(
        spark, data_dir, workspace, "exports", "outlier_census"
    )
    # Read the export back before publishing it; once current, another job could overwrite it.
    with becoming_current(spark, output) as staging_dir:
        outlier_counts_df.write.csv(staging_dir, header=True)
        return materialize(read_csv_fields(spark, staging_dir, OUTLIER_COUNTS_SCHEMA))


def outlier_summary(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Export the outlier counts, read them back and aggregate them by feature.

    Sparse features, such as the event weights, are expected to have the most outliers.
    """
    return summarize_outlier_counts(
        outlier_census(spark, data_dir, workspace, settings, output)
    )
