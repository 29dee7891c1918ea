"""Report bundles: many jobs from one call, each stored as a table."""

import inspect
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.concurrency import map_concurrently
from tillcast.features import repair
from tillcast.features.checks import check_values, summarize_outlier_counts
from tillcast.features.panel import TEST, read_history
from tillcast.features.storage import open_matrix
from tillcast.plans import quality, sales, scoring, stores
from tillcast.plans.history import History
from tillcast.settings import DEFAULT_SETTINGS, FeatureSettings
from tillcast.sources import folders
from tillcast.sources.exports import export_table
from tillcast.sources.records import create_arrow_dataframe
from tillcast.sources.workspace import workspace_path

EXPLORATION_JOBS = (
    quality.missing_report,
    quality.cardinality_report,
    quality.key_coverage,
    quality.flag_rates,
    quality.date_coverage,
    quality.describe_columns,
    quality.closed_sales_check,
    quality.zero_sales_audit,
    sales.sales_histograms,
    sales.sales_customers_correlation,
    sales.sales_box_stats,
    sales.sales_per_customer_by_promo,
    sales.sales_by_holiday_and_promo,
    sales.open_share_by_weekday,
    sales.monthly_totals,
    sales.monthly_totals_by_segment,
    sales.seasonal_index,
    stores.store_value_counts,
    stores.store_histograms,
    stores.top_competitor_openings,
    stores.store_sales_and_distance,
)


def publish_reports(
    spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], output: str
) -> DataFrame:
    """Store each report under its name, in place of an earlier one, and count the stored rows."""

    def publish(name: str) -> dict:
        stored = export_table(reports[name](), folders.join(output, name))
        return {"report": name, "n_rows": stored.count()}

    return create_arrow_dataframe(
        spark, map_concurrently(spark, publish, reports), "report STRING, n_rows BIGINT"
    )


def exploration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Take the whole first look at a chain's history, future and stores.

    Every report is stored in ``output/NAME/current``, and the result lists their sizes. A check
    that fails is a finding in its report and stops nothing. Most reports share three sums of the
    history instead of scanning it.
    """
    history = History.read(spark, data_dir).condensed()

    def report(job: Callable[..., DataFrame]) -> DataFrame:
        shares_history = "history" in inspect.signature(job).parameters
        return (
            job(spark, data_dir, history=history)
            if shares_history
            else job(spark, data_dir)
        )

    reports = {job.__name__: partial(report, job) for job in EXPLORATION_JOBS}
    output = output or workspace_path(spark, data_dir, None, "reports", "exploration")
    return publish_reports(spark, reports, output)


def verification_report(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    output: str | None = None,
    top: int = 10,
) -> DataFrame:
    """Review the stored feature matrix, its outlier census and the training runs.

    The repair is judged by what the matrix holds, not by running it again.
    """
    matrix = open_matrix(spark, data_dir, workspace, settings)
    history = read_history(spark, data_dir, settings.cutoff)
    repaired = matrix.rows.where(F.col("split") != TEST)
    outliers = repaired.where("outlier")
    reports = {
        "feature_manifest": matrix.manifest,
        "feature_gate": lambda: check_values(matrix.rows),
        "top_outlier_stores": lambda: repair.most_repaired_stores(
            history, outliers, top
        ),
        "repaired_monthly_means": lambda: repair.repair_effect_by_month(
            history, repaired
        ),
        "outlier_summary": lambda: summarize_outlier_counts(matrix.census()),
        "history_spot_checks": lambda: quality.history_spot_checks(
            spark, data_dir, settings
        ),
        "penalized_model_rank": lambda: scoring.penalized_model_rank(spark, data_dir),
    }
    output = output or workspace_path(
        spark, data_dir, workspace, "reports", "verification"
    )
    return publish_reports(spark, reports, output)
