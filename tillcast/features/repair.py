"""Repair training sales by replacing outliers and zeros with the store's median sales.

Each store's outlier bounds and medians are precomputed as its repair *rules*. The rules are
applied through a lookup join, so the rows being repaired never need to be grouped by store.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.features.history import is_eligible_for_statistics
from tillcast.features.panel import TRAIN, VALIDATION
from tillcast.functions.metrics import to_log
from tillcast.operators.grubbs import compute_grubbs_fences
from tillcast.operators.ordering import top_overall
from tillcast.operators.quantiles import compute_group_medians
from tillcast.operators.reshape import union_by_name
from tillcast.operators.skew import HotKeys, lookup
from tillcast.settings import FeatureSettings
from tillcast.sources.folders import materialize
from tillcast.tuning import (
    FIXED_WIDTH_ARROW_CONF,
    SHUFFLE_CLEANUP_CONF,
    SORT_AGGREGATE_CONF,
    tuned,
)

RULE_COLUMNS = ("low", "high", "usual_sales", "usual_sales_log")


def compute_sales_bounds(history: DataFrame, alpha: float, hot: HotKeys) -> DataFrame:
    """Compute each store's minimum and maximum training log sales that pass the Grubbs test."""
    train_df = history.where((F.col("split") == TRAIN) & (F.col("sales") >= 0))
    log_sales_df = train_df.select("store", to_log(F.col("sales")).alias("sales_log"))
    return compute_grubbs_fences(
        log_sales_df, ["store"], ["sales_log"], alpha, hot
    ).select("store", "low", "high")


def build_repair_rules(
    history: DataFrame, settings: FeatureSettings, hot: HotKeys
) -> DataFrame:
    """Materialize each store's outlier bounds and its raw and log-scale median positive sales."""
    positive_sales = F.when(
        (F.col("sales") > 0) & is_eligible_for_statistics(settings), F.col("sales")
    )
    measures = {
        "usual_sales": positive_sales,
        "usual_sales_log": to_log(positive_sales),
    }
    medians = compute_group_medians(history, ["store"], measures, hot=hot)
    bounds = compute_sales_bounds(history, settings.outlier_alpha, hot)
    # Both join sides shuffle the history. Run them in sequence to keep only one shuffle on disk.
    with tuned(
        history.sparkSession,
        SHUFFLE_CLEANUP_CONF | SORT_AGGREGATE_CONF | FIXED_WIDTH_ARROW_CONF,
    ):
        return materialize(materialize(medians).join(bounds, "store", "full"))


def _fails_grubbs_test() -> Column:
    return ~to_log(F.col("sales")).between(F.col("low"), F.col("high"))


def _is_outlier() -> Column:
    is_anomalous = F.coalesce(
        _fails_grubbs_test() | (F.col("sales") == 0), F.lit(False)
    )
    return (F.col("split") == TRAIN) & is_anomalous


def apply_rules(rows: DataFrame) -> DataFrame:
    """Set ``outlier``, ``sales`` and ``sales_log`` on panel rows already joined to repair rules."""
    is_outlier = F.col("outlier")
    sales = F.col("sales")
    repaired_columns = {
        "sales": F.when(is_outlier, F.col("usual_sales")).otherwise(
            sales.cast("double")
        ),
        "sales_log": F.when(is_outlier, F.col("usual_sales_log")).otherwise(
            to_log(sales)
        ),
    }
    return (
        rows.withColumn("outlier", _is_outlier())
        .withColumns(repaired_columns)
        .drop(*RULE_COLUMNS)
    )


def repair_history(history: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return all history rows with training sales repaired. Validation sales are unchanged."""
    hot_keys = HotKeys.find(history, ["store"])
    rules = build_repair_rules(history, settings, hot_keys)
    return apply_rules(lookup(history, rules, ["store"], ["id"], hot_keys))


def find_outlier_days(history: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return the rows that would be repaired, with a ``reason`` of ``grubbs`` or ``zero``."""
    hot_keys = HotKeys.find(history, ["store"])
    bounds = materialize(
        compute_sales_bounds(history, settings.outlier_alpha, hot_keys)
    )
    return (
        lookup(history, bounds, ["store"], ["id"], hot_keys)
        .where(_is_outlier())
        .select(
            *history.columns,
            F.when(_fails_grubbs_test(), "grubbs").otherwise("zero").alias("reason")
        )
    )


def most_repaired_stores(history: DataFrame, outliers: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` stores by outlier count, with their counts of zero-sales outliers."""
    zero_sales_df = history.where((F.col("split") == TRAIN) & (F.col("sales") == 0))
    flags_df = union_by_name(
        [
            outliers.select("store", F.lit(True).alias("repaired")),
            zero_sales_df.select("store", F.lit(True).alias("zero")),
        ]
    )
    counts = flags_df.groupBy("store").agg(
        F.count("repaired").alias("n_outliers"), F.count("zero").alias("n_zero")
    )
    return top_overall(counts, [F.desc("n_outliers"), "store"], k)


def repair_effect_by_month(history: DataFrame, repaired_df: DataFrame) -> DataFrame:
    """Summarize mean sales before and after repair, and remaining zeros, by month of year."""
    month = F.month("sale_date").alias("month_of_year")
    is_zero = F.col("sales") == 0
    before_df = history.groupBy(month).agg(F.avg("sales").alias("mean_given"))
    after_df = repaired_df.groupBy(month).agg(
        F.count("*").alias("n_rows"),
        F.count_if("outlier").alias("n_outliers"),
        F.avg("sales").alias("mean_repaired"),
        F.count_if(is_zero & (F.col("split") == TRAIN)).alias("n_zero_train"),
        F.count_if(is_zero & (F.col("split") == VALIDATION)).alias("n_zero_validation"),
    )
    return after_df.join(before_df, "month_of_year").select(
        "month_of_year",
        "n_rows",
        "n_outliers",
        "mean_given",
        "mean_repaired",
        "n_zero_train",
        "n_zero_validation",
    )
