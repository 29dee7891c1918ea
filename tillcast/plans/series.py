"""Time series jobs: per-store daily series, event detection and rolling medians."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.features import events
from tillcast.features.panel import (
    DAY_KEY,
    ROW_KEY,
    TEST,
    read_panel,
    read_trading_days,
)
from tillcast.operators.ordering import top_per_group, with_row_number
from tillcast.operators.rolling import with_rolling_medians
from tillcast.operators.skew import lookup
from tillcast.settings import DEFAULT_SETTINGS, FeatureSettings
from tillcast.sources.folders import materialize
from tillcast.sources.tables import read_table


def _row_order() -> list[Column]:
    """Return the sort keys for a store's panel rows: date, history before future, then id."""
    return [F.col("sale_date"), F.col("split") == TEST, F.col("id")]


def event_runs(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each store's refurbishments and long promotions, as date ranges.

    An event can span historical and future dates. A missing date splits it.
    """
    panel_df = read_panel(spark, data_dir, settings.cutoff)
    return events.explode_events(events.find_events_by_store(panel_df, settings))


def sales_around_events(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute sales as a percentage of the store mean on the open days around events.

    Returns one row per event kind and ``day_offset``, which is negative before the event starts.
    Use it to validate the shape of the proximity weights.
    """
    daily_df = read_trading_days(spark, data_dir)
    means_df = daily_df.groupBy("store").agg(F.avg("sales").alias("mean_sales"))
    windows_df = materialize(
        events.explode_event_windows(event_runs(spark, data_dir, settings))
    )
    relative_sales = 100 * F.sum(F.col("sales") / F.col("mean_sales")) / F.sum("n_rows")
    return (
        lookup(daily_df.where(F.col("is_open") == 1), windows_df, DAY_KEY, ["row_id"])
        .where(F.col("kind").isNotNull())
        .groupBy("store", "kind", "day_offset")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(F.col("sales").cast("double")).alias("sales"),
        )
        .join(means_df, "store")
        .groupBy("kind", "day_offset")
        .agg(F.sum("n_rows").alias("n_rows"), relative_sales.alias("relative_sales"))
    )


def rolling_median(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    size: int = 7,
) -> DataFrame:
    """Compute rolling medians of sales and customers per store, including for future dates.

    The window covers the current row and the ``size - 1`` preceding rows. Windows containing only
    future rows fall back to the median of the store's rolling medians.
    """
    measures = {
        "rolling_sales": F.col("sales"),
        "rolling_customers": F.col("customers"),
    }
    panel_df = read_panel(spark, data_dir, settings.cutoff)
    series_df = panel_df.select(*ROW_KEY, *DAY_KEY, "sales", "customers")
    smoothed_df = with_rolling_medians(
        series_df, ["store"], _row_order(), measures, size
    )
    return smoothed_df.select(*ROW_KEY, *DAY_KEY, *measures)


def store_series_slice(
    spark: SparkSession,
    data_dir: str,
    after: date = date(2014, 5, 3),
    before: date = date(2014, 8, 8),
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Filter each store's series to a date range and number its rows, to inspect a sales dip.

    Both bounds are exclusive. Duplicate records for a date are kept and ordered by ``row_id``.
    """
    daily_df = read_table(spark, data_dir, "store_days")
    daily_df = daily_df.where(
        (F.col("sale_date") > after) & (F.col("sale_date") < before)
    )
    if stores is not None:
        daily_df = daily_df.where(F.col("store").isin(list(stores)))
    series_df = daily_df.select("row_id", *DAY_KEY, "sales", "is_open")
    numbered_df = with_row_number(
        series_df, "place", ["store"], ["sale_date", "row_id"]
    )
    return numbered_df.select(
        "row_id", "store", "place", "sale_date", "sales", "is_open"
    )


def latest_store_days(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    top: int = 5,
) -> DataFrame:
    """Return the latest rows for each store, to show where its historical or future data ends.

    ``place`` 1 is the latest row. On the same date, future rows rank ahead of historical rows.
    """
    panel_df = read_panel(spark, data_dir, settings.cutoff)
    latest_df = top_per_group(
        panel_df, ["store"], [key.desc() for key in _row_order()], top
    )
    return latest_df.select("store", "place", *ROW_KEY, "sale_date", "is_open", "sales")
