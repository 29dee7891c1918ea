"""Rolling holiday counts over the previous and next week for each store and date.

The windows span the distinct dates present for a store, so they skip gaps and count each date
once even if it has duplicate reports.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.features.panel import DAY_KEY
from tillcast.functions.calendar import is_holiday
from tillcast.operators.skew import HotKeys, lookup
from tillcast.settings import FeatureSettings
from tillcast.sources.folders import materialize


def with_holiday_flag(panel: DataFrame) -> DataFrame:
    """Add the boolean ``holiday`` column required by the counting functions below."""
    return panel.withColumn(
        "holiday", is_holiday(F.col("state_holiday"), F.col("school_holiday"))
    )


def count_holidays_by_date(df: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return one row per store and date with its holiday counts.

    Duplicate reports are aggregated first, so each window partition has at most one row per date.
    """
    window = _store_date_window(settings)
    offset = settings.holiday_window - 1
    counts = _holiday_counts(
        "holiday", window.rowsBetween(-offset, 0), window.rowsBetween(0, offset)
    )
    return (
        df.groupBy(*DAY_KEY).agg(F.max("holiday").alias("holiday")).withColumns(counts)
    )


def with_holiday_counts(
    df: DataFrame, settings: FeatureSettings, hot_keys: HotKeys
) -> DataFrame:
    """Add the holiday counts for each row's store and date.

    Non-skewed stores use window functions directly, which takes one shuffle and leaves them
    partitioned by store. Skewed stores are aggregated by date and joined back.
    """
    window = _store_date_window(settings)
    offset = settings.holiday_window - 1

    def count_with_windows(subset_df: DataFrame) -> DataFrame:
        holiday_date = F.when(F.col("holiday"), F.col("sale_date"))
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        is_duplicate = (
            F.last(holiday_date, ignorenulls=True)
            .over(preceding)
            .eqNullSafe(F.col("sale_date"))
        )
        rank_window = Window.partitionBy("store").orderBy("_date_number")
        counts = _holiday_counts(
            "_counts",
            rank_window.rangeBetween(-offset, 0),
            rank_window.rangeBetween(0, offset),
        )
        temp_columns = {
            "_date_number": F.dense_rank().over(window),
            "_counts": F.col("holiday") & ~is_duplicate,
        }
        return (
            subset_df.withColumns(temp_columns).withColumns(counts).drop(*temp_columns)
        )

    def count_with_join(subset_df: DataFrame) -> DataFrame:
        counts_by_date = materialize(
            count_holidays_by_date(subset_df, settings).drop("holiday")
        )
        return lookup(subset_df, counts_by_date, DAY_KEY, ["id"])

    return hot_keys.route(df, count_with_windows, count_with_join)


def _store_date_window(settings: FeatureSettings) -> WindowSpec:
    order = F.desc("sale_date") if settings.newest_first else F.asc("sale_date")
    return Window.partitionBy("store").orderBy(order)


def _holiday_counts(
    flag_column: str, lookback: WindowSpec, lookahead: WindowSpec
) -> dict[str, Column]:
    windows = {"holiday_last_week": lookback, "holiday_next_week": lookahead}
    return {
        name: F.count_if(flag_column).over(window).cast("int")
        for name, window in windows.items()
    }
