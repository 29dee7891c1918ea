"""Jobs that apply user-defined functions to the daily reports, each with a default function."""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.reshape import union_with_tag
from tillcast.operators.skew import lookup
from tillcast.operators.summaries import Statistics, Median, Series, Sum
from tillcast.operators.user_functions import (
    ByWindow,
    SplitStrategy,
    GroupFunction,
    RowFunction,
    map_groups,
    map_rows,
    with_group_columns,
)
from tillcast.sources.tables import SCHEMAS, read_table

DAY_COLUMNS = SCHEMAS["store_days"]
AFTER_PROMO_DAYS = 5
FATIGUE_HALF_LIFE_DAYS = 14
NEARBY_REPORTS = 7

PROMO_DAYS = {"promoted": Series("count_if(promo = 1) > 0")}
OPEN_PROMO_DAYS = {
    "promoted": Series("max(double(promo <=> 1)) FILTER (WHERE is_open = 1)")
}
SALES_STATISTICS = {
    "all_sales": Sum("double(sales)"),
    "all_customers": Sum("double(customers)"),
    "school_holiday_sales": Sum("if(school_holiday = 1, double(sales), 0)"),
    "promo_sales": Sum("if(promo = 1, double(sales), 0)"),
    "saturday_sales": Sum("if(day_of_week = 6, double(sales), 0)"),
    "usual_sales": Median("if(sales > 0, sales, NULL)"),
}
SALES_RATIOS_SCHEMA = (
    "sales_per_customer DOUBLE, ratio_on_school_holiday DOUBLE, ratio_on_promo DOUBLE, "
    "ratio_on_saturday DOUBLE, sales_share DOUBLE, ratio_to_median DOUBLE"
)
RECENT_SALES_SCHEMA = "recent_sales DOUBLE, ratio_to_recent DOUBLE, promos_ahead INT"

# Pickle the default functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _to_float_array(values: pd.Series | pd.Index) -> np.ndarray:
    """Convert to floats (dates as epoch days, nulls as NaN). NumPy is much faster per store."""
    column = pa.array(values.array)
    if pa.types.is_date32(column.type):
        column = column.cast(pa.int32())
    return column.to_numpy(zero_copy_only=False).astype(float)


def count_missing(row: dict) -> dict:
    """Count the null values in a row."""
    return {"n_missing": sum(value is None for value in row.values())}


def add_days_after_promo(days: pd.DataFrame, promoted: pd.Series) -> pd.DataFrame:
    """Add the days since the last promotion, for open days one to five days after it."""
    sale_dates = _to_float_array(days["sale_date"])
    promo_dates = _to_float_array(promoted.index)
    promo_dates = promo_dates[_to_float_array(promoted) == 1]
    gap = (
        sale_dates
        - np.append(-np.inf, promo_dates)[np.searchsorted(promo_dates, sale_dates)]
    )
    is_eligible = (_to_float_array(days["is_open"]) == 1) & (gap <= AFTER_PROMO_DAYS)
    return days.assign(days_after_promo=np.where(is_eligible, gap, np.nan))


def add_promo_fatigue(days: pd.DataFrame, promoted: pd.Series) -> pd.DataFrame:
    """Add the exponentially weighted share of the store's prior open days that had a promotion.

    Spark has no recursive window functions, so this is a typical use case for a custom function.
    """
    sale_dates = _to_float_array(days["sale_date"])
    series_dates = _to_float_array(promoted.index)
    ewm = pd.Series(_to_float_array(promoted)).ewm(
        halflife=FATIGUE_HALF_LIFE_DAYS, ignore_na=True
    )
    idx = np.searchsorted(series_dates, sale_dates)
    matched = np.append(series_dates, np.nan)[idx] == sale_dates
    shares = np.append(np.nan, ewm.mean())
    return days.assign(promo_fatigue=np.where(matched, shares[idx], np.nan))


def add_sales_ratios(days: pd.DataFrame, **group: float | None) -> pd.DataFrame:
    """Add group-level sales ratios and each day's sales relative to the group total and median."""

    def safe_divide(
        numerator: np.ndarray | float, stat_name: str
    ) -> np.ndarray | float:
        return numerator / group[stat_name] if group[stat_name] else np.nan

    sales = _to_float_array(days["sales"])
    return days.assign(
        sales_per_customer=safe_divide(group["all_sales"], "all_customers"),
        ratio_on_school_holiday=safe_divide(group["school_holiday_sales"], "all_sales"),
        ratio_on_promo=safe_divide(group["promo_sales"], "all_sales"),
        ratio_on_saturday=safe_divide(group["saturday_sales"], "all_sales"),
        sales_share=safe_divide(sales, "all_sales"),
        ratio_to_median=safe_divide(sales, "usual_sales"),
    )


def add_recent_trade(days: pd.DataFrame) -> pd.DataFrame:
    """Compare sales with the previous seven reports and count promotions in the next seven."""
    sales = _to_float_array(days["sales"])
    cum_promos = np.cumsum(_to_float_array(days["promo"]) == 1)
    positive_sales = pd.Series(np.where(sales > 0, sales, np.nan))
    medians = np.append(
        np.nan, positive_sales.rolling(NEARBY_REPORTS, min_periods=1).median()
    )[:-1]
    n_ahead = (
        cum_promos.take(np.arange(len(cum_promos)) + NEARBY_REPORTS, mode="clip")
        - cum_promos
    )
    return days.assign(
        recent_sales=medians, ratio_to_recent=sales / medians, promos_ahead=n_ahead
    )


def apply_per_store(
    spark: SparkSession,
    data_dir: str,
    store_function: GroupFunction | None = None,
    cut: SplitStrategy | None = None,
    row_function: RowFunction | None = None,
    schema: str = f"{DAY_COLUMNS}, promo_fatigue DOUBLE",
    figures: Statistics | None = None,
) -> DataFrame:
    """Apply a function to the daily reports, per store or per row, and union the results.

    Both kinds receive all rows and columns, including nulls and duplicate dates. A
    ``store_function`` also receives the per-store statistics in ``figures`` and returns a DataFrame
    matching ``schema``; a ``row_function`` appends the ``schema`` columns to its row. The default
    adds the store's ``promo_fatigue`` to every report.
    """
    days = read_table(spark, data_dir, "store_days")
    if row_function and store_function:
        raise ValueError("Pass one function here, or both to custom_features")
    if row_function:
        return map_rows(days, row_function, schema)
    if store_function is None:
        store_function = add_promo_fatigue
        figures = figures or OPEN_PROMO_DAYS
    return map_groups(days, ["store"], store_function, schema, figures, cut)


def custom_features(
    spark: SparkSession,
    data_dir: str,
    row_function: RowFunction = count_missing,
    row_columns: str = "n_missing INT",
    store_function: GroupFunction | None = None,
    store_columns: str = "days_after_promo INT",
    cut: SplitStrategy | None = None,
    figures: Statistics | None = None,
) -> DataFrame:
    """Add columns to every daily report using a per-row function and a per-store function.

    Both receive the original reports, without the columns added by the other. The defaults add
    ``n_missing`` (the row's null count) and ``days_after_promo``.
    """
    days = read_table(spark, data_dir, "store_days")
    if store_function is None:
        store_function = add_days_after_promo
        figures = figures or PROMO_DAYS
    store_df = with_group_columns(
        days, ["store"], store_function, store_columns, figures, cut
    )
    combined_df = map_rows(store_df, row_function, row_columns, shown=days.columns)
    store_feature_names = store_df.columns[len(days.columns) :]
    return combined_df.select(
        *combined_df.drop(*store_feature_names).columns, *store_feature_names
    )


def _read_reports_with_column(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    """Read the daily reports, joining ``column`` from the state or store master table if needed."""
    days = read_table(spark, data_dir, "store_days")
    if column in days.columns:
        return days
    if column in ("state", "state_code"):
        stores = read_table(spark, data_dir, "store_states").toDF("store", column)
    else:
        stores = read_table(spark, data_dir, "stores").select("store", column)
    return lookup(days, stores, ["store"], ["row_id"]).select(*days.columns, column)


def custom_group_features(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("store", "state"),
    group_function: GroupFunction | None = None,
    group_columns: str = SALES_RATIOS_SCHEMA,
    figures: Statistics | None = None,
    cut: SplitStrategy | None = None,
) -> DataFrame:
    """Add columns to every daily report using a function that needs group-level statistics.

    Reports are grouped separately by each key in ``by``: a report column, ``state``, or a store
    master column. Returns one row per grouping and report; reports with a null key get nulls.
    The default function adds the group's four sales ratios, plus the day's sales as a share of
    the group total and as a multiple of the group's median positive sales.
    """
    if group_function is None:
        group_function, figures = add_sales_ratios, {
            **SALES_STATISTICS,
            **(figures or {}),
        }

    def apply_by_key(key: str) -> DataFrame:
        days = _read_reports_with_column(spark, data_dir, key)
        result = with_group_columns(
            days, [key], group_function, group_columns, figures, cut
        )
        group_key = F.col(key).cast("string").alias("group_key")
        return result.select(
            "row_id", group_key, "sales", *result.columns[len(days.columns) :]
        )

    return union_with_tag({key: apply_by_key(key) for key in by}, "grouped_by")


def custom_window_features(
    spark: SparkSession,
    data_dir: str,
    key: str = "store",
    window_function: GroupFunction = add_recent_trade,
    window_columns: str = RECENT_SALES_SCHEMA,
    preceding: int = NEARBY_REPORTS,
    following: int = NEARBY_REPORTS,
    figures: Statistics | None = None,
) -> DataFrame:
    """Add columns to every daily report using a rolling or lag/lead function over its group.

    Reports are partitioned by ``key`` (see :func:`custom_group_features`) and ordered by date and
    arrival. The window frame spans ``preceding`` rows before and ``following`` rows after each row,
    and groups may be of any size. The default adds the median positive sales of the previous seven
    reports, the ratio of sales to that median, and the number of promotions in the next seven.
    """
    days = _read_reports_with_column(spark, data_dir, key)
    cut = ByWindow(preceding, following)
    return with_group_columns(
        days, [key], window_function, window_columns, figures, cut
    )
