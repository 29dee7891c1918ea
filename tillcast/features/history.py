"""Per-store historical statistics: sales and customer medians, and sales ratios."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.calendar import SATURDAY
from tillcast.functions.numbers import total
from tillcast.operators.quantiles import compute_group_medians
from tillcast.operators.skew import HotKeys
from tillcast.settings import FeatureSettings


def is_eligible_for_statistics(settings: FeatureSettings) -> Column:
    """Return whether a row's outcomes may be included in its store's statistics."""
    if settings.history_end is None:
        return F.lit(True)
    return F.col("sale_date") <= settings.history_end


def median_measures(settings: FeatureSettings) -> dict[str, Column]:
    """Return sales and customer expressions for the seven day filters used for store medians."""
    sale_date = F.col("sale_date")

    def in_lookback_window(n_days: int) -> Column:
        return (sale_date > settings.cutoff - timedelta(n_days)) & (
            sale_date <= settings.cutoff
        )

    day_filters = {
        "avg": F.lit(True),
        "avg_year": in_lookback_window(settings.year_days),
        "avg_3months": in_lookback_window(settings.quarter_days),
        "avg_week": in_lookback_window(settings.week_days),
        "last_day": sale_date == settings.cutoff - timedelta(1),
        "avg_school_holiday": F.col("school_holiday") == 1,
        "avg_promo": F.col("promo") == 1,
    }
    return {
        f"{prefix}_{measure}": F.when(condition, F.col(measure))
        for prefix, condition in day_filters.items()
        for measure in ("sales", "customers")
    }


def ratio_terms() -> dict[str, Column]:
    """Return the per-row numerator and denominator terms, which unlike ratios are additive."""
    sales = F.col("sales").cast("double")
    return {
        "all_sales": sales,
        "all_customers": F.col("customers").cast("double"),
        "school_holiday_sales": F.when(F.col("school_holiday") == 1, sales),
        "promo_sales": F.when(F.col("promo") == 1, sales),
        "saturday_sales": F.when(F.col("day_of_week") == SATURDAY, sales),
    }


def ratios(sums: dict[str, Column]) -> dict[str, Column]:
    """Compute the ratios from the sums of :func:`ratio_terms`; null where the denominator is 0."""
    return {
        "sales_per_customer": F.try_divide(sums["all_sales"], sums["all_customers"]),
        "ratio_on_school_holiday": F.try_divide(
            sums["school_holiday_sales"], sums["all_sales"]
        ),
        "ratio_on_promo": F.try_divide(sums["promo_sales"], sums["all_sales"]),
        "ratio_on_saturday": F.try_divide(sums["saturday_sales"], sums["all_sales"]),
    }


def ratio_aggregates() -> dict[str, Column]:
    """Return aggregate expressions that compute the ratios over a store's rows."""
    return ratios({name: total(term) for name, term in ratio_terms().items()})


def compute_store_statistics(
    history: DataFrame, settings: FeatureSettings, hot_keys: HotKeys
) -> DataFrame:
    """Compute per-store medians and ratios with a single shuffle of the history."""
    eligible_df = history.where(is_eligible_for_statistics(settings))
    return compute_group_medians(
        eligible_df, ["store"], median_measures(settings), ratio_aggregates(), hot_keys
    )
