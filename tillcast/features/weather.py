"""Daily weather features for each store's state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import nan_to_null
from tillcast.operators.skew import lookup

WEATHER_INPUTS = ("max_temperature_c", "precipitation_mm")


def with_weather(
    rows: DataFrame, weather_days: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Join weather features on ``state_code`` and ``sale_date``. Unmatched rows get nulls."""
    aggregates = [
        F.max(nan_to_null(F.col(name))).alias(name) for name in WEATHER_INPUTS
    ]
    grouped_weather = weather_days.groupBy(
        "state_code", F.col("weather_date").alias("sale_date")
    )
    return lookup(
        rows, grouped_weather.agg(*aggregates), ["state_code", "sale_date"], spread_by
    )
