"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillcast.plans import (
    backtesting,
    custom,
    features,
    forecasting,
    importing,
    incremental,
    inspection,
    loading,
    outliers,
    quality,
    reports,
    sales,
    scoring,
    series,
    stores,
    training,
)
from tillcast.streaming import day_reports, forecasts

Job = Callable[..., DataFrame]

_MODULES = (
    quality,
    sales,
    stores,
    loading,
    importing,
    features,
    outliers,
    series,
    custom,
    incremental,
    inspection,
    reports,
    scoring,
    training,
    forecasting,
    backtesting,
    day_reports,
    forecasts,
)

# A job is a public function defined in these modules whose first parameters are (spark, data_dir).
JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
