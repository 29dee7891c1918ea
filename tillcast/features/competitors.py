"""Imputation of competitor attributes in the store master data.

Models treat a missing input as 0, which would imply a competitor at zero distance that opened
today. Chain-wide medians are a better estimate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import finite
from tillcast.operators.ordering import IN_ALL, SO_FAR
from tillcast.operators.quantiles import quantiles_from_counts
from tillcast.operators.reshape import value_counts
from tillcast.sources.folders import materialize

DISTANCE = "competition_distance"
MONTH = "competition_open_since_month"
YEAR = "competition_open_since_year"


def impute_competitors(stores: DataFrame) -> DataFrame:
    """Impute missing or invalid distances, opening months and years with exact chain-wide medians.

    Valid distances are finite and non-negative, valid months are 1 to 12, and valid years are 1 to
    9999. The opening date uses the lower median, so it is an observed value. If there is no median,
    invalid values become null. ``distance_filled`` and ``opening_filled`` flag imputed values.
    """
    distance = F.when(F.col(DISTANCE) >= 0, finite(F.col(DISTANCE)))
    month = F.when(F.col(MONTH).between(1, 12), F.col(MONTH))
    year = F.when(F.col(YEAR).between(1, 9999), F.col(YEAR))
    series = {"distance": distance, "opening": (12 * year + month - 1).cast("double")}
    counts = materialize(value_counts(stores, [], series))
    lower_median = F.min(F.when(2 * F.col(SO_FAR) >= F.col(IN_ALL), F.col("value")))
    medians_df = quantiles_from_counts(
        counts, ["series"], {"distance": 0.5}, {"opening": lower_median}
    )
    medians = {row.series: row[row.series] for row in medians_df.collect()}

    median_distance = F.lit(medians.get("distance")).cast("double")
    median_opening = F.lit(medians.get("opening")).cast("int")
    return stores.withColumns(
        {
            DISTANCE: F.coalesce(distance, median_distance),
            MONTH: F.coalesce(month, median_opening % 12 + 1),
            YEAR: F.coalesce(year, (median_opening / 12).cast("int")),
            "distance_filled": distance.isNull() & median_distance.isNotNull(),
            "opening_filled": (month.isNull() | year.isNull())
            & median_opening.isNotNull(),
        }
    )
