"""Features derived from store master data, and the categorical encoding dictionary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import stores as master
from tillcast.operators.categories import build_dictionary, encode
from tillcast.settings import FeatureSettings

CATEGORICAL_STORE_COLUMNS = ("store_type", "assortment")
CATEGORICAL_DAY_COLUMNS = ("school_holiday",)


def build_input_dictionary(
    stores: DataFrame | None = None, panel: DataFrame | None = None
) -> DataFrame:
    """Build the encoding dictionary for the categorical columns of the provided tables."""
    sources = dict.fromkeys(CATEGORICAL_STORE_COLUMNS, stores) | dict.fromkeys(
        CATEGORICAL_DAY_COLUMNS, panel
    )
    return build_dictionary(
        {name: df for name, df in sources.items() if df is not None}
    )


def build_store_inputs(
    stores: DataFrame, dictionary: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Return one row per store with its numeric features and campaign restart months."""
    return encode(stores, dictionary, CATEGORICAL_STORE_COLUMNS, ["store"]).select(
        "store",
        *CATEGORICAL_STORE_COLUMNS,
        master.competitor_distance_bucket().alias("competition_distance"),
        master.competitor_age_days(settings.as_of).alias("competition_open_since"),
        master.campaign_weeks(settings.as_of).alias("promo2_weeks"),
        "promo2",
        "promo_interval",
        master.campaign_restart_mask(settings.as_of).alias("restarts"),
    )


def with_campaign_weight(rows: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Replace the ``restarts`` column on panel rows with the ``months_since_promo2`` weight."""
    weight = master.campaign_weight(F.col("restarts"), F.month("sale_date"))
    if settings.truncate_cycle_weight:
        weight = F.floor(weight).cast("double")
    return rows.withColumn("months_since_promo2", weight).drop("restarts")
