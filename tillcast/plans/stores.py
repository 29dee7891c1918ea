"""Store jobs: analyze store types, competitors and campaigns in the store master data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.features.competitors import impute_competitors
from tillcast.functions import stores as master
from tillcast.functions.numbers import finite, nan_to_null
from tillcast.operators.histogram import compute_histograms
from tillcast.operators.ordering import top_overall
from tillcast.operators.reshape import value_counts
from tillcast.plans.history import History
from tillcast.settings import DEFAULT_SETTINGS, FeatureSettings
from tillcast.sources.exports import export_csv
from tillcast.sources.layouts import STORE_FIELDS
from tillcast.sources.tables import read_table
from tillcast.sources.workspace import workspace_path

DAYS_PER_MONTH = 30


def store_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stores by type, assortment, campaign participation and campaign months.

    Returns one row per column and value. Shares are relative to all stores, so a column's shares
    sum to 1 minus its null fraction.
    """
    stores_df = read_table(spark, data_dir, "stores")
    columns = ("store_type", "assortment", "promo2", "promo_interval")
    return (
        value_counts(
            stores_df, [], {name: F.col(name).cast("string") for name in columns}
        )
        .toDF("column_name", "column_value", "n_stores")
        .withColumn("share", F.try_divide("n_stores", F.lit(stores_df.count())))
    )


def store_ages(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the age of each store's competitor and recurring campaign.

    Ages are measured at ``settings.as_of``. A competitor that opens later has a negative age, and
    a campaign that starts later has no age.
    """
    return read_table(spark, data_dir, "stores").select(
        "store",
        master.opening_label().alias("opening_label"),
        master.competitor_age_months(settings.as_of).alias("competition_open_months"),
        master.campaign_start().alias("promo2_start"),
        (master.campaign_age_days(settings.as_of) / DAYS_PER_MONTH).alias(
            "promo2_months"
        ),
    )


def store_histograms(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    bins: int = 100,
) -> DataFrame:
    """Compute histograms of competitor distance, competitor age and campaign age.

    Returns one row per series and bin. Each store counts once, regardless of its history length.
    """
    series = {
        "competition_distance": finite(F.col("competition_distance")),
        "competition_open_months": master.competitor_age_months(settings.as_of).cast(
            "double"
        ),
        "promo2_days": master.campaign_age_days(settings.as_of).cast("double"),
    }
    return compute_histograms(
        value_counts(read_table(spark, data_dir, "stores"), [], series), bins
    )


def top_competitor_openings(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the months with the most competitor openings.

    An unknown year or month appears as 0, so the result also shows how often the date is missing.
    """
    stores_df = read_table(spark, data_dir, "stores")
    by_month = stores_df.groupBy(master.opening_label().alias("opening_label"))
    counts_df = by_month.agg(F.count("*").alias("n_stores"))
    return top_overall(counts_df, [F.desc("n_stores"), "opening_label"], top)


def store_sales_and_distance(
    spark: SparkSession, data_dir: str, *, history: History | None = None
) -> DataFrame:
    """Join each store's mean sales with the distance to its nearest competitor.

    The mean covers only days with positive sales. Stores without such days are excluded.
    """
    distances_df = read_table(spark, data_dir, "stores").select(
        "store",
        nan_to_null(F.col("competition_distance")).alias("competition_distance"),
    )
    history = history or History.read(spark, data_dir)
    mean_sales = F.sum(F.col("sales").cast("double")) / F.sum("n_rows")
    return (
        history.trading.groupBy("store")
        .agg(F.sum("n_rows").alias("n_rows"), mean_sales.alias("mean_sales"))
        .join(distances_df, "store", "left")
    )


def complete_store_master(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Impute missing competitor data with chain-wide medians and export the store master as CSV.

    The files in the output location's ``current`` directory use the raw store master header, so
    they can be ingested the same way. The returned DataFrame also flags the imputed values.
    """
    imputed_df = impute_competitors(read_table(spark, data_dir, "stores"))
    export_columns = [F.col(field.column).alias(field.header) for field in STORE_FIELDS]
    location = output or workspace_path(
        spark, data_dir, workspace, "exports", "store_master"
    )
    export_csv(imputed_df.select(*export_columns), location)
    return imputed_df
