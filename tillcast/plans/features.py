"""Feature jobs that build the full feature matrix or run a single step as a standalone table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.features import events, history
from tillcast.features.checks import check_values, require_passed
from tillcast.features.columns import CALENDAR_INPUTS, REPORTED_INPUTS
from tillcast.features.holidays import count_holidays_by_date, with_holiday_flag
from tillcast.features.panel import DAY_KEY, ROW_KEY, read_panel, with_calendar
from tillcast.features.storage import open_matrix
from tillcast.features.stores import (
    CATEGORICAL_DAY_COLUMNS,
    build_input_dictionary,
    build_store_inputs,
    with_campaign_weight,
)
from tillcast.features.weather import WEATHER_INPUTS, with_weather
from tillcast.functions.stores import campaign_restart_mask
from tillcast.operators.categories import encode
from tillcast.operators.quantiles import compute_group_medians
from tillcast.operators.skew import lookup
from tillcast.settings import DEFAULT_SETTINGS, FeatureSettings
from tillcast.sources.exports import publish_table
from tillcast.sources.folders import materialize, create_scratch_folder
from tillcast.sources.tables import read_table
from tillcast.sources.workspace import workspace_path


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """Build, validate and persist the feature matrix used by all models, or reuse the stored one.

    Returns one row per history and future row. With ``strict``, missing or infinite inputs fail
    the build, leaving no output for a rerun to reuse.
    """
    return open_matrix(spark, data_dir, workspace, settings, strict).rows


def feature_manifest(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """List the stored matrix's columns with their types, roles and model input positions.

    Models identify features only by position, so the manifest maps a saved model to column names.
    """
    return open_matrix(spark, data_dir, workspace, settings).manifest()


def feature_gate(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """Check the stored matrix for missing and infinite values before training.

    With ``strict``, raise an error naming the first column that fails validation.
    """
    report = check_values(open_matrix(spark, data_dir, workspace, settings).rows)
    if strict:
        require_passed(report)
    return report


def feature_cache_reload(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Simulate a restart: build in an empty workspace, reload the matrix and summarize each split.

    ``reused`` indicates that the reload needed no rebuild, and ``n_labelled`` counts the rows with
    a non-null target.
    """
    workspace = create_scratch_folder(spark)
    open_matrix(spark, data_dir, workspace, settings)
    matrix = open_matrix(spark, data_dir, workspace, settings)
    return matrix.rows.groupBy("split").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("store").alias("n_stores"),
        F.count(matrix.target).alias("n_labelled"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.lit(len(matrix.rows.columns)).alias("n_columns"),
        F.lit(len(matrix.inputs)).alias("n_inputs"),
        F.lit(matrix.reused).alias("reused"),
    )


def sales_features(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Union history and future rows, split them by date and add the calendar features.

    Returns one row per history and future row, keyed by ``split`` and ``id``. ``school_holiday``
    is label-encoded.
    """
    panel = read_panel(spark, data_dir, settings.cutoff)
    encoded = encode(
        panel,
        materialize(build_input_dictionary(panel=panel)),
        CATEGORICAL_DAY_COLUMNS,
        ["id"],
    )
    passthrough_columns = [*ROW_KEY, *DAY_KEY, "date_int", "is_open", "state_holiday"]
    return with_calendar(encoded).select(
        *passthrough_columns, *REPORTED_INPUTS, *CALENDAR_INPUTS
    )


def store_medians(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each store's median sales and customers over all, recent and special days.

    These medians use raw sales. The feature matrix computes the same medians after sales repair.
    """
    days = read_table(spark, data_dir, "store_days").where(
        history.is_eligible_for_statistics(settings)
    )
    return compute_group_medians(days, ["store"], history.median_measures(settings))


def approx_store_medians(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Estimate each store's medians from sketches, with a rank error of about ``1 / accuracy``.

    Sketches are merged before the shuffle, so every store needs only a single pass regardless of
    its row count.
    """
    on_promo = F.col("promo") == 1
    measures = {
        "avg_sales": F.col("sales"),
        "avg_customers": F.col("customers"),
        "avg_promo_sales": F.when(on_promo, F.col("sales")),
        "avg_promo_customers": F.when(on_promo, F.col("customers")),
    }
    medians = [
        F.percentile_approx(measure.cast("double"), 0.5, accuracy).alias(name)
        for name, measure in measures.items()
    ]
    days = read_table(spark, data_dir, "store_days")
    return days.groupBy("store").agg(F.count("*").alias("n_rows"), *medians)


def store_ratios(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each store's sales per customer and its shares of sales on special days.

    The ratios are computed from totals of the raw sales and are null where the denominator is 0.
    """
    days = read_table(spark, data_dir, "store_days").where(
        history.is_eligible_for_statistics(settings)
    )
    ratios = [ratio.alias(name) for name, ratio in history.ratio_aggregates().items()]
    return days.groupBy("store").agg(*ratios)


def holiday_windows(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the holidays in the preceding and following week for each store and date.

    Returns one row per store and date, covering both history and future. Customers stock up before
    holidays and catch up after them.
    """
    panel = read_panel(spark, data_dir, settings.cutoff)
    return count_holidays_by_date(with_holiday_flag(panel), settings)


def store_features(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert the store master data into numeric features.

    Returns one row per listed store. Underivable values stay null for ``feature_gate`` to report.
    """
    stores = read_table(spark, data_dir, "stores")
    return build_store_inputs(
        stores, materialize(build_input_dictionary(stores)), settings
    ).drop("restarts")


def category_dictionary(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Persist the categorical value-to-code mapping so later data is encoded consistently.

    Each code is the value's rank within its column; null is encoded as -1.
    """
    panel = read_panel(spark, data_dir, DEFAULT_SETTINGS.cutoff)
    dictionary = build_input_dictionary(read_table(spark, data_dir, "stores"), panel)
    return publish_table(
        dictionary, workspace_path(spark, data_dir, workspace, "dictionary")
    )


def promo_cycle_recency(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Weight each store day by how recently the store's recurring campaign restarted.

    The weight is 0 for stores without an active campaign, before the year's first restart and more
    than six months after the last.
    """
    panel = read_panel(spark, data_dir, settings.cutoff)
    campaigns = read_table(spark, data_dir, "stores").select(
        "store", campaign_restart_mask(settings.as_of).alias("restarts")
    )
    df = with_campaign_weight(lookup(panel, campaigns, ["store"], ["id"]), settings)
    return df.select(*ROW_KEY, *DAY_KEY, "months_since_promo2")


def event_proximity(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Weight open days by their proximity to refurbishments and long promotions.

    Returns one row per history and future row. Sales shift in the five days before and after an
    event, most strongly on the closest days.
    """
    panel = read_panel(spark, data_dir, settings.cutoff)
    proximity_dates = materialize(
        events.build_proximity_dates(events.find_events_by_store(panel, settings))
    )
    df = events.weigh_proximity(lookup(panel, proximity_dates, ["store"], ["id"]))
    return df.select(*ROW_KEY, *DAY_KEY, *events.PROXIMITY_INPUTS)


def join_weather(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each store day to its state and that state's weather.

    No rows are dropped or duplicated: weather columns are null for unmatched states or dates.
    """
    panel = read_panel(spark, data_dir, settings.cutoff)
    panel_with_state = lookup(
        panel, read_table(spark, data_dir, "store_states"), ["store"], ["id"]
    )
    df = with_weather(
        panel_with_state, read_table(spark, data_dir, "weather_days"), ["id"]
    )
    return df.select(*ROW_KEY, *DAY_KEY, "state_code", *WEATHER_INPUTS)
