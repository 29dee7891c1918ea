"""Feature matrix assembly.

Store-level features are first computed as one row per store, called its *profile*. The panel is
then shuffled once while its rows are still narrow, and widened only in the last step. The output
is ordered by store, so the many per-store columns compress very well.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.features.columns import MASTER_INPUTS, MEDIAN_INPUTS, RATIO_INPUTS, ROLES
from tillcast.features.events import (
    find_events_by_store,
    build_proximity_dates,
    weigh_proximity,
)
from tillcast.features.history import compute_store_statistics
from tillcast.features.holidays import with_holiday_counts, with_holiday_flag
from tillcast.features.panel import (
    TEST,
    ChainTables,
    build_panel,
    split_history,
    with_calendar,
)
from tillcast.features.repair import RULE_COLUMNS, apply_rules, build_repair_rules
from tillcast.features.stores import (
    CATEGORICAL_DAY_COLUMNS,
    build_store_inputs,
    with_campaign_weight,
)
from tillcast.features.weather import with_weather
from tillcast.operators.categories import encode
from tillcast.operators.reshape import merge_columns
from tillcast.operators.skew import HotKeys, lookup
from tillcast.settings import FeatureSettings
from tillcast.sources.folders import materialize
from tillcast.tuning import SORT_AGGREGATE_CONF, WIDE_ROW_CODEGEN_CONF, tuned

# Use whole-stage codegen for every assembly step except the last, which is too wide to benefit.
JOIN_CODEGEN_CONF = WIDE_ROW_CODEGEN_CONF | {
    "spark.sql.codegen.maxFields": str(len(ROLES) - 1)
}

# No step reads these profile columns, so they are packed into a struct and copied as one value.
_STORE_LEVEL_COLUMNS = (
    *MEDIAN_INPUTS,
    *MASTER_INPUTS,
    *RATIO_INPUTS,
    "promo2",
    "promo_interval",
)


def assemble_matrix(
    tables: ChainTables,
    dictionary: DataFrame,
    settings: FeatureSettings,
    hot_keys: HotKeys,
) -> DataFrame:
    """Return every history and future row with its passthrough columns, outcomes and model inputs.

    Args:
        dictionary: Persisted encodings for the categorical inputs.
        hot_keys: Skewed store keys across the combined history and future rows.
    """
    return _assemble(
        tables,
        _build_sales_profiles(tables, settings, hot_keys),
        dictionary,
        settings,
        hot_keys,
    )


def assemble_future(
    tables: ChainTables,
    matrix: DataFrame,
    dictionary: DataFrame,
    settings: FeatureSettings,
) -> DataFrame:
    """Build the test split of :func:`assemble_matrix` from a ``matrix`` with the same history.

    Medians and ratios are the expensive part of a build, so they are reused from that matrix. Only
    the historical flags are read again, because holiday windows and events extend into the history.
    """
    panel = build_panel(tables.store_days, tables.future_days, settings.cutoff)
    existing_stats = [F.max(name).alias(name) for name in MEDIAN_INPUTS + RATIO_INPUTS]
    null_rules = dict.fromkeys(RULE_COLUMNS, F.lit(None).cast("double"))
    sales_profiles = (
        matrix.groupBy("store").agg(*existing_stats).withColumns(null_rules)
    )
    df = _assemble(
        tables, [sales_profiles], dictionary, settings, HotKeys.find(panel, ["store"])
    )
    return df.where(F.col("split") == TEST)


def _assemble(
    tables: ChainTables,
    sales_profiles: list[DataFrame],
    dictionary: DataFrame,
    settings: FeatureSettings,
    hot_keys: HotKeys,
) -> DataFrame:
    panel = build_panel(tables.store_days, tables.future_days, settings.cutoff)
    profile_dfs = [
        *sales_profiles,
        build_proximity_dates(find_events_by_store(panel, settings)),
        build_store_inputs(tables.stores, dictionary, settings),
        tables.store_states,
    ]
    merged_df = merge_columns(profile_dfs, ["store"]).withColumn(
        "passed_on", F.struct(*_STORE_LEVEL_COLUMNS)
    )
    with tuned(panel.sparkSession, SORT_AGGREGATE_CONF):
        profiles = materialize(merged_df.drop(*_STORE_LEVEL_COLUMNS))

    def enrich_rows(subset_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        return lookup(
            with_holiday_counts(subset_df, settings, hot_keys),
            profiles,
            ["store"],
            ["id"],
            hot_keys,
        )

    encoded_df = encode(
        with_holiday_flag(panel), dictionary, CATEGORICAL_DAY_COLUMNS, ["id"]
    )
    return (
        hot_keys.apart(encoded_df, enrich_rows)
        .transform(with_weather, tables.weather_days, ["id"])
        .transform(apply_rules)
        .transform(weigh_proximity)
        .transform(with_campaign_weight, settings)
        .transform(with_calendar)
        .select("*", "passed_on.*")
        .select(*ROLES)
    )


def _build_sales_profiles(
    tables: ChainTables, settings: FeatureSettings, hot_keys: HotKeys
) -> list[DataFrame]:
    """Return per-store statistics and repair rules. Medians and ratios use the repaired sales."""
    history = split_history(tables.store_days, settings.cutoff)
    rules = build_repair_rules(history, settings, hot_keys)

    def compute_repaired_statistics(
        subset_df: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        repaired_df = apply_rules(lookup(subset_df, rules, ["store"], ["id"], hot_keys))
        return compute_store_statistics(repaired_df, settings, hot_keys)

    return [hot_keys.apart(history, compute_repaired_statistics), rules]
