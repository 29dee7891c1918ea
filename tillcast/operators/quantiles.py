"""Exact quantiles with linear interpolation, for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import interpolate, median_of_sorted
from tillcast.operators.ordering import IN_ALL, SO_FAR, with_running_total
from tillcast.operators.reshape import value_counts
from tillcast.operators.skew import HotKeys, lookup
from tillcast.sources.folders import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    alongside: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute quantiles per group from a materialized ``value``, ``n`` table.

    The running total of ``n`` gives each value's positions in sort order, so the two values
    around a quantile are selected by aggregation and no group is held in memory.

    Args:
        probabilities: Mapping from output column name to quantile probability.
        alongside: Additional aggregates to compute in the same pass.
    """
    value = F.col("value").cast("double")
    cum_count = F.col(SO_FAR)
    last_position = F.col(IN_ALL) - 1

    def compute_quantile(probability: float) -> Column:
        position = last_position * probability
        lower, upper = (
            F.min(F.when(cum_count > fn(position), value)) for fn in (F.floor, F.ceil)
        )
        return interpolate(lower, upper, F.max(position % 1))

    quantiles = {
        name: compute_quantile(probability)
        for name, probability in probabilities.items()
    }
    aggregates = [
        column.alias(name)
        for name, column in {**(alongside or {}), **quantiles}.items()
    ]
    return (
        with_running_total(counts, F.col("n"), keys, ["value"])
        .groupBy(*keys)
        .agg(*aggregates)
    )


def compute_group_medians(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    alongside: Mapping[str, Column] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return one row per group with the exact median of each measure. Keys must not be null.

    Null values are skipped, so ``F.when(condition, value)`` gives a conditional median. Groups
    whose row count is within the size limit are sorted in memory after a single shuffle. Hot
    groups are reduced to value counts first.

    Args:
        alongside: Additional aggregates to compute in the same pass.
    """
    values = {name: measure.cast("double") for name, measure in measures.items()}
    extra_aggs = [
        aggregate.alias(name) for name, aggregate in (alongside or {}).items()
    ]
    extra_names = list(alongside or {})

    def compute_in_memory(subset: DataFrame) -> DataFrame:
        # Partial aggregation does not shrink collect_list data, so shuffle the raw rows.
        partitioned = subset.repartition(*keys).sortWithinPartitions(*keys)
        # Project the measures first to use codegen; inside collect_list they would be interpreted.
        columns = {f"_measure_{i}": value for i, value in enumerate(values.values())}
        lists = [
            F.sort_array(F.collect_list(c)).alias(name)
            for c, name in zip(columns, values)
        ]
        medians = [median_of_sorted(F.col(name)).alias(name) for name in values]
        grouped = (
            partitioned.withColumns(columns).groupBy(*keys).agg(*lists, *extra_aggs)
        )
        return grouped.select(*keys, *medians, *extra_names)

    def compute_from_counts(subset: DataFrame) -> DataFrame:
        counts = materialize(value_counts(subset, keys, values))
        medians = (
            quantiles_from_counts(counts, [*keys, "series"], {"median": 0.5})
            .groupBy(*keys)
            .pivot("series", list(values))
            .max("median")
        )
        groups = subset.groupBy(*keys).agg(F.count("*"), *extra_aggs)
        return groups.join(medians, list(keys), "left").select(
            *keys, *values, *extra_names
        )

    return (hot or HotKeys.find(df, keys)).route(
        df, compute_in_memory, compute_from_counts
    )


def compute_box_plot_stats(
    counts: DataFrame, keys: Sequence[str], iqr_factor: float = 1.5
) -> DataFrame:
    """Compute box plot statistics per group from a materialized ``value``, ``n`` table.

    Whiskers end at the most extreme values within ``iqr_factor`` interquartile ranges of the box,
    and ``n_below`` and ``n_above`` count the outliers beyond them.
    """
    quartiles = materialize(quantiles_from_counts(counts, keys, QUARTILES))
    value, n = F.col("value"), F.col("n")
    margin = iqr_factor * (F.col("q3") - F.col("q1"))
    is_below = value < F.col("q1") - margin
    is_above = value > F.col("q3") + margin
    inlier_value = F.when(~is_below & ~is_above, value)
    return (
        lookup(counts, quartiles, keys, ["value"])
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n_rows"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.sum(F.when(is_below, n).otherwise(0)).alias("n_below"),
            F.sum(F.when(is_above, n).otherwise(0)).alias("n_above"),
        )
    )
