"""Rolling medians over ordered groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numbers import median_of_sorted
from tillcast.operators.ordering import SortOrder, with_row_number
from tillcast.operators.quantiles import compute_group_medians
from tillcast.operators.skew import HotKeys, get_group_limit, lookup
from tillcast.sources.folders import materialize


def with_rolling_medians(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    measures: Mapping[str, Column],
    size: int,
) -> DataFrame:
    """Add each measure's rolling median over the current and ``size - 1`` preceding rows per group.

    Nulls are ignored. A row whose window has no values falls back to the median of its group's
    rolling medians. ``order`` must be unique within a group.

    Groups with a hot key are split into blocks by row number. The last ``size - 1`` rows of each
    block are replicated into the next, so that every window is complete.
    """
    if size < 1:
        raise ValueError("The window must hold at least one row")
    hot = HotKeys.find(df, keys)
    block_size = max(get_group_limit(df.sparkSession), size)

    def add_window_medians(
        subset_df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_by).orderBy(*order).rowsBetween(1 - size, 0)
        )
        sorted_values = {
            name: F.sort_array(F.collect_list(measure.cast("double")).over(window))
            for name, measure in measures.items()
        }
        medians = {name: median_of_sorted(F.col(name)) for name in measures}
        return subset_df.withColumns(sorted_values).withColumns(medians)

    def compute_per_group(subset_df: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*keys)
        filled = {
            name: F.coalesce(name, F.median(name).over(group_window))
            for name in measures
        }
        return add_window_medians(subset_df, keys).withColumns(filled)

    def compute_per_block(hot_df: DataFrame) -> DataFrame:
        primary_block = F.expr(f"_position div {block_size}")
        last_block = F.expr(f"(_position + {size - 1}) div {block_size}")
        blocks_df = with_row_number(
            hot_df, "_position", keys, order, hot.only()
        ).withColumn("_block", F.explode(F.sequence(primary_block, last_block)))
        rolling_df = materialize(
            add_window_medians(blocks_df, [*keys, "_block"]).where(
                F.col("_block") == primary_block
            )
        )
        fallbacks = {f"_usual_{name}": F.col(name) for name in measures}
        fallback_df = materialize(
            compute_group_medians(rolling_df, keys, fallbacks, hot=hot.only())
        )
        filled = [F.coalesce(name, f"_usual_{name}").alias(name) for name in measures]
        return lookup(rolling_df, fallback_df, keys, ["_position"], hot).select(
            *hot_df.columns, *filled
        )

    return hot.route(df, compute_per_group, compute_per_block)
