"""Running totals, row numbers and top-k lists over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.operators.skew import HotKeys, get_group_limit, lookup
from tillcast.sources.folders import materialize

SortOrder = Sequence[Column | str]

SO_FAR, IN_ALL = "_so_far", "_in_all"


def number_rows_by_chunk(
    df: DataFrame, name: str, keys: Sequence[str], chunk_id: Column
) -> DataFrame:
    """Number each group's rows from 1 in their existing physical order, without a shuffle.

    A group may span many partitions as long as its rows for each ``chunk_id`` are contiguous.
    Rows are numbered within their chunk and offset by the sizes of the preceding chunks.
    """
    # Row numbers and offsets both depend on physical row positions, so materialize those first.
    position_cols = {"_stretch": chunk_id, "_serial": F.monotonically_increasing_id()}
    indexed = materialize(df.withColumns(position_cols))
    cumulative_size = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_stretch"))
    offsets = (
        indexed.groupBy(*keys, "_stretch")
        .agg(F.count("*").alias("_size"), F.max("_serial").alias("_last"))
        .select(*keys, "_stretch", (cumulative_size - F.col("_last")).alias("_shift"))
    )
    with_offsets = lookup(
        indexed, materialize(offsets), [*keys, "_stretch"], ["_serial"]
    )
    return with_offsets.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(name)
    )


def with_row_number(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    order_by: SortOrder,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, or globally if ``keys`` is empty.

    Keys must not be null, and ``order_by`` must be unique within a group. Hot groups are
    range-partitioned into ordered chunks.
    """
    if not keys:
        return with_row_number(
            df.withColumn("_all", F.lit(0)), name, ["_all"], order_by
        ).drop("_all")

    def number_over_window(subset: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return subset.withColumn(name, row_number.cast("long"))

    def number_in_chunks(subset: DataFrame) -> DataFrame:
        ordered = subset.repartitionByRange(*keys, *order_by).sortWithinPartitions(
            *keys, *order_by
        )
        return number_rows_by_chunk(ordered, name, keys, F.spark_partition_id())

    return (hot or HotKeys.find(df, keys)).route(
        df, number_over_window, number_in_chunks
    )


def with_running_total(
    df: DataFrame, amount: Column, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add the running total (``SO_FAR``) and overall total (``IN_ALL``) of ``amount`` per group.

    ``keys`` and ``order_by`` are as in :func:`with_row_number`. Hot groups are summed in blocks,
    each offset by the total of the preceding blocks.
    """
    hot = HotKeys.find(df, keys)
    group_window = Window.partitionBy(*keys)

    def cumsum(window: WindowSpec) -> Column:
        frame = window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
        return F.sum(amount).over(frame)

    def sum_over_window(subset: DataFrame) -> DataFrame:
        return subset.withColumns(
            {SO_FAR: cumsum(group_window), IN_ALL: F.sum(amount).over(group_window)}
        )

    def sum_in_blocks(subset: DataFrame) -> DataFrame:
        block_id = F.expr(f"_position div {get_group_limit(df.sparkSession)}")
        numbered = with_row_number(subset, "_position", keys, order_by, hot.only())
        blocks = numbered.withColumn("_block", block_id)
        block_keys = [*keys, "_block"]
        offset = F.sum("_total").over(group_window.orderBy("_block")) - F.col("_total")
        offsets = (
            blocks.groupBy(*block_keys)
            .agg(F.sum(amount).alias("_total"))
            .withColumns(
                {"_offset": offset, IN_ALL: F.sum("_total").over(group_window)}
            )
        )
        running_total = F.col("_offset") + cumsum(Window.partitionBy(*block_keys))
        return blocks.join(offsets, block_keys).select(
            *subset.columns, running_total.alias(SO_FAR), IN_ALL
        )

    return hot.route(df, sum_over_window, sum_in_blocks)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``place``.

    Spark keeps only ``k`` rows per group and task before the shuffle, so hot keys cause no
    skew as long as ``k`` is within ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= k)


def top_overall(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows, ranked in ``place``. Only these move to a single partition."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), *df.columns)
