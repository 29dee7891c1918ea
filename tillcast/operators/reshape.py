"""Union, merge and unpivot operations on DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import total


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames, prepending a ``tag_column`` that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )


def merge_columns(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames that have one row per key, using a single shuffle."""
    union_df = union_by_name(dfs)
    values = [
        F.any_value(name, True).alias(name)
        for name in union_df.columns
        if name not in keys
    ]
    return union_df.groupBy(*keys).agg(*values)


def to_long(
    rows: DataFrame,
    ids: Sequence[str],
    series: Mapping[str, Column],
    var_name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot to one row per input row and series, dropping nulls. All series must share a type."""
    # Alias the series by position, since their labels may collide with other column names.
    columns = [column.alias(str(index)) for index, column in enumerate(series.values())]
    labelled = [F.col(str(index)).alias(label) for index, label in enumerate(series)]
    long_df = rows.select(*ids, *columns).unpivot(
        list(ids), labelled, var_name, value_name
    )
    return long_df.where(F.col(value_name).isNotNull())


def value_counts(
    rows: DataFrame,
    keys: Sequence[str],
    series: Mapping[str, Column],
    weight: str | None = None,
) -> DataFrame:
    """Count the occurrences (``n``) of each non-null ``value`` per group and ``series``.

    Counts are partially aggregated before the shuffle, which also partitions by value, so no task
    has to hold an entire group. If ``weight`` is given, each row is weighted by that column.
    """
    long_df = to_long(
        rows, [*keys, weight] if weight else keys, series, "series", "value"
    )
    n = F.sum(weight) if weight else F.count("*")
    return long_df.groupBy(*keys, "series", "value").agg(n.alias("n"))


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key, keeping their names. A sum over no values is 0."""
    sums = [total(name).alias(name) for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(*sums)
