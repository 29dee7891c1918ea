"""Summary statistics for groups of any size.

A statistic is any Spark aggregate or one of the classes in this module, which give exact results
without holding an entire group in one task. Values and aggregates are columns or SQL expressions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import finite, total
from tillcast.operators.grubbs import compute_grubbs_fences
from tillcast.operators.quantiles import compute_group_medians, quantiles_from_counts
from tillcast.operators.reshape import merge_columns, value_counts
from tillcast.operators.skew import HotKeys, require_within_limit
from tillcast.sources.folders import materialize

Expression = Column | str
# Maps each grouping column's internal alias to its original name.
Keys = Mapping[str, str]

N_ROWS = "_n_rows"


def as_column(expression: Expression) -> Column:
    """Parse a SQL expression into a column, or return an existing column unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def _number(expression: Expression) -> Column:
    return finite(as_column(expression).cast("double"))


@dataclass(frozen=True)
class Sum:
    """The sum of the non-null values, or 0 if there are none."""

    value: Expression


@dataclass(frozen=True)
class Median:
    """The exact median of the finite values, averaging the middle two; null if there are none."""

    value: Expression


@dataclass(frozen=True)
class Quantile:
    """An exact quantile of the finite values, using linear interpolation."""

    value: Expression
    fraction: float

    def per_group(self, df: DataFrame, keys: Keys, name: str) -> DataFrame:
        """Compute the quantile for each group that has values."""
        counts_df = materialize(
            value_counts(df, list(keys), {name: _number(self.value)})
        )
        return quantiles_from_counts(counts_df, list(keys), {name: self.fraction})


@dataclass(frozen=True)
class GrubbsRange:
    """The minimum and maximum values that pass the iterated Grubbs test; null if there are none."""

    value: Expression
    alpha: float = 0.05

    def per_group(self, df: DataFrame, keys: Keys, name: str) -> DataFrame:
        """Compute the ``[low, high]`` range for each group that has values."""
        values_df = df.select(*keys, _number(self.value).alias(name))
        fences_df = compute_grubbs_fences(values_df, list(keys), [name], self.alpha)
        return fences_df.select(*keys, F.array("low", "high").alias(name))


@dataclass(frozen=True)
class Series:
    """An ordered series with one aggregate per date, or per value of a custom ``index``.

    Rows with a null index are excluded. A date-indexed series is bounded by the date range. Any
    other series raises an error if its length exceeds the group limit.
    """

    aggregate: Expression
    index: Expression = "sale_date"

    def per_group(self, df: DataFrame, keys: Keys, name: str) -> DataFrame:
        """Collect the sorted (``_index``, ``_value``) pairs for each group that has any."""
        index = as_column(self.index)
        value = as_column(self.aggregate)

        def aggregate_by_index(subset_df: DataFrame) -> DataFrame:
            entries_df = subset_df.groupBy(*keys, index.alias("_index")).agg(
                value.alias("_value")
            )
            return entries_df.dropna(subset=["_index"])

        def collect_series(entries_df: DataFrame) -> DataFrame:
            pairs = F.sort_array(F.collect_list(F.struct("_index", "_value")))
            return entries_df.groupBy(*keys).agg(pairs.alias(name))

        if dict(aggregate_by_index(df).dtypes)["_index"] == "date":
            # Non-hot groups have about one row per date, so pre-aggregating saves no shuffle data.
            return HotKeys.find(df, list(keys)).route(
                df,
                lambda subset_df: collect_series(
                    aggregate_by_index(subset_df.repartition(*keys))
                ),
                lambda subset_df: collect_series(aggregate_by_index(subset_df)),
            )
        entries_df = materialize(aggregate_by_index(df))
        sizes_df = entries_df.groupBy(*keys).count().toDF(*keys.values(), N_ROWS)
        require_within_limit(sizes_df, f"Choose a coarser index than {self.index}")
        return collect_series(entries_df)


Statistic = Expression | Sum | Median | Quantile | GrubbsRange | Series
Statistics = Mapping[str, Statistic]


def summarise(df: DataFrame, keys: Sequence[str], stats: Statistics) -> DataFrame:
    """Return one row per group, with its row count ``N_ROWS`` and one column per statistic.

    Keys must not be null. All sums, medians and plain aggregates share a single pass. Keys and
    statistics are aliased internally to avoid collisions with intermediate columns like ``value``.
    """
    if conflicts := sorted(stats.keys() & set(keys)):
        raise ValueError(
            f"Figures need names of their own, but {conflicts} are grouping columns"
        )
    key_aliases = {f"_key_{index}": key for index, key in enumerate(keys)}
    aliased_stats = {
        f"_figure_{index}": stat for index, stat in enumerate(stats.values())
    }
    df = df.withColumns({alias: F.col(key) for alias, key in key_aliases.items()})
    aggregates = {N_ROWS: F.count("*")}
    medians = {}
    stat_dfs = []
    for name, stat in aliased_stats.items():
        if isinstance(stat, Expression):
            aggregates[name] = as_column(stat)
        elif isinstance(stat, Sum):
            aggregates[name] = total(as_column(stat.value))
        elif isinstance(stat, Median):
            medians[name] = _number(stat.value)
        else:
            stat_dfs.append(stat.per_group(df, key_aliases, name))
    if medians:
        summary_df = compute_group_medians(df, list(key_aliases), medians, aggregates)
    else:
        summary_df = df.groupBy(*key_aliases).agg(
            *[agg.alias(name) for name, agg in aggregates.items()]
        )
    if stat_dfs:
        summary_df = merge_columns([summary_df, *stat_dfs], list(key_aliases))
    return summary_df.select(*key_aliases, N_ROWS, *aliased_stats).toDF(
        *keys, N_ROWS, *stats
    )
