"""The iterated two-sided Grubbs test, per group and for groups of any size.

The textbook test removes the single most extreme value and repeats. However, a value beyond the
critical distance stays beyond it when another such value is removed, so removal order does not
matter and all such values can be dropped at once. The inliers form an interval, and each iteration
needs only the group's count, mean and standard deviation. The result per group is therefore a
lower and an upper fence, and a hot group can be tested using only aggregations.
"""

import sys
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.functions.numbers import finite
from tillcast.operators import grubbs_math
from tillcast.operators.groups import (
    has_supported_key_types,
    map_group_batches,
    map_contiguous_groups,
)
from tillcast.operators.grubbs_math import critical_value, find_inlier_range, survivors
from tillcast.operators.reshape import union_by_name, value_counts
from tillcast.operators.skew import HotKeys, lookup
from tillcast.sources.folders import materialize

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(grubbs_math)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FENCES_SCHEMA = "series STRING, low DOUBLE, high DOUBLE, n_outliers BIGINT"
_PARTIAL_COUNTS_SCHEMA = (
    "_series ARRAY<SMALLINT>, _values ARRAY<DOUBLE>, _counts ARRAY<INT>"
)


def compute_grubbs_fences(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    alpha: float = 0.05,
    hot: HotKeys | None = None,
    clustered: bool = False,
) -> DataFrame:
    """Run the Grubbs test on each column's finite values, per group. Keys must not be null.

    Returns one row per group and column (``series``) that has finite values. Values from ``low``
    to ``high`` inclusive are inliers, and ``n_outliers`` counts the rest.

    Args:
        clustered: Whether each group's rows are mostly contiguous, which makes it worthwhile to
            pre-aggregate value counts before the shuffle. Does not affect the result.
    """
    if not 0 < alpha <= 0.5:
        raise ValueError("alpha must be above 0 and at most 0.5")

    def test_from_counts(df: DataFrame) -> DataFrame:
        series = {name: finite(F.col(name).cast("double")) for name in columns}
        return _test_hot_groups(
            materialize(value_counts(df, keys, series)), keys, alpha
        )

    hot = hot or HotKeys.find(rows, keys)
    run_test = (
        _test_partial_counts
        if clustered and has_supported_key_types(rows, keys)
        else _test_rows
    )
    return hot.route(
        rows, lambda df: run_test(df, keys, columns, alpha), test_from_counts
    )


def _compute_fences(values: np.ndarray, counts: np.ndarray, alpha: float) -> dict:
    inliers = find_inlier_range(values, counts, alpha)
    n_outliers = int(counts.sum() - counts[inliers].sum())
    return {
        "low": values[inliers][0],
        "high": values[inliers][-1],
        "n_outliers": n_outliers,
    }


def _result_schema(
    rows: DataFrame, keys: Sequence[str], ddl: str = _FENCES_SCHEMA
) -> StructType:
    return StructType(
        [rows.schema[key] for key in keys] + StructType.fromDDL(ddl).fields
    )


def _test_rows(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], alpha: float
) -> DataFrame:
    """Test groups within the size limit, using a single shuffle for all columns."""
    schema = _result_schema(rows, keys)
    arrow_schema = to_arrow_schema(schema)

    def test_groups(groups: pa.Table, bounds: np.ndarray) -> pa.Table:
        group_keys = groups.select(list(keys)).take(bounds[:-1]).to_pylist()
        fences = []
        for name in columns:
            group_arrays = np.split(groups[name].to_numpy().astype(float), bounds[1:-1])
            for key, array in zip(group_keys, group_arrays):
                values, counts = np.unique(
                    array[np.isfinite(array)], return_counts=True
                )
                if len(values):
                    fences.append(
                        {
                            **key,
                            "series": name,
                            **_compute_fences(values, counts, alpha),
                        }
                    )
        return pa.Table.from_pylist(fences, arrow_schema)

    return map_group_batches(rows.select(*keys, *columns), keys, test_groups, schema)


def _test_partial_counts(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], alpha: float
) -> DataFrame:
    """Like :func:`_test_rows`, but shuffle one row of value counts per contiguous run of a key."""
    partial_schema = _result_schema(rows, keys, _PARTIAL_COUNTS_SCHEMA)
    schema = _result_schema(rows, keys)
    partial_arrow_schema = to_arrow_schema(partial_schema)
    arrow_schema = to_arrow_schema(schema)
    list_cols = partial_schema.names[len(keys) :]

    def count_values(runs: pa.Table, bounds: np.ndarray) -> pa.Table:
        values = np.array([runs[name].to_numpy() for name in columns], float)
        for start, end in pairwise(bounds):
            values[:, start:end].sort()
        is_first = np.ones(values.shape, bool)
        is_first[:, 1:] = values[:, 1:] != values[:, :-1]
        is_first[:, bounds[:-1]] = True
        starts = np.flatnonzero(is_first)
        (series, row_idx), distinct = divmod(starts, runs.num_rows), values.take(starts)
        flat_arrays = series, distinct, np.diff(starts, append=values.size)
        finite_idx = np.flatnonzero(np.isfinite(distinct))
        run_ids = np.searchsorted(bounds, row_idx[finite_idx], "right")
        offsets = np.bincount(run_ids, minlength=len(bounds)).cumsum()
        run_order = finite_idx[np.argsort(run_ids, kind="stable")]
        list_arrays = [
            pa.ListArray.from_arrays(offsets, array[run_order]) for array in flat_arrays
        ]
        run_keys = [runs[name].take(bounds[:-1]) for name in keys]
        return pa.table([*run_keys, *list_arrays], schema=partial_arrow_schema)

    def test_groups(groups: pa.Table, bounds: np.ndarray) -> pa.Table:
        series, values, counts = (
            pc.list_flatten(groups[name]).to_numpy() for name in list_cols
        )
        lengths = pc.list_value_length(groups[list_cols[0]]).to_numpy()
        # Derive a unique series ID from the group's start offset and the column index.
        series = series + bounds[:-1].repeat(np.diff(bounds)).repeat(lengths) * len(
            columns
        )
        order = np.argsort(series, kind="stable")
        series = series[order]
        values = values[order]
        counts = counts[order]
        is_inlier = survivors(series, values, counts, alpha)
        starts = np.flatnonzero(np.diff(series, prepend=-1))
        row_idx, col_idx = divmod(series[starts], len(columns))
        fences = [
            pa.array(columns).take(col_idx),
            np.minimum.reduceat(np.where(is_inlier, values, np.inf), starts),
            np.maximum.reduceat(np.where(is_inlier, values, -np.inf), starts),
            np.add.reduceat(counts * ~is_inlier, starts),
        ]
        return pa.table(
            [*(groups[name].take(row_idx) for name in keys), *fences],
            schema=arrow_schema,
        )

    partial_counts = map_contiguous_groups(
        rows.select(*keys, *columns), keys, count_values, partial_schema
    )
    return map_group_batches(partial_counts, keys, test_groups, schema)


def _test_hot_groups(counts: DataFrame, keys: Sequence[str], alpha: float) -> DataFrame:
    """Test hot groups using their value counts, which usually fit in a single task."""
    group_keys = [*keys, "series"]
    schema = _result_schema(counts, keys)
    arrow_schema = to_arrow_schema(schema)

    def test_group(group: pa.Table) -> pa.Table:
        key = {name: group[name][0].as_py() for name in group_keys}
        ordered = group.sort_by("value")
        fences = _compute_fences(
            ordered["value"].to_numpy(), ordered["n"].to_numpy(), alpha
        )
        return pa.Table.from_pylist([{**key, **fences}], arrow_schema)

    hot = HotKeys.find(counts, group_keys)
    return hot.route(
        counts,
        lambda df: df.groupBy(*group_keys).applyInArrow(test_group, schema),
        lambda df: _test_iteratively(df, group_keys, alpha, hot),
    )


def _test_iteratively(
    counts: DataFrame, keys: list[str], alpha: float, hot: HotKeys
) -> DataFrame:
    """Test groups with too many distinct values for one task, by repeated aggregation.

    Each iteration drops values beyond the critical distance and finalizes groups with no outliers.
    """
    has_outliers = (F.col("low") < F.col("high")) & (F.col("farthest") > F.col("reach"))
    remaining, converged = counts, []
    while True:
        stats = materialize(_compute_spread_stats(remaining, keys, alpha, hot))
        converged.append(stats.where(~has_outliers))
        if stats.where(has_outliers).isEmpty():
            break
        with_stats = lookup(remaining, stats, keys, ["value"], hot)
        inliers = with_stats.where(
            has_outliers & (_scaled_distance() <= F.col("reach"))
        )
        remaining = materialize(inliers.select(*counts.columns))

    sizes = counts.groupBy(*keys).agg(F.sum("n").alias("n_values"))
    n_outliers = (F.col("n_values") - F.col("n_kept")).alias("n_outliers")
    return (
        union_by_name(converged)
        .join(sizes, keys)
        .select(*keys, "low", "high", n_outliers)
    )


def _scaled_distance() -> Column:
    """Return the absolute distance from the group mean, scaled so its square cannot overflow."""
    return F.abs(F.col("value") - F.col("mean")) / F.col("unit")


def _compute_spread_stats(
    counts: DataFrame, keys: list[str], alpha: float, hot: HotKeys
) -> DataFrame:
    """Compute each group's range, max distance (``farthest``) and critical distance (``reach``)."""
    value, n = F.col("value"), F.col("n")

    @F.arrow_udf("double")
    def critical_values(sizes: pa.Array) -> pa.Array:
        return pa.array(
            [critical_value(size, alpha) for size in sizes.to_pylist()], pa.float64()
        )

    scaling_stats = counts.groupBy(*keys).agg(
        (F.sum(value * n) / F.sum(n)).alias("mean"),
        F.greatest(F.max(F.abs(value)), F.lit(sys.float_info.min)).alias("unit"),
    )
    variance = F.try_divide(F.sum(F.pow(_scaled_distance(), 2) * n), F.sum(n) - 1)
    return (
        lookup(counts, materialize(scaling_stats), keys, ["value"], hot)
        .groupBy(*scaling_stats.columns)
        .agg(
            F.sum(n).alias("n_kept"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.max(_scaled_distance()).alias("farthest"),
            F.sqrt(variance).alias("deviation"),
        )
        .withColumn("reach", critical_values("n_kept") * F.col("deviation"))
    )
