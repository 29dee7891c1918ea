"""Column-level profiling statistics for any DataFrame."""

from collections.abc import Collection, Mapping, Sequence
from itertools import batched, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import pearson
from tillcast.operators.quantiles import QUARTILES, quantiles_from_counts
from tillcast.operators.reshape import union_by_name, union_with_tag
from tillcast.operators.skew import lookup
from tillcast.sources.records import create_arrow_dataframe

_FLOAT_TYPES = ("float", "double")
# Above this many aggregates, a stage is too wide for whole-stage codegen to fuse it with its scan.
_AGGREGATES_PER_SCAN = 30


def _build_value_exprs(name: str, dtype: str) -> dict[str, str]:
    """Build SQL expressions for a column's ``value`` (NaN as null) and its ``infinite`` flag."""
    quoted_name = "`" + name.replace("`", "``") + "`"
    if dtype not in _FLOAT_TYPES:
        return {"value": quoted_name, "infinite": "false"}
    return {
        "value": f"nanvl({quoted_name}, NULL)",
        "infinite": f"abs({quoted_name}) = double('inf')",
    }


def aggregate_per_column(rows: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    """Compute the same aggregates for every column, returning one row per column.

    Wide tables are scanned in batches of columns. With columnar storage, this reads no more data
    than a single scan and is many times faster.

    Args:
        metrics: SQL aggregate templates by name, using ``{value}`` and ``{infinite}`` placeholders.
            As strings, the hundreds of expressions for a wide table take only a few JVM calls.
    """
    template = ", ".join(
        f"{aggregate} AS {alias}" for alias, aggregate in metrics.items()
    )
    batches = batched(rows.dtypes, max(1, _AGGREGATES_PER_SCAN // len(metrics)))
    return union_by_name(
        _aggregate_column_batch(rows, dict(batch), template) for batch in batches
    )


def _aggregate_column_batch(
    rows: DataFrame, dtypes: Mapping[str, str], template: str
) -> DataFrame:
    entries = [
        f"struct({template.format(**_build_value_exprs(*column))})"
        for column in dtypes.items()
    ]
    metrics_map = F.map_from_arrays(
        F.lit(list(dtypes)), F.expr(f"array({', '.join(entries)})")
    )
    return (
        rows.agg(metrics_map.alias("entries"))
        .select(F.explode("entries").alias("column_name", "figures"))
        .select("column_name", "figures.*")
    )


def fault_counts(rows: DataFrame) -> DataFrame:
    """Count total rows, missing values (null or NaN) and infinite values for each column."""
    metrics = {
        "n_rows": "count(*)",
        "n_missing": "count(*) - count({value})",
        "n_infinite": "count(if({infinite}, 1, NULL))",
    }
    return aggregate_per_column(rows, metrics)


def count_distinct_values(
    rows: DataFrame,
    unique_cols: Collection[str] = (),
    precomputed: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return the exact distinct count of each column; all missing values count as one.

    Each column is scanned and deduplicated separately, which reads no more than one scan of a
    columnar table and avoids row expansion. Columns in ``unique_cols`` skip deduplication.
    Columns in ``precomputed`` are read from the given count tables, where ``n`` is the row count.
    """

    def count_values(name: str, dtype: str) -> DataFrame:
        if precomputed and name in precomputed:
            return (
                precomputed[name]
                .groupBy(name)
                .agg(F.sum("n").alias("count"))
                .select("count")
            )
        if name in unique_cols:
            return rows.select(F.lit(1).cast("long").alias("count"))
        return (
            rows.groupBy(F.expr(_build_value_exprs(name, dtype)["value"]))
            .count()
            .select("count")
        )

    counts = union_with_tag(
        {name: count_values(name, dtype) for name, dtype in rows.dtypes}, "column_name"
    )
    names = [{"column_name": name} for name in rows.columns]
    return (
        union_by_name(
            [
                counts,
                create_arrow_dataframe(rows.sparkSession, names, "column_name STRING"),
            ]
        )
        .groupBy("column_name")
        .agg(
            F.count("count").alias("n_distinct"),
            F.zeroifnull(F.sum("count")).alias("n_rows"),
        )
    )


def approx_distinct_counts(rows: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Approximate :func:`count_distinct_values` with HyperLogLog, without shuffling any values.

    The standard error is about ``1.04 / sqrt(2 ** sketch_bits)``: 0.8% by default.
    """
    estimate = (
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64({{value}}), {sketch_bits}))"
    )
    return aggregate_per_column(
        rows, {"n_distinct": f"least({estimate}, count(*))", "n_rows": "count(*)"}
    )


def describe_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute summary statistics per group from materialized value counts.

    Returns the count, mean, sample standard deviation, minimum, quartiles and maximum.
    """
    value, n = F.col("value"), F.col("n")
    means = counts.groupBy(*keys).agg((F.sum(value * n) / F.sum(n)).alias("mean_value"))
    sum_squares = F.sum(F.pow(value - F.col("mean_value"), 2) * n)
    aggs = {
        "n_values": F.sum(n),
        "mean_value": F.max("mean_value"),
        "std_dev": F.sqrt(F.try_divide(sum_squares, F.sum(n) - 1)),
    }
    probabilities = {"min_value": 0.0, **QUARTILES, "max_value": 1.0}
    return quantiles_from_counts(
        lookup(counts, means, keys, ["value"]), keys, probabilities, aggs
    )


def correlation_matrix(rows: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair over pairwise-complete rows."""
    values = {
        name: F.expr(_build_value_exprs(name, dtype)["value"])
        for name, dtype in rows.dtypes
    }
    entries = []
    for name_a, name_b in combinations_with_replacement(values, 2):
        a, b = values[name_a], values[name_b]
        coefficient = F.signum(pearson(a, b)) if name_a == name_b else pearson(a, b)
        n_pairs = F.count_if(a.isNotNull() & b.isNotNull())
        for names in dict.fromkeys([(name_a, name_b), (name_b, name_a)]):
            entries.append(F.struct(*map(F.lit, names), n_pairs, coefficient))
    matrix = rows.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))
    return matrix.toDF("column_a", "column_b", "n_pairs", "correlation")
