"""Equal-width histograms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import finite, interpolate
from tillcast.operators.skew import lookup
from tillcast.sources.folders import materialize

# Fits any BIGINT, with enough spare precision to multiply a difference by the number of bins.
_DECIMAL_TYPE = "decimal(31, 12)"
_MAX_BINS = 99_999


def compute_histograms(counts: DataFrame, bins: int) -> DataFrame:
    """Bin a ``series``, ``value``, ``n`` table of finite values; empty bins are included.

    Each series gets ``bins`` bins from its minimum to its maximum, and the last bin includes its
    upper edge. A series with a single distinct value is centred in a range of width 1.
    """
    if not 1 <= bins <= _MAX_BINS:
        raise ValueError(f"bins must be from 1 to {_MAX_BINS}")
    counts = materialize(counts)
    ranges = counts.groupBy("series").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    bin_counts = (
        lookup(counts, ranges, ["series"], ["value"])
        .groupBy(
            "series",
            _bin_index(F.col("value"), F.col("low"), F.col("high"), bins).alias("bin"),
        )
        .agg(F.sum("n").alias("n_values"))
    )
    padding = F.when(F.col("low") == F.col("high"), 0.5).otherwise(0.0)
    low = F.col("low") - padding
    high = F.col("high") + padding

    def compute_edge(edge_idx: Column) -> Column:
        overflow_fallback = interpolate(low, high, edge_idx / bins)
        return F.coalesce(
            finite(low + (high - low) * edge_idx / bins), overflow_fallback
        )

    return (
        ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .join(bin_counts, ["series", "bin"], "left")
        .select(
            "series",
            "bin",
            compute_edge(F.col("bin") - 1).alias("lower_edge"),
            compute_edge(F.col("bin")).alias("upper_edge"),
            F.zeroifnull("n_values").alias("n_values"),
        )
    )


def _bin_index(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the 1-based bin index, using decimals to avoid rounding errors at bin edges.

    Falls back to floating point for doubles that do not fit the decimal type.
    """
    exact_value, exact_low, exact_high = (
        F.when(column.try_cast(_DECIMAL_TYPE) == column, column.try_cast(_DECIMAL_TYPE))
        for column in (value, low, high)
    )
    scaled = (exact_value - exact_low) * F.lit(bins).cast("decimal(5, 0)")
    exact_idx = F.call_function("div", scaled, F.nullifzero(exact_high - exact_low))
    float_idx = F.floor(F.try_divide(value / 2 - low / 2, high / 2 - low / 2) * bins)
    bin_idx = F.when(low == high, bins // 2).otherwise(F.coalesce(exact_idx, float_idx))
    return F.least(bin_idx + 1, F.lit(bins)).cast("int")
