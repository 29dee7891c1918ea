"""The exact Kolmogorov-Smirnov distance between distributions of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import total
from tillcast.operators.ordering import SO_FAR, with_running_total
from tillcast.operators.reshape import to_long
from tillcast.operators.skew import lookup
from tillcast.sources.folders import materialize


def compute_ks_distances(
    counts: DataFrame, sample_col: str, base_sample: str, other_samples: Sequence[str]
) -> DataFrame:
    """Compute the KS distance between the base sample and each other sample, per ``series``.

    The ``distance`` is the maximum absolute difference between the two empirical CDFs. It is null
    if either sample is empty; ``n_base`` and ``n_values`` give the sample sizes. The CDFs are
    scaled to a common denominator, so the running total stays integral and accumulates no
    rounding error.

    Args:
        counts: The frequency ``n`` of each ``value`` in a ``series``. Repeated entries are summed.
        sample_col: The column of ``counts`` that holds the sample labels named by ``base_sample``
            and ``other_samples``.
    """

    def sum_counts(sample: str) -> Column:
        return total(F.when(F.col(sample_col) == sample, F.col("n")))

    keys = ["series", sample_col]
    wide = counts.groupBy("series", "value").agg(
        sum_counts(base_sample).alias("in_base"),
        F.array(*map(sum_counts, other_samples)).alias("in_others"),
    )
    count_cols = {
        sample: F.col("in_others")[i] for i, sample in enumerate(other_samples)
    }
    pairs = materialize(
        to_long(wide, ["series", "value", "in_base"], count_cols, sample_col, "n")
    )
    sizes = pairs.groupBy(*keys).agg(
        F.sum("in_base").alias("n_base"), F.sum("n").alias("n_values")
    )
    n_base, n_values = (
        F.col(name).cast("decimal(18, 0)") for name in ("n_base", "n_values")
    )
    scaled_diff = F.col("in_base") * n_values - F.col("n") * n_base
    with_sizes = lookup(pairs, materialize(sizes), keys, ["value"])
    max_diff = F.max(F.abs(SO_FAR)).cast("double")
    return (
        with_running_total(with_sizes, scaled_diff, keys, ["value"])
        .groupBy(*keys, "n_base", "n_values")
        .agg(
            F.try_divide(max_diff, (n_base * n_values).cast("double")).alias("distance")
        )
    )
