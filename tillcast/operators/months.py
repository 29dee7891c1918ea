"""Gap filling for monthly time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_months(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add a zero-filled row for each missing month between a series' first and last month.

    ``totals`` has one row per key and ``month_end``; all other columns are measures. Each row is
    exploded to fill the gap before the next one, so ``totals`` is evaluated only once.
    """
    month, offset = F.col("month_end"), F.col("_step")
    next_month = F.lead(month).over(Window.partitionBy(*keys).orderBy(month))
    n_missing = F.zeroifnull(F.months_between(next_month, month).cast("int") - 1)
    measure_cols = [name for name in totals.columns if name not in (*keys, "month_end")]
    return (
        totals.withColumn("_n_empty", n_missing)
        .withColumn("_step", F.explode(F.sequence(F.lit(0), "_n_empty")))
        .select(
            *keys,
            F.last_day(F.add_months(month, offset)).alias("month_end"),
            *[
                F.when(offset == 0, F.col(name)).otherwise(0).alias(name)
                for name in measure_cols
            ],
        )
    )
