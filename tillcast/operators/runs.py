"""Runs of consecutive dates (gaps and islands).

Windows and arrays in this module hold one entry per key and distinct date, so their size is bounded
by the date range regardless of the key's row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def run_length(start: Column, end: Column) -> Column:
    """Return the number of days from ``start`` to ``end``, inclusive."""
    return F.datediff(end, start) + 1


def find_date_runs(dates: Column) -> Column:
    """Return the sorted runs (``start_date``, ``end_date``) in an array of distinct dates."""

    def find_boundaries(offset: int) -> Column:
        shifted_dates = F.transform(dates, lambda day: F.date_sub(day, offset))
        return F.sort_array(F.array_except(dates, shifted_dates))

    starts = find_boundaries(-1)
    ends = find_boundaries(1)
    return F.arrays_zip(starts.alias("start_date"), ends.alias("end_date"))


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``start_date`` to ``end_date`` spans per key.

    Merging is associative, so stored runs can be merged incrementally with spans that arrive later.
    """
    window = Window.partitionBy(*keys).orderBy("start_date")
    max_prior_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.coalesce(F.datediff("start_date", max_prior_end) > 1, F.lit(True))
    return (
        spans.groupBy(*keys, "start_date")
        .agg(F.max("end_date").alias("end_date"))
        .withColumn("_opens", is_run_start)
        .withColumn("_run", F.count_if("_opens").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")
        )
        .drop("_run")
    )


def to_single_day_spans(
    df: DataFrame, keys: Sequence[str], date_column: str
) -> DataFrame:
    """Convert each row to a span that starts and ends on its date."""
    day = F.col(date_column)
    return df.select(*keys, day.alias("start_date"), day.alias("end_date"))


def find_long_runs(runs_df: DataFrame, keys: Sequence[str], min_days: int) -> DataFrame:
    """Keep merged runs of at least ``min_days``. ``is_last`` means no run of any length follows."""
    return runs_df.withColumns(
        {
            "n_days": run_length(F.col("start_date"), F.col("end_date")),
            "is_last": F.col("end_date")
            == F.max("end_date").over(Window.partitionBy(*keys)),
        }
    ).where(F.col("n_days") >= min_days)


def find_date_gaps(df: DataFrame, keys: Sequence[str], date_column: str) -> DataFrame:
    """Report missing dates and extra rows per key, expecting exactly one row per calendar day."""
    dates, gaps = F.col("dates"), F.col("gaps")
    n_dates = F.size(dates).cast("long")
    next_dates = F.slice(dates, 2, F.size(dates))
    gap_lengths = F.zip_with(
        dates, next_dates, lambda day, next_day: F.datediff(next_day, day) - 1
    )
    first_date = F.array_min(dates)
    last_date = F.array_max(dates)
    return (
        df.groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.sort_array(F.collect_set(date_column)).alias("dates"),
        )
        .withColumn("gaps", F.filter(gap_lengths, lambda n_days: n_days > 0))
        .select(
            *keys,
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            n_dates.alias("n_dates"),
            (F.col("n_rows") - n_dates).alias("n_extra_rows"),
            (run_length(first_date, last_date) - n_dates).alias("n_missing_dates"),
            F.size(gaps).cast("long").alias("n_gaps"),
            F.zeroifnull(F.array_max(gaps)).cast("long").alias("longest_gap"),
        )
    )
