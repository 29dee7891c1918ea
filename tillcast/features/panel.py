"""Panel dataset of historical and future daily store records, labeled by split."""

from dataclasses import dataclass, fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.calendar import calendar_columns, date_to_int
from tillcast.operators.reshape import union_by_name
from tillcast.sources.tables import read_table

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

ROW_KEY = ("split", "id")
DAY_KEY = ("store", "sale_date")


@dataclass(frozen=True)
class ChainTables:
    """Source tables for the feature matrix."""

    store_days: DataFrame
    future_days: DataFrame
    stores: DataFrame
    store_states: DataFrame
    weather_days: DataFrame

    @classmethod
    def names(cls) -> list[str]:
        """Return the table names."""
        return [field.name for field in fields(cls)]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "ChainTables":
        """Read all source tables from ``data_dir``."""
        return cls(*[read_table(spark, data_dir, name) for name in cls.names()])

    def replayed(self, start_date: date, end_date: date) -> "ChainTables":
        """Return backtest tables that treat ``start_date`` through ``end_date`` as the future."""
        sale_date = F.col("sale_date")
        holdout_df = self.store_days.where(
            sale_date.between(start_date, end_date)
        ).withColumnRenamed("row_id", "id")
        history = self.store_days.where(sale_date < start_date)
        future = holdout_df[self.future_days.columns]
        return replace(self, store_days=history, future_days=future)


def split_history(store_days: DataFrame, cutoff: date) -> DataFrame:
    """Convert history to panel rows, labeled train through the cutoff and validation after it."""
    split = F.when(F.col("sale_date") <= cutoff, TRAIN).otherwise(VALIDATION)
    df = store_days.withColumnRenamed("row_id", "id").drop("received_at")
    return df.select(split.alias("split"), "*")


def build_panel(
    store_days: DataFrame, future_days: DataFrame, cutoff: date
) -> DataFrame:
    """Union history and future rows. Future rows form the test split and have no outcomes."""
    return union_by_name(
        [
            split_history(store_days, cutoff),
            future_days.withColumn("split", F.lit(TEST)),
        ]
    )


def read_history(spark: SparkSession, data_dir: str, cutoff: date) -> DataFrame:
    """Read the history from ``data_dir`` as panel rows."""
    return split_history(read_table(spark, data_dir, "store_days"), cutoff)


def read_panel(spark: SparkSession, data_dir: str, cutoff: date) -> DataFrame:
    """Build the panel from the source tables in ``data_dir``."""
    history = read_table(spark, data_dir, "store_days")
    return build_panel(history, read_table(spark, data_dir, "future_days"), cutoff)


def read_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history rows with positive sales."""
    return read_table(spark, data_dir, "store_days").where(F.col("sales") > 0)


def with_calendar(panel: DataFrame) -> DataFrame:
    """Add ``date_int`` and the calendar features."""
    sale_date = F.col("sale_date")
    calendar_features = calendar_columns(sale_date, F.col("day_of_week"))
    return panel.withColumns({"date_int": date_to_int(sale_date), **calendar_features})
