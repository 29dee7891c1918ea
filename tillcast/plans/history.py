"""Three projections of the sales history that support most exploratory reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.concurrency import map_concurrently
from tillcast.operators.reshape import add_up
from tillcast.sources.folders import materialize
from tillcast.sources.tables import read_table

FLAG_COLUMNS = ("day_of_week", "is_open", "promo", "state_holiday", "school_holiday")

_SALES_KEY = (*FLAG_COLUMNS, "sales")
_CUSTOMERS_KEY = ("is_open", "promo", "customers")
_STORE_KEY = ("store", "month_end", "traded", "idle")


@dataclass(frozen=True)
class History:
    """Projections of the sales history in which each row represents ``n`` daily records.

    A single report reads directly from the table, one row per daily record, and relies on Spark's
    column pruning. A batch of reports pre-aggregates once and shares the much smaller result.

    Attributes:
        by_sales: The flag columns and ``sales``.
        by_customers: ``is_open``, ``promo`` and ``customers``, with the count (``n_sales``) and
            sum (``sales_sum``) of non-null sales.
        by_store: ``store``, ``month_end``, the flags ``traded`` (positive sales) and ``idle`` (open
            with zero sales), and the sums of ``sales`` and ``customers``.
    """

    by_sales: DataFrame
    by_customers: DataFrame
    by_store: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "History":
        """Read the daily records from a directory of input tables."""
        days = read_table(spark, data_dir, "store_days").withColumn(
            "n", F.lit(1).cast("long")
        )
        sales = F.col("sales")
        days = days.withColumns(
            {
                "n_sales": sales.isNotNull().cast("long"),
                "sales_sum": sales.cast("double"),
                "month_end": F.last_day("sale_date"),
                "traded": sales > 0,
                "idle": (F.col("is_open") == 1) & (sales == 0),
            }
        )
        return cls(
            days.select(*_SALES_KEY, "n"),
            days.select(*_CUSTOMERS_KEY, "n", "n_sales", "sales_sum"),
            days.select(*_STORE_KEY, "n", "sales", "customers"),
        )

    def condensed(self) -> "History":
        """Return a pre-aggregated, materialized copy of the history, computed in three scans."""
        aggregates = [
            add_up(self.by_sales, _SALES_KEY),
            add_up(self.by_customers, _CUSTOMERS_KEY),
            add_up(self.by_store, _STORE_KEY),
        ]
        return History(
            *map_concurrently(self.by_sales.sparkSession, materialize, aggregates)
        )

    @property
    def trading(self) -> DataFrame:
        """The days with positive sales by ``store`` and ``month_end``, counted in ``n_rows``."""
        return (
            self.by_store.where("traded")
            .drop("traded", "idle")
            .withColumnRenamed("n", "n_rows")
        )
