"""Incrementally update the per-store ratios, one delivery at a time."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.features.columns import RATIO_INPUTS
from tillcast.features.history import ratio_terms, ratios
from tillcast.operators.reshape import add_up
from tillcast.sources import folders
from tillcast.sources.merged_table import MergedTable
from tillcast.sources.tables import read_table


class RatioStateStore:
    """Persists the running totals for each store's ratios so history never has to be rescanned."""

    def __init__(self, spark: SparkSession, location: str):
        sum_fields = ", ".join(f"{name} DOUBLE" for name in ratio_terms())
        schema = f"store BIGINT, n_rows BIGINT, {sum_fields}"
        self._table = MergedTable(
            spark, location, schema, partial(add_up, keys=["store"])
        )

    def add(self, delivery: str, store_days: DataFrame) -> bool:
        """Merge a delivery idempotently by name and return whether it was new."""
        terms = [term.alias(name) for name, term in ratio_terms().items()]
        batch_df = store_days.select("store", F.lit(1).alias("n_rows"), *terms)
        return self._table.add(delivery, batch_df)

    def ratios(self, delivery: str) -> DataFrame:
        """Return each store's current ratios; ``n_new`` counts its rows in the given delivery."""
        new_counts = self._table.read_batch(delivery).select(
            "store", F.col("n_rows").alias("n_new")
        )
        return (
            self._table.read()
            .withColumns(ratios({name: F.col(name) for name in ratio_terms()}))
            .join(new_counts, "store", "left")
            .select(
                "store", "n_rows", F.zeroifnull("n_new").alias("n_new"), *RATIO_INPUTS
            )
        )


def merge_delivery(
    spark: SparkSession, data_dir: str, workspace: str, delivery: str
) -> DataFrame:
    """Merge the daily reports of a named delivery into the ratios stored in a workspace."""
    state_store = RatioStateStore(spark, folders.join(workspace, "store_ratios"))
    state_store.add(delivery, read_table(spark, data_dir, "store_days"))
    return state_store.ratios(delivery)


def incremental_store_ratios(
    spark: SparkSession, data_dir: str, delivered_from: datetime = datetime(2015, 6, 16)
) -> DataFrame:
    """Initialize the ratios from reports received before ``delivered_from``, then merge the rest.

    The delivery is submitted twice to simulate a sender retry, which must be a no-op.
    """
    days = read_table(spark, data_dir, "store_days")
    is_new = F.col("received_at") >= F.lit(delivered_from.isoformat()).cast(
        "timestamp_ntz"
    )
    state_store = RatioStateStore(spark, folders.create_scratch_folder(spark))
    state_store.add("first-load", days.where(~is_new))
    for _ in range(2):
        state_store.add("delivery", days.where(is_new))
    return state_store.ratios("delivery")
