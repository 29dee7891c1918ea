"""Append-only table of training runs."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.labels import model_file
from tillcast.operators.ordering import top_per_group
from tillcast.sources.merged_table import MergedTable
from tillcast.sources.tables import SCHEMAS

RUN_KEY = ("suite", "random_state")


def with_model_file(runs: DataFrame) -> DataFrame:
    """Add a ``model_file`` column with the file name of each run's saved model."""
    file_name = model_file(F.col("random_state"), F.col("model"), F.col("score"))
    return runs.withColumn("model_file", file_name)


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    return top_per_group(runs, RUN_KEY, ["run_at"], 1).drop("place")


class RunTable:
    """Training runs, with one row per suite and seed. Supports concurrent appends."""

    def __init__(self, spark: SparkSession, location: str):
        schema = SCHEMAS["model_runs"] + ", model_file STRING"
        self._table = MergedTable(
            spark, location, schema, _deduplicate_runs, fan_in=None
        )

    def append(self, runs: DataFrame) -> None:
        """Append runs that are not already in the table. Existing runs are never updated."""
        new_runs_df = runs.join(self.read(), list(RUN_KEY), "left_anti")
        self._table.add(uuid.uuid4().hex, with_model_file(new_runs_df))

    def read(self, suite: str | None = None) -> DataFrame:
        """Read the stored runs, optionally filtered to one suite."""
        runs_df = self._table.read()
        return runs_df if suite is None else runs_df.where(F.col("suite") == suite)
