"""Ingest delivered files into a directory of input tables, once per delivery."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillcast.concurrency import map_concurrently, run_concurrently
from tillcast.features.panel import TEST, TRAIN
from tillcast.operators.ordering import top_per_group, with_row_number
from tillcast.plans.loading import (
    load_panel_files,
    load_store_files,
    load_weather_files,
)
from tillcast.sources import folders
from tillcast.sources.tables import file_signature, read_table, table_path
from tillcast.sources.versions import VersionedFolder, digest


def ingest_deliveries(
    spark: SparkSession,
    data_dir: str,
    workspace: str,
    files: str | None,
    weather_files: str | None,
) -> str:
    """Write the files' valid rows as input tables for a feature build and return their directory.

    All history and future rows are kept and renumbered; future rows retain ``file_name`` and
    ``given_id``. Duplicates per store, or per state and date, resolve to the highest-sorting row.
    """
    source_paths = [
        files or table_path(data_dir, "csv_lines"),
        weather_files or table_path(data_dir, "weather_lines"),
        table_path(data_dir, "store_states"),
    ]
    fingerprint = digest(file_signature(spark, source_paths))
    deliveries = VersionedFolder(spark, folders.join(workspace, "deliveries"))
    if deliveries.find(fingerprint):
        return deliveries.latest(fingerprint)

    panel, stores, weather = run_concurrently(
        spark,
        lambda: load_panel_files(spark, data_dir, workspace, files),
        lambda: load_store_files(spark, data_dir, workspace, files),
        lambda: load_weather_files(spark, data_dir, workspace, weather_files),
    )
    numbered = folders.materialize(
        with_row_number(panel, "row_id", ["split"], panel.columns)
    )
    history, future = (
        numbered.where(F.col("split") == split) for split in (TRAIN, TEST)
    )
    future_days = future.drop("sales", "customers").withColumnRenamed("id", "given_id")
    weather_key = ["state_code", "weather_date"]
    tables = {
        "store_days": history.withColumn("received_at", F.localtimestamp()),
        "future_days": future_days.withColumnRenamed("row_id", "id"),
        "stores": top_per_group(
            stores, ["store"], list(map(F.desc, stores.columns)), 1
        ),
        "weather_days": top_per_group(
            weather, weather_key, list(map(F.desc, weather.columns)), 1
        ),
        "store_states": read_table(spark, data_dir, "store_states"),
    }
    with deliveries.publish(fingerprint) as folder:
        map_concurrently(
            spark,
            lambda name: tables[name].write.parquet(table_path(folder, name)),
            tables,
        )
    return folder
