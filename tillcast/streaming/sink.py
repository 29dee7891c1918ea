"""Helpers for writing a stream to a table with exactly-once semantics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillcast.operators.skew import Transform
from tillcast.sources import folders
from tillcast.sources.merged_table import Merge, MergedTable


@dataclass(frozen=True)
class TriggerSettings:
    """Micro-batch size and trigger interval for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        every: Processing-time interval, such as ``"10 minutes"``, at which to poll for files until
            the job is stopped. By default the job processes the available files and exits.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = TriggerSettings()


def run_stream(
    writer: DataStreamWriter, location: str, trigger: TriggerSettings
) -> None:
    """Run a streaming query until it terminates, resuming from any checkpoint under ``location``."""
    trigger_kwargs = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    checkpoint_path = folders.join(location, "progress")
    writer.option("checkpointLocation", checkpoint_path).trigger(
        **trigger_kwargs
    ).start().awaitTermination()


def stream_into_table(
    stream: DataFrame,
    location: str,
    schema: str,
    prepare: Transform,
    merge: Merge | None,
    trigger: TriggerSettings,
) -> DataFrame:
    """Apply ``prepare`` to each micro-batch, merge it into a table, and return the final table.

    The table is the only state. No watermark is needed to bound a state store, so late reports
    are never dropped. Writes are keyed by batch ID, so they are idempotent when Spark replays a
    batch after a failure.
    """
    table_path = folders.join(location, "table")
    table = MergedTable(stream.sparkSession, table_path, schema, merge, expire=True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(str(batch_id), prepare(batch))

    run_stream(stream.writeStream.foreachBatch(write_batch), location, trigger)
    return table.read()
