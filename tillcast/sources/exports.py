"""Publish and export results. A write supersedes the previous one only once it is complete.

Tables shared between jobs are *published* as a new version on every write, so they never change
during a read. Results for users and external systems are *exported* to the fixed path
``LOCATION/current``.
"""

import json
import logging
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.sources import folders
from tillcast.sources.versions import SAFE_NAME_PATTERN, VersionedFolder

PART = "part"
CURRENT = "current"
_SCHEMA_FILE = "_schema.json"
_CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

log = logging.getLogger(__name__)
_swap_lock = threading.Lock()


def partition_name(value: Column) -> Column:
    """Return a partition name: the value as a string if it is path-safe, otherwise its hash."""
    text = value.cast("string")
    return F.when(text.rlike(rf"\A{SAFE_NAME_PATTERN}\z"), text).otherwise(
        F.sha2(text, 256)
    )


def _build_writer(
    df: DataFrame, split_by: str | None, columns: list[str]
) -> DataFrameWriter:
    if split_by is None:
        return df.select(*columns).write
    return df.select(
        *columns, partition_name(F.col(split_by)).alias(PART)
    ).write.partitionBy(PART)


def publish_table(
    df: DataFrame, location: str, split_by: str | None = None
) -> DataFrame:
    """Publish a new Parquet version, optionally partitioned by ``split_by``, and read it back."""
    spark = df.sparkSession
    with VersionedFolder(spark, location).publish() as version_dir:
        _build_writer(df, split_by, df.columns).parquet(version_dir)
        folders.write_text(
            spark, folders.join(version_dir, _SCHEMA_FILE), df.schema.json()
        )
    return spark.read.schema(df.schema).parquet(version_dir).select(*df.columns)


def read_published(
    spark: SparkSession, location: str, part: object = None
) -> DataFrame:
    """Read the latest version of a published table, optionally filtered to one partition."""
    version_dir = VersionedFolder(spark, location).latest()
    schema_json = json.loads(
        folders.read_text(spark, folders.join(version_dir, _SCHEMA_FILE))
    )
    schema = StructType.fromJson(schema_json)
    columns = schema.fieldNames()
    df = spark.read.schema(schema.add(PART, "string")).parquet(version_dir)
    if part is not None:
        df = df.where(F.col(PART) == partition_name(F.lit(part)))
    return df.select(*columns)


@contextmanager
def becoming_current(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging directory and promote it to ``current`` if the block succeeds.

    The previous export is archived under ``_earlier``, or restored if the promotion fails.
    Nothing else in the location is modified. Spark ignores directories whose names start with an
    underscore, so readers do not see duplicate rows.
    """
    export_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir = folders.join(location, "_drafts", export_id)
    current_dir = folders.join(location, CURRENT)
    archive_dir = folders.join(location, "_earlier", export_id)
    yield staging_dir
    with _swap_lock, ExitStack() as rollback:
        if folders.exists(spark, current_dir):
            folders.move(spark, current_dir, archive_dir)
            rollback.callback(folders.move, spark, archive_dir, current_dir)
        folders.move(spark, staging_dir, current_dir)
        rollback.pop_all()
    log.info("Exported %s", current_dir)


def export_table(df: DataFrame, location: str) -> DataFrame:
    """Export a DataFrame as Parquet and read it back. The result is valid until the next export."""
    with becoming_current(df.sparkSession, location) as staging_dir:
        df.write.parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(
        folders.join(location, CURRENT)
    )


def export_csv(df: DataFrame, location: str, split_by: str | None = None) -> str:
    """Export a DataFrame as CSV files with a header and return the output directory.

    If ``split_by`` is set, that column partitions the output and is omitted from the files.
    """
    columns = [name for name in df.columns if name != split_by]
    with becoming_current(df.sparkSession, location) as staging_dir:
        _build_writer(df, split_by, columns).csv(
            staging_dir, header=True, **_CSV_WRITE_OPTIONS
        )
    return folders.join(location, CURRENT)


def read_csv_fields(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read and cast the CSV columns in ``schema`` by header name, ignoring all other columns."""
    report_df = spark.read.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    fields = StructType.fromDDL(schema).fields
    return report_df.select(
        *[F.col(field.name).cast(field.dataType) for field in fields]
    )


def export_forecast(
    forecast_df: DataFrame,
    location: str,
    id_column: str = "id",
    split_by: str | None = None,
) -> str:
    """Export a forecast as CSV with the header ``Id,Sales`` and return the output directory."""
    columns = [F.col(id_column).alias("Id"), F.col("sales").alias("Sales")]
    if split_by:
        columns.append(F.col(split_by))
    return export_csv(forecast_df.select(*columns), location, split_by)
