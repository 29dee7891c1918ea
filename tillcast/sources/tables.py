"""Input table schemas, with batch and streaming readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.sources import folders

_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line_text STRING"

SCHEMAS = {
    "store_days": (
        "row_id BIGINT, store BIGINT, day_of_week INT, sale_date DATE, sales BIGINT, "
        "customers BIGINT, is_open INT, promo INT, state_holiday STRING, school_holiday INT, "
        "received_at TIMESTAMP_NTZ"
    ),
    "future_days": (
        "id BIGINT, store BIGINT, day_of_week INT, sale_date DATE, is_open INT, promo INT, "
        "state_holiday STRING, school_holiday INT"
    ),
    "stores": (
        "store BIGINT, store_type STRING, assortment STRING, competition_distance DOUBLE, "
        "competition_open_since_month INT, competition_open_since_year INT, promo2 INT, "
        "promo2_since_week INT, promo2_since_year INT, promo_interval STRING"
    ),
    "store_states": "store BIGINT, state_code STRING",
    "weather_days": (
        "state_code STRING, weather_date DATE, max_temperature_c DOUBLE, precipitation_mm DOUBLE"
    ),
    "model_runs": (
        "suite STRING, random_state BIGINT, run_at TIMESTAMP_NTZ, score DOUBLE, "
        "train_score DOUBLE, model STRING, parameters STRING, ntree_limit INT, max_round INT"
    ),
    "run_predictions": "row_id BIGINT, suite STRING, random_state BIGINT, prediction DOUBLE",
    "holdout_rows": "row_id BIGINT, board STRING",
    "csv_lines": _LINES_SCHEMA,
    "weather_lines": _LINES_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's ``NAME.parquet``, which may be a file or a directory."""
    return folders.join(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or directory as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source requires an existing directory unless the path is a glob pattern.
    parent_dir, _, basename = path.rpartition("/")
    return reader.parquet(folders.join(parent_dir, "{" + basename + "}"))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream, with its declared schema."""
    return stream_files(
        spark, table_path(data_dir, table_name), SCHEMAS[table_name], files_per_batch
    )


def file_signature(spark: SparkSession, paths: list[str]) -> str:
    """Fingerprint the files under ``paths`` to detect added, removed, resized or touched files.

    Only file metadata is read, never the contents.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    metadata_hash = F.xxhash64("path", "length", "modificationTime")
    n_files, checksum = files_df.agg(F.count("*"), F.bit_xor(metadata_hash)).first()
    return f"{n_files}:{checksum}"
