"""Ingestion jobs: parse raw delimited files into typed tables and quarantine malformed lines.

Each job reads the lines staged in the input directory. If ``files`` is set, it instead reads the
raw files from that directory, which can be local or in an object store.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.features.panel import TEST, TRAIN
from tillcast.operators.skew import lookup
from tillcast.sources import folders
from tillcast.sources.delimited import OUTCOMES, parse_lines, publish_lines, read_lines
from tillcast.sources.layouts import (
    PANEL_FIELDS,
    STORE_FIELDS,
    WEATHER_FIELDS,
    WEATHER_SEPARATOR,
)
from tillcast.sources.tables import read_table
from tillcast.sources.workspace import workspace_path


class InvalidInputFileError(ValueError):
    """Raised when an input file contains malformed lines."""


def _read_csv_lines(
    spark: SparkSession, data_dir: str, files: str | None, kinds: Sequence[str]
) -> DataFrame:
    """Read the lines of all files matching ``<kind>_*`` for any of the given ``kinds``."""
    if files:
        return read_lines(spark, files, "{" + ",".join(kinds) + "}_*")
    matches_prefix = F.lit(False)
    for kind in kinds:
        matches_prefix |= F.col("file_name").startswith(f"{kind}_")
    return read_table(spark, data_dir, "csv_lines").where(matches_prefix)


def load_panel_files(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load the ``train_*`` and ``test_*`` files into one typed table of daily store records.

    A line is malformed if it has invalid quoting or the wrong field count, or if its store, date or
    any numeric field fails to parse.
    """
    parsed_df = parse_lines(
        _read_csv_lines(spark, data_dir, files, [TRAIN, TEST]), PANEL_FIELDS
    )
    with_split_df = parsed_df.withColumn(
        "split", F.substring_index("file_name", "_", 1)
    )
    columns = ["file_name", "split", *[field.column for field in PANEL_FIELDS]]
    output_path = workspace_path(spark, data_dir, workspace, "panel_files")
    return publish_lines(with_split_df, output_path).select(*columns)


def load_store_files(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load the ``store_*`` files into a typed table of master data.

    Validates data types but not value ranges, and does not deduplicate stores.
    """
    parsed_df = parse_lines(
        _read_csv_lines(spark, data_dir, files, ["store"]), STORE_FIELDS
    )
    columns = ["file_name", *[field.column for field in STORE_FIELDS]]
    output_path = workspace_path(spark, data_dir, workspace, "store_files")
    return publish_lines(parsed_df, output_path).select(*columns)


def load_weather_files(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load the ``STATE.csv`` file of every state that has a store into one weather table.

    The state is derived from the file name. Files for other states are not parsed.
    """
    lines_df = (
        read_lines(spark, files)
        if files
        else read_table(spark, data_dir, "weather_lines")
    )
    states_df = (
        read_table(spark, data_dir, "store_states").select("state_code").distinct()
    )
    state_files_df = states_df.withColumn(
        "file_name", F.concat("state_code", F.lit(".csv"))
    )
    joined_df = lookup(
        lines_df, folders.materialize(state_files_df), ["file_name"], ["line_no"]
    )
    parsed_df = parse_lines(
        joined_df.dropna(subset=["state_code"]), WEATHER_FIELDS, WEATHER_SEPARATOR
    )
    columns = ["state_code", *[field.column for field in WEATHER_FIELDS]]
    output_path = workspace_path(spark, data_dir, workspace, "weather_files")
    return publish_lines(parsed_df, output_path).select(*columns)


def panel_file_audit(
    spark: SparkSession, data_dir: str, files: str | None = None, strict: bool = False
) -> DataFrame:
    """Count the lines of each ``train_*`` and ``test_*`` file by parse outcome.

    If ``strict`` is set, raise ``InvalidInputFileError`` for the first file with malformed lines.
    """
    lines_df = _read_csv_lines(spark, data_dir, files, [TRAIN, TEST])
    outcomes_df = parse_lines(lines_df, PANEL_FIELDS).select("file_name", "outcome")
    headers_df = lines_df.where(F.col("line_no") == 1).select("file_name")
    audit_df = (
        outcomes_df.unionByName(headers_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count("outcome").alias("n_lines"),
            *[
                F.count_if(F.col("outcome") == name).alias(f"n_{name}")
                for name in OUTCOMES
            ],
        )
        .withColumn("passed", F.col("n_lines") == F.col("n_good") + F.col("n_skipped"))
    )
    if strict:
        audit_df = folders.materialize(audit_df)
        failed_file = audit_df.where(~F.col("passed")).orderBy("file_name").first()
        if failed_file:
            n_malformed = (
                failed_file.n_lines - failed_file.n_good - failed_file.n_skipped
            )
            raise InvalidInputFileError(
                f"{failed_file.file_name} has {n_malformed} bad lines"
            )
    return audit_df
