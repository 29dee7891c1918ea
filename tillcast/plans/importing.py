"""Import a directory of delivered files into the input tables that all other jobs read."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.operators.ordering import top_per_group, with_row_number
from tillcast.operators.reshape import union_with_tag
from tillcast.sources import folders, layouts
from tillcast.sources.delimited import parse_lines, publish_lines, read_lines
from tillcast.sources.exports import read_published
from tillcast.sources.tables import SCHEMAS, table_path
from tillcast.sources.workspace import workspace_path

_LINE_ORDER = ("file_name", "line_no")

# Deduplication keys per table. History is not deduplicated: all of its reports are kept.
_DEDUP_KEYS = {
    "future_days": ["id"],
    "stores": ["store"],
    "store_states": ["store"],
    "weather_days": ["state_code", "weather_date"],
}


def import_files(
    spark: SparkSession, data_dir: str, files: str, workspace: str | None = None
) -> DataFrame:
    """Create the input tables in a new directory from a retail chain's CSV files.

    Duplicate keys resolve to the last line of the last file. All lines are retained in the
    workspace. Returns line counts by table and outcome, and fails if a table already exists.
    """
    outcome_counts = {}
    for name, parsed_df in _parse_input_files(spark, files).items():
        location = workspace_path(spark, data_dir, workspace, "imported", name)
        valid_df = publish_lines(parsed_df, location)
        df = (
            _deduplicate_by_key(valid_df, _DEDUP_KEYS[name])
            if name in _DEDUP_KEYS
            else _to_day_reports(valid_df)
        )
        columns = StructType.fromDDL(SCHEMAS[name]).fieldNames()
        df.select(*columns).write.parquet(table_path(data_dir, name))
        lines_by_outcome = read_published(spark, location).groupBy("outcome")
        outcome_counts[name] = lines_by_outcome.agg(F.count("*").alias("n_lines"))
    return union_with_tag(outcome_counts, "table_name")


def _parse_input_files(spark: SparkSession, files: str) -> dict[str, DataFrame]:
    future_fields = [
        replace(field, required=True) if field.column == "id" else field
        for field in layouts.PANEL_FIELDS
    ]
    store_lines = read_lines(spark, files, "store*.csv")
    is_state_file = F.col("file_name").startswith("store_states")
    weather = read_lines(spark, folders.join(files, "weather"), "*.csv").withColumn(
        "state_code", F.regexp_replace("file_name", r"\.csv\z", "")
    )
    return {
        "store_days": parse_lines(
            read_lines(spark, files, "train*.csv"), layouts.PANEL_FIELDS
        ),
        "future_days": parse_lines(
            read_lines(spark, files, "test*.csv"), future_fields
        ),
        "stores": parse_lines(store_lines.where(~is_state_file), layouts.STORE_FIELDS),
        "store_states": parse_lines(
            store_lines.where(is_state_file), layouts.STATE_FIELDS
        ),
        "weather_days": parse_lines(
            weather, layouts.WEATHER_FIELDS, layouts.WEATHER_SEPARATOR
        ),
    }


def _deduplicate_by_key(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    return top_per_group(lines, keys, [F.desc(name) for name in _LINE_ORDER], 1)


def _to_day_reports(lines: DataFrame) -> DataFrame:
    numbered = with_row_number(lines, "row_id", [], _LINE_ORDER)
    return numbered.withColumn("received_at", F.localtimestamp())
