"""Helpers to build input tables and to compare results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillcast.operators.skew import GROUP_LIMIT_SETTING
from tillcast.sources.tables import SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = pa.schema(
        [(n, ARROW_TYPES[t]) for n, t in map(str.split, schema.split(","))]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_tables(directory, tables):
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(SCHEMAS[name], rows), Path(directory) / f"{name}.parquet"
        )
    return str(directory)


@contextmanager
def configured(spark, settings):
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def force_large_table_paths(spark, group_rows):
    """Force large-table code paths on small inputs: hot keys, many partitions, no broadcast."""
    settings = {
        GROUP_LIMIT_SETTING: str(group_rows),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return configured(spark, settings)


def run_sql(data_dir, query):
    """Run a DuckDB query and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(query)
        types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def _sort_key(row):
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]


def _same(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that rows match within floating-point tolerance, ignoring row order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_same, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_file_stats(directory):
    """Return the size and modification time of every file under a directory."""
    files = [path for path in Path(directory).rglob("*") if path.is_file()]
    return {path: (path.stat().st_size, path.stat().st_mtime_ns) for path in files}


def list_scratch_tables(spark):
    """Return the directories of the session's intermediate tables that are still on disk."""
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"), "tillcast", "scratch")
    return {path.parent for path in scratch_dir.rglob("*.parquet")}


def read_exported_forecast(directory):
    """Read sales by id from a directory of CSV files, asserting that each has the header."""
    sales = {}
    for path in Path(directory).glob("*.csv"):
        header, *lines = path.read_text().splitlines()
        assert header == "Id,Sales"
        sales.update(map(int, line.split(",")) for line in lines)
    return sales
