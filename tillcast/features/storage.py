"""Persistence and reuse of the feature matrix.

A stored matrix is a directory containing the rows (partitioned by split), the column manifest, the
category dictionary, the validation report and the outlier counts. It is published atomically under
a fingerprint of the input files and settings, so a rerun reuses it only if it is complete and was
built from the same inputs and settings.
"""

import json
from dataclasses import asdict, dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tillcast
from tillcast.concurrency import run_concurrently
from tillcast.features.checks import (
    OUTLIER_COUNTS_SCHEMA,
    check_values,
    count_outliers,
    require_passed,
)
from tillcast.features.columns import INPUTS, ROLES
from tillcast.features.matrix import JOIN_CODEGEN_CONF, assemble_matrix
from tillcast.features.panel import ChainTables, build_panel
from tillcast.features.stores import build_input_dictionary
from tillcast.operators.skew import HotKeys
from tillcast.settings import DEFAULT_SETTINGS, FeatureSettings
from tillcast.sources import folders
from tillcast.sources.exports import read_csv_fields
from tillcast.sources.tables import file_signature, stream_files, table_path
from tillcast.sources.versions import VersionedFolder, digest
from tillcast.sources.workspace import workspace_path
from tillcast.tuning import (
    CONCURRENT_WRITERS_CONF,
    FIXED_WIDTH_ARROW_CONF,
    SHUFFLE_CLEANUP_CONF,
    get_shuffle_conf,
    tuned,
)

_ROW_WRITE_OPTIONS = {
    "maxRecordsPerFile": "1000000",
    # The rows stay on disk throughout training, so a higher compression ratio is worth the cost.
    "compression": "zstd",
    # Calendar and weather values repeat across stores, but compression only works within a page.
    "parquet.page.row.count.limit": "125000",
    "parquet.enable.dictionary#id": "false",
    # Statistics add per-value overhead and prune little: multi-store files span each input's range.
    "parquet.size.statistics.enabled": "false",
    **{f"parquet.column.statistics.enabled#{name}": "false" for name in INPUTS},
}

_ROWS_DIR = "rows"
_MANIFEST_FILE = "manifest.json"
_DICTIONARY_DIR = "dictionary"
_VALUE_CHECK_DIR = "value_check"
_OUTLIER_COUNTS_DIR = "outlier_census"
_MANIFEST_SCHEMA = "column_name STRING, type_name STRING, role STRING, input_position INT, n_rows BIGINT"


@dataclass(frozen=True)
class StoredMatrix:
    """A published feature matrix. ``reused`` is false if the matrix was newly built."""

    spark: SparkSession
    folder: str
    fingerprint: str
    reused: bool

    @cached_property
    def _entries(self) -> list[dict]:
        text = folders.read_text(self.spark, folders.join(self.folder, _MANIFEST_FILE))
        return [json.loads(line) for line in text.splitlines()]

    @cached_property
    def inputs(self) -> tuple[str, ...]:
        """The input column names, in the order they are passed to the models."""
        names_by_position = {
            entry["input_position"]: entry["column_name"] for entry in self._entries
        }
        return tuple(
            names_by_position[position]
            for position in sorted(filter(None, names_by_position))
        )

    @cached_property
    def target(self) -> str:
        """The name of the target column."""
        return next(
            entry["column_name"] for entry in self._entries if entry["role"] == "target"
        )

    @cached_property
    def rows(self) -> DataFrame:
        """All matrix rows. Filters on ``split`` benefit from partition pruning."""
        column_types = {
            entry["column_name"]: entry["type_name"] for entry in self._entries
        }
        schema = ", ".join(
            f"{name} {type_name}" for name, type_name in column_types.items()
        )
        df = self.spark.read.schema(schema).parquet(
            folders.join(self.folder, _ROWS_DIR)
        )
        return df.select(*column_types)

    def split(self, name: str) -> DataFrame:
        """Return the ``id``, ``store``, sales, target and input columns for one split."""
        split_df = self.rows.where(F.col("split") == name)
        return split_df.select("id", "store", "sales", self.target, *self.inputs)

    def stream_split(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Return :meth:`split` as a streaming DataFrame over the split's files."""
        schema = self.split(name).schema
        partition_dir = folders.join(self.folder, _ROWS_DIR, f"split={name}")
        return stream_files(self.spark, partition_dir, schema, files_per_batch)

    def manifest(self) -> DataFrame:
        """Read the manifest of column names, types, roles and input positions."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).json(
            folders.join(self.folder, _MANIFEST_FILE)
        )

    def dictionary(self) -> DataFrame:
        """Read the encoding dictionary for the categorical inputs."""
        return self.spark.read.parquet(folders.join(self.folder, _DICTIONARY_DIR))

    def value_check(self) -> DataFrame:
        """Read the counts of missing and infinite values recorded at build time."""
        return self.spark.read.parquet(folders.join(self.folder, _VALUE_CHECK_DIR))

    def census(self) -> DataFrame:
        """Read the outlier counts for the training split from the CSV report."""
        return read_csv_fields(
            self.spark,
            folders.join(self.folder, _OUTLIER_COUNTS_DIR),
            OUTLIER_COUNTS_SCHEMA,
        )


def open_matrix(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    strict: bool = False,
    replay_through: date | None = None,
) -> StoredMatrix:
    """Return the stored matrix for these inputs and settings, building it if necessary.

    With ``strict``, missing or infinite values raise an error, and a new build is not published.
    With ``replay_through``, records from ``settings.as_of`` through that date become future rows.
    """
    paths = [table_path(data_dir, name) for name in ChainTables.names()]
    input_signature = file_signature(spark, paths)
    fingerprint = digest(
        tillcast.__version__, asdict(settings), replay_through, input_signature
    )
    matrices = VersionedFolder(
        spark, workspace_path(spark, data_dir, workspace, "matrices")
    )
    reused = matrices.find(fingerprint) is not None
    if not reused:
        tables = ChainTables.read(spark, data_dir)
        if replay_through:
            tables = tables.replayed(settings.as_of, replay_through)
        with (
            tuned(
                spark,
                SHUFFLE_CLEANUP_CONF
                | get_shuffle_conf(spark, tables.store_days.count()),
            ),
            matrices.publish(fingerprint) as output_dir,
            folders.working_tables(spark),
        ):
            write_matrix(tables, output_dir, settings, strict)
    matrix = StoredMatrix(spark, matrices.latest(fingerprint), fingerprint, reused)
    if strict and reused:
        require_passed(matrix.value_check())
    return matrix


def write_matrix(
    tables: ChainTables, output_dir: str, settings: FeatureSettings, strict: bool
) -> None:
    """Build a matrix in a new directory. Checks read the written rows to avoid recomputation."""
    panel = build_panel(tables.store_days, tables.future_days, settings.cutoff)
    spark = panel.sparkSession
    output_path = partial(folders.join, output_dir)
    hot_keys, dictionary = run_concurrently(
        spark,
        lambda: HotKeys.find(panel, ["store"]),
        lambda: folders.materialize(
            build_input_dictionary(tables.stores, panel), output_path(_DICTIONARY_DIR)
        ),
    )
    matrix = assemble_matrix(tables, dictionary, settings, hot_keys)
    with tuned(spark, JOIN_CODEGEN_CONF | CONCURRENT_WRITERS_CONF):
        stored_df = folders.materialize_in_batches(
            matrix,
            "store",
            panel.count(),
            output_path(_ROWS_DIR),
            "split",
            **_ROW_WRITE_OPTIONS,
        )

    alpha = settings.outlier_alpha
    with tuned(spark, FIXED_WIDTH_ARROW_CONF):
        report, _ = run_concurrently(
            spark,
            lambda: check_values(stored_df, output_path(_VALUE_CHECK_DIR)),
            lambda: count_outliers(stored_df, alpha, hot_keys).write.csv(
                output_path(_OUTLIER_COUNTS_DIR), header=True
            ),
        )
    if strict:
        require_passed(report)
    folders.write_text(
        spark,
        output_path(_MANIFEST_FILE),
        _serialize_manifest(matrix, report.first().n_rows),
    )


def _serialize_manifest(matrix: DataFrame, n_rows: int) -> str:
    entries = [
        {
            "column_name": name,
            "type_name": type_name,
            "role": ROLES[name],
            "input_position": INPUTS.index(name) + 1 if name in INPUTS else None,
            "n_rows": n_rows,
        }
        for name, type_name in matrix.dtypes
    ]
    return "".join(json.dumps(entry) + "\n" for entry in entries)
