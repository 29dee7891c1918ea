"""Tests for reuse and invalidation of the stored feature matrix."""

import shutil
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import get_file_stats, write_tables
from tillcast.features import storage
from tillcast.features.checks import InvalidMatrixError
from tillcast.features.columns import INPUTS
from tillcast.features.storage import open_matrix
from tillcast.plans.features import feature_gate, feature_manifest
from tillcast.settings import DEFAULT_SETTINGS
from tillcast.sources.versions import VersionedFolder


def test_manifest_matches_matrix_schema_and_row_count(spark, awkward_dir):
    matrix = open_matrix(spark, awkward_dir)
    manifest = feature_manifest(spark, awkward_dir).collect()
    assert [(row.column_name, row.type_name) for row in manifest] == matrix.rows.dtypes
    role_counts = Counter(row.role for row in manifest)
    assert role_counts == {"carried": 11, "target": 1, "outcome": 2, "input": 44}
    positions = [
        (row.input_position, row.column_name) for row in manifest if row.input_position
    ]
    assert sorted(positions) == list(enumerate(INPUTS, start=1))
    assert {row.n_rows for row in manifest} == {matrix.rows.count()}
    assert (matrix.inputs, matrix.target) == (INPUTS, "sales_log")
    assert matrix.dictionary().select("column_name").distinct().count() == 3


def test_rerun_reuses_matrix_without_rewriting_files(spark, awkward_dir):
    original = open_matrix(spark, awkward_dir)
    stats_before = get_file_stats(original.folder)
    reopened = open_matrix(spark, awkward_dir)
    assert reopened.reused and reopened.folder == original.folder
    assert stats_before and get_file_stats(original.folder) == stats_before


def test_rebuilds_after_input_change_settings_change_or_interrupted_build(
    spark, awkward_dir, tmp_path, monkeypatch
):
    data_dir = shutil.copytree(awkward_dir, tmp_path / "data")

    def is_reused(**overrides):
        settings = replace(DEFAULT_SETTINGS, **overrides)
        return open_matrix(spark, data_dir, tmp_path / "work", settings).reused

    def interrupt_write(*_):
        raise InterruptedError

    monkeypatch.setattr(storage, "write_matrix", interrupt_write)
    with pytest.raises(InterruptedError):
        is_reused()
    monkeypatch.setattr(storage, "write_matrix", lambda *_: None)
    assert [is_reused(), is_reused()] == [False, True]
    assert [is_reused(cutoff=date(2015, 5, 1)), is_reused()] == [False, True]
    write_tables(data_dir, {"store_states": [(1, "S")]})
    assert [is_reused(), is_reused()] == [False, True]


def test_strict_mode_does_not_publish_invalid_matrix(spark, awkward_dir, tmp_path):
    with pytest.raises(InvalidMatrixError, match=r"day_of_week has \d+ missing"):
        open_matrix(spark, awkward_dir, tmp_path, strict=True)
    assert VersionedFolder(spark, tmp_path / "matrices").versions() == []


@pytest.mark.parametrize("job", [open_matrix, feature_gate])
def test_strict_mode_rejects_invalid_stored_matrix(spark, awkward_dir, job):
    open_matrix(spark, awkward_dir)
    with pytest.raises(InvalidMatrixError, match="day_of_week"):
        job(spark, awkward_dir, strict=True)


def test_rows_are_stored_with_zstd_compression(spark, awkward_dir):
    files = Path(open_matrix(spark, awkward_dir).folder, "rows").rglob("*.parquet")
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in files
    } == {"ZSTD"}


def test_feature_columns_omit_parquet_statistics_and_remain_filterable(
    spark, awkward_dir
):
    matrix = open_matrix(spark, awkward_dir)
    for path in Path(matrix.folder, "rows").rglob("*.parquet"):
        chunks = pq.read_metadata(path).row_group(0).to_dict()["columns"]
        columns_with_stats = {
            chunk["path_in_schema"] for chunk in chunks if chunk["is_stats_set"]
        }
        assert {
            "id",
            "store",
            "sale_date",
        } <= columns_with_stats and columns_with_stats.isdisjoint(INPUTS)
    weekday_counts = Counter(row.day_of_week for row in matrix.rows.collect())
    assert matrix.rows.where("day_of_week = 6").count() == weekday_counts[6] > 0
    assert matrix.rows.where("day_of_week IS NULL").count() == weekday_counts[None] > 0
