"""Tests for materializing large tables in batches split by key."""

from pathlib import Path

import pyarrow.parquet as pq
from tillcast.features.storage import open_matrix
from tillcast.sources import folders


def test_later_batches_write_fewer_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "ROWS_PER_TURN", 10)
    result_df = folders.materialize_in_batches(
        spark.range(0, 9000, 1, 1), "id", 9000, f"{tmp_path}/ids"
    )
    assert sorted(row.id for row in result_df.collect()) == list(range(9000))
    files = sorted(
        tmp_path.rglob("*.parquet"), key=lambda path: path.stat().st_mtime_ns
    )
    assert [round(pq.read_metadata(path).num_rows, -3) for path in files] == [
        4000,
        3000,
        2000,
    ]
