"""Test that stored data round-trips unchanged and partial writes are never visible."""

from collections import Counter
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    configured,
    read_exported_forecast,
    get_file_stats,
    frame,
    list_scratch_tables,
)
from tillcast.concurrency import map_concurrently
from tillcast.operators.reshape import add_up
from tillcast.plans import scoring
from tillcast.sources import folders
from tillcast.sources.exports import (
    export_csv,
    publish_table,
    read_csv_fields,
    read_published,
)
from tillcast.sources.merged_table import MergedTable
from tillcast.sources.versions import VersionedFolder
from tillcast.tuning import CONCURRENT_WRITERS_CONF, tuned

AMOUNTS_SCHEMA = "key STRING, n BIGINT"


def make_failing_df(spark):
    return (
        spark.range(1)
        .select(F.raise_error("stopped").cast("string"), "id")
        .toDF("key", "n")
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = folders.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_tuned_resets_conf_on_outermost_exit_and_respects_session_overrides(spark):
    (key,) = CONCURRENT_WRITERS_CONF
    with tuned(spark, CONCURRENT_WRITERS_CONF):
        with tuned(spark, CONCURRENT_WRITERS_CONF):
            pass
        assert spark.conf.get(key) == CONCURRENT_WRITERS_CONF[key]
    assert spark.conf.get(key, None) is None
    with configured(spark, {key: "2"}), tuned(spark, CONCURRENT_WRITERS_CONF):
        assert spark.conf.get(key) == "2"


def test_publish_replaces_previous_version_only_on_success(spark, tmp_path):
    publish_table(frame(spark, AMOUNTS_SCHEMA, [("old", 1)]), tmp_path)
    with pytest.raises(PySparkException, match="stopped"):
        publish_table(make_failing_df(spark), tmp_path)
    assert_same_rows(read_published(spark, tmp_path).collect(), [("old", 1)])
    publish_table(frame(spark, AMOUNTS_SCHEMA, []), tmp_path.as_uri(), split_by="key")
    assert read_published(spark, tmp_path).collect() == []


def test_export_uses_stable_path_and_preserves_unrelated_files(spark, tmp_path):
    def read_export():
        return spark.read.csv(f"{tmp_path}/current", header=True).collect()

    (tmp_path / "mine.txt").write_text("keep")
    for label in ("old", "new"):
        export_csv(frame(spark, AMOUNTS_SCHEMA, [(label, 1)]), tmp_path)
        assert_same_rows(read_export(), [(label, "1")])
    with pytest.raises(PySparkException, match="stopped"):
        export_csv(make_failing_df(spark), tmp_path)
    assert_same_rows(read_export(), [("new", "1")])
    assert (tmp_path / "mine.txt").read_text() == "keep"
    assert "old" in "".join(
        path.read_text() for path in tmp_path.glob("_earlier/*/*.csv")
    )


def test_failed_move_preserves_previous_export(spark, tmp_path, monkeypatch):
    def fail_on_draft_move(spark, source, target, original=folders.move):
        if "_drafts" in source:
            raise OSError("refused")
        original(spark, source, target)

    current_path = export_csv(frame(spark, AMOUNTS_SCHEMA, [("old", 1)]), tmp_path)
    monkeypatch.setattr(folders, "move", fail_on_draft_move)
    with pytest.raises(OSError, match="refused"):
        export_csv(frame(spark, AMOUNTS_SCHEMA, [("new", 1)]), tmp_path)
    assert_same_rows(
        spark.read.csv(current_path, header=True).collect(), [("old", "1")]
    )


def test_publish_supports_arbitrary_partition_values(spark, tmp_path):
    keys = ["plain", "Plain", "", "007", "7", "../a=b%", "é" * 400]
    publish_table(
        frame(spark, AMOUNTS_SCHEMA, [(key, 1) for key in keys]),
        tmp_path,
        split_by="key",
    )
    for key in keys:
        assert_same_rows(
            read_published(spark, tmp_path, part=key).collect(), [(key, 1)]
        )


def test_csv_fields_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "report.csv").write_text("index,n,note,key\n0,5,x,a\n")
    assert_same_rows(
        read_csv_fields(spark, str(tmp_path), AMOUNTS_SCHEMA).collect(), [("a", 5)]
    )


def test_batches_merge_exactly_once_across_replays_failures_and_compaction(
    spark, tmp_path
):
    table = MergedTable(
        spark, tmp_path, AMOUNTS_SCHEMA, partial(add_up, keys=["key"]), fan_in=2
    )
    for batch_id in range(5):
        assert table.add(
            str(batch_id),
            frame(spark, AMOUNTS_SCHEMA, [("a", 1), (f"k{batch_id % 2}", 10)]),
        )
        assert not table.add("0", frame(spark, AMOUNTS_SCHEMA, [("a", 1000)]))
    with pytest.raises(PySparkException, match="stopped"):
        table.add("5", make_failing_df(spark))
    assert_same_rows(table.read().collect(), [("a", 5), ("k0", 30), ("k1", 20)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert table.add("5", frame(spark, AMOUNTS_SCHEMA, []))


def test_listing_cost_per_batch_does_not_grow_with_table_history(
    spark, tmp_path, monkeypatch
):
    # Only metadata handling is under test, so each part is stubbed as an empty directory.
    stub_df = SimpleNamespace(
        write=SimpleNamespace(parquet=lambda folder: Path(folder).mkdir())
    )
    monkeypatch.setattr(MergedTable, "_combine", lambda table, parts: stub_df)
    listing_costs = Counter()

    def spy_list_names(spark, folder, original=folders.list_names):
        names = original(spark, folder)
        listing_costs[batch_id] += 1 + len(names)
        return names

    monkeypatch.setattr(folders, "list_names", spy_list_names)
    batch_id = 0
    MergedTable(spark, tmp_path, AMOUNTS_SCHEMA, expire=True).add(
        "from-an-earlier-run", stub_df
    )
    table = MergedTable(spark, tmp_path, AMOUNTS_SCHEMA, expire=True)
    for batch_id in range(1, 201):
        table.add(str(batch_id), stub_df)
    assert listing_costs[200] <= listing_costs[20]
    assert not table.add("3", stub_df)
    parts = [path.name for path in tmp_path.glob("0*")]
    assert len(parts) < 20 and any("from-an-earlier-run" in name for name in parts)


def test_interrupted_compaction_does_not_duplicate_rows(spark, tmp_path, monkeypatch):
    def retire_then_fail(folder, version, original=VersionedFolder.retire):
        original(folder, version)
        raise OSError("stopped")

    table = MergedTable(spark, tmp_path, AMOUNTS_SCHEMA, fan_in=2)
    batch_df = frame(spark, AMOUNTS_SCHEMA, [("a", 1)])
    table.add("0", batch_df)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(VersionedFolder, "retire", retire_then_fail)
        table.add("1", batch_df)
    assert (
        table.read().count() == 2
        and not table.add("0", batch_df)
        and not table.add("1", batch_df)
    )
    assert table.add("2", batch_df) and table.read().count() == 3


def test_run_registry_is_append_only(spark, awkward_dir, tmp_path):
    initial_runs = scoring.run_registry(
        spark, awkward_dir, tmp_path, suite="Big"
    ).collect()
    assert sorted((run.suite, run.random_state) for run in initial_runs) == [
        ("Big", n) for n in range(3)
    ]
    stats_before = get_file_stats(tmp_path)
    all_runs = scoring.run_registry(spark, awkward_dir, tmp_path).collect()
    assert stats_before.items() <= get_file_stats(tmp_path).items()
    assert len(all_runs) == 33
    assert_same_rows(
        scoring.run_registry(spark, awkward_dir, tmp_path).collect(), all_runs
    )


def test_scoring_one_suite_preserves_other_suite_scores(spark, awkward_dir, tmp_path):
    all_scores = scoring.score_model_suite(spark, awkward_dir, tmp_path).collect()
    suite_scores = scoring.score_model_suite(
        spark, awkward_dir, tmp_path, suite=""
    ).collect()
    assert_same_rows(suite_scores, [row for row in all_scores if row.suite == ""])
    assert_same_rows(read_published(spark, tmp_path / "scores").collect(), all_scores)


def test_blend_is_exported_per_suite(spark, sample_dir, tmp_path):
    blend = scoring.ensemble_blend(spark, sample_dir, output=tmp_path).collect()
    export_dir = tmp_path / "current"
    for suite in {row.suite for row in blend}:
        expected = {row.row_id: row.sales for row in blend if row.suite == suite}
        assert read_exported_forecast(export_dir / f"part={suite}") == expected


def test_working_tables_deletes_unretained_scratch_tables_on_exit(spark, tmp_path):
    existing_df = folders.materialize(spark.range(5))
    tables_before = list_scratch_tables(spark)
    with folders.working_tables(spark) as retain:
        with folders.working_tables(spark) as retain_for_outer:
            odd_df = retain_for_outer(
                folders.materialize(existing_df).where("id % 2 = 1")
            )
        assert len(list_scratch_tables(spark) - tables_before) == 1
        named_df = folders.materialize(odd_df, str(tmp_path / "named"))
        left_df, right_df = map_concurrently(
            spark, folders.materialize, [odd_df, odd_df]
        )
        total_df = retain(left_df.union(right_df).agg(F.sum("id").alias("total")))
    assert len(list_scratch_tables(spark) - tables_before) == 1
    assert (existing_df.count(), named_df.count(), total_df.first().total) == (5, 2, 8)


def test_working_tables_cleans_up_on_error(spark):
    tables_before = list_scratch_tables(spark)
    with pytest.raises(InterruptedError), folders.working_tables(spark):
        folders.materialize(spark.range(5))
        raise InterruptedError
    assert list_scratch_tables(spark) == tables_before
    assert folders.materialize(spark.range(5)).count() == 5
