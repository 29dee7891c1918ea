"""Tests for physical plan properties that only matter on large tables."""

import re

import pytest

from tests.support import configured, force_large_table_paths, write_tables
from tillcast.features.matrix import assemble_matrix
from tillcast.features.panel import ChainTables
from tillcast.features.storage import open_matrix
from tillcast.models.blending import get_valid_predictions
from tillcast.operators.skew import HotKeys
from tillcast.plans import features, inspection, outliers, quality, scoring, series
from tillcast.settings import DEFAULT_SETTINGS
from tillcast.sources.tables import read_table


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def test_filters_and_projections_are_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(quality.closed_sales_check(spark, sample_dir))
    assert "EqualTo(is_open,0)" in plan and "struct<sales:bigint,is_open:int>" in plan
    assert "GreaterThanOrEqual(row_id," in plan_of(
        scoring.prediction_errors(spark, sample_dir)
    )


def test_split_uses_partition_pruning(spark, sample_dir, plan_of):
    plan = plan_of(open_matrix(spark, sample_dir).split("test"))
    assert re.search(r"PartitionFilters: \[[^]]*split = test", plan)


def test_latest_store_days_applies_window_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    _, before_shuffle = plan_of(series.latest_store_days(spark, sample_dir)).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize(
    "job",
    [features.promo_cycle_recency, features.event_proximity, outliers.grubbs_flags],
)
def test_per_store_tables_too_large_to_broadcast_use_salted_join(
    spark, sample_dir, plan_of, job
):
    with force_large_table_paths(spark, 1000):
        plan = plan_of(job(spark, sample_dir))
    assert "Broadcast" not in plan and "hashpartitioning(store, _piece" in plan


def test_matrix_shuffles_panel_once_without_python_udfs(spark, sample_dir, plan_of):
    tables = ChainTables.read(spark, sample_dir)
    dictionary = open_matrix(spark, sample_dir).dictionary()
    plan = plan_of(
        assemble_matrix(tables, dictionary, DEFAULT_SETTINGS, HotKeys({}, {}))
    )
    assert plan.count("Exchange hashpartitioning(store") == 1
    assert not re.search("Python|Arrow|SinglePartition|NestedLoop|Cartesian", plan)


def test_prediction_deduplication_and_join_share_one_shuffle(spark, tmp_path, plan_of):
    tables = {
        "run_predictions": [(1, "a", 7, 8.5)] * 2,
        "holdout_rows": [(1, "public")],
    }
    data_dir = write_tables(tmp_path, tables)
    predictions_df, holdout_df = (read_table(spark, data_dir, name) for name in tables)
    with force_large_table_paths(spark, 1000):
        joined_df = get_valid_predictions(predictions_df).join(holdout_df, "row_id")
        assert plan_of(joined_df).count("Exchange") == 2
        assert joined_df.collect() == [(1, "a", 7, 8.5, "public")]


def test_medians_aggregate_precomputed_columns(spark, sample_dir, plan_of):
    plan = plan_of(features.store_medians(spark, sample_dir))
    collect_list_args = re.findall(r"collect_list\(([^,]*),", plan)
    assert collect_list_args and all(map(str.isidentifier, collect_list_args))


def test_matrix_expands_store_statistics_only_in_final_projection(
    spark, sample_dir, plan_of
):
    tables = ChainTables.read(spark, sample_dir)
    dictionary = open_matrix(spark, sample_dir).dictionary()
    with configured(spark, {"spark.sql.debug.maxToStringFields": "100"}):
        plan = plan_of(
            assemble_matrix(tables, dictionary, DEFAULT_SETTINGS, HotKeys({}, {}))
        )
    assert len(re.findall(r"Project .*avg_promo_sales", plan)) == 1


def test_drift_groups_by_store_key_not_store_statistics(spark, sample_dir, plan_of):
    plan = plan_of(inspection._count_input_values(open_matrix(spark, sample_dir)))
    assert "keys=[split, store]" in plan and not re.search(
        r"keys=\[[^]]*avg_sales", plan
    )
