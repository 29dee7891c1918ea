"""Test the optimizations that limit the disk usage and runtime of large feature builds."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import frame
from tillcast.features import repair, storage
from tillcast.features.panel import split_history
from tillcast.operators.skew import HotKeys
from tillcast.settings import DEFAULT_SETTINGS
from tillcast.sources.folders import materialize


@pytest.fixture
def repair_plans(spark, monkeypatch, capsys):
    """Capture the physical plan of each DataFrame materialized while building repair rules."""
    plans = []

    def explain_and_materialize(df):
        df.explain()
        plans.append(re.sub(r"#\d+L?", "", capsys.readouterr().out))
        return materialize(df)

    monkeypatch.setattr(repair, "materialize", explain_and_materialize)
    rows = [(n, n % 2, date(2015, 3, n), 100 + n) for n in range(1, 7)]
    days_df = frame(
        spark, "row_id BIGINT, store BIGINT, sale_date DATE, sales BIGINT", rows
    )
    history = split_history(days_df, DEFAULT_SETTINGS.cutoff)
    rules_df = repair.build_repair_rules(history, DEFAULT_SETTINGS, HotKeys({}, {}))
    assert dict(rules_df.select("store", "usual_sales").collect()) == {0: 104, 1: 103}
    return plans


def test_repair_repartitions_history_at_most_once_per_plan(repair_plans):
    assert max(plan.count("REPARTITION_BY_COL") for plan in repair_plans) == 1


def test_medians_use_single_sort_aggregate(repair_plans):
    (plan,) = (plan for plan in repair_plans if "collect_list" in plan)
    assert (
        re.findall(r"\w+Aggregate", plan) == ["SortAggregate"]
        and plan.count("Sort [") == 1
    )


def test_values_repeated_across_stores_compress_well(spark, tmp_path):
    n_days, n_stores = 1000, 500
    temperature = (F.hash(F.col("id") % n_days) % 100 / 10).alias("max_temperature_c")
    df = spark.range(0, n_days * n_stores, 1, 1).select(temperature)
    stored_df = materialize(df, str(tmp_path / "rows"), **storage._ROW_WRITE_OPTIONS)
    assert stored_df.toArrow()[0].equals(df.toArrow()[0])
    materialize(df, str(tmp_path / "plain"), compression="zstd")
    sizes = {
        path.parent.name: path.stat().st_size for path in tmp_path.rglob("*.parquet")
    }
    assert 2 * sizes["rows"] < sizes["plain"]
