"""Test CLI argument parsing and job dispatch."""

from dataclasses import replace
from datetime import date

import pytest

from tillcast.cli import build_parser, build_job_arguments, main
from tillcast.functions.metrics import sales_error
from tillcast.models.budgets import FULL_BUDGET, QUICK_BUDGET
from tillcast.operators.summaries import Median, Sum
from tillcast.operators.user_functions import ByRows
from tillcast.settings import FeatureSettings


def test_options_become_job_arguments():
    argv = ["tune_forest", "data", "--budget", "quick", "--metric", "sales"]
    argv += ["--cutoff", "2014-01-31", "--grid", '{"n_trees": [1, 2]}']
    assert build_job_arguments(build_parser().parse_args(argv)) == {
        "settings": FeatureSettings(cutoff=date(2014, 1, 31)),
        "budget": QUICK_BUDGET,
        "grid": {"n_trees": [1, 2]},
        "metric": sales_error,
    }


def test_sizes_option_overrides_individual_budget_fields():
    argv = [
        "train_forest",
        "data",
        "--sizes",
        '{"forest": {"n_trees": 3}, "seeds": [1, 2]}',
    ]
    budget = build_job_arguments(build_parser().parse_args(argv))["budget"]
    assert budget == replace(
        FULL_BUDGET, forest=replace(FULL_BUDGET.forest, n_trees=3), seeds=[1, 2]
    )


def test_options_apply_on_top_of_job_defaults():
    options = build_parser().parse_args(
        ["backtest_ensemble", "data", "--week-days", "14"]
    )
    assert build_job_arguments(options)["settings"].as_of == date(2014, 8, 1)


def test_parses_aggregates_as_named_sql_expressions():
    argv = ["custom_group_features", "data", "--by", "state", "--cut", "rows"]
    argv += [
        "--sums",
        "all=sales",
        "promoted=if(promo = 1, sales, 0)",
        "--medians",
        "usual=sales",
    ]
    aggregates = {"all": Sum("sales"), "promoted": Sum("if(promo = 1, sales, 0)")}
    assert build_job_arguments(build_parser().parse_args(argv)) == {
        "by": ["state"],
        "figures": {**aggregates, "usual": Median("sales")},
        "cut": ByRows(),
    }


def test_parses_window_partition_key_and_frame_bound():
    argv = ["custom_window_features", "data", "--key", "state", "--preceding", "30"]
    assert build_job_arguments(build_parser().parse_args(argv)) == {
        "key": "state",
        "preceding": 30,
    }


def test_parameters_without_a_default_are_required(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["merge_delivery", "data", "--workspace", "work"])
    assert "required: --delivery" in capsys.readouterr().err


def test_job_prints_and_saves_result(spark, awkward_dir, tmp_path, capsys):
    slice_options = ["--stores", "2", "--after", "2013-12-30", "--before", "2014-01-02"]
    main(["store_series_slice", awkward_dir, *slice_options, "--save", str(tmp_path)])
    assert "2013-12-31" in capsys.readouterr().out
    saved = (
        spark.read.parquet(f"{tmp_path}/current").select("place", "sale_date").collect()
    )
    assert dict(saved) == {1: date(2013, 12, 31), 2: date(2014, 1, 1)}
