"""Test that forecasting jobs clean up every scratch table except their result."""

from tests.support import list_scratch_tables
from tillcast.models.budgets import QUICK_BUDGET, override_budget
from tillcast.plans import forecasting
from tillcast.sources.tables import read_table

STUMP_BUDGET = override_budget(
    QUICK_BUDGET, {"member": {"max_round": 1, "max_depth": 1}, "seeds": [1, 2]}
)


def test_ensemble_forecast_cleans_up_member_predictions(spark, sample_dir):
    tables_before = list_scratch_tables(spark)
    forecast_df = forecasting.ensemble_forecast(spark, sample_dir, budget=STUMP_BUDGET)
    assert len(list_scratch_tables(spark) - tables_before) == 1
    n_days = read_table(spark, sample_dir, "future_days").count()
    assert [row.n_members for row in forecast_df.collect()] == [2] * n_days


def test_ensemble_size_evaluation_retains_only_scores(spark, sample_dir):
    tables_before = list_scratch_tables(spark)
    scores_df = forecasting.evaluate_ensemble_sizes(
        spark, sample_dir, budget=STUMP_BUDGET
    )
    assert len(list_scratch_tables(spark) - tables_before) == 1
    assert sorted(row.n_top for row in scores_df.collect()) == [1, 2]


def test_revised_plan_retains_only_forecast(spark, sample_dir):
    plan_df = read_table(spark, sample_dir, "future_days")
    tables_before = list_scratch_tables(spark)
    forecast_df = forecasting.forecast_revised_plan(
        spark, sample_dir, plan_df, budget=STUMP_BUDGET
    )
    assert len(list_scratch_tables(spark) - tables_before) == 1
    changes = [
        (row.inputs_changed, row.new_sales - row.old_sales)
        for row in forecast_df.collect()
    ]
    assert changes == [(False, 0)] * plan_df.count()
