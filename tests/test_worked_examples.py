"""Job tests on small synthetic tables with hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, write_tables
from tillcast.plans import quality, sales, scoring, series, stores
from tillcast.sources.tables import SCHEMAS

NEW_YEAR = date(2015, 1, 1)


def write_input_tables(data_dir, records, **tables):
    """Write the input tables, defaulting each sales record to store 1, open, on New Year's Day."""
    defaults = {"store": 1, "sale_date": NEW_YEAR, "is_open": 1}
    rows = [
        {"row_id": row_id, **defaults, **record}
        for row_id, record in enumerate(records, 1)
    ]
    return write_tables(
        data_dir, {**dict.fromkeys(SCHEMAS, []), "store_days": rows, **tables}
    )


@pytest.fixture(scope="module")
def runs_dir(tmp_path_factory):
    """Write sales of 100, 200 and 0. On nonzero sales, runs 1-3 are 20% high, 10% low and exact."""

    def make_run(seed, score, train_score, n_trees):
        return (
            "s",
            seed,
            datetime(2014, 7, 1),
            score,
            train_score,
            "boosted",
            "{}",
            n_trees,
            99,
        )

    forecasts = {1: (120, 240, 7), 2: (90, 180, 7), 3: (100, 200, 7)}
    predictions = [
        (row_id, "s", seed, math.log1p(value + 1e-10))
        for seed, values in forecasts.items()
        for row_id, value in enumerate(values, 1)
    ]
    runs = [
        make_run(1, 0.2, 0.1, 4),
        make_run(2, 0.1, 0.3, 9),
        make_run(3, 1.5, 0.1, 5),
        make_run(4, None, 0.1, 5),
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("runs"),
        [{"sales": 100}, {"sales": 200, "store": 2}, {"sales": 0, "store": 2}],
        model_runs=[*runs, runs[0], make_run(5, 0.2, 0.2, 5)],
        run_predictions=[*predictions, predictions[0], (1, "s", 5, 41.0)],
        holdout_rows=[(1, "private"), (2, "public"), (3, "public")],
    )


def test_runs_are_ranked_by_private_error_and_weighted_by_validation_error(
    spark, runs_dir
):
    assert_same_rows(
        scoring.top_models(spark, runs_dir).drop("suite").collect(),
        [(1, 3, 0.0, 1.5, 5, None), (2, 2, 0.1, 0.1, 9, 0.1), (3, 1, 0.2, 0.2, 4, 0.2)],
    )


def test_blends_are_weighted_geometric_means(spark, runs_dir):
    # 91 ** (1/3) * 121 ** (2/3) - 1 is 109.04, and 181 ** (1/3) * 241 ** (2/3) - 1 is 218.06.
    assert_same_rows(
        scoring.blend_size_trials(spark, runs_dir).drop("suite").collect(),
        [
            (1, "s-ensemble-top-1", 0, 0, None, None),
            (2, "s-ensemble-top-2", 2, 1, 0.1 / math.sqrt(2), 0.1),
            (3, "s-ensemble-top-3", 2, 1, 0.09 / math.sqrt(2), 0.09),
        ],
    )


def test_best_correction_factor_removes_bias(spark, runs_dir):
    runs = sorted(scoring.best_correction_factor(spark, runs_dir).collect())
    assert [run.best_factor for run in runs] == pytest.approx([1 / 1.2, 1 / 0.9, 1])
    assert [run.error_best for run in runs] == pytest.approx([0, 0, 0], abs=1e-7)
    expected_errors = [
        abs(1 - 0.985 * ratio) * math.sqrt(2 / 3) for ratio in (1.2, 0.9, 1)
    ]
    assert [run.error_corrected for run in runs] == pytest.approx(expected_errors)


def test_best_correction_factor_minimizes_error(spark, tmp_path):
    predictions = [(row_id, "s", 1, math.log1p(100)) for row_id in (1, 2)]
    data_dir = write_input_tables(
        tmp_path, [{"sales": 100}, {"sales": 50}], run_predictions=predictions
    )
    run = scoring.best_correction_factor(spark, data_dir).first()
    assert (run.best_factor, run.error_best) == pytest.approx((0.6, math.sqrt(0.1)))
    for factor in (0.59, 0.61):
        assert math.hypot(1 - factor, 1 - 2 * factor) / math.sqrt(2) > run.error_best


def test_zero_sales_days_count_toward_store_error_but_not_bias(spark, runs_dir):
    errors_df = scoring.store_forecast_errors(spark, runs_dir).where("random_state = 2")
    assert_same_rows(
        errors_df.collect(),
        [("s", 2, 1, 1, 0.1, -0.1), ("s", 2, 2, 2, 0.1 / math.sqrt(2), -0.1)],
    )


def test_pooled_store_errors_match_run_error(spark, sample_dir):
    pooled_error = F.sqrt(F.sum(F.pow("error", 2) * F.col("n_rows")) / F.sum("n_rows"))
    errors_by_run = scoring.store_forecast_errors(spark, sample_dir).groupBy(
        "suite", "random_state"
    )
    expected_df = scoring.prediction_errors(spark, sample_dir)[
        "suite", "random_state", "error_sales"
    ]
    assert_same_rows(errors_by_run.agg(pooled_error).collect(), expected_df.collect())


def test_penalized_rank_uses_max_of_train_and_validation_error(spark, runs_dir):
    ranks_df = scoring.penalized_model_rank(spark, runs_dir)[
        "place", "random_state", "summary"
    ]
    assert_same_rows(
        ranks_df.collect(), [(1, 1, 0.2), (2, 5, 0.2), (3, 2, 0.3), (4, 3, 1.5)]
    )


def test_box_plot_whisker_includes_value_on_iqr_fence(spark, tmp_path):
    # Q1 is 20 and Q3 is 40, so the 1.5 * IQR fences are -10 and 70.
    values = [-11, 10, 20, 25, 30, 35, 40, 70, 71, None]
    data_dir = write_input_tables(
        tmp_path, [{"sales": value, "day_of_week": 4} for value in values]
    )
    assert_same_rows(
        sales.sales_box_stats(spark, data_dir).collect(),
        [("day_of_week", "4", 9, 20.0, 30.0, 40.0, 10, 70, 1, 1)],
    )


def test_seasonal_index_normalizes_for_store_size(spark, tmp_path):
    amounts = [
        (1, 1, 50),
        (1, 2, 150),
        (1, 2, 0),
        (2, 1, 1000),
        (2, 1, 1000),
        (2, 2, 4000),
    ]
    records = [
        {"store": s, "sale_date": date(2015, m, 9), "sales": x} for s, m, x in amounts
    ]
    index_df = sales.seasonal_index(spark, write_input_tables(tmp_path, records))
    assert_same_rows(index_df.collect(), [(2015, 1, 3, 50.0), (2015, 2, 2, 175.0)])


def test_seasonal_index_weighted_mean_is_100(spark, sample_dir):
    weighted_mean = F.sum(F.col("relative_sales") * F.col("n_rows")) / F.sum("n_rows")
    assert sales.seasonal_index(spark, sample_dir).agg(weighted_mean).first()[
        0
    ] == pytest.approx(100)


def test_weather_correlation_uses_relative_sales(spark, tmp_path):
    days = [NEW_YEAR + timedelta(n) for n in range(3)]
    weather = [
        ("N", day, temperature, 0.0) for day, temperature in zip(days, (1.0, 3.0, 2.0))
    ]
    records = [
        {"store": store, "sale_date": day, "sales": scale * n}
        for store, scale in ((1, 10), (2, 700))
        for n, day in enumerate(days, 1)
    ]
    data_dir = write_input_tables(
        tmp_path,
        records,
        store_states=[(1, "N"), (2, "N")],
        weather_days=[*weather, weather[0]],
    )
    assert_same_rows(
        sales.sales_by_weather(spark, data_dir).collect(),
        [("N", "max_temperature_c", 6, 0.5), ("N", "precipitation_mm", 6, None)],
    )


def test_sales_around_closure_are_normalized_by_store_mean(spark, tmp_path):
    # A store's last run of closed days is ignored, so add a later one to make the six-day run count.
    amounts = [100, 150, 0, 0, 0, 0, 0, 0, 50, 0]
    records = [
        {
            "sale_date": NEW_YEAR + timedelta(n),
            "sales": amount,
            "is_open": int(amount > 0),
        }
        for n, amount in enumerate(amounts)
    ]
    assert_same_rows(
        series.sales_around_events(
            spark, write_input_tables(tmp_path, records)
        ).collect(),
        [("closure", -2, 1, 100.0), ("closure", -1, 1, 150.0), ("closure", 1, 1, 50.0)],
    )


def test_density_bins_start_at_powers_of_ten(spark, tmp_path):
    pairs = [(10, 100), (99, 999), (100, 1000), (0, 50), (5, 0)]
    data_dir = write_input_tables(
        tmp_path, [{"customers": c, "sales": s} for c, s in pairs]
    )
    density_df = sales.sales_customers_density(spark, data_dir, bins=1)
    assert_same_rows(density_df.collect(), [(10.0, 100.0, 2), (100.0, 1000.0, 1)])


@pytest.fixture(scope="module")
def six_days_dir(tmp_path_factory):
    """Write January and March sales for store 1, and one date for store 2 (not in ``stores``)."""
    columns = "store sale_date day_of_week is_open promo state_holiday school_holiday sales customers"
    march = date(2015, 3, 1)
    rows = [
        (1, NEW_YEAR, 4, 1, 1, "a", 1, 100, 10),
        (1, NEW_YEAR, 4, 1, 1, "a", 1, 300, 10),
        (1, march, 7, None, 0, "0", 0, 200, 0),
        (2, march, 7, 1, 0, "0", 0, 0, 5),
        (2, march, 7, 1, None, "0", 0, 0, None),
        (2, march, 7, 0, 0, None, None, 400, 50),
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("six_days"),
        [dict(zip(columns.split(), row)) for row in rows],
        future_days=[(1, 1, 6, date(2015, 8, 1), 1, 0, "0", 1)],
        stores=[(1, "a", "c", 250.0), (9, "b", "c", 10.0)],
    )


JANUARY = date(2015, 1, 31)
FEBRUARY = date(2015, 2, 28)
MARCH = date(2015, 3, 31)
SIX_DAYS_EXPECTED = {
    quality.flag_rates: [
        ("store_days", 6, 4 / 6, 2 / 6, 3 / 6, 3 / 6),
        ("future_days", 1, 1.0, 0.0, 0.0, 1.0),
    ],
    quality.key_coverage: [
        ("store_days", 2, 1, 3, False),
        ("future_days", 1, 0, 0, True),
    ],
    quality.zero_sales_audit: [
        ("rows", "all", 2),
        ("stores", "all", 1),
        ("most_in_one_store", "all", 2),
        ("promo", "0", 1),
        ("state_holiday", "0", 2),
        ("school_holiday", "0", 2),
    ],
    sales.open_share_by_weekday: [(4, 1, 2, 1.0), (7, 0, 1, 0.25), (7, 1, 2, 0.5)],
    sales.sales_by_holiday_and_promo: [("a", 1, 1, 2, 400), ("0", 0, 0, 2, 200)],
    sales.sales_per_customer_by_promo: [(0, 2, (0 + 8) / 2), (1, 2, (10 + 30) / 2)],
    sales.monthly_totals: [
        (JANUARY, 2, 400, 20),
        (FEBRUARY, 0, 0, 0),
        (MARCH, 2, 600, 50),
    ],
    sales.monthly_totals_by_segment: [
        (*segment, *month)
        for segment in (("store_type", "a"), ("assortment", "c"))
        for month in ((JANUARY, 2, 400), (FEBRUARY, 0, 0), (MARCH, 1, 200))
    ],
    stores.store_sales_and_distance: [(1, 3, 200.0, 250.0), (2, 1, 400.0, None)],
}


@pytest.mark.parametrize("job", SIX_DAYS_EXPECTED)
def test_reports_match_expected_rows(spark, six_days_dir, job):
    assert_same_rows(job(spark, six_days_dir).collect(), SIX_DAYS_EXPECTED[job])


def test_histogram_bins_are_half_open_except_last(spark, six_days_dir):
    assert_same_rows(
        sales.sales_histograms(spark, six_days_dir, bins=2).collect(),
        [
            *[("sales", 1, 0.0, 200.0, 3), ("sales", 2, 200.0, 400.0, 3)],
            *[("customers", 1, 0.0, 25.0, 4), ("customers", 2, 25.0, 50.0, 1)],
            *[("open_sales", 1, 0.0, 150.0, 3), ("open_sales", 2, 150.0, 300.0, 1)],
            *[("open_customers", 1, 5.0, 7.5, 1), ("open_customers", 2, 7.5, 10.0, 2)],
        ],
    )
