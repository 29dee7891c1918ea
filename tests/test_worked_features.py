"""Feature and data quality tests on three synthetic stores, with hand-calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.support import assert_same_rows, list_scratch_tables
from tests.test_worked_examples import NEW_YEAR, write_input_tables
from tillcast.plans import (
    features,
    incremental,
    inspection,
    outliers,
    quality,
    sales,
    series,
    stores,
)

CHRISTMAS = date(2014, 12, 25)
SATURDAY, SUNDAY, WEDNESDAY = (date(2015, 6, day) for day in (13, 14, 17))
AUGUST = date(2015, 8, 1)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write input tables for three stores.

    Store 1 has two Sunday records and a late Wednesday record. Store 2 has one record
    and store 3 has none.
    """
    columns = (
        "store sale_date day_of_week promo state_holiday school_holiday sales customers"
    )
    rows = [
        (1, SATURDAY, 6, 1, "0", 0, 100, 10),
        (1, SUNDAY, 7, 0, "0", 1, 0, 0),
        (1, SUNDAY, 7, 0, "0", 1, 300, 20),
        (1, WEDNESDAY, 3, 0, "0", 0, 400, None),
        (2, CHRISTMAS, 4, 0, "c", None, 200, 30),
    ]
    records = [dict(zip(columns.split(), row)) for row in rows]
    return write_input_tables(
        tmp_path_factory.mktemp("three_stores"),
        [
            {
                **record,
                "received_at": datetime.fromordinal(record["sale_date"].toordinal()),
            }
            for record in records
        ],
        future_days=[(9, 1, 6, AUGUST, 1, 0, "0", 0)],
        stores=[
            (1, "b", "a", 100.0, 7, 2015, 1, 1, 2015, "Jan,Apr,Jul,Oct"),
            (2, "a", "a", 300.0, 7, 2015, 0, None, None, ""),
            (3, "b", "a", math.nan, None, 2009, 0, None, None, ""),
        ],
        store_states=[(1, "N")],
        weather_days=[("N", SUNDAY, 21.0, math.nan)] * 2 + [("S", SATURDAY, 30.0, 1.0)],
    )


# Maps each job to the columns to compare (empty means all) and the expected rows.
EXPECTED = {
    quality.missing_report: (
        "",
        [
            ("store_days", "customers", 1, 5),
            ("store_days", "school_holiday", 1, 5),
            ("stores", "competition_distance", 1, 3),
            ("stores", "competition_open_since_month", 1, 3),
            ("stores", "promo2_since_week", 2, 3),
            ("stores", "promo2_since_year", 2, 3),
        ],
    ),
    quality.date_coverage: (
        "",
        [
            ("store_days", CHRISTMAS, WEDNESDAY, 4, 5, 1.25),
            ("future_days", AUGUST, AUGUST, 1, 1, 1.0),
        ],
    ),
    quality.store_day_gaps: (
        "",
        [
            (1, SATURDAY, WEDNESDAY, 3, 1, 2, 1, 2),
            (2, CHRISTMAS, CHRISTMAS, 1, 0, 0, 0, 0),
        ],
    ),
    quality.history_spot_checks: ("", [(5, 1, 1, 1, 1, 250.0)]),
    sales.sales_customers_correlation: (
        "",
        [
            ("sales", "sales", 5, 1.0),
            ("sales", "customers", 4, 0.8),
            ("customers", "sales", 4, 0.8),
            ("customers", "customers", 4, 1.0),
        ],
    ),
    stores.store_value_counts: (
        "column_name column_value share",
        [
            *[
                ("store_type", "a", 1 / 3),
                ("store_type", "b", 2 / 3),
                ("assortment", "a", 1.0),
            ],
            *[("promo2", "0", 2 / 3), ("promo2", "1", 1 / 3)],
            *[
                ("promo_interval", "", 2 / 3),
                ("promo_interval", "Jan,Apr,Jul,Oct", 1 / 3),
            ],
        ],
    ),
    stores.store_ages: (
        "",
        [
            (1, "2015-7", 1, date(2015, 1, 5), 208 / 30),
            (2, "2015-7", 1, date(2100, 1, 4), None),
            (3, "2009-0", None, date(2100, 1, 4), None),
        ],
    ),
    stores.top_competitor_openings: ("", [(1, "2015-7", 2), (2, "2009-0", 1)]),
    features.store_features: (
        "store store_type assortment competition_distance competition_open_since promo2_weeks",
        [(1, 1, 0, 4, 31, 1), (2, 0, 0, 5, 31, -1), (3, 1, 0, None, None, -1)],
    ),
    features.category_dictionary: (
        "",
        [
            *[
                ("store_type", 0, "a", 1),
                ("store_type", 1, "b", 2),
                ("assortment", 0, "a", 3),
            ],
            *[("school_holiday", 0, "0", 3), ("school_holiday", 1, "1", 2)],
            ("school_holiday", -1, None, 1),
        ],
    ),
    features.sales_features: (
        "split id date_int week_of_year is_saturday is_sunday soon_christmas was_christmas",
        [
            ("train", 1, 20150613, 24, 1, 0, 0, 0),
            ("train", 2, 20150614, 24, 0, 1, 0, 0),
            ("train", 3, 20150614, 24, 0, 1, 0, 0),
            ("validation", 4, 20150617, 25, 0, 0, 0, 0),
            ("train", 5, 20141225, 52, 0, 0, 1, 1),
            ("test", 9, 20150801, 31, 1, 0, 0, 0),
        ],
    ),
    features.store_medians: (
        "store avg_sales avg_customers avg_week_sales last_day_sales avg_promo_sales",
        [(1, 200.0, 10.0, 100.0, 150.0, 100.0), (2, 200.0, 30.0, None, None, None)],
    ),
    features.holiday_windows: (
        "",
        [
            *[(1, SATURDAY, False, 0, 1), (1, SUNDAY, True, 1, 1)],
            *[(1, WEDNESDAY, False, 1, 0), (1, AUGUST, False, 1, 0)],
            (2, CHRISTMAS, True, 1, 1),
        ],
    ),
    features.join_weather: (
        "id state_code max_temperature_c precipitation_mm",
        [
            *[(row_id, "N", 21.0, None) for row_id in (2, 3)],
            *[(row_id, "N", None, None) for row_id in (1, 4, 9)],
            (5, None, None, None),
        ],
    ),
    outliers.top_outlier_stores: ("", [(1, 1, 1, 1)]),
    outliers.repaired_monthly_means: (
        "",
        [(6, 4, 1, 200.0, 275.0, 0, 0), (12, 1, 0, 200.0, 200.0, 0, 0)],
    ),
    series.rolling_median: (
        "id rolling_sales rolling_customers",
        [
            *[(1, 100.0, 10.0), (2, 50.0, 5.0), (3, 100.0, 10.0)],
            *[(4, 200.0, 10.0), (9, 200.0, 10.0), (5, 200.0, 30.0)],
        ],
    ),
    features.feature_cache_reload: (
        "",
        [
            ("train", 4, 2, 4, CHRISTMAS, SUNDAY, 58, 44, True),
            ("validation", 1, 1, 1, WEDNESDAY, WEDNESDAY, 58, 44, True),
            ("test", 1, 1, 0, AUGUST, AUGUST, 58, 44, True),
        ],
    ),
    incremental.incremental_store_ratios: (
        "",
        [(1, 4, 1, 800 / 30, 3 / 8, 1 / 8, 1 / 8), (2, 1, 0, 200 / 30, 0.0, 0.0, 0.0)],
    ),
}


@pytest.mark.parametrize("job", EXPECTED)
def test_jobs_match_expected_rows(spark, data_dir, job):
    columns, expected = EXPECTED[job]
    assert_same_rows(
        job(spark, data_dir).select(columns.split() or "*").collect(), expected
    )


def test_histogram_bins_are_centered_on_constant_value(spark, data_dir):
    assert_same_rows(
        stores.store_histograms(spark, data_dir, bins=2).collect(),
        [
            ("competition_distance", 1, 100.0, 200.0, 1),
            ("competition_distance", 2, 200.0, 300.0, 1),
            ("competition_open_months", 1, 0.5, 1.0, 0),
            ("competition_open_months", 2, 1.0, 1.5, 2),
            ("promo2_days", 1, 207.5, 208.0, 0),
            ("promo2_days", 2, 208.0, 208.5, 1),
        ],
    )


def test_closure_events_require_six_days_and_exclude_last_run(spark, tmp_path):
    is_open = [*[0] * 6, 1, *[0] * 5, 1, *[0] * 7]
    records = [
        {"sale_date": NEW_YEAR + timedelta(n), "is_open": x}
        for n, x in enumerate(is_open)
    ]
    events_df = series.event_runs(
        spark, write_input_tables(tmp_path, records + records[:2])
    )
    assert events_df.collect() == [(1, "closure", NEW_YEAR, date(2015, 1, 6), 6)]


def test_input_histograms_cover_all_splits_and_clean_up_build_tables(
    spark, data_dir, tmp_path
):
    tables_before = list_scratch_tables(spark)
    histogram_df = inspection.input_histograms(
        spark, data_dir, tmp_path, columns=["day_of_week"], bins=2
    )
    expected = [("day_of_week", 1, 3.0, 5.0, 2), ("day_of_week", 2, 5.0, 7.0, 4)]
    assert_same_rows(histogram_df.collect(), expected)
    # Only the scratch table holding the histogram's value counts remains.
    assert len(list_scratch_tables(spark) - tables_before) == 1


def test_outlier_counts_detect_single_outlier_in_ten_rows(spark, tmp_path):
    # The z-score threshold is 2.29. One differing value in ten has z = 2.85; two have z = 1.90.
    overrides_by_store = {
        1: [{"promo": 1}, {}],
        2: [{"promo": 1}, {"day_of_week": 3}],
        3: [{"promo": 1}, {"promo": 1}],
        4: [{"promo": 1, "sale_date": WEDNESDAY}, {}],
    }
    records = [
        {"store": store, "day_of_week": 4, "promo": 0, "sales": 100, **overrides}
        for store, store_overrides in overrides_by_store.items()
        for overrides in [*store_overrides, *[{}] * 8]
    ]
    data_dir = write_input_tables(tmp_path, records)
    outlier_counts = outliers.outlier_census(spark, data_dir).collect()
    assert_same_rows(
        outlier_counts, [(1, "promo", 1), (2, "promo", 1), (2, "day_of_week", 1)]
    )
    summary = outliers.outlier_summary(spark, data_dir).collect()
    assert_same_rows(summary, [("promo", 2, 2, 3), ("day_of_week", 1, 1, 3)])
