"""Test approximate quantile error bounds and check the pandas example against a reference loop."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_sql
from tillcast.functions.numbers import total
from tillcast.operators.user_functions import ByDay
from tillcast.plans import custom, features, quality, sales


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, quantile, slack):
    values = sorted(value for value in values or [] if value is not None)
    if not values:
        assert estimate is None
        return
    assert bisect_right(values, estimate) / len(values) >= quantile - slack
    assert bisect_left(values, estimate) / len(values) <= quantile + slack


def test_store_median_rank_error_is_within_one_percent(spark, data_dir):
    _, stores = run_sql(
        data_dir,
        """SELECT store, count(*), list(sales), list(customers), list(sales) FILTER (promo = 1),
                  list(customers) FILTER (promo = 1)
           FROM store_days GROUP BY store ORDER BY store""",
    )
    estimates = (
        features.approx_store_medians(spark, data_dir).orderBy("store").collect()
    )
    for row, exact in zip(estimates, stores, strict=True):
        assert row[:2] == exact[:2]
        for estimate, values in zip(row[2:], exact[2:], strict=True):
            assert_near_quantile(estimate, values, 0.5, slack=0.01)


def test_weekday_quartile_rank_error_is_within_one_thousandth(spark, data_dir):
    _, weekdays = run_sql(
        data_dir,
        """SELECT day_of_week, list(sales) FROM store_days
           WHERE sales IS NOT NULL AND day_of_week IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    estimates = sorted(sales.approx_sales_quartiles(spark, data_dir).collect())
    for row, (weekday, values) in zip(estimates, weekdays, strict=True):
        assert row[:4] == (weekday, len(values), min(values), max(values))
        for estimate, quantile in zip(row[4:], (0.25, 0.5, 0.75), strict=True):
            assert_near_quantile(estimate, values, quantile, slack=0.001)


def test_sales_level_is_ewma_of_trading_days(spark, awkward_dir):
    _, daily_rows = run_sql(
        awkward_dir,
        """SELECT store, sale_date, count(*), coalesce(sum(sales), 0), coalesce(sum(customers), 0)
           FROM store_days GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    decay = 0.5 ** (1 / 14)
    sums_by_store = {}
    expected = []
    for row in daily_rows:
        store, amount = row[0], row[3]
        weighted_sum, total_weight = (
            decay * value for value in sums_by_store.get(store, (0, 0))
        )
        if amount > 0:
            weighted_sum = weighted_sum + amount
            total_weight = total_weight + 1
        sums_by_store[store] = weighted_sum, total_weight
        expected.append((*row, weighted_sum / total_weight if total_weight else None))

    def add_level(pdf):
        positive_sales = pdf["sales"].astype(float).where(lambda sales: sales > 0)
        return pdf.assign(level=positive_sales.ewm(halflife=14).mean())

    daily_agg = ByDay(
        {
            "n_rows": F.count("*"),
            "sales": total("sales"),
            "customers": total("customers"),
        }
    )
    schema = "store LONG, sale_date DATE, n_rows LONG, sales LONG, customers LONG, level DOUBLE"
    levels_df = custom.apply_per_store(
        spark, awkward_dir, add_level, daily_agg, schema=schema
    )
    assert_same_rows(levels_df.collect(), expected)
