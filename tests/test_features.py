"""Test column functions, feature transformations and their settings with worked examples."""

import math
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import frame
from tillcast.features import events, holidays
from tillcast.features.panel import split_history
from tillcast.features.repair import repair_history
from tillcast.features.stores import with_campaign_weight
from tillcast.functions import calendar, metrics, stores
from tillcast.models.blending import member_weight, weighted_mean
from tillcast.operators.skew import HotKeys
from tillcast.settings import DEFAULT_SETTINGS
from tillcast.sources.tables import SCHEMAS

AS_OF = DEFAULT_SETTINGS.as_of


def column(df, name, order_by="sale_date"):
    return [row[name] for row in df.orderBy(order_by).collect()]


def test_calendar_around_christmas(spark):
    rows = [(date(2013, 12, day), None) for day in (19, 20, 25, 30, 31)]
    df = frame(spark, "sale_date DATE, weekday INT", rows)
    df = df.withColumns(calendar.calendar_columns(F.col("sale_date"), F.col("weekday")))
    assert column(df, "soon_christmas") == [0, 1, 1, 0, 0]
    assert column(df, "was_christmas") == [0, 0, 1, 1, 0]
    assert column(df, "week_of_year") == [51, 51, 52, 1, 1]
    assert set(column(df, "calendar_year")) == {2013}
    assert set(column(df, "is_sunday")) == {0}


def test_date_to_int_round_trip(spark):
    date_int = calendar.date_to_int(F.lit(date(2014, 2, 3)))
    columns = [
        date_int,
        calendar.int_to_date(date_int),
        calendar.int_to_date(F.lit(20140230)),
    ]
    assert tuple(spark.range(1).select(*columns).first()) == (
        20140203,
        date(2014, 2, 3),
        None,
    )


def test_store_ages_and_campaign_weights(spark):
    store = (1, "a", "a", 1270.0, 9, 2008, 1, 13, 2010, "Mar,Jun,Sept,Dec")
    stores_df = frame(spark, SCHEMAS["stores"], [store])
    features_df = stores_df.select(
        stores.competitor_age_days(AS_OF),
        stores.competitor_distance_bucket(),
        stores.campaign_weeks(AS_OF),
        stores.campaign_start(),
        stores.campaign_age_days(AS_OF),
    )
    assert tuple(features_df.first()) == (2525, 7, 273, date(2010, 3, 29), 1951)

    months = F.explode(F.lit([date(2014, month, 1) for month in (2, 9, 10, 11)]))
    days_df = stores_df.select(months, stores.campaign_restart_mask(AS_OF)).toDF(
        "sale_date", "restarts"
    )
    weights = column(
        with_campaign_weight(days_df, DEFAULT_SETTINGS), "months_since_promo2"
    )
    assert weights == pytest.approx([0, 0.160623, 0.160623, 0.133853], abs=1e-6)
    truncate_settings = replace(DEFAULT_SETTINGS, truncate_cycle_weight=True)
    assert (
        column(with_campaign_weight(days_df, truncate_settings), "months_since_promo2")
        == [0] * 4
    )


def test_zero_sales_days_count_in_metrics_with_zero_error(spark):
    predictions_df = frame(
        spark, "y DOUBLE, p DOUBLE", [(100.0, 110.0), (200.0, 180.0), (0.0, 50.0)]
    )
    errors = [metric(F.log1p("y"), F.log1p("p")) for metric in metrics.METRICS.values()]
    assert predictions_df.agg(*errors).first() == pytest.approx(
        [0.016422, 0.08165, 0.081352], abs=1e-6
    )


def test_predictions_are_blended_on_log_scale(spark):
    members = [(math.log1p(1000), 0.1, 100), (math.log1p(2000), 0.2, 400)]
    df = frame(spark, "prediction DOUBLE, score DOUBLE, ntree_limit INT", members)
    blend_df = df.withColumn("weight", member_weight()).agg(
        metrics.from_log_truncated(weighted_mean())
    )
    assert blend_df.first()[0] == 1134


@pytest.fixture
def march(spark):
    closed_days = {*range(1, 6), *range(10, 16), *range(22, 30)}
    rows = [
        (1, date(2014, 3, day), int(day not in closed_days), 0) for day in range(1, 32)
    ]
    return frame(spark, "store BIGINT, sale_date DATE, is_open INT, promo INT", rows)


@pytest.mark.parametrize(
    ("changes", "first_days"),
    [({}, [10]), ({"keep_last_run": True}, [10, 22]), ({"min_event_days": 5}, [1, 10])],
)
def test_event_detection_respects_settings(march, changes, first_days):
    events_df = events.explode_events(
        events.find_events_by_store(march, replace(DEFAULT_SETTINGS, **changes))
    )
    assert [
        start.day for start in column(events_df, "start_date", "start_date")
    ] == first_days


def test_open_days_are_weighted_by_event_proximity(march):
    proximity_df = events.build_proximity_dates(
        events.find_events_by_store(march, DEFAULT_SETTINGS)
    )
    weighted_df = events.weigh_proximity(march.join(proximity_df, "store"))
    weights_before = (
        [0] * 5 + [0.520771044, 0.729079462, 0.947803301, 1.137363961] + [0] * 22
    )
    weights_after = (
        [0] * 15
        + [1.251100357, 1.125990321, 0.900792257, 0.63055458, 0.378332748]
        + [0] * 11
    )
    assert column(weighted_df, "soon_refurbishments") == pytest.approx(weights_before)
    assert column(weighted_df, "was_refurbishments") == pytest.approx(weights_after)


@pytest.mark.parametrize("newest_first", [False, True])
def test_holiday_windows_count_distinct_dates(spark, any_limits, newest_first):
    holiday_flags = [(day, day in (1, 8)) for day in range(1, 10)] + [
        (8, True),
        (8, False),
    ]
    rows = [
        (n, 1, date(2014, 3, day), flag) for n, (day, flag) in enumerate(holiday_flags)
    ]
    df = frame(spark, "id BIGINT, store BIGINT, sale_date DATE, holiday BOOLEAN", rows)
    settings = replace(DEFAULT_SETTINGS, newest_first=newest_first)
    counts_df = holidays.with_holiday_counts(df, settings, HotKeys.find(df, ["store"]))
    expected = [[1] * 11, [1] * 10 + [0]]
    actual = [
        column(counts_df, name) for name in ("holiday_last_week", "holiday_next_week")
    ]
    assert actual == (expected[::-1] if newest_first else expected)


@pytest.mark.parametrize(
    ("history_end", "usual"), [(None, 101), (date(2015, 6, 15), 100.5)]
)
def test_validation_sales_can_be_excluded_from_repair(spark, history_end, usual):
    amounts = [100, 102, 98, 101, 99, 103, 97, 100, 101, 1000, 5000, 0]
    rows = [(n, 1, date(2015, 6, 6 + n), sales) for n, sales in enumerate(amounts)]
    days_df = frame(
        spark, "row_id BIGINT, store BIGINT, sale_date DATE, sales BIGINT", rows
    )
    settings = replace(DEFAULT_SETTINGS, history_end=history_end)
    repaired_df = repair_history(split_history(days_df, settings.cutoff), settings)
    assert column(repaired_df, "sales") == [*amounts[:9], usual, 5000, 0]
