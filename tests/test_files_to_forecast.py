"""Test the pipeline end to end, from CSV input to CSV forecast, on synthetic retail data."""

from datetime import date

import pytest

from tests.awkward_chain import days
from tests.support import read_exported_forecast
from tillcast.models.budgets import QUICK_BUDGET, override_budget
from tillcast.plans.features import feature_matrix
from tillcast.plans.forecasting import single_forecast
from tillcast.plans.importing import import_files

STORES = (1, 2, 3)
HISTORY_DATES = days(date(2013, 1, 1), date(2015, 7, 31))
FUTURE_DATES = days(date(2015, 8, 1), date(2015, 8, 10))
FUTURE_DAYS_BY_ID = dict(
    enumerate([(store, day) for store in STORES for day in FUTURE_DATES], start=1)
)


def promo(day):
    return day.toordinal() % 2


def sales(store, day):
    return 1000 * 3**store * (1 + promo(day))


def format_day_fields(store, day):
    return f"{store},{day.isoweekday()},{day},1,{promo(day)},0,{int(day.day < 5)}"


def write_input_files(directory):
    header = "Store,DayOfWeek,Date,Open,Promo,StateHoliday,SchoolHoliday"
    files = {
        "train.csv": [f"{header},Sales,Customers", "a line that was cut"]
        + [
            f"{format_day_fields(store, day)},{sales(store, day)},90"
            for store in STORES
            for day in HISTORY_DATES
        ],
        "test.csv": [f"Id,{header}"]
        + [
            f"{row_id},{format_day_fields(*key)}"
            for row_id, key in FUTURE_DAYS_BY_ID.items()
        ],
        "store.csv": [
            "Store,CompetitionDistance,CompetitionOpenSinceMonth,CompetitionOpenSinceYear",
            "1,,,",
            *[f"{store},500,4,2010" for store in STORES],
        ],
        "store_states.csv": ["Store,State\r"] + [f"{store},N\r" for store in STORES],
        "weather/N.csv": ["Date;Max_TemperatureC;Precipitationmm"]
        + [f"{day};{day.month};0.5" for day in HISTORY_DATES + FUTURE_DATES],
    }
    (directory / "weather").mkdir(parents=True)
    for name, lines in files.items():
        (directory / name).write_text("\n".join(lines) + "\n")
    return str(directory)


def test_end_to_end_forecast_matches_true_sales(spark, tmp_path):
    data_dir = str(tmp_path / "tables")
    outcomes = import_files(
        spark, data_dir, write_input_files(tmp_path / "files")
    ).collect()
    assert [tuple(row) for row in outcomes if row.outcome != "good"] == [
        ("store_days", "bad_shape", 1)
    ]

    matrix_df = feature_matrix(spark, data_dir, strict=True)
    assert matrix_df.select("split", "id").distinct().count() == len(STORES) * len(
        HISTORY_DATES + FUTURE_DATES
    )

    # Sales depend only on store and promotion, so trees that use every feature fit them exactly.
    all_features_budget = override_budget(QUICK_BUDGET, {"boosted": {"input_share": 1}})
    single_forecast(
        spark, data_dir, budget=all_features_budget, output=tmp_path / "forecast"
    )
    forecast = read_exported_forecast(tmp_path / "forecast" / "current")
    assert forecast == pytest.approx(
        {row_id: sales(*key) for row_id, key in FUTURE_DAYS_BY_ID.items()}, abs=1
    )
