"""Column names and roles for the feature matrix."""

from tillcast.features.events import PROXIMITY_INPUTS
from tillcast.features.weather import WEATHER_INPUTS

PASSTHROUGH_COLUMNS = (
    "split",
    "id",
    "store",
    "sale_date",
    "date_int",
    "is_open",
    "state_holiday",
    "promo2",
    "promo_interval",
    "outlier",
    "state_code",
)
TARGET = "sales_log"
OUTCOMES = ("sales", "customers")

REPORTED_INPUTS = ("day_of_week", "promo", "school_holiday")
CALENDAR_INPUTS = (
    "week_of_year",
    "month_of_year",
    "calendar_year",
    "day_of_month",
    "day_of_year",
    "is_saturday",
    "is_sunday",
    "soon_christmas",
    "was_christmas",
)
MEDIAN_INPUTS = (
    "avg_sales",
    "avg_customers",
    "avg_year_sales",
    "avg_year_customers",
    "avg_3months_sales",
    "avg_3months_customers",
    "avg_week_sales",
    "avg_week_customers",
    "last_day_sales",
    "last_day_customers",
    "avg_school_holiday_sales",
    "avg_school_holiday_customers",
    "avg_promo_sales",
    "avg_promo_customers",
)
HOLIDAY_INPUTS = ("holiday_last_week", "holiday_next_week")
MASTER_INPUTS = (
    "store_type",
    "assortment",
    "competition_distance",
    "competition_open_since",
    "promo2_weeks",
)
RATIO_INPUTS = (
    "sales_per_customer",
    "ratio_on_school_holiday",
    "ratio_on_promo",
    "ratio_on_saturday",
)

# Input columns, in the order they are passed to the models.
INPUTS = (
    *REPORTED_INPUTS,
    *CALENDAR_INPUTS,
    *MEDIAN_INPUTS,
    *HOLIDAY_INPUTS,
    *MASTER_INPUTS,
    "months_since_promo2",
    *PROXIMITY_INPUTS,
    *RATIO_INPUTS,
    *WEATHER_INPUTS,
)
CONSTANT_PER_STORE = frozenset(MEDIAN_INPUTS + MASTER_INPUTS + RATIO_INPUTS)

ROLES = {
    **dict.fromkeys(PASSTHROUGH_COLUMNS, "carried"),
    TARGET: "target",
    **dict.fromkeys(OUTCOMES, "outcome"),
    **dict.fromkeys(INPUTS, "input"),
}
