"""Field definitions for the raw input files, mapping header names to typed columns."""

from tillcast.sources.delimited import Field

# Historical rows have no Id, and future rows have no Sales or Customers.
PANEL_FIELDS = (
    Field("Id", "id", "bigint"),
    Field("Store", "store", "bigint", required=True),
    Field("DayOfWeek", "day_of_week", "int"),
    Field("Date", "sale_date", "date", required=True),
    Field("Sales", "sales", "bigint"),
    Field("Customers", "customers", "bigint"),
    Field("Open", "is_open", "int"),
    Field("Promo", "promo", "int"),
    Field("StateHoliday", "state_holiday", "string"),
    Field("SchoolHoliday", "school_holiday", "int"),
)
STORE_FIELDS = (
    Field("Store", "store", "bigint", required=True),
    Field("StoreType", "store_type", "string"),
    Field("Assortment", "assortment", "string"),
    Field("CompetitionDistance", "competition_distance", "double"),
    Field("CompetitionOpenSinceMonth", "competition_open_since_month", "int"),
    Field("CompetitionOpenSinceYear", "competition_open_since_year", "int"),
    Field("Promo2", "promo2", "int"),
    Field("Promo2SinceWeek", "promo2_since_week", "int"),
    Field("Promo2SinceYear", "promo2_since_year", "int"),
    Field("PromoInterval", "promo_interval", "string"),
)
STATE_FIELDS = (
    Field("Store", "store", "bigint", required=True),
    Field("State", "state_code", "string"),
)
WEATHER_FIELDS = (
    Field("Date", "weather_date", "date", required=True),
    Field("Max_TemperatureC", "max_temperature_c", "double", unbounded=True),
    Field("Precipitationmm", "precipitation_mm", "double", unbounded=True),
)
WEATHER_SEPARATOR = ";"
