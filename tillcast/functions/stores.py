"""Column expressions for the store master data."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.calendar import monday_of_week
from tillcast.functions.numbers import finite, poisson_probability

# Month abbreviations as spelled in the promo_interval column.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sept",
    "Oct",
    "Nov",
    "Dec",
)

# Campaign weights, indexed by months since the last restart (0 to 6).
CYCLE_WEIGHTS = tuple(poisson_probability(6 - months, 6) for months in range(7))

# Far-future sentinel for campaigns without a start year.
UNPLANNED_YEAR = 2100


def _opening_year_month() -> tuple[Column, Column]:
    return F.col("competition_open_since_year"), F.col("competition_open_since_month")


def opening_label() -> Column:
    """Format the competitor's opening as unpadded ``year-month``, using 0 for a null part."""
    return F.concat_ws(
        "-",
        *[F.coalesce(part, F.lit(0)).cast("string") for part in _opening_year_month()]
    )


def competitor_age_days(as_of: date) -> Column:
    """Return days since the first of the competitor's opening month; null for an invalid date."""
    year, month = _opening_year_month()
    is_valid = year.between(1, 9999) & month.between(1, 12)
    return F.datediff(
        F.lit(as_of), F.make_date(F.when(is_valid, year), month, F.lit(1))
    )


def competitor_age_months(as_of: date) -> Column:
    """Return calendar months since the competitor opened; negative for a future opening."""
    year, month = _opening_year_month()
    return 12 * (as_of.year - year.cast("long")) + as_of.month - month


def competitor_distance_bucket() -> Column:
    """Return floor(ln(1 + floor(metres))), or null for a negative or non-finite distance."""
    distance = finite(F.col("competition_distance"))
    return F.when(distance >= 0, F.log1p(distance - distance % 1)).cast("int")


def campaign_weeks(as_of: date) -> Column:
    """Return 52 times the years since the recurring campaign began, plus its start week.

    Returns -1 if the start year is null.
    """
    year = F.col("promo2_since_year").cast("long")
    weeks = (as_of.year - year) * 52 + F.col("promo2_since_week")
    return F.when(year.isNull(), -1).otherwise(weeks)


def campaign_start() -> Column:
    """Return the Monday of the recurring campaign's start week."""
    year = F.coalesce("promo2_since_year", F.lit(UNPLANNED_YEAR))
    return monday_of_week(year, F.coalesce("promo2_since_week", F.lit(1)))


def campaign_age_days(as_of: date) -> Column:
    """Return days since the recurring campaign began; null unless it began before ``as_of``."""
    days = F.datediff(F.lit(as_of), campaign_start())
    return F.when(days > 0, days)


def campaign_restart_mask(as_of: date) -> Column:
    """Return a bitmask of an active campaign's restart months, with January as the lowest bit.

    The month list is parsed once per store, so only one integer is joined to its daily rows.
    """
    restart_months = F.split("promo_interval", ",")
    mask = sum(
        F.when(F.array_contains(restart_months, name), 1 << index).otherwise(0)
        for index, name in enumerate(MONTH_NAMES)
    )
    is_active = ~F.col("promo2").eqNullSafe(0) & (campaign_weeks(as_of) >= 0)
    return F.when(is_active, mask)


def campaign_weight(restart_mask: Column, month: Column) -> Column:
    """Return the weight of the latest restart in the calendar year to date, or 0 if none."""
    past_restarts = restart_mask % F.call_function("shiftleft", F.lit(1), month)
    last_restart_month = F.length(F.bin(F.nullifzero(past_restarts)))
    return F.coalesce(
        F.get(F.lit(list(CYCLE_WEIGHTS)), month - last_restart_month), F.lit(0.0)
    )
