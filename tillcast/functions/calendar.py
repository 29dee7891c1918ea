"""Column expressions for date parts and holiday flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.numbers import equals_flag

SATURDAY, SUNDAY = 6, 7

# State holiday codes: public holiday, Easter and Christmas.
STATE_HOLIDAYS = ("a", "b", "c")
NO_STATE_HOLIDAY = "0"


def date_to_int(date_col: Column) -> Column:
    """Convert a date to a yyyymmdd integer."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def int_to_date(date_int: Column) -> Column:
    """Parse a yyyymmdd integer as a date, returning null if it is invalid."""
    return F.try_to_date(F.format_string("%08d", date_int), "yyyyMMdd")


def annual_flag(date_col: Column, month: int, start_day: int, end_day: int) -> Column:
    """Return 1 for dates from ``start_day`` through ``end_day`` of ``month`` in any year, else 0."""
    return (
        (F.month(date_col) == month)
        & F.dayofmonth(date_col).between(start_day, end_day)
    ).cast("int")


def is_holiday(state_holiday: Column, school_holiday: Column) -> Column:
    """Return whether a row is a school holiday or has a known state holiday code; never null."""
    return F.coalesce(
        (school_holiday == 1) | state_holiday.isin(*STATE_HOLIDAYS), F.lit(False)
    )


def calendar_columns(date_col: Column, day_of_week: Column) -> dict[str, Column]:
    """Return the calendar feature expressions, using the ISO week and the calendar year."""
    return {
        "week_of_year": F.weekofyear(date_col),
        "month_of_year": F.month(date_col),
        "calendar_year": F.year(date_col),
        "day_of_month": F.dayofmonth(date_col),
        "day_of_year": F.dayofyear(date_col),
        "is_saturday": equals_flag(day_of_week, SATURDAY),
        "is_sunday": equals_flag(day_of_week, SUNDAY),
        "soon_christmas": annual_flag(date_col, 12, 20, 25),
        "was_christmas": annual_flag(date_col, 12, 25, 30),
    }


def monday_of_week(year: Column, week: Column) -> Column:
    """Return the Monday of the given week, where week 1 begins on the year's first Sunday.

    The result is null unless the year is 1600 to 9998 and the week is 0 to 53.
    """
    is_valid = year.between(1600, 9998) & week.between(0, 53)
    year = F.when(is_valid, year)
    week = F.when(is_valid, week)
    first_sunday = F.next_day(F.make_date(year - 1, F.lit(12), F.lit(31)), "Sunday")
    return F.date_add(first_sunday, 7 * (week - 1) + 1)
