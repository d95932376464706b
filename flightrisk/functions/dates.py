"""Flight-date parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import HOLIDAY_PERIODS, SUMMER_MONTHS
from .columns import col


def parse_flight_date(c: str | Column) -> Column:
    """Parse flight-date text into a DATE; anything unreadable gives NULL.

    Accepted forms are ``yyyy-MM-dd``, ``yyyyMMdd`` and ``yyyy-MM-dd HH:mm:ss``
    (date part). Parsing is strict: impossible dates, surrounding spaces,
    single-digit fields and empty text give NULL.
    """
    s = col(c).cast("string")
    return F.coalesce(
        F.try_to_date(s, "yyyy-MM-dd"),
        F.try_to_date(s, "yyyyMMdd"),
        F.to_date(F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss"))),
    )


def parse_iso_date(c: str | Column) -> Column:
    """Strict ``yyyy-MM-dd`` parse, NULL otherwise."""
    return F.try_to_date(col(c).cast("string"), "yyyy-MM-dd")


def day_of_week(d: str | Column) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(col(d))


def is_weekend(d: str | Column) -> Column:
    """1 on Saturday and Sunday, 0 otherwise, 0 for a NULL date."""
    return F.when(F.weekday(col(d)) >= 5, 1).otherwise(0)


def is_summer(d: str | Column, months: tuple[int, ...] = SUMMER_MONTHS) -> Column:
    """1 in the summer months, 0 otherwise, 0 for a NULL date."""
    return F.when(F.month(col(d)).isin(*months), 1).otherwise(0)


def is_holiday_period(
    d: str | Column, periods: tuple[tuple[int, int, int], ...] = HOLIDAY_PERIODS
) -> Column:
    """1 when (month, day) falls in one of the inclusive holiday ranges."""
    m, dom = F.month(col(d)), F.dayofmonth(col(d))
    cond = F.lit(False)
    for month, first, last in periods:
        cond = cond | ((m == month) & dom.between(first, last))
    return F.when(cond, 1).otherwise(0)


def calendar_columns(d: str | Column) -> dict[str, Column]:
    """The calendar attributes and flags added to every clean flight."""
    x = col(d)
    return {
        "day_of_week": day_of_week(x),
        "month": F.month(x),
        "year": F.year(x),
        "day_of_year": F.dayofyear(x),
        "is_weekend": is_weekend(x),
        "is_summer": is_summer(x),
        "is_holiday_period": is_holiday_period(x),
    }
