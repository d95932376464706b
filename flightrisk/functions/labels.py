"""Display names for carriers, months and weekdays, as literal lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import LOW_COST_CARRIERS, MONTH_NAMES, WEEKDAY_NAMES
from .columns import col


def carrier_name(code: str | Column, names: dict[str, str] = LOW_COST_CARRIERS) -> Column:
    """Carrier name for an exact code, NULL for any other code."""
    m = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    return F.try_element_at(m, col(code))


def month_name(month: str | Column) -> Column:
    """Spanish month abbreviation for month 1-12."""
    return F.try_element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), col(month))


def weekday_name(day_of_week: str | Column) -> Column:
    """Spanish weekday name for 0 = Monday to 6 = Sunday."""
    return F.try_element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), col(day_of_week) + 1)
