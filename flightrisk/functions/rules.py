"""Compensation rules as column expressions: eligibility, payout band, hour bin,
ticket price, expected value and break-even probability."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import (
    DEFAULT_COMPENSATION,
    DEFAULT_COSTS,
    HOUR_BINS,
    KM_PER_MILE,
    ClaimCosts,
    CompensationRules,
)
from .columns import col, nan_to_null, round_half_even


def eligible(delay: str | Column, threshold: float = 180.0) -> Column:
    """1 when the arrival delay is at least ``threshold`` minutes, 0 below, NULL when missing."""
    return (nan_to_null(delay) >= F.lit(threshold)).cast("int")


def departure_hour(hhmm: str | Column) -> Column:
    """Scheduled hour from HHMM: floor(hhmm / 100); 2400 gives 24, not range-checked."""
    return F.floor(col(hhmm).cast("double") / 100).cast("int")


def hour_bin(hour: str | Column, bins: tuple[tuple[int, int, str], ...] = HOUR_BINS) -> Column:
    """Named part of the day for an hour; hours outside the bins give NULL."""
    h = col(hour)
    out = None
    for low, high, name in bins:
        cond = (h >= low) & (h < high)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def miles_to_km(miles: str | Column) -> Column:
    return nan_to_null(miles) * F.lit(KM_PER_MILE)


def compensation_band(
    km: str | Column,
    rules: CompensationRules = DEFAULT_COMPENSATION,
    fail_on_negative: bool = True,
) -> Column:
    """Statutory payout for a distance in km; NULL distance gives NULL.

    A negative distance fails the job when ``fail_on_negative``; otherwise it gives NULL.
    """
    x = nan_to_null(km)
    neg = F.raise_error(F.lit("negative distance_km")) if fail_on_negative else F.lit(None)
    out = F.when(x.isNull(), F.lit(None)).when(x < 0, neg)
    for low, high, payout in rules.bands:
        out = out.when(x < F.lit(high), F.lit(payout)) if high != float("inf") else out.otherwise(F.lit(payout))
    return out.cast("int")


def payout_or_default(km: str | Column, rules: CompensationRules = DEFAULT_COMPENSATION) -> Column:
    """Payout used for pricing a claim: a NULL distance pays the default band."""
    return F.coalesce(compensation_band(km, rules, fail_on_negative=False), F.lit(rules.default_payout))


def ticket_price(payout: str | Column, rules: CompensationRules = DEFAULT_COMPENSATION) -> Column:
    """Assumed ticket price for a payout band, the default price for any other value."""
    price_map = F.create_map(*[x for p, t in rules.ticket_prices for x in (F.lit(p), F.lit(t))])
    return F.coalesce(F.try_element_at(price_map, col(payout)), F.lit(rules.default_ticket)).cast("double")


def total_cost(ticket: Column, transport: Column, wage: Column, hours: Column) -> Column:
    """ticket + transport + wage * hours, in that order of operations."""
    return ticket + transport + wage * hours


def expected_income(p_delay: Column, payout: Column, p_denied: Column) -> Column:
    """p_delay * payout * (1 - p_denied)."""
    return p_delay * payout * (F.lit(1.0) - p_denied)


def breakeven_probability(cost: Column, payout: Column, p_denied: Column) -> Column:
    """Delay probability at which the claim breaks even; +inf when the effective payout is <= 0."""
    effective = payout * (F.lit(1.0) - p_denied)
    return F.when(effective <= 0, F.lit(float("inf"))).otherwise(cost / effective)


def with_cost_defaults(
    transport: Column | None = None,
    wage: Column | None = None,
    hours: Column | None = None,
    p_denied: Column | None = None,
    costs: ClaimCosts = DEFAULT_COSTS,
) -> tuple[Column, Column, Column, Column]:
    """Fill NULL (or NaN) cost inputs with the defaults."""

    def fill(c: Column | None, default: float) -> Column:
        return F.lit(default) if c is None else F.coalesce(nan_to_null(c), F.lit(default))

    return (
        fill(transport, costs.transport_cost_eur),
        fill(wage, costs.hourly_wage_eur),
        fill(hours, costs.hours_invested),
        fill(p_denied, costs.p_claim_denied),
    )


def money(c: Column) -> Column:
    """Round a money amount half-even to cents."""
    return round_half_even(c, 2)
