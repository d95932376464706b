"""Business constants, each a parameter with a documented default."""

from __future__ import annotations

import math
from dataclasses import dataclass

# Carrier codes of the four low-cost airlines and their display names.
LOW_COST_CARRIERS: dict[str, str] = {
    "WN": "Southwest Airlines",
    "NK": "Spirit Airlines",
    "F9": "Frontier Airlines",
    "G4": "Allegiant Air",
}

# Delivered (raw) column name -> internal column name.
RAW_TO_INTERNAL: dict[str, str] = {
    "FL_DATE": "flight_date",
    "AIRLINE": "airline_name",
    "AIRLINE_CODE": "airline_code",
    "FL_NUMBER": "flight_number",
    "ORIGIN": "origin",
    "DEST": "destination",
    "ORIGIN_CITY": "origin_city",
    "DEST_CITY": "dest_city",
    "CRS_DEP_TIME": "sched_dep_hhmm",
    "DEP_TIME": "actual_dep_hhmm",
    "DEP_DELAY": "dep_delay_minutes",
    "CRS_ARR_TIME": "sched_arr_hhmm",
    "ARR_TIME": "actual_arr_hhmm",
    "ARR_DELAY": "delay_minutes",
    "CANCELLED": "cancelled",
    "CANCELLATION_CODE": "cancellation_code",
    "DIVERTED": "diverted",
    "DISTANCE": "distance_miles",
    "DELAY_DUE_CARRIER": "delay_carrier",
    "DELAY_DUE_WEATHER": "delay_weather",
    "DELAY_DUE_NAS": "delay_nas",
    "DELAY_DUE_SECURITY": "delay_security",
    "DELAY_DUE_LATE_AIRCRAFT": "delay_late_aircraft",
}

REQUIRED_COLUMNS: tuple[str, ...] = (
    "airline_code",
    "origin",
    "destination",
    "delay_minutes",
    "distance_miles",
)

# Flight key used to recognise the same flight delivered more than once.
FLIGHT_KEY: tuple[str, ...] = (
    "origin",
    "destination",
    "airline_code",
    "flight_date",
    "sched_dep_hhmm",
    "flight_number",
)

# Part-of-day bins on the scheduled departure hour, left-closed.
HOUR_BINS: tuple[tuple[int, int, str], ...] = (
    (0, 6, "madrugada"),
    (6, 12, "manana"),
    (12, 18, "tarde"),
    (18, 24, "noche"),
)

# Holiday periods as (month, first day, last day), inclusive.
HOLIDAY_PERIODS: tuple[tuple[int, int, int], ...] = (
    (12, 20, 31),
    (1, 1, 7),
    (3, 25, 31),
    (4, 1, 10),
    (6, 1, 7),
    (7, 1, 31),
    (8, 1, 31),
    (9, 1, 7),
)

SUMMER_MONTHS: tuple[int, ...] = (6, 7, 8, 9)

# Spanish display names used in the reports.
MONTH_NAMES: tuple[str, ...] = (
    "Ene", "Feb", "Mar", "Abr", "May", "Jun", "Jul", "Ago", "Sep", "Oct", "Nov", "Dic",
)
WEEKDAY_NAMES: tuple[str, ...] = (
    "Lunes", "Martes", "Miercoles", "Jueves", "Viernes", "Sabado", "Domingo",
)

KM_PER_MILE = 1.60934
EARTH_RADIUS_KM = 6371.0
UNKNOWN_AIRCRAFT_TYPE = "DESCONOCIDO"
UNKNOWN_HOUR_BIN = "desconocido"


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds of the cleaning stage."""

    carriers: tuple[str, ...] = tuple(LOW_COST_CARRIERS)
    min_delay: float = -360.0
    max_delay: float = 1440.0
    eligible_minutes: float = 180.0


@dataclass(frozen=True)
class CompensationRules:
    """Statutory payout by distance band and the ticket price assumed per band.

    ``bands`` are half-open ``[low, high)`` kilometre ranges: exactly 1500 km
    pays 400 and exactly 3500 km pays 600.
    """

    bands: tuple[tuple[float, float, int], ...] = (
        (0.0, 1500.0, 250),
        (1500.0, 3500.0, 400),
        (3500.0, math.inf, 600),
    )
    ticket_prices: tuple[tuple[int, float], ...] = ((250, 35.0), (400, 55.0), (600, 90.0))
    default_ticket: float = 35.0
    default_payout: int = 250


@dataclass(frozen=True)
class ClaimCosts:
    """Costs of travelling to claim compensation, and the chance the claim is denied."""

    transport_cost_eur: float = 25.0
    hourly_wage_eur: float = 8.87
    hours_invested: float = 8.0
    p_claim_denied: float = 0.30


@dataclass(frozen=True)
class SplitConfig:
    """Train, validation and test shares and the seed of the stratified fallback."""

    train: float = 0.70
    val: float = 0.15
    test: float = 0.15
    seed: int = 42

    def __post_init__(self) -> None:
        if abs(self.train + self.val + self.test - 1.0) > 1e-9:
            raise ValueError("split ratios must sum to 1")


@dataclass(frozen=True)
class SimulationConfig:
    """Distributions of the Monte Carlo draws of claim value; bounds clip."""

    n_draws: int = 10_000
    seed: int = 42
    p_delay_sd: float = 0.02
    p_denied_low: float = 0.15
    p_denied_high: float = 0.50
    transport_mean: float = 25.0
    transport_sd: float = 5.0
    transport_bounds: tuple[float, float] = (5.0, 60.0)
    hours_mean: float = 8.0
    hours_sd: float = 1.5
    hours_bounds: tuple[float, float] = (4.0, 16.0)
    wage_mean: float = 8.87
    wage_sd: float = 2.0
    wage_bounds: tuple[float, float] = (5.0, 20.0)


@dataclass(frozen=True)
class SensitivityGrid:
    """One-at-a-time sweeps: parameter -> (start, stop, points, display decimals)."""

    sweeps: tuple[tuple[str, float, float, int, int], ...] = (
        ("ticket_price_eur", 10.0, 100.0, 10, 1),
        ("p_delay", 0.01, 0.40, 15, 3),
        ("p_claim_denied", 0.10, 0.70, 10, 2),
    )


@dataclass(frozen=True)
class ModelConfig:
    """Sizes of the four classifiers; defaults follow the published study."""

    seed: int = 42
    logistic_c: float = 1.0
    logistic_max_iter: int = 1000
    forest_trees: int = 300
    forest_depth: int = 10
    forest_min_leaf: int = 20
    boost_rounds: int = 500
    boost_patience: int = 50
    boost_depth: int = 6
    boost_step: float = 0.05
    boost_subsample: float = 0.8
    boost_col_subsample: float = 0.8
    numeric_features: tuple[str, ...] = (
        "hour",
        "day_of_week",
        "month",
        "day_of_year",
        "is_weekend",
        "is_summer",
        "is_holiday_period",
        "distance_km",
        "aircraft_age",
        "airline_delay_rate",
        "origin_delay_rate",
        "dest_delay_rate",
        "route_delay_rate",
    )
    categorical_features: tuple[str, ...] = ("airline_code", "aircraft_type", "departure_hour_bin")


DEFAULT_CLEANING = CleaningRules()
DEFAULT_COMPENSATION = CompensationRules()
DEFAULT_COSTS = ClaimCosts()
DEFAULT_SPLIT = SplitConfig()
DEFAULT_SIMULATION = SimulationConfig()
DEFAULT_SENSITIVITY = SensitivityGrid()
DEFAULT_MODELS = ModelConfig()
