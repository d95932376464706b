"""Small column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    """Accept a column name or a column expression."""
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Turn NaN into NULL, so that comparisons treat it as missing.

    Spark orders NaN above every number, so ``NaN >= 180`` would be true.
    """
    x = col(c)
    return F.when(F.isnan(x), F.lit(None)).otherwise(x)


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` places with ties to even on the scaled binary value.

    ``rint(x * 10^d) / 10^d`` rounds the double as stored, which matches
    NumPy's ``round``; ``bround`` would round the shortest decimal string.
    """
    scale = 10.0**digits
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def pct(num: Column, den: Column) -> Column:
    """100 * num / den as a double, NULL when den is 0."""
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def require_columns(df_columns: list[str], required: tuple[str, ...] | list[str], what: str) -> None:
    """Raise when a required column is absent; checked while building the plan."""
    missing = [c for c in required if c not in df_columns]
    if missing:
        raise ValueError(f"{what}: missing required columns {missing}")


def exact_mean(c: str | Column, scale: int = 10) -> Column:
    """Mean computed in DECIMAL, so that it does not depend on the order in
    which partial sums are combined (a rounded mean then never flips on a tie)."""
    return F.avg(col(c).cast(f"decimal(38,{scale})"))


def round_decimal(c: Column, digits: int) -> Column:
    """Half-even rounding of an exact decimal value, returned as a double."""
    return F.bround(c, digits).cast("double")
