"""Column expressions for exact rounding and guarded arithmetic.

Money and distance arrive as doubles holding two decimals. Means are taken on
the decimal values (an exact sum divided by the count) and rounded half away
from zero, so the result does not depend on summation order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-decimal quantities (dollars, miles) as exact decimals.
AMOUNT_TYPE = "decimal(18,2)"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def amount(c: Column | str) -> Column:
    """A two-decimal double as an exact decimal; NaN and overflow become null."""
    c = col_(c)
    return F.when(is_finite(c), c).try_cast(AMOUNT_TYPE)


def cents(c: Column | str, scale: int = 100) -> Column:
    """A two-decimal double as whole cents (``long``); NaN, infinity and overflow become null.

    Summing cents as longs is exact and stays in generated code, unlike wide
    decimal sums.
    """
    c = col_(c)
    return F.when(is_finite(c), F.round(c * scale)).try_cast("bigint")


# Per-trip ratios are kept as longs in units of 1e-10.
RATIO_UNITS = 10**10
# Below this many cents a numerator times 2 * RATIO_UNITS fits in a long; larger ones are divided as decimals.
RATIO_SAFE_CENTS = 4 * 10**8


def ratio_units(num: str, den: str) -> Column:
    """``num / den`` of two whole-cent columns (by name) as decimal(38,0) in units of 1e-10.

    Rounded half away from zero with exact arithmetic, so sums of these do not
    depend on order. Null when the denominator is not positive.
    """
    u2 = 2 * RATIO_UNITS
    magnitude = f"(abs({num}) * {u2} + {den}) div (2 * {den})"
    small = f"CAST(CASE WHEN {num} < 0 THEN -{magnitude} ELSE {magnitude} END AS decimal(38,0))"
    large = f"CAST(round(CAST({num} AS decimal(19,0)) * {RATIO_UNITS} / CAST({den} AS decimal(19,0)), 0) AS decimal(38,0))"
    return F.expr(f"CASE WHEN {den} > 0 THEN CASE WHEN abs({num}) < {RATIO_SAFE_CENTS} THEN {small} ELSE {large} END END")


def mean_of_units(units: Column, places: int, scale: int) -> Column:
    """Exact mean of a whole-number column divided by ``scale``, rounded half-up, as double."""
    total = F.sum(units).cast("decimal(30,0)")
    n = (F.count(units) * F.lit(scale)).cast("decimal(30,0)")
    return F.round(F.try_divide(total, n), places).cast("double")


def mean_of_cents(cents_col: Column, places: int, scale: int = 100) -> Column:
    """Exact mean of a cents column in units, rounded half-up to ``places``, as double."""
    total = F.sum(cents_col).cast("decimal(20,0)")
    n = (F.count(cents_col) * F.lit(scale)).cast("decimal(22,0)")
    return F.round(F.try_divide(total, n), places).cast("double")


def sum_of_cents(cents_col: Column, scale: int = 100) -> Column:
    """Exact sum of a cents column in units, as double."""
    return (F.sum(cents_col).cast("decimal(20,0)") / F.lit(scale)).cast("double")


def quantize(c: Column | str, places: int = 9) -> Column:
    """A double fixed to ``places`` decimals, for stable comparisons of sums."""
    return F.round(col_(c), places)
