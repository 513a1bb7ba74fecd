"""Sums, ratios and rounding.

Money is stored as decimal. Derived amounts, which feed a dozen sums per row, use fixed-point *ticks*
instead: whole hundred-millionths of a dollar, held in a double. Tick sums are exact and order-independent,
at about half the cost of decimals, and a sum beyond 90 million dollars only loses precision in its
sixteenth digit rather than overflowing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, signum, try_divide

from cohortflow.schemas import MONEY

TICKS_PER_DOLLAR = 10**8


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def sum_money(value: Column | str) -> Column:
    """Return :func:`total` cast to the ``MONEY`` type."""
    return total(value).cast(MONEY.simpleString())


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null where the denominator is 0."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def to_ticks(dollars: Column | str) -> Column:
    return rint(as_column(dollars) * float(TICKS_PER_DOLLAR))


def to_dollars(ticks: Column | str) -> Column:
    return as_column(ticks) / TICKS_PER_DOLLAR


def to_rounded_dollars(ticks: Column, scale: int) -> Column:
    """Convert to dollars, rounding half away from zero, first to 6 decimals so floating-point error cannot break a tie."""
    step = TICKS_PER_DOLLAR // 10**scale
    rounding_offset = (step + TICKS_PER_DOLLAR // 10**6) / 2
    return ((ticks + signum(ticks) * rounding_offset) / step).try_cast(
        "bigint"
    ) / 10**scale
