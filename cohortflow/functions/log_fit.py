"""Recency-weighted logarithmic least-squares fit of cumulative curves, computed from two sums.

A curve y has one point per age 0..T, numbered i = 1..n with n = T + 1. The fit minimises the sum
of ``i**p * (y_i - slope * ln(i) - intercept)**2``. These weights overflow, so all terms are relative
to the last point: ``w = (i / n)**p``, ``u = ln(i / n)`` and ``v = y_i - y_n``.

A cumulative curve is a sum of steps, and a step of height r at age j lowers v by r at the points
1..j. Its contribution to the normal equations therefore follows from the moments

    M_q(j) = sum over i = 1..j of (i / j)**p * ln(i / j)**q        (q = 0, 1, 2),

which depend only on j. A curve can thus be fitted by summing two terms over its revenue rows, in
any order and with map-side aggregation, without materialising its daily points.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, log, split, when


class LogCurve(NamedTuple):
    """``slope * ln(x) + intercept``, represented by its slope and its value ``end`` at x = ``points``."""

    slope: Column
    end: Column
    points: Column

    def at(self, x: Column) -> Column:
        return self.end + self.slope * log(x / self.points)

    @property
    def intercept(self) -> Column:
        return self.at(lit(1))


class LogFit:
    """Builds the fit expressions for curves whose last age is at most ``max_age``."""

    def __init__(self, max_age: int, exponent: int) -> None:
        self._exponent = exponent
        self._tables = [
            _array_literal(moment)
            for moment in zip(*_compute_moments(max_age + 1, exponent))
        ]

    def step_terms(
        self, age: Column, increment: Column, last_age: Column
    ) -> tuple[Column, Column]:
        """Return one step's contributions to sum(w*v) and sum(w*u*v); null outside the ages 1..``last_age``."""
        m0, m1, _ = self._moments_at(age)
        relative_age = age / (last_age + 1)
        weighted_step = -increment.cast("double") * F.pow(relative_age, self._exponent)
        in_range = age.between(1, last_age)
        return when(in_range, weighted_step * m0), when(
            in_range, weighted_step * (m1 + log(relative_age) * m0)
        )

    def solve(
        self, sum_wv: Column, sum_wuv: Column, last_value: Column, last_age: Column
    ) -> LogCurve:
        """Solve the normal equations from the summed step terms. The fit is null for fewer than two points."""
        num_points = when(last_age >= 1, last_age + 1)
        m0, m1, m2 = self._moments_at(num_points)
        determinant = m0 * m2 - m1 * m1
        slope = (m0 * sum_wuv - m1 * sum_wv) / determinant
        offset = (m2 * sum_wv - m1 * sum_wuv) / determinant
        return LogCurve(slope, last_value.cast("double") + offset, num_points)

    def _moments_at(self, num_points: Column) -> list[Column]:
        return [get(table, num_points) for table in self._tables]


def _compute_moments(
    max_points: int, exponent: int
) -> list[tuple[float, float, float]]:
    """Compute (M_0, M_1, M_2) for j = 0..``max_points`` by re-centring the previous moments at each step."""
    moments = [(0.0, 0.0, 0.0), (1.0, 0.0, 0.0)]
    for j in range(2, max_points + 1):
        m0, m1, m2 = moments[-1]
        shift = math.log1p(-1 / j)
        decay = math.exp(exponent * shift)
        moments.append(
            (
                1 + decay * m0,
                decay * (m1 + shift * m0),
                decay * (m2 + shift * (2 * m1 + shift * m0)),
            )
        )
    return moments


def _array_literal(values: tuple[float, ...]) -> Column:
    # Use a single literal that Catalyst constant-folds into an array, instead of one expression per element.
    return split(lit(",".join(map(repr, values))), ",").cast("array<double>")
