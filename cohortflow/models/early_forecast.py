"""Forecast a cohort's 90-day revenue from its first week.

The baseline multiplies first-week revenue by the D90/D7 growth ratio of earlier cohorts. For a small
cohort, that mostly amplifies noise. This module uses a credibility model: a cohort of n installs gives its
own first week the weight n / (n + K), and the remainder to its segment's average revenue per install. K is
fitted on the training cohorts, and for large cohorts the forecast approaches the baseline.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, when

from cohortflow.functions.numbers import (
    coalesce_zero,
    safe_divide,
    to_dollars,
    to_ticks,
    total,
)
from cohortflow.operators.cohorts import Cohorts, observed_horizons
from cohortflow.operators.joins import match
from cohortflow.session import materialize

# Candidates for K, the cohort size at which the cohort and segment estimates have equal weight.
_EQUAL_WEIGHT_SIZES = (10, 20, 50, 100, 200, 500, 1000, 2000)
# Pseudo-count of installs used to shrink each segment's ARPU towards the global mean.
_SEGMENT_PRIOR_INSTALLS = 2000


def predict_d90(cohorts: Cohorts, train_before: date) -> DataFrame:
    """Return ``predicted_d90`` and ``baseline_d90`` for cohorts with a full first week, installed on or after ``train_before``."""
    observed = materialize(
        observed_horizons(cohorts, (7, 90)).where(isnotnull("d7_rev")), "first-weeks"
    )
    is_training = (col("install_date") < train_before) & isnotnull("d90_rev")
    agg_exprs = [total("installs").alias("all_installs")]
    agg_exprs += [
        to_dollars(total(to_ticks(name))).alias(f"all_{name}")
        for name in ("d7_rev", "d90_rev")
    ]
    total_installs, total_d7_rev, total_d90_rev = (
        observed.where(is_training).agg(*agg_exprs).first()
    )
    growth_ratio = total_d90_rev / total_d7_rev if total_d7_rev else None
    share_after_day_7 = 1 - total_d7_rev / total_d90_rev if total_d90_rev else 0.0

    segment_keys = [key for key in cohorts.keys if key != "install_date"]
    with_segment_totals = match(
        observed,
        observed.where(is_training).groupBy(*segment_keys).agg(*agg_exprs),
        segment_keys,
    )

    def sum_leave_one_out(name: str) -> Column:
        return coalesce_zero(f"all_{name}") - coalesce_zero(
            when(is_training, col(name))
        )

    segment_arpu = safe_divide(
        sum_leave_one_out("d90_rev")
        + _SEGMENT_PRIOR_INSTALLS * total_d90_rev / max(total_installs, 1),
        sum_leave_one_out("installs") + _SEGMENT_PRIOR_INSTALLS,
    )
    cohort_size = col("installs")
    d7_rev = col("d7_rev")
    cohort_increment = d7_rev * ((growth_ratio or 1) - 1)
    segment_increment = cohort_size * segment_arpu * share_after_day_7

    def forecast(k: int) -> Column:
        increment = (cohort_size * cohort_increment + k * segment_increment) / (
            cohort_size + k
        )
        return d7_rev + greatest(increment, lit(0))

    loss_exprs = [
        total(F.pow(forecast(k) - col("d90_rev"), 2) / cohort_size)
        for k in _EQUAL_WEIGHT_SIZES
    ]
    _, best_k = min(
        zip(
            with_segment_totals.where(is_training).agg(*loss_exprs).first(),
            _EQUAL_WEIGHT_SIZES,
        )
    )
    return with_segment_totals.where(col("install_date") >= train_before).select(
        *cohorts.keys,
        "installs",
        "d7_rev",
        "d90_rev",
        (d7_rev * lit(growth_ratio).cast("double")).alias("baseline_d90"),
        forecast(best_k).alias("predicted_d90"),
    )
