"""Fit install response curves and use them to allocate campaign budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    regr_slope,
    sequence,
    when,
)

from cohortflow.functions.numbers import safe_divide
from cohortflow.operators.joins import match
from cohortflow.operators.spend import filter_acquisition_spend, sum_spend_and_installs
from cohortflow.session import checkpoint

# Outside this range a fitted elasticity does not describe diminishing returns well enough to plan with.
ELASTICITY_BOUNDS = (0.05, 0.95)
# Bounds on a campaign's planned spend, as multiples of its mean spend.
SPEND_LIMITS = (0.5, 2.0)

# Each search pass narrows the range by a factor of 256; five passes reduce it to about 1e-12 of its initial width.
_SEARCH_STEPS = 256
_SEARCH_PASSES = 5
_MAX_BROADCAST_APPS = 100_000


def install_response_curves(spending: DataFrame, min_days: int = 7) -> DataFrame:
    """Fit ``ln(installs) = intercept + elasticity * ln(spend)`` to each campaign's daily totals by least squares."""
    campaign_keys = ["app", "campaign_id"]
    daily_totals = sum_spend_and_installs(
        filter_acquisition_spend(spending).dropna(subset=campaign_keys),
        *campaign_keys,
        "date",
    )
    y, x = log("installs"), log("spend")
    elasticity = when(F.min("installs") == F.max("installs"), 0.0).otherwise(
        regr_slope(y, x)
    )
    fits = (
        daily_totals.where("spend > 0 AND installs > 0")
        .groupBy(*campaign_keys)
        .agg(
            count("*").alias("days"),
            safe_divide(F.sum("spend"), count("*")).alias("mean_spend"),
            F.round(elasticity, 6).alias("elasticity"),
            F.round(avg(y) - elasticity * avg(x), 6).alias("intercept"),
            (F.min("spend") < F.max("spend")).alias("spend_varies"),
        )
    )
    return fits.where((col("days") >= min_days) & col("spend_varies")).drop(
        "spend_varies"
    )


def allocate_budget(curves: DataFrame) -> DataFrame:
    """Allocate each app's daily budget across its campaigns to maximise expected installs.

    At the optimum, all campaigns inside their spend limits have the same marginal return, and total
    spend decreases as that return increases. A grid search finds this value per app by summing spend
    at each candidate, so an app's campaigns never need to be collected in a single task.
    """
    eligible_curves = curves.where(col("elasticity").between(*ELASTICITY_BOUNDS))
    # The grid search multiplies the work per row, so repartition across all cores even when there are few campaigns.
    campaigns = checkpoint(
        eligible_curves.repartition(
            curves.sparkSession.sparkContext.defaultParallelism, "campaign_id"
        )
    )
    min_spend, max_spend = (col("mean_spend") * limit for limit in SPEND_LIMITS)
    elasticity = col("elasticity")
    log_return_at_one_dollar = log(elasticity) + col("intercept")

    def log_marginal_return(spend: Column) -> Column:
        return log_return_at_one_dollar + (elasticity - 1) * log(spend)

    planned_spend = least(
        greatest(
            exp((col("log_gain") - log_return_at_one_dollar) / (elasticity - 1)),
            min_spend,
        ),
        max_spend,
    )
    search_ranges = campaigns.groupBy("app").agg(
        F.min(log_marginal_return(max_spend)).alias("floor"),
        (
            F.max(log_marginal_return(min_spend))
            - F.min(log_marginal_return(max_spend))
        ).alias("width"),
    )
    # Spark cannot tell that there is only one range per app, and without a broadcast would shuffle campaigns by app.
    can_broadcast = search_ranges.count() <= _MAX_BROADCAST_APPS

    def join_search_ranges(ranges: DataFrame) -> DataFrame:
        return match(campaigns, broadcast(ranges) if can_broadcast else ranges, ["app"])

    for _ in range(_SEARCH_PASSES):
        search_ranges = _narrow_search_range(
            join_search_ranges(search_ranges),
            overspend=planned_spend - col("mean_spend"),
        )

    solved = join_search_ranges(search_ranges).withColumnRenamed("floor", "log_gain")
    spend = when(col("campaigns") == 1, col("mean_spend")).otherwise(planned_spend)
    return solved.select(
        "app",
        "campaign_id",
        "mean_spend",
        spend.alias("planned_spend"),
        (exp("intercept") * F.pow(spend, elasticity)).alias("expected_installs"),
    )


def _narrow_search_range(campaigns: DataFrame, overspend: Column) -> DataFrame:
    """Narrow each app's search range to the highest grid step that still spends the full budget."""
    grid_indices = sequence(lit(0), lit(_SEARCH_STEPS - 1))
    grid = campaigns.withColumn("width", col("width") / _SEARCH_STEPS).withColumn(
        "rung", explode(grid_indices)
    )
    candidates = grid.withColumn("log_gain", col("floor") + col("rung") * col("width"))
    candidate_totals = candidates.groupBy("app", "width", "rung", "log_gain").agg(
        F.sum(overspend).alias("overspend"), count("*").alias("campaigns")
    )
    full_budget_candidates = candidate_totals.where("overspend >= 0 OR rung = 0")
    return full_budget_candidates.groupBy("app", "width", "campaigns").agg(
        F.max("log_gain").alias("floor")
    )
