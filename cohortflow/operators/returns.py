"""Spend set against what it bought.

Both sides are brought to the same key, united and aggregated once. That is a full outer join in
which null keys match, nothing is counted twice and no key can skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, lower, when

from cohortflow.config import Studio
from cohortflow.functions.marketing import PAID, normalize_network_name
from cohortflow.functions.numbers import (
    sum_money,
    coalesce_zero,
    safe_divide,
    to_dollars,
    to_ticks,
    total,
)
from cohortflow.operators.cohorts import Cohorts, build_cohort_ledger
from cohortflow.operators.ltv import compute_cohort_ltv
from cohortflow.operators.spend import filter_acquisition_spend

_ROAS_COLUMNS = {
    "total_revenue": "roas_to_date",
    "d90_rev": "roas_d90",
    "d270_rev": "roas_d270",
}


def _get_cohort_spend(cohorts: Cohorts, spending: DataFrame) -> DataFrame:
    """Acquisition spend on the days on which the cohorts installed."""
    return filter_acquisition_spend(spending).where(
        cohorts.grain.covers("date", lit(cohorts.as_of))
    )


def _ratio_if_positive(numerator: str, denominator: str) -> Column:
    return when(col(denominator) > 0, safe_divide(numerator, denominator))


def campaign_roas(cohorts: Cohorts, spending: DataFrame) -> DataFrame:
    """Each campaign's cost, its cohorts' observed and projected revenue, and the return on ad spend."""
    key = ("app", "platform", lower("acquire_source").alias("network"), "campaign")
    earned = compute_cohort_ltv(cohorts).select(
        *key, "installs", *(to_ticks(name).alias(name) for name in _ROAS_COLUMNS)
    )
    both = earned.unionByName(
        _get_cohort_spend(cohorts, spending).select(*key, "spend"),
        allowMissingColumns=True,
    )
    campaigns = both.groupBy("app", "platform", "network", "campaign").agg(
        sum_money("spend").alias("spend"),
        total("installs").alias("installs"),
        *(to_dollars(total(name)).alias(name) for name in _ROAS_COLUMNS),
    )
    returns = {
        roas: _ratio_if_positive(revenue, "spend")
        for revenue, roas in _ROAS_COLUMNS.items()
    }
    return campaigns.withColumns(
        {"cpi": _ratio_if_positive("spend", "installs"), **returns}
    )


def campaign_payback(cohorts: Cohorts, spending: DataFrame) -> DataFrame:
    """For each day's spend of a campaign, the age at which that day's players had earned it back."""
    campaign = ["app", "platform", "campaign"]
    key = [*campaign, "install_date"]
    cost = _get_cohort_spend(cohorts, spending).dropna(subset=campaign)
    entries = (
        build_cohort_ledger(cohorts)
        .select(*key, "install_age", "revenue")
        .unionByName(
            cost.select(
                *campaign,
                col("date").alias("install_date"),
                lit(0).alias("install_age"),
                "spend",
            ),
            allowMissingColumns=True,
        )
    )
    # Dropping entries without money also spares the scan of the installs table.
    ages = entries.where(isnotnull("revenue") | isnotnull("spend")).groupBy(
        *key, "install_age"
    )
    daily = ages.agg(
        sum_money("spend").alias("spend"), total("revenue").alias("revenue")
    )
    so_far = Window.partitionBy(*key).orderBy("install_age")
    balanced = daily.withColumn(
        "paid_back",
        F.sum("revenue").over(so_far) >= to_ticks(F.sum("spend").over(so_far)),
    )
    days = balanced.groupBy(*key).agg(
        sum_money("spend").alias("spend"),
        to_dollars(total("revenue")).alias("net_revenue"),
        F.min(when(col("paid_back"), col("install_age"))).alias("payback_age"),
    )
    return days.where("spend > 0").withColumn(
        "recovered", safe_divide("net_revenue", "spend")
    )


def reconcile_installs(
    spending: DataFrame,
    installs: DataFrame,
    studio: Studio,
    tolerance_percent: int = 10,
) -> DataFrame:
    """Per day, app, platform and network, the installs that the network claims and those measured."""
    segment = (
        "app",
        "platform",
        normalize_network_name(col("acquire_source"), studio).alias("network"),
    )
    claims = spending.select(
        "date", *segment, coalesce_zero("installs").alias("claimed")
    )
    measurements = installs.where(col("source") == PAID).select(
        col("install_date").alias("date"),
        *segment,
        coalesce_zero("installs").alias("measured"),
    )
    days = claims.unionByName(measurements, allowMissingColumns=True).groupBy(
        "date", "app", "platform", "network"
    )

    claimed = col("claimed")
    measured = col("measured")
    status = (
        when(measured.isNull(), "spend_only")
        .when(claimed.isNull(), "installs_only")
        .when(100 * F.abs(claimed - measured) <= tolerance_percent * measured, "match")
        .when(claimed > measured, "over")
        .otherwise("under")
    )
    return days.agg(
        F.sum(claimed).alias("claimed"), F.sum(measured).alias("measured")
    ).withColumn("status", status)
