"""Named queries for player, purchase and ad impression metrics from raw app events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import (
    ad_earnings,
    estimates,
    funnel,
    player_value,
    players,
    purchases,
)
from cohortflow.plans.settings import open_run


def filter_valid_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priced, deduplicated purchases that pass each app's validation rules."""
    run = open_run(spark, data_dir)
    return purchases.get_valid_purchases(run.read("app_events"), run.as_of, run.studio)


def count_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid purchase counts and gross revenue by cohort, day and price."""
    run = open_run(spark, data_dir)
    return purchases.count_purchases(run.read("app_events"), run.as_of, run.studio)


def purchase_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected purchase events per day and validation rule."""
    run = open_run(spark, data_dir)
    return purchases.count_rejection_reasons(
        run.read("app_events"), run.as_of, run.studio
    )


def replayed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store receipts that were counted more than once and the resulting revenue overstatement."""
    return purchases.find_replayed_transactions(filter_valid_purchases(spark, data_dir))


def payer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payers by revenue and compute the cumulative share of app revenue at each rank."""
    return players.payer_concentration(filter_valid_purchases(spark, data_dir))


def count_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new players per day and acquisition segment."""
    return players.count_new_users(open_run(spark, data_dir).read("app_events"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention per daily cohort and horizon."""
    run = open_run(spark, data_dir)
    return players.cohort_retention(
        run.read("app_events"), run.as_of, run.studio.ltv.horizons
    )


def impression_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ad impression revenue per cohort using each day's ad rate."""
    run = open_run(spark, data_dir)
    return ad_earnings.compute_impression_revenue(
        run.read("app_events"), run.read("ad_rates")
    )


def cohort_blended_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute combined purchase and ad revenue per player for each daily cohort and horizon."""
    run = open_run(spark, data_dir)
    return ad_earnings.compute_blended_revenue(
        run.read("app_events"), run.read("ad_rates"), run.as_of, run.studio
    )


def player_value_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's acquisition source, acquisition cost, purchase revenue and ad revenue."""
    run = open_run(spark, data_dir)
    tables = map(
        run.read, ("app_events", "campaign_aliases", "ad_rates", "stored_spending")
    )
    return player_value.compute_player_values(*tables, run.as_of, run.studio)


def approx_new_users_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate new player counts for every combination of app, platform, country and channel."""
    return estimates.build_new_users_cube(open_run(spark, data_dir).read("app_events"))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users (DAU, WAU, MAU) for each date."""
    return estimates.estimate_rolling_active_users(
        open_run(spark, data_dir).read("app_events")
    )


def campaign_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each campaign's funnel from install to repeat purchase, with player counts and time to convert per step."""
    run = open_run(spark, data_dir)
    steps = funnel.get_purchase_steps(run.as_of, run.studio)
    return funnel.build_conversion_funnel(
        run.read("app_events"),
        run.read("campaign_aliases"),
        steps,
        run.as_of,
        run.studio,
    )
