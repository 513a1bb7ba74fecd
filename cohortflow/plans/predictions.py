"""Model queries. Predictive models are trained on earlier data and score a later holdout period."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cohortflow.feeds.attribution import deduplicate_attribution_log
from cohortflow.functions.dates import DateRange
from cohortflow.models import (
    bootstrap,
    curve_shapes,
    early_forecast,
    propensity,
    response,
)
from cohortflow.models.organic_uplift import (
    estimate_market_uplift,
    estimate_organic_uplift,
)
from cohortflow.operators.cohorts import ADSET, COUNTRY
from cohortflow.plans.settings import open_run, read_stored_cohorts

# Length of each model's holdout period, counted back from the run date.
HOLDOUT_COHORT_MONTHS = 5
HOLDOUT_PLAYER_DAYS = 76
HOLDOUT_PURCHASE_DAYS = 28


def predict_cohort_d90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict 90-day net revenue for recent country cohorts from their first week."""
    run = open_run(spark, data_dir)
    holdout_range = DateRange.months_before(run.as_of, HOLDOUT_COHORT_MONTHS)
    return early_forecast.predict_d90(
        read_stored_cohorts(run, COUNTRY), train_before=holdout_range.first
    )


def predict_payer_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent player's first-month payer conversion probability from their first two days."""
    run = open_run(spark, data_dir)
    train_before = run.as_of - timedelta(HOLDOUT_PLAYER_DAYS)
    return propensity.score_conversion_propensity(
        run.read("app_events"), train_before, run.as_of, run.studio
    )


def predict_invalid_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that recent attributed purchases fail validation, for discounting unverified ones."""
    run = open_run(spark, data_dir)
    attribution_df = deduplicate_attribution_log(
        run.read("attribution_log"), run.studio, propensity.VALIDATION_COLUMNS
    )
    return propensity.score_invalid_purchases(
        attribution_df, run.as_of - timedelta(HOLDOUT_PURCHASE_DAYS)
    )


def fit_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power curve to each mature country cohort's first 60 days, as a cross-check on the log fit."""
    return curve_shapes.fit_cohort_power_curves(
        read_stored_cohorts(open_run(spark, data_dir), COUNTRY)
    )


def cluster_cohort_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adset cohorts by revenue curve shape, from early to late monetization."""
    return curve_shapes.cluster_curves(
        read_stored_cohorts(open_run(spark, data_dir), ADSET)
    )


def install_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of each campaign's installs with respect to its daily spend."""
    return response.install_response_curves(
        open_run(spark, data_dir).read("stored_spending")
    )


def budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate each app's daily budget across its campaigns to maximize installs."""
    return response.allocate_budget(install_response_curves(spark, data_dir))


def arpu_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's first-week ARPU with a 90% bootstrap confidence interval."""
    run = open_run(spark, data_dir)
    return bootstrap.bootstrap_arpu_interval(
        bootstrap.compute_first_week_values(
            run.read("app_events"), run.as_of, run.studio
        )
    )


def organic_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the organic installs driven by each network's spend, accounting for lag, saturation and seasonality."""
    run = open_run(spark, data_dir)
    return estimate_organic_uplift(
        run.read("stored_installs"), run.read("stored_spending"), run.as_of, run.studio
    )


def market_organic_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each network's organic uplift per local market, where networks run in on/off flights."""
    run = open_run(spark, data_dir)
    return estimate_market_uplift(
        run.read("market_installs"),
        run.read("market_spend"),
        ["market_id"],
        run.as_of,
        run.studio,
    )
