"""Named queries for ad spend and advertising performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.jobs.spend_report import write_spend_report
from cohortflow.operators import ad_earnings, estimates, returns, spend
from cohortflow.operators.cohorts import ADSET
from cohortflow.plans.settings import open_run, read_stored_cohorts


def spend_cpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily CSV report of spend and cost per install (CPI) by app and platform, and return its rows."""
    run = open_run(spark, data_dir)
    return write_spend_report(run, run.read("stored_spending")).rows


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly spend, CPI and click-through rate from campaign level to grand total."""
    return spend.spend_rollup(open_run(spark, data_dir).read("stored_spending"))


def rolling_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day CPI and cumulative spend per campaign."""
    return spend.rolling_cpi(open_run(spark, data_dir).read("stored_spending"))


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a campaign's spend exceeded three times its trailing median."""
    return spend.detect_spend_anomalies(
        open_run(spark, data_dir).read("stored_spending")
    )


def top_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten creatives with the lowest CPI per app, platform and audience gender."""
    return spend.top_creatives(open_run(spark, data_dir).read("stored_spending"))


def approx_cpi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate CPI quantiles by network, platform and month to guide bidding."""
    return estimates.estimate_cpi_quantiles(
        open_run(spark, data_dir).read("stored_spending")
    )


def campaign_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed and projected return on ad spend (ROAS) per campaign."""
    run = open_run(spark, data_dir)
    return returns.campaign_roas(
        read_stored_cohorts(run, ADSET), run.read("stored_spending")
    )


def campaign_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payback period of each campaign's daily spend."""
    run = open_run(spark, data_dir)
    return returns.campaign_payback(
        read_stored_cohorts(run, ADSET), run.read("stored_spending")
    )


def install_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile installs billed by networks with installs measured by analytics."""
    run = open_run(spark, data_dir)
    return returns.reconcile_installs(
        run.read("stored_spending"), run.read("stored_installs"), run.studio
    )


def ad_source_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rewarded-video ad sources by weekly eCPM, fill rate and share."""
    return ad_earnings.compute_ad_source_yield(
        open_run(spark, data_dir).read("stored_ad_revenue")
    )
