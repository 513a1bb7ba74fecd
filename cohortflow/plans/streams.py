"""Streaming queries. Each processes all available data in ``data_dir`` and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.plans.settings import open_run
from cohortflow.schemas import ATTRIBUTION_KEY, INSTALLS
from cohortflow.streaming import app_events, attribution, milestones, vendor_figures


def stream_installs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert vendor payloads into the installs table, handling out-of-order arrivals."""
    return (
        vendor_figures.live_installs(open_run(spark, data_dir))
        .catch_up()
        .select(*INSTALLS.names)
    )


def stream_ad_spend_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily social spend and cost per install as the network restates its metrics."""
    return vendor_figures.live_ad_spend(open_run(spark, data_dir)).catch_up()


def stream_attribution_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate attribution records across overlapping fetches."""
    attribution_df = attribution.live_attribution(open_run(spark, data_dir)).catch_up()
    return attribution_df.select(
        *ATTRIBUTION_KEY,
        "log_id",
        "app",
        "ad_network",
        "revenue_usd",
        "purchase_validation_status",
    )


def stream_slice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attribution volume per network and 12-hour window, flagging where it reaches the vendor's row limit."""
    return attribution.live_slice_totals(open_run(spark, data_dir)).catch_up()


def stream_install_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find first-week conversions with a stream-stream join of installs and purchases."""
    return attribution.live_conversions(open_run(spark, data_dir)).catch_up()


def stream_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new players per day and source class as events arrive."""
    return app_events.live_new_users(open_run(spark, data_dir)).catch_up()


def stream_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each daily cohort's net revenue, in total and at early horizons, as purchases arrive."""
    return app_events.live_cohort_revenue(open_run(spark, data_dir)).catch_up()


def stream_payer_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the purchases at which a player's cumulative spend reaches $10, $50 and $100, correcting for late data."""
    return milestones.live_payer_milestones(open_run(spark, data_dir)).catch_up()
