"""Named queries for data quality checks: failed fetches, invalid rows and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.config import PLATFORMS
from cohortflow.feeds import analytics, completeness, drift, payloads
from cohortflow.jobs.field_watch import get_payload_feeds
from cohortflow.operators import quality, refetch
from cohortflow.plans.settings import open_run

# A stricter row limit for refetch planning, used in addition to the vendor's limit.
TIGHT_ROW_LIMIT = 50


def audit_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a status to each landed response so that failed, empty and truncated fetches can be retried."""
    return payloads.audit_payloads(open_run(spark, data_dir).read("vendor_payloads"))


def fetch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each daily run received a response for every expected request and page."""
    run = open_run(spark, data_dir)
    expected_requests = completeness.build_daily_requests(
        run.studio.app_names, PLATFORMS, run.studio.social.channels
    )
    return completeness.check_fetch_completeness(
        run.read("vendor_payloads"), expected_requests
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vendor schema drift (added fields, dropped fields and type changes) per feed and run."""
    run = open_run(spark, data_dir)
    return drift.detect_schema_drift(
        run.read("vendor_payloads"), get_payload_feeds(run.studio)
    )


def slice_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reload window's half-day attribution slices, flagging any that are empty or at the vendor's row limit."""
    run = open_run(spark, data_dir)
    return quality.slice_coverage(run.read("attribution_log"), run.window, run.studio)


def attribution_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan contiguous attribution request ranges under the vendor's row limit, and again under ``TIGHT_ROW_LIMIT``."""
    run = open_run(spark, data_dir)
    row_limits = [run.studio.attribution.slice_row_cap, TIGHT_ROW_LIMIT]
    return refetch.build_refetch_plan(
        run.read("attribution_log"), row_limits, run.studio
    )


def stored_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that would distort lifetime value or the spend report, by data quality issue."""
    run = open_run(spark, data_dir)
    tables = map(run.read, ("stored_installs", "stored_revenue", "stored_spending"))
    return quality.audit_stored_tables(*tables, run.as_of)


def withdrawn_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recent stored install rows that the vendor no longer reports and that a load would not delete."""
    run = open_run(spark, data_dir)
    feed_df = analytics.INSTALLS_FEED.rows(run.read("vendor_payloads"))
    fetched_installs_df = analytics.install_rows(
        feed_df, run.read("campaign_aliases"), run.studio
    )
    return quality.find_withdrawn_installs(
        run.read("stored_installs"), fetched_installs_df, run.window
    )


def restatement_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ad spend restatements by days of reporting lag to help size the reload window."""
    return quality.restatement_drift(open_run(spark, data_dir).read("ad_insights"))


def late_event_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the late-arriving events and revenue missed by the final reload of their event date."""
    run = open_run(spark, data_dir)
    return quality.late_event_loss(run.read("app_events"), run.as_of, run.studio)
