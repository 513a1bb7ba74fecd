"""Build cohorts from raw events instead of the analytics vendor's extracts."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from cohortflow.config import Studio
from cohortflow.operators.ad_earnings import compute_impression_revenue
from cohortflow.operators.campaigns import classify_source
from cohortflow.operators.cohorts import AD_EARNINGS, Cohorts, Grain
from cohortflow.operators.players import count_new_users
from cohortflow.operators.purchases import count_purchases
from cohortflow.session import checkpoint, run_concurrently


def build_purchase_cohorts(
    events_df: DataFrame,
    aliases_df: DataFrame,
    grain: Grain,
    as_of: date,
    studio: Studio,
) -> Cohorts:
    """Build new-player cohorts with revenue from valid purchases."""
    purchases_df = count_purchases(events_df, as_of, studio).withColumnsRenamed(
        {"birth_day": "install_date", "day": "date"}
    )
    return Cohorts(
        *_build_segmented_tables(events_df, purchases_df, aliases_df, studio),
        grain,
        as_of,
        studio,
    )


def build_ad_cohorts(
    events_df: DataFrame,
    rates_df: DataFrame,
    aliases_df: DataFrame,
    grain: Grain,
    as_of: date,
    studio: Studio,
) -> Cohorts:
    """Build new-player cohorts with revenue from ad impressions."""
    ad_revenue_df = compute_impression_revenue(
        events_df, rates_df, split_by=("channel", "campaign", "adset")
    )
    return Cohorts(
        *_build_segmented_tables(events_df, ad_revenue_df, aliases_df, studio),
        grain,
        as_of,
        studio,
        AD_EARNINGS,
    )


def _build_segmented_tables(
    events_df: DataFrame, revenue_df: DataFrame, aliases_df: DataFrame, studio: Studio
) -> list[DataFrame]:
    """Build the installs and revenue tables, checkpointed so that the benchmark does not rescan the events."""
    installs_df = count_new_users(events_df).withColumnsRenamed(
        {"day": "install_date", "users": "installs"}
    )
    classified_dfs = (
        classify_source(df, aliases_df, studio) for df in (installs_df, revenue_df)
    )
    return run_concurrently(
        events_df.sparkSession, *(partial(checkpoint, df) for df in classified_dfs)
    )
