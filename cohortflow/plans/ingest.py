"""Named queries that parse vendor feeds into typed rows and build the lookup tables that enrich them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortflow.feeds import aggregator, analytics, attribution, social, video
from cohortflow.jobs.intake import checked_rows
from cohortflow.operators import campaigns
from cohortflow.plans.settings import open_run
from cohortflow.session import run_concurrently


def ingest_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest install counts, adding the source category and current campaign name."""
    run = open_run(spark, data_dir)
    feed_df = checked_rows(run, analytics.INSTALLS_FEED)
    return analytics.install_rows(feed_df, run.read("campaign_aliases"), run.studio)


def ingest_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, price and classify purchase counts from all channel extracts."""
    run = open_run(spark, data_dir)
    feed_df = checked_rows(run, analytics.build_revenue_feed(run.studio))
    return analytics.build_revenue_rows(
        feed_df, run.read("campaign_aliases"), run.studio
    )


def ingest_ad_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the social network's ad metrics for the studio's accounts, enriched with targeting and creatives."""
    run = open_run(spark, data_dir)
    insights_df = social.normalize_insights(run.read("ad_insights"), run.studio)
    return social.spend_rows(
        insights_df, run.read("adsets"), run.read("ad_creatives"), run.studio
    )


def ingest_network_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the aggregator's metrics for the other ad networks as spend rows."""
    run = open_run(spark, data_dir)
    feed_df = checked_rows(run, aggregator.NETWORK_SPEND_FEED)
    return aggregator.build_spend_rows(
        feed_df, run.read("campaign_aliases"), run.studio
    )


def ingest_attribution_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the tracked networks' device-level installs and purchases to a common typed schema."""
    run = open_run(spark, data_dir)
    return attribution.normalize_attribution_rows(
        run.read("attribution_log"), run.studio
    )


def ingest_ad_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten rewarded-video revenue to one row per day, app, ad source and country."""
    run = open_run(spark, data_dir)
    return video.build_ad_revenue_rows(
        checked_rows(run, video.AD_REVENUE_FEED), run.studio
    )


def ingest_campaign_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the advertised app's campaign spend from the video vendor, with names from the vendor's campaign list."""
    run = open_run(spark, data_dir)
    feeds = (video.CAMPAIGN_SPEND_FEED, video.CAMPAIGN_LIST_FEED)
    spend_df, campaign_list_df = run_concurrently(
        spark, *(partial(checked_rows, run, feed) for feed in feeds)
    )
    app_campaigns_df = video.get_advertised_campaigns(
        campaign_list_df, run.read("campaign_aliases"), run.studio
    )
    return video.build_campaign_spend_rows(spend_df, app_campaigns_df, run.studio)


def adset_targeting_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each adset's audience, app and location targeting into columns."""
    run = open_run(spark, data_dir)
    return social.flatten_adset_targeting(run.read("adsets"), run.studio)


def ad_creative_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and copy of each ad's first creative."""
    return social.get_first_creatives(open_run(spark, data_dir).read("ad_creatives"))


def campaign_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of campaigns that acquired players, with current names and attributes parsed from them."""
    run = open_run(spark, data_dir)
    return campaigns.build_campaign_dim(
        run.read("app_events"), run.read("campaign_aliases"), run.studio
    )


def campaign_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each renamed campaign to its final name, flagging rename cycles."""
    return campaigns.resolve_rename_chains(
        open_run(spark, data_dir).read("campaign_aliases")
    )


def campaign_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest canonical names for campaigns that match no alias rule, for manual review."""
    run = open_run(spark, data_dir)
    tables = [
        run.read(name)
        for name in (
            "app_events",
            "stored_installs",
            "stored_revenue",
            "stored_spending",
        )
    ]
    return campaigns.suggest_aliases(tables, run.read("campaign_aliases"))
