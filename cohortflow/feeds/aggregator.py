"""Parse the spend aggregator's report, which covers all ad networks that are not loaded directly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, lit, when

from cohortflow.config import PLATFORMS, Studio
from cohortflow.feeds.payloads import LINEAGE_COLUMNS, Feed
from cohortflow.functions.marketing import (
    USER_ACQUISITION,
    parse_campaign_app,
    parse_campaign_country,
    parse_campaign_platform,
)
from cohortflow.functions.parsing import read_count, read_date, read_money
from cohortflow.functions.text import recode, title_case
from cohortflow.operators.campaigns import rename_campaigns
from cohortflow.schemas import NETWORK_SPEND, NOT_APPLICABLE, make_struct, string_fields

NETWORK_SPEND_FEED = Feed(
    "network_spend",
    make_struct(
        **string_fields(
            "day",
            "platform",
            "country",
            "ad_network",
            "campaign_name",
            "bundle_id",
            "remote_campaign_id",
        ),
        **string_fields("spend", "downloads", "impressions", "clicks"),
    ),
    ("day",),
)


def parse_page_count(body: Column) -> Column:
    """Return the total page count reported in a response, or null if it cannot be parsed."""
    return read_count(
        from_json(body, make_struct(**string_fields("total_pages")))["total_pages"]
    )


def normalize_network_rows(
    raw_df: DataFrame, aliases_df: DataFrame, studio: Studio
) -> DataFrame:
    """Cast raw fields, apply current campaign names and drop networks that would be double-counted."""
    typed_df = raw_df.select(
        *LINEAGE_COLUMNS,
        read_date(col("row.day")).alias("date"),
        "row.bundle_id",
        "row.platform",
        "row.country",
        title_case(col("row.ad_network")).alias("acquire_source"),
        col("row.campaign_name").alias("campaign"),
        col("row.remote_campaign_id").alias("campaign_id"),
        read_money(col("row.spend")).alias("spend"),
        read_count(col("row.downloads")).alias("installs"),
        read_count(col("row.clicks")).alias("clicks"),
        read_count(col("row.impressions")).alias("impressions"),
    )
    network = col("acquire_source")
    is_ignored = coalesce(network.isin(*studio.aggregator.ignored_networks), lit(False))
    return rename_campaigns(typed_df.where(~is_ignored), aliases_df, network=network)


def resolve_app_platform(df: DataFrame, studio: Studio) -> DataFrame:
    """Set ``app``, ``platform`` and ``country``, falling back to values parsed from the campaign name.

    A reported but unrecognized platform becomes null: the campaign name never overrides the vendor's value.
    """
    campaign = col("campaign")
    reported_platform = col("platform")
    known_platform = recode(
        reported_platform, {name.lower(): name for name in PLATFORMS}
    )
    return df.withColumns(
        {
            "app": coalesce(
                recode(col("bundle_id"), studio.app_by_bundle),
                parse_campaign_app(campaign, studio),
            ),
            "platform": when(
                reported_platform.isNull(), parse_campaign_platform(campaign)
            ).otherwise(known_platform),
            "country": coalesce("country", parse_campaign_country(campaign)),
        }
    )


def build_spend_rows(
    raw_df: DataFrame, aliases_df: DataFrame, studio: Studio
) -> DataFrame:
    """Build one spend row per source record. The aggregator provides no ad-level data or unique counts."""
    resolved_df = resolve_app_platform(
        normalize_network_rows(raw_df, aliases_df, studio), studio
    )
    spend_df = resolved_df.withColumns(
        {
            "account_name": lit(studio.aggregator.account_name),
            "marketing_type": lit(USER_ACQUISITION),
            "app_install_state": lit("not_installed"),
            "adset_id": lit(NOT_APPLICABLE),
            "ad_id": lit(NOT_APPLICABLE),
            "unique_clicks": col("clicks"),
            "unique_impressions": col("impressions"),
        }
    )
    return spend_df.select(*LINEAGE_COLUMNS, *NETWORK_SPEND.names)
