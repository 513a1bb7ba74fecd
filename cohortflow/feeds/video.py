"""Ad revenue and campaign spend feeds from the rewarded-video vendor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    from_json,
    get,
    length,
    lit,
    lower,
    max_by,
    posexplode,
    struct,
    substring,
    substring_index,
    upper,
    when,
)
from pyspark.sql.types import ArrayType

from cohortflow.config import Studio
from cohortflow.feeds.payloads import ARRIVAL_ORDER, Feed
from cohortflow.functions.marketing import USER_ACQUISITION, parse_campaign_app
from cohortflow.functions.numbers import coalesce_zero
from cohortflow.functions.parsing import read_count, read_date, read_double, read_money
from cohortflow.functions.text import recode
from cohortflow.operators.campaigns import rename_campaigns
from cohortflow.operators.joins import match
from cohortflow.schemas import MONEY, NOT_APPLICABLE, STRING, make_struct, string_fields

# Parse per-country entries individually so that one malformed entry cannot null out the others.
_ENTRY_ARRAY_TYPE = ArrayType(STRING)
_EARNINGS_ENTRY_SCHEMA = make_struct(
    **string_fields(
        "countryCode", "impressions", "revenue", "eCPM", "fillRate", "requests"
    )
)
_SPEND_ENTRY_SCHEMA = make_struct(
    **string_fields("country_code", "expense", "conversions", "impressions", "clicks")
)

AD_REVENUE_FEED = Feed(
    "ad_revenue",
    make_struct(
        **string_fields("date", "providerName", "appName"), data=_ENTRY_ARRAY_TYPE
    ),
    ("date",),
    tracks_retries=True,
    entry=_EARNINGS_ENTRY_SCHEMA,
)
CAMPAIGN_SPEND_FEED = Feed(
    "campaign_spend",
    make_struct(**string_fields("campaign_id", "date"), data=_ENTRY_ARRAY_TYPE),
    ("date",),
    entry=_SPEND_ENTRY_SCHEMA,
)
CAMPAIGN_LIST_FEED = Feed(
    "campaign_list",
    make_struct(
        **string_fields("campaign_id", "campaign_name", "bundle_id"),
        target_platform=ArrayType(STRING),
    ),
    has_amounts=False,
)

AD_SOURCE_WIDTH = 30
STORE_PLATFORMS = {"google_play": "Android", "apple_itunes": "iOS"}


def build_ad_revenue_rows(feed_rows: DataFrame, studio: Studio) -> DataFrame:
    """Build ad revenue rows per date, app, ad source and country. Unknown amounts and rates default to 0."""
    entries = feed_rows.select("*", posexplode("row.data").alias("entry_pos", "text"))
    entry = col("entry")
    return entries.withColumn(
        "entry", from_json("text", _EARNINGS_ENTRY_SCHEMA)
    ).select(
        "payload_id",
        "row_pos",
        "entry_pos",
        "fetched_at",
        read_date(col("row.date")).alias("date"),
        recode(col("row.appName"), studio.video.app_names).alias("app_name"),
        lower(entry["countryCode"]).alias("country"),
        _shorten_provider_name(col("row.providerName")).alias("ad_source"),
        coalesce_zero(read_money(entry["revenue"])).alias("total_revenue"),
        coalesce_zero(read_double(entry["eCPM"])).alias("ecpm"),
        coalesce_zero(read_double(entry["fillRate"])).alias("fill_rate"),
        coalesce_zero(read_double(entry["requests"])).alias("requests"),
        read_count(entry["impressions"]).alias("impressions"),
    )


def _shorten_provider_name(provider: Column) -> Column:
    first_word = substring(substring_index(provider, " ", 1), 1, AD_SOURCE_WIDTH)
    return when(length(provider) >= AD_SOURCE_WIDTH, first_word).otherwise(provider)


def get_advertised_campaigns(
    feed_rows: DataFrame, aliases: DataFrame, studio: Studio
) -> DataFrame:
    """Return the latest record for each of the advertised app's campaigns."""
    valid_rows = feed_rows.where(col("row.campaign_id").isNotNull())
    latest = valid_rows.groupBy(col("row.campaign_id").alias("campaign_id")).agg(
        max_by("row", struct(*ARRIVAL_ORDER)).alias("row")
    )
    renamed = rename_campaigns(
        latest.withColumn("campaign", col("row.campaign_name")), aliases
    )
    app = studio.video.advertised_app
    matches_bundle = recode(col("row.bundle_id"), studio.app_by_bundle) == app
    return renamed.where(
        matches_bundle | (parse_campaign_app(col("campaign"), studio) == app)
    ).select(
        "campaign_id",
        "campaign",
        lit(app).alias("app"),
        recode(get("row.target_platform", 0), STORE_PLATFORMS).alias("platform"),
    )


def build_campaign_spend_rows(
    feed_rows: DataFrame, campaigns: DataFrame, studio: Studio
) -> DataFrame:
    """Build daily spend rows for the campaigns from :func:`get_advertised_campaigns`, using each day's first entry."""
    non_empty_rows = feed_rows.where(array_size("row.data") > 0)
    daily_spend = non_empty_rows.select(
        "payload_id",
        "row_pos",
        "row.campaign_id",
        read_date(col("row.date")).alias("date"),
        from_json(get("row.data", 0), _SPEND_ENTRY_SCHEMA).alias("entry"),
    )
    entry = col("entry")
    network = lit(studio.video.network)
    return match(daily_spend, campaigns, ["campaign_id"], "inner").select(
        "payload_id",
        "row_pos",
        "app",
        lit(USER_ACQUISITION).alias("marketing_type"),
        "date",
        "platform",
        upper(entry["country_code"]).alias("country"),
        network.alias("acquire_source"),
        "campaign",
        *_not_applicable_columns(
            "adset", "age", "gender", "ad", "creative_type", "creative_name", "ad_copy"
        ),
        (read_money(entry["expense"]) / 100).cast(MONEY).alias("spend"),
        read_count(entry["clicks"]).alias("clicks"),
        read_count(entry["impressions"]).alias("impressions"),
        lit(None).cast("bigint").alias("unique_clicks"),
        lit(None).cast("bigint").alias("unique_impressions"),
        read_count(entry["conversions"]).alias("installs"),
        network.alias("account_name"),
        *_not_applicable_columns("account_id"),
        "campaign_id",
        *_not_applicable_columns("adset_id", "ad_id"),
    )


def _not_applicable_columns(*names: str) -> list[Column]:
    return [lit(NOT_APPLICABLE).alias(name) for name in names]
