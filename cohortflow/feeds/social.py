"""The social network's daily ad report, enriched with each ad's targeting and creative."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, get, lit, struct, when

from cohortflow.config import Studio
from cohortflow.feeds.payloads import to_quarantine_rows
from cohortflow.functions.marketing import USER_ACQUISITION, parse_campaign_country
from cohortflow.functions.parsing import read_count, read_date, read_money
from cohortflow.functions.text import coalesce_unspecified, recode
from cohortflow.schemas import SPENDING

ARRIVAL_ORDER = ("fetched_at", "insight_id")

# Mappings between the network's codes and the studio's values.
INSTALL_ACTION = "mobile_app_install"
GENDERS = {"1": "M", "2": "F"}
MARKETING_TYPES = {"installed": "Remarketing", "not_installed": USER_ACQUISITION}
STORE_PLATFORMS = {"google": "Android", "itunes": "iOS"}
COUNT_FIELDS = {
    "clicks": "inline_link_clicks",
    "impressions": "impressions",
    "unique_clicks": "unique_inline_link_clicks",
    "unique_impressions": "reach",
}


def flatten_adset_targeting(adsets: DataFrame, studio: Studio) -> DataFrame:
    """Flatten each adset's nested targeting into the ten attribute columns used by spend rows."""
    gender_code = get("targeting.genders", 0).cast("string")
    store_url = col("promoted_object.object_store_url")
    platform = coalesce(
        *(
            when(store_url.contains(keyword), name)
            for keyword, name in STORE_PLATFORMS.items()
        )
    )
    app_names_by_id = {app.application_id: app.name for app in studio.apps}
    return adsets.select(
        "adset_id",
        "targeting.age_min",
        "targeting.age_max",
        coalesce(recode(gender_code, GENDERS), gender_code, lit("All")).alias("gender"),
        get("targeting.user_os", 0).alias("user_os"),
        "targeting.app_install_state",
        recode(col("targeting.app_install_state"), MARKETING_TYPES).alias(
            "marketing_type"
        ),
        coalesce_unspecified("promoted_object.custom_event_type").alias("event_type"),
        platform.alias("platform"),
        array_join("targeting.publisher_platforms", "-").alias("placement"),
        recode(col("promoted_object.application_id"), app_names_by_id).alias("app"),
    )


def get_first_creatives(ad_creatives: DataFrame) -> DataFrame:
    """Return the title and copy of each ad's first creative."""
    creative = get("creatives", 0)
    return ad_creatives.select(
        "ad_id",
        coalesce_unspecified(creative["title"]).alias("title"),
        coalesce_unspecified(creative["body"]).alias("ad_copy"),
    )


def filter_accounts(insights: DataFrame, accounts: Sequence[str]) -> DataFrame:
    """Filter to the allowed ad accounts, since the login that fetches the report can also access others."""
    return insights.where(col("account_id").isin(*accounts))


def normalize_insights(
    insights: DataFrame, studio: Studio, keep_undated: bool = False
) -> DataFrame:
    """Filter to the studio's accounts and convert to the warehouse's column names and types.

    Rows without a valid date are dropped. With ``keep_undated`` they are retained, with the raw row in ``undated``.
    """
    install_action = get(
        F.filter(
            "unique_actions", lambda action: action["action_type"] == INSTALL_ACTION
        ),
        0,
    )
    report_date = read_date(col("date_start"))
    normalized = filter_accounts(insights, studio.social.accounts).select(
        "insight_id",
        "fetched_at",
        report_date.alias("date"),
        coalesce("country", parse_campaign_country(col("campaign_name"))).alias(
            "country"
        ),
        lit(studio.social.network).alias("acquire_source"),
        "account_id",
        "account_name",
        *(f"{level}_id" for level in ("campaign", "adset", "ad")),
        *(col(f"{level}_name").alias(level) for level in ("campaign", "adset", "ad")),
        read_money(col("spend")).alias("spend"),
        when(install_action.isNull(), 0)
        .otherwise(read_count(install_action["value"]))
        .alias("installs"),
        *(read_count(col(field)).alias(name) for name, field in COUNT_FIELDS.items()),
        when(report_date.isNull(), struct(*insights.columns)).alias("undated"),
    )
    return (
        normalized
        if keep_undated
        else normalized.where(col("date").isNotNull()).drop("undated")
    )


def get_undated_insights(insights: DataFrame, studio: Studio) -> DataFrame:
    """Return quarantine rows for the studio's insights that :func:`normalize_insights` drops for lacking a valid date."""
    studio_insights = filter_accounts(insights, studio.social.accounts)
    return to_quarantine_rows(
        studio_insights.where(read_date(col("date_start")).isNull()), "insight_id"
    )


def enrich_ad_spend(
    spend: DataFrame, adsets: DataFrame, ad_creatives: DataFrame, studio: Studio
) -> DataFrame:
    """Left join targeting on ``adset_id`` and creatives on ``ad_id``, keeping unmatched rows.

    Both lookup tables grow with the campaigns, so Spark decides from their size whether to broadcast them.
    """
    with_targeting = spend.join(
        flatten_adset_targeting(adsets, studio), "adset_id", "left"
    )
    return with_targeting.join(get_first_creatives(ad_creatives), "ad_id", "left")


def spend_rows(
    insights: DataFrame, adsets: DataFrame, ad_creatives: DataFrame, studio: Studio
) -> DataFrame:
    """Build one spend row for each row returned by :func:`normalize_insights`."""
    enriched = enrich_ad_spend(insights, adsets, ad_creatives, studio)
    return enriched.select("insight_id", "fetched_at", *SPENDING.names)
