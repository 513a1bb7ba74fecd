"""Acquisition cost and revenue per player."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from cohortflow.config import Studio
from cohortflow.functions.marketing import PAID, net_revenue_ticks
from cohortflow.functions.numbers import safe_divide, to_dollars, total
from cohortflow.operators.ad_earnings import get_valued_events
from cohortflow.operators.campaigns import classify_source
from cohortflow.operators.joins import match
from cohortflow.operators.spend import filter_acquisition_spend, sum_spend_and_installs

_CAMPAIGN_DAY_KEY = ("app", "platform", "campaign", "install_date")


def compute_player_values(
    events: DataFrame,
    aliases: DataFrame,
    rates: DataFrame,
    spending: DataFrame,
    as_of: date,
    studio: Studio,
) -> DataFrame:
    """Return attribution, net revenue, cost and the share ``recovered`` per app and player with a known first session.

    A paid player's cost is their campaign's cost per install on their install date, or null if the campaign
    reports no installs. Events are scanned once and aggregated, so the user id shared by all
    untracked devices does not cause skew.
    """
    identified_events = events.where(isnotnull("user_id") & (col("day") <= as_of))
    attribution = struct(
        "event_time",
        "event_id",
        "platform",
        "day",
        "country",
        "channel",
        "campaign",
        "adset",
    )
    valued_events = get_valued_events(
        identified_events,
        rates,
        as_of,
        studio,
        "event_time",
        "channel",
        "campaign",
        "adset",
    )
    players = valued_events.groupBy("app", "user_id").agg(
        F.min(when(col("is_new"), attribution)).alias("origin"),
        to_dollars(total(net_revenue_ticks("amount_usd", "day", studio))).alias(
            "iap_revenue"
        ),
        total("earned").cast("double").alias("ad_revenue"),
    )
    attributed_players = (
        players.where(isnotnull("origin"))
        .select("*", "origin.*")
        .withColumnRenamed("day", "install_date")
    )

    campaign_spend = sum_spend_and_installs(
        filter_acquisition_spend(spending).withColumnRenamed("date", "install_date"),
        *_CAMPAIGN_DAY_KEY,
    )
    cost_per_install = when(col("installs") > 0, safe_divide("spend", "installs"))
    cost = when(col("source") == PAID, cost_per_install).otherwise(0.0)
    return match(
        classify_source(attributed_players, aliases, studio),
        campaign_spend,
        _CAMPAIGN_DAY_KEY,
    ).select(
        "app",
        "user_id",
        "platform",
        "install_date",
        "source",
        "campaign",
        "iap_revenue",
        "ad_revenue",
        cost.alias("cost"),
        when(cost > 0, safe_divide(col("iap_revenue") + col("ad_revenue"), cost)).alias(
            "recovered"
        ),
    )
