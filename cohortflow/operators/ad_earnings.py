"""Ad revenue metrics and blended revenue from ads and in-app purchases."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, get, min_by, trunc, when

from cohortflow.config import Studio
from cohortflow.functions.numbers import sum_money, safe_divide, total
from cohortflow.operators.joins import match
from cohortflow.operators.players import (
    DAILY_COHORT,
    is_new_player,
    player_age,
    explode_reached_horizons,
)
from cohortflow.operators.purchases import (
    is_purchase_event,
    is_valid_purchase,
    purchase_price,
)
from cohortflow.schemas import MONEY

AD_WATCHED = "Ad Watched"
_RATE_KEY = ("date", "platform", "country")


def compute_impression_revenue(
    events: DataFrame,
    rates: DataFrame,
    split_by: Sequence[str] = (),
    impressions_per_rate: int = 1,
) -> DataFrame:
    """Compute ad revenue per cohort and day, using the earliest rate entered for each date, platform and country.

    Despite its name, the rates table's ``cpm`` column holds dollars per impression; set
    ``impressions_per_rate`` to 1000 for true CPM rates. Rows without a rate are kept with null revenue.
    ``split_by`` lists additional event columns to group by.
    """
    ad_events = events.where(col("event_name") == AD_WATCHED)
    impressions = (
        ad_events.withColumnsRenamed({"birth_day": "install_date", "day": "date"})
        .groupBy("app", "install_date", *_RATE_KEY, *split_by)
        .agg(count_distinct("event_id").alias("impressions"))
    )
    revenue = (col("cpm") * col("impressions") / impressions_per_rate).cast(MONEY)
    return match(impressions, _get_earliest_rates(rates), _RATE_KEY).withColumn(
        "revenue", revenue
    )


def _get_earliest_rates(rates: DataFrame) -> DataFrame:
    return rates.groupBy(*_RATE_KEY).agg(min_by("cpm", "rate_id").alias("cpm"))


def get_valued_events(
    events: DataFrame,
    rates: DataFrame,
    as_of: date,
    studio: Studio,
    *extra_columns: str,
) -> DataFrame:
    """Return first-session events (``is_new``), purchases (``amount_usd``, if valid) and ad impressions (``earned``).

    Events are scanned once and deduplicated. ``extra_columns`` lists additional event columns to keep.
    """
    is_ad = col("event_name") == AD_WATCHED
    relevant_events = events.where(
        is_new_player() | is_purchase_event(studio) | is_ad
    ).select(
        *("event_id", "app", "user_id", "platform", "country", "day", *extra_columns),
        is_new_player().alias("is_new"),
        is_ad.alias("is_ad"),
        when(is_valid_purchase(as_of, studio), purchase_price(studio)).alias(
            "amount_usd"
        ),
    )
    events_with_rates = match(
        relevant_events.distinct().withColumn("date", col("day")),
        _get_earliest_rates(rates),
        _RATE_KEY,
    )
    return events_with_rates.withColumn("earned", when(col("is_ad"), col("cpm")))


def compute_blended_revenue(
    events: DataFrame, rates: DataFrame, as_of: date, studio: Studio
) -> DataFrame:
    """Compute each daily cohort's cumulative purchase and ad revenue at every horizon it has reached."""
    horizons = studio.ltv.horizons
    valued_events = get_valued_events(events, rates, as_of, studio, "birth_day")
    cohort_events = valued_events.withColumns(
        {"install_date": col("birth_day"), "age": player_age()}
    )
    horizon_conditions = [col("age") <= horizon for horizon in horizons]

    def sum_by_horizon(amount: Column) -> Column:
        return array(
            *(total(when(condition, amount)) for condition in horizon_conditions)
        )

    cohorts = cohort_events.groupBy(*DAILY_COHORT).agg(
        count_distinct(when(col("is_new"), col("user_id"))).alias("players"),
        sum_by_horizon(col("amount_usd")).alias("paid"),
        sum_by_horizon(col("earned")).alias("earned"),
    )
    iap_revenue = get("paid", "slot") * studio.developer_share
    ad_revenue = get("earned", "slot")
    return explode_reached_horizons(
        cohorts.where("players > 0"), horizons, as_of
    ).select(
        *DAILY_COHORT,
        "horizon",
        "players",
        iap_revenue.cast("double").alias("iap_revenue"),
        ad_revenue.cast("double").alias("ad_revenue"),
        safe_divide(iap_revenue + ad_revenue, "players").alias("blended_arpu"),
    )


def compute_ad_source_yield(ad_revenue: DataFrame) -> DataFrame:
    """Compute weekly revenue, eCPM, fill rate and revenue share per app and ad source.

    Rates are recomputed from totals because the stored rates cannot be averaged.
    """
    has_fill_data = (col("requests") > 0) & col("impressions").isNotNull()
    filled, requested = (
        F.sum(when(has_fill_data, col(name))) for name in ("impressions", "requests")
    )
    revenue = sum_money("total_revenue")
    impressions = total("impressions")
    weekly = ad_revenue.withColumn("week", trunc("date", "week"))
    app_week_keys = ["week", "app_name"]
    source_metrics = weekly.groupBy(*app_week_keys, "ad_source").agg(
        revenue.alias("revenue"),
        impressions.alias("impressions"),
        safe_divide(1000 * revenue, impressions).alias("ecpm"),
        safe_divide(100 * filled, requested).alias("fill_rate"),
    )
    with_totals = match(
        source_metrics,
        weekly.groupBy(*app_week_keys).agg(revenue.alias("all_sources")),
        app_week_keys,
    )
    return with_totals.withColumn(
        "revenue_share", safe_divide("revenue", "all_sources")
    ).drop("all_sources")
