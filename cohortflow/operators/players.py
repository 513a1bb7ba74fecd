"""Player metrics from raw app events: new users, retention and payer concentration.

Untracked devices share one user id, so to avoid skew every operator here aggregates a player's
events before any join or sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    get,
    lit,
    posexplode,
)

from cohortflow.functions.numbers import sum_money, safe_divide
from cohortflow.operators.ordered import with_running_totals

DAILY_COHORT = ("app", "platform", "install_date")


def is_new_player() -> Column:
    """Return whether an event belongs to an identified player's first session."""
    return (col("new_device") == "t") & col("user_id").isNotNull()


def is_payment() -> Column:
    """Return whether a purchase has a known payer and a positive price."""
    return col("user_id").isNotNull() & (col("amount_usd") > 0)


def player_age() -> Column:
    """Return the days from the player's install to the event. Can be negative if the device's clock is wrong."""
    return datediff("day", "birth_day")


def count_new_users(events: DataFrame) -> DataFrame:
    """Count distinct new players per day and acquisition segment."""
    keys = ("app", "platform", "day", "country", "channel", "campaign", "adset")
    return (
        events.where(is_new_player())
        .groupBy(*keys)
        .agg(count_distinct("user_id").alias("users"))
    )


def explode_reached_horizons(
    cohorts: DataFrame, horizons: Sequence[int], as_of: date
) -> DataFrame:
    """Explode each cohort into one row per ``horizon`` it has reached, with ``slot`` as the index into ``horizons``."""
    exploded = cohorts.select(
        "*", posexplode(lit(list(horizons))).alias("slot", "horizon")
    )
    return exploded.where(col("horizon") <= datediff(lit(as_of), "install_date"))


def cohort_retention(
    events: DataFrame, as_of: date, horizons: Sequence[int]
) -> DataFrame:
    """Compute day-N retention per daily cohort and horizon: the share of players active exactly N days after install."""
    age = player_age()
    relevant_events = events.where(
        col("user_id").isNotNull()
        & col("birth_day").isNotNull()
        & (is_new_player() | age.isin(*horizons))
    )
    activity_flags = [f"played_{horizon}" for horizon in horizons]
    players = relevant_events.groupBy(
        "app", "platform", col("birth_day").alias("install_date"), "user_id"
    ).agg(
        bool_or(is_new_player()).alias("is_member"),
        *(
            bool_or(age == horizon).alias(flag)
            for horizon, flag in zip(horizons, activity_flags)
        ),
    )
    grouped_by_cohort = players.where("is_member").groupBy(*DAILY_COHORT)
    cohort_counts = grouped_by_cohort.agg(
        count("*").alias("players"),
        array(*map(count_if, activity_flags)).alias("still_playing"),
    )
    retained = get("still_playing", "slot")
    return explode_reached_horizons(cohort_counts, horizons, as_of).select(
        *DAILY_COHORT,
        "horizon",
        "players",
        retained.alias("retained"),
        safe_divide(retained, "players").alias("retention"),
    )


def payer_concentration(purchases: DataFrame) -> DataFrame:
    """Rank each app's payers by revenue and compute the cumulative share of app revenue at each rank."""
    payments = purchases.where(is_payment())
    payers = payments.groupBy("app", "user_id").agg(
        count("*").alias("purchases"),
        sum_money("amount_usd").alias("revenue"),
        F.min("day").alias("first_day"),
    )
    ranked = with_running_totals(
        payers,
        ["app"],
        [desc("revenue"), "user_id"],
        {"position": lit(1), "earned": col("revenue")},
    )
    return ranked.select(
        *payers.columns,
        "position",
        safe_divide("earned", "earned_in_all").alias("cum_share"),
    )
