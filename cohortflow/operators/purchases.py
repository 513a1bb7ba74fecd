"""Validate purchases in raw app events, parse their prices and report rejection reasons."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from cohortflow.config import PurchaseRule, Studio
from cohortflow.functions.marketing import gross_revenue
from cohortflow.functions.numbers import coalesce_zero, safe_divide, total
from cohortflow.functions.parsing import read_price
from cohortflow.schemas import MONEY

PURCHASE_COLUMNS = (
    "user_id",
    "app",
    "platform",
    "event_time",
    "day",
    "birth_day",
    "transaction_id",
    "amount_usd",
)

# Placeholder values that the apps log when the store did not issue a transaction id.
MISSING_TRANSACTION_IDS = ("null", "<null>")


def _apply_app_rule(
    studio: Studio, build_expr: Callable[[PurchaseRule], Column]
) -> Column:
    """Apply ``build_expr`` to the purchase rule of each row's app, returning null for unknown apps."""
    return coalesce(
        *(when(col("app") == app.name, build_expr(app.purchase)) for app in studio.apps)
    )


def _attribute(name: str) -> Column:
    return col("attributes")[name]


def _transaction_id(rule: PurchaseRule) -> Column:
    name = rule.transaction_attribute
    if name is None:
        return lit(None).cast("string")
    return when(col("platform") == "iOS", _attribute(f"n:{name}")).otherwise(
        _attribute(f"a:{name}")
    )


def _has_receipt(rule: PurchaseRule) -> Column:
    return (
        ~_transaction_id(rule).isin(*MISSING_TRANSACTION_IDS)
        if rule.transaction_attribute
        else lit(True)
    )


def _is_completed(rule: PurchaseRule) -> Column:
    required_checks = [
        _attribute(name) == value for name, value in rule.must_be.items()
    ]
    nullable_checks = [
        _attribute(name) == value for name, value in rule.must_be_if_set.items()
    ]
    nullable_checks += [
        ~_attribute(name).isin(*values) for name, values in rule.must_not_be.items()
    ]
    return reduce(
        and_,
        [*required_checks, *(coalesce(check, lit(True)) for check in nullable_checks)],
        lit(True),
    )


def _validity_rules(as_of: date | Column, studio: Studio) -> dict[str, Column]:
    """Return the purchase validation rules in evaluation order. A null result counts as a failure."""
    return {
        "dates": (col("day") <= as_of)
        & col("birth_day").between(studio.analytics.first_cohort, as_of),
        "event_name": col("event_name")
        == _apply_app_rule(studio, lambda rule: lit(rule.event_name)),
        "jailbroken": (col("platform") != "iOS") | (col("jailbroken") == "No"),
        "transaction": _apply_app_rule(studio, _has_receipt),
        "state": _apply_app_rule(studio, _is_completed),
    }


def is_purchase_event(studio: Studio) -> Column:
    """Return whether an event's name matches any app's purchase event name, regardless of validity."""
    return col("event_name").isin(
        *sorted({app.purchase.event_name for app in studio.apps})
    )


def is_valid_purchase(as_of: date | Column, studio: Studio) -> Column:
    """Return whether an event is a valid purchase. The event name and date predicates are pushed down to the scan."""
    return reduce(
        and_, _validity_rules(as_of, studio).values(), is_purchase_event(studio)
    )


def purchase_price(studio: Studio) -> Column:
    """Return a purchase event's price in dollars, or null if it is missing or cannot be parsed."""
    return read_price(
        _apply_app_rule(studio, lambda rule: _attribute(rule.price_attribute))
    )


def get_raw_purchases(
    events: DataFrame, as_of: date | Column, studio: Studio
) -> DataFrame:
    """Return valid purchase events with ``transaction_id`` and ``amount_usd``, without deduplicating redeliveries."""
    return events.where(is_valid_purchase(as_of, studio)).withColumns(
        {
            "transaction_id": _apply_app_rule(studio, _transaction_id),
            "amount_usd": purchase_price(studio),
        }
    )


def get_valid_purchases(
    events: DataFrame,
    as_of: date,
    studio: Studio,
    columns: Sequence[str] = PURCHASE_COLUMNS,
) -> DataFrame:
    """Return deduplicated valid purchases with ``event_id`` and ``columns``. Redeliveries are exact duplicates."""
    return (
        get_raw_purchases(events, as_of, studio).select("event_id", *columns).distinct()
    )


def count_purchases(events: DataFrame, as_of: date, studio: Studio) -> DataFrame:
    """Count purchases per cohort, day and price. To match the vendor, only social channels are split by adset."""
    keys = (
        "app",
        "platform",
        "day",
        "birth_day",
        "country",
        "channel",
        "campaign",
        "adset",
        "amount_usd",
    )
    social_adset = when(col("channel").isin(*studio.social.channels), col("adset"))
    purchases = get_valid_purchases(
        events.withColumn("adset", social_adset), as_of, studio, keys
    )
    return (
        purchases.groupBy(*keys)
        .agg(count("*").alias("occurrences"))
        .withColumn("revenue", gross_revenue())
    )


def count_rejection_reasons(
    events: DataFrame, as_of: date, studio: Studio
) -> DataFrame:
    """Count purchase events per app, platform, day and outcome (the first failed rule, or ``valid``)."""
    rejection_reasons = (
        when(~condition.eqNullSafe(True), name)
        for name, condition in _validity_rules(as_of, studio).items()
    )
    daily_keys = ("app", "platform", "day")
    outcomes = events.where(is_purchase_event(studio)).select(
        "event_id",
        *daily_keys,
        coalesce(*rejection_reasons, lit("valid")).alias("outcome"),
    )
    outcome_counts = (
        outcomes.distinct()
        .groupBy(*daily_keys, "outcome")
        .agg(count("*").alias("events"))
    )
    return outcome_counts.withColumn(
        "share",
        safe_divide("events", F.sum("events").over(Window.partitionBy(*daily_keys))),
    )


def find_replayed_transactions(purchases: DataFrame) -> DataFrame:
    """Find reused transaction ids in the output of :func:`get_valid_purchases` and sum the revenue after first use."""
    first_purchase = F.min(struct("event_time", "event_id", "amount_usd"))
    grouped_by_transaction = purchases.where(col("transaction_id").isNotNull()).groupBy(
        "app", "transaction_id"
    )
    return grouped_by_transaction.agg(
        count("*").alias("events"),
        count_distinct("user_id").alias("users"),
        first_purchase["event_id"].alias("first_event_id"),
        (total("amount_usd") - coalesce_zero(first_purchase["amount_usd"]))
        .cast(MONEY)
        .alias("excess_revenue"),
    ).where("events > 1")
