"""Row-level business rules: traffic classes, campaign names, device ids and net revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, get, lit, lower, split, upper, when

from cohortflow.config import PLATFORMS, Studio
from cohortflow.functions.numbers import to_ticks
from cohortflow.functions.text import recode
from cohortflow.schemas import MONEY

PAID = "Paid"
ORGANIC = "Organic"
CROSS_PROMO = "Cross Promo"
USER_ACQUISITION = "UA"


def source_class(channel: Column, studio: Studio) -> Column:
    """Classify a channel as Organic if null, Cross Promo if owned by the studio, and Paid otherwise."""
    is_house_channel = channel.isin(*studio.analytics.house_channels)
    return (
        when(channel.isNull(), ORGANIC)
        .when(is_house_channel, CROSS_PROMO)
        .otherwise(PAID)
    )


def normalize_network_name(channel: Column, studio: Studio) -> Column:
    """Lower-case a channel and map the social network's channels to its name, so that names match across vendors."""
    name = lower(channel)
    is_social = name.isin(
        *(social_channel.lower() for social_channel in studio.social.channels)
    )
    return when(is_social, studio.social.network.lower()).otherwise(name)


def parse_campaign_app(campaign: Column, studio: Studio) -> Column:
    """Extract the app from a campaign named ``App_Platform_COUNTRY_free text``."""
    return _match_ignore_case(_get_name_part(campaign, 0), studio.app_names)


def parse_campaign_platform(campaign: Column) -> Column:
    """Extract the platform from a campaign named ``App_Platform_COUNTRY_free text``."""
    return _match_ignore_case(_get_name_part(campaign, 1), PLATFORMS)


def parse_campaign_country(campaign: Column) -> Column:
    """Extract the upper-case country code from a campaign named ``App_Platform_COUNTRY_free text``."""
    country = _get_name_part(campaign, 2)
    return when(country.rlike(r"\A[A-Za-z]{2}\z"), upper(country))


def _get_name_part(campaign: Column, position: int) -> Column:
    return get(split(campaign, "_"), position)


def _match_ignore_case(value: Column, choices: Sequence[str]) -> Column:
    return recode(lower(value), {choice.lower(): choice for choice in choices})


def coalesce_device_id(*columns: str) -> Column:
    """Return the first valid device id in ``columns``, lower-cased.

    Devices with tracking disabled send an id that is empty or all zeros.
    """
    return coalesce(*(when(col(name).rlike("[^0-]"), lower(name)) for name in columns))


def gross_revenue() -> Column:
    """Multiply ``amount_usd`` by ``occurrences``."""
    return (col("amount_usd") * col("occurrences")).try_cast(MONEY)


def net_revenue_ticks(gross_column: str, date_column: str, studio: Studio) -> Column:
    """Convert gross dollars to net revenue in ticks, after promotions and the store's commission.

    Requires the ``app`` and ``amount_usd`` columns. Promotions never apply to a null price. If
    promotions overlap, the first one listed takes precedence.
    """
    promotion_shares = [
        when(
            col(date_column).between(promotion.first_day, promotion.last_day)
            & (col("app") == app.name)
            & (col("amount_usd") != promotion.exempt_price),
            float(studio.developer_share * promotion.factor),
        )
        for app in studio.apps
        for promotion in app.promotions
    ]
    return to_ticks(
        col(gross_column)
        * coalesce(*promotion_shares, lit(float(studio.developer_share)))
    )
