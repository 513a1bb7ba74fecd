"""Explicit schemas for every input and stored table. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 6)

# Placeholder for a dimension that a spend feed does not report, such as the ad.
NOT_APPLICABLE = "None"


def make_struct(**columns: DataType) -> StructType:
    """Build a struct of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def string_fields(*names: str) -> dict[str, DataType]:
    """Map each column name to the string type, for unpacking into :func:`make_struct`."""
    return dict.fromkeys(names, STRING)


def long_fields(*names: str) -> dict[str, DataType]:
    """Map each column name to the long type, for unpacking into :func:`make_struct`."""
    return dict.fromkeys(names, LONG)


SEGMENT_COLUMNS = (
    "app",
    "platform",
    "country",
    "acquire_source",
    "source",
    "campaign",
    "adset",
)

INSTALLS = make_struct(
    **string_fields(*SEGMENT_COLUMNS), install_date=DATE, installs=LONG
)
INSTALLS_KEY = (
    "app",
    "platform",
    "install_date",
    "country",
    "acquire_source",
    "campaign",
    "adset",
)

REVENUE = make_struct(
    **string_fields(*SEGMENT_COLUMNS),
    install_date=DATE,
    date=DATE,
    occurrences=LONG,
    amount_usd=MONEY,
    revenue=MONEY,
)
REVENUE_KEY = (*INSTALLS_KEY, "date", "amount_usd")

NETWORK_SPEND = make_struct(
    date=DATE,
    **string_fields(
        "app", "platform", "country", "account_name", "acquire_source", "campaign"
    ),
    **string_fields(
        "campaign_id", "adset_id", "ad_id", "marketing_type", "app_install_state"
    ),
    spend=MONEY,
    **long_fields(
        "installs", "clicks", "impressions", "unique_clicks", "unique_impressions"
    ),
)
_SOCIAL_DETAILS = make_struct(
    **string_fields("account_id", "adset", "ad", "title", "ad_copy"),
    age_min=INT,
    age_max=INT,
    **string_fields("gender", "user_os", "event_type", "placement"),
)
SPENDING = StructType([*NETWORK_SPEND, *_SOCIAL_DETAILS])
SPENDING_KEY = (
    "date",
    "app",
    "platform",
    "acquire_source",
    "campaign_id",
    "adset_id",
    "ad_id",
    "country",
)
SPENDING_MEASURES = (
    "spend",
    "installs",
    "clicks",
    "impressions",
    "unique_clicks",
    "unique_impressions",
)

AD_REVENUE = make_struct(
    date=DATE,
    **string_fields("app_name", "country", "ad_source"),
    total_revenue=MONEY,
    ecpm=DOUBLE,
    fill_rate=DOUBLE,
    requests=DOUBLE,
    impressions=LONG,
)

LOADED_AD_REVENUE = StructType([*AD_REVENUE, *make_struct(loaded_on=DATE)])

ATTRIBUTION = make_struct(
    log_id=LONG,
    **string_fields("record_type", "app", "platform"),
    install_date=DATE,
    **string_fields(
        "install_time", "ad_network", "campaign", "publisher_campaign", "my_campaign"
    ),
    **string_fields(
        "sub_publisher", "sub_publisher_id", "sub_site", "sub_site_id", "publisher_sub1"
    ),
    **string_fields("ios_ifa", "google_aid", "mat_id"),
    event_date=DATE,
    event_time=STRING,
    revenue_usd=MONEY,
    purchase_validation_status=INT,
)
ATTRIBUTION_KEY = ("mat_id", "event_date", "event_time", "record_type")
ADVERTISING_IDS = ("ios_ifa", "google_aid")

# Values of the record_type and purchase_validation_status columns.
INSTALL_RECORD = "install"
PURCHASE_RECORD = "event"
VERIFIED = 0
INVALID = 1

APP_EVENTS = make_struct(
    **long_fields("event_id", "user_id"),
    **string_fields("app", "platform"),
    event_time=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
    day=DATE,
    birth_day=DATE,
    **string_fields(
        "event_name",
        "country",
        "channel",
        "campaign",
        "adset",
        "new_device",
        "jailbroken",
    ),
    attributes=MapType(STRING, STRING),
)

VENDOR_PAYLOADS = make_struct(
    payload_id=LONG,
    feed=STRING,
    fetched_at=TIMESTAMP_NTZ,
    **string_fields("app", "platform", "channel", "body"),
)

AD_INSIGHTS = make_struct(
    insight_id=LONG,
    fetched_at=TIMESTAMP_NTZ,
    **string_fields(
        "account_id", "account_name", "date_start", "campaign_name", "campaign_id"
    ),
    **string_fields("adset_name", "adset_id", "ad_name", "ad_id", "country"),
    **string_fields(
        "spend",
        "impressions",
        "reach",
        "inline_link_clicks",
        "unique_inline_link_clicks",
    ),
    unique_actions=ArrayType(make_struct(**string_fields("action_type", "value"))),
)

ADSETS = make_struct(
    adset_id=STRING,
    targeting=make_struct(
        age_min=INT,
        age_max=INT,
        user_os=ArrayType(STRING),
        app_install_state=STRING,
        publisher_platforms=ArrayType(STRING),
        genders=ArrayType(INT),
    ),
    promoted_object=make_struct(
        **string_fields("object_store_url", "application_id", "custom_event_type")
    ),
)

AD_CREATIVES = make_struct(
    ad_id=STRING, creatives=ArrayType(make_struct(**string_fields("title", "body")))
)

ATTRIBUTION_LOG = make_struct(
    log_id=LONG,
    fetched_at=TIMESTAMP_NTZ,
    **string_fields(
        "record_type", "site_name", "sdk", "created", "publisher_name", "campaign_name"
    ),
    **string_fields("publisher_sub_campaign_name", "advertiser_sub_campaign_name"),
    **string_fields("publisher_sub_publisher_id", "publisher_sub_publisher_name"),
    **string_fields(
        "publisher_sub_site_id", "publisher_sub_site_name", "publisher_sub1"
    ),
    **string_fields("ios_ifa", "google_aid", "mat_id"),
    **string_fields("install_created", "revenue_usd", "purchase_validation_status"),
)

CAMPAIGN_ALIASES = make_struct(
    alias_id=LONG, **string_fields("raw_name", "platform", "network", "canonical_name")
)

AD_RATES = make_struct(
    rate_id=LONG, date=DATE, **string_fields("platform", "country"), cpm=MONEY
)

MARKET_SPEND = make_struct(market_id=LONG, date=DATE, network=STRING, spend=MONEY)
MARKET_INSTALLS = make_struct(market_id=LONG, date=DATE, installs=LONG)

INPUT_TABLES = {
    "app_events": APP_EVENTS,
    "vendor_payloads": VENDOR_PAYLOADS,
    "ad_insights": AD_INSIGHTS,
    "adsets": ADSETS,
    "ad_creatives": AD_CREATIVES,
    "attribution_log": ATTRIBUTION_LOG,
    "campaign_aliases": CAMPAIGN_ALIASES,
    "ad_rates": AD_RATES,
    "market_spend": MARKET_SPEND,
    "market_installs": MARKET_INSTALLS,
    "stored_installs": INSTALLS,
    "stored_revenue": REVENUE,
    "stored_spending": SPENDING,
    "stored_ad_revenue": AD_REVENUE,
}
