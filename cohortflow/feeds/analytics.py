"""Parse the in-app analytics vendor's install and purchase extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from cohortflow.config import Studio
from cohortflow.feeds.payloads import LINEAGE_COLUMNS, Feed
from cohortflow.functions.marketing import gross_revenue
from cohortflow.functions.parsing import read_count, read_date, read_price
from cohortflow.operators.campaigns import classify_source
from cohortflow.schemas import INSTALLS, REVENUE, make_struct, string_fields

_SEGMENT_FIELDS = ("country", "channel", "campaign", "adset")

INSTALLS_FEED = Feed(
    "installs",
    make_struct(**string_fields("day", *_SEGMENT_FIELDS, "users")),
    ("day",),
    has_amounts=False,
)


def build_revenue_feed(studio: Studio) -> Feed:
    """Build the feed definition for purchase extracts, where each app uses its own price field name."""
    fields = (
        "day",
        "birth_day",
        *_SEGMENT_FIELDS,
        "occurrences",
        *studio.analytics.price_fields,
    )
    return Feed("revenue", make_struct(**string_fields(*fields)), ("day", "birth_day"))


def install_rows(raw_df: DataFrame, aliases_df: DataFrame, studio: Studio) -> DataFrame:
    """Return install counts by day and segment, one row per source record."""
    typed_df = raw_df.select(
        *LINEAGE_COLUMNS,
        "app",
        "platform",
        *(f"row.{field}" for field in _SEGMENT_FIELDS),
        read_date(col("row.day")).alias("install_date"),
        read_count(col("row.users")).alias("installs"),
    )
    return classify_source(typed_df, aliases_df, studio).select(
        *LINEAGE_COLUMNS, *INSTALLS.names
    )


def union_revenue_channels(raw_df: DataFrame, studio: Studio) -> DataFrame:
    """Normalize the per-channel and catch-all extracts to one schema, leaving ``price`` unparsed.

    Social channels are requested individually to get adsets, so their channel comes from the request;
    all other rows have their own channel field.
    """
    row = col("row")
    return raw_df.select(
        *LINEAGE_COLUMNS,
        "app",
        "platform",
        "row.country",
        coalesce("channel", "row.channel").alias("channel"),
        "row.campaign",
        "row.adset",
        read_date(row["birth_day"]).alias("install_date"),
        read_date(row["day"]).alias("date"),
        read_count(row["occurrences"]).alias("occurrences"),
        coalesce(*(row[field] for field in studio.analytics.price_fields)).alias(
            "price"
        ),
    )


def add_revenue_columns(df: DataFrame) -> DataFrame:
    """Add ``amount_usd`` and gross ``revenue`` from the ``price`` string and ``occurrences``."""
    return df.withColumn("amount_usd", read_price(col("price"))).withColumn(
        "revenue", gross_revenue()
    )


def build_revenue_rows(
    raw_df: DataFrame, aliases_df: DataFrame, studio: Studio
) -> DataFrame:
    """Return purchases by cohort, day and price, one row per source record."""
    revenue_df = add_revenue_columns(union_revenue_channels(raw_df, studio))
    return classify_source(revenue_df, aliases_df, studio).select(
        *LINEAGE_COLUMNS, *REVENUE.names
    )
