"""Parse and deduplicate the attribution vendor's device-level log of installs and purchases."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, posexplode, when

from cohortflow.config import Studio
from cohortflow.feeds.payloads import DEFAULT_ROW_FIELD, to_quarantine_rows
from cohortflow.functions.dates import format_time_of_day, days_until_fetch
from cohortflow.functions.json_rows import quote_decimals, parse_row_array
from cohortflow.functions.parsing import read_count, read_money, read_wall_clock
from cohortflow.operators import merge
from cohortflow.schemas import (
    ATTRIBUTION,
    ATTRIBUTION_KEY,
    ATTRIBUTION_LOG,
    INSTALL_RECORD,
    INVALID,
    make_struct,
    string_fields,
)

ARRIVAL_ORDER = ("fetched_at", "log_id")

# Maps vendor field names to warehouse column names.
COLUMN_NAMES = {
    "site_name": "app",
    "sdk": "platform",
    "publisher_name": "ad_network",
    "campaign_name": "campaign",
    "publisher_sub_campaign_name": "publisher_campaign",
    "advertiser_sub_campaign_name": "my_campaign",
    "publisher_sub_publisher_name": "sub_publisher",
    "publisher_sub_publisher_id": "sub_publisher_id",
    "publisher_sub_site_name": "sub_site",
    "publisher_sub_site_id": "sub_site_id",
}

# Maps vendor-supplied log columns to their JSON response keys, e.g. site_name is sent as "site.name".
RESPONSE_KEYS = {
    name: re.sub("_name$", ".name", name)
    for name in ATTRIBUTION_LOG.names
    if name not in (*ARRIVAL_ORDER, "record_type")
}
_RESPONSE_LINEAGE_COLUMNS = ("fetched_at", "page", "row_pos")


def normalize_attribution_rows(
    log_df: DataFrame,
    studio: Studio,
    lineage_columns: Sequence[str] = ("log_id", "fetched_at"),
) -> DataFrame:
    """Normalize installs and purchases from tracked networks to one schema, keeping refetched duplicates."""
    is_install = col("record_type") == INSTALL_RECORD
    status = read_count(col("purchase_validation_status")).try_cast("int")
    timestamped_df = _filter_tracked_networks(log_df, studio).withColumns(
        {
            "happened": read_wall_clock(col("created")),
            "installed": read_wall_clock(coalesce("install_created", "created")),
        }
    )
    typed_df = timestamped_df.withColumnsRenamed(COLUMN_NAMES).withColumns(
        {
            "event_date": col("happened").cast("date"),
            "event_time": format_time_of_day(col("happened")),
            "install_date": col("installed").cast("date"),
            "install_time": format_time_of_day(col("installed")),
            "revenue_usd": when(is_install, 0).otherwise(
                read_money(col("revenue_usd"))
            ),
            "purchase_validation_status": when(is_install, INVALID).otherwise(status),
        }
    )
    return typed_df.select(*lineage_columns, *ATTRIBUTION.names[1:])


def get_invalid_timestamp_rows(
    log_df: DataFrame, studio: Studio, id_column: str = "log_id"
) -> DataFrame:
    """Return quarantine rows for tracked-network records whose ``created`` timestamp cannot be parsed."""
    return to_quarantine_rows(
        _filter_tracked_networks(log_df, studio).where(
            read_wall_clock(col("created")).isNull()
        ),
        id_column,
    )


def deduplicate_attribution_log(
    log_df: DataFrame, studio: Studio, columns: Sequence[str] = ATTRIBUTION.names
) -> DataFrame:
    """Keep the first arrival of each record, among rows within the lookback window of their own fetch.

    Only the record key and ``columns`` go through the shuffle.
    """
    selected_columns = [
        name for name in ATTRIBUTION.names if name in (*ATTRIBUTION_KEY, *columns)
    ]
    in_window_df = normalize_attribution_rows(log_df, studio).where(
        days_until_fetch("event_date").between(0, studio.look_back_days)
    )
    arrivals_df = merge.with_arrival_order(in_window_df, *ARRIVAL_ORDER).select(
        *selected_columns, merge.ARRIVAL_COLUMN
    )
    return merge.get_first_arrivals(arrivals_df, ATTRIBUTION_KEY)


def parse_response_pages(files_df: DataFrame) -> DataFrame:
    """Parse raw responses into ``page`` and ``rows``; ``rows`` is null if the row array is missing or incomplete."""
    page = col("number").try_cast("int")
    rows = parse_row_array(
        quote_decimals(col("body")),
        DEFAULT_ROW_FIELD,
        make_struct(**string_fields(*RESPONSE_KEYS.values())),
    )
    return files_df.select(
        "file",
        "fetched_at",
        "record_type",
        page.alias("page"),
        when(page >= 0, rows).alias("rows"),
    )


def flatten_response_pages(pages_df: DataFrame) -> DataFrame:
    """Explode pages into rows with the log's column names, using ``page`` and ``row_pos`` in place of a log id."""
    exploded_df = pages_df.select(
        "fetched_at", "record_type", "page", posexplode("rows").alias("row_pos", "row")
    )
    return exploded_df.withColumns(
        {name: col("row")[key] for name, key in RESPONSE_KEYS.items()}
    ).drop("row")


def deduplicate_response_log(log_df: DataFrame, studio: Studio) -> DataFrame:
    """Deduplicate the output of :func:`flatten_response_pages` like :func:`deduplicate_attribution_log`.

    Within a fetch, arrival order is by network name, then page and row position.
    """
    normalized_df = normalize_attribution_rows(
        log_df, studio, _RESPONSE_LINEAGE_COLUMNS
    )
    in_window_df = normalized_df.where(
        days_until_fetch("event_date").between(0, studio.look_back_days)
    )
    return merge.get_first_arrivals(
        merge.with_arrival_order(
            in_window_df, "fetched_at", "ad_network", "page", "row_pos"
        ),
        ATTRIBUTION_KEY,
    )


def _filter_tracked_networks(log_df: DataFrame, studio: Studio) -> DataFrame:
    return log_df.where(col("publisher_name").isin(*studio.attribution.networks))
