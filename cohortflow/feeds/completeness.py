"""Check that every request in a daily run has landed, with all the pages the vendor reported for it."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    when,
)

from cohortflow.feeds.aggregator import NETWORK_SPEND_FEED, parse_page_count
from cohortflow.feeds.payloads import add_audit_columns
from cohortflow.functions.numbers import total


class FetchRequest(NamedTuple):
    """Parameters of a vendor request. Dimensions that the feed is not split by are None."""

    feed: str
    app: str | None = None
    platform: str | None = None
    channel: str | None = None


def build_daily_requests(
    apps: Sequence[str], platforms: Sequence[str], channels: Sequence[str]
) -> list[FetchRequest]:
    """List the expected daily requests: network spend, plus installs and revenue per app and platform.

    Revenue is requested once for each of ``channels`` and once for all other channels.
    """
    requests = [FetchRequest(NETWORK_SPEND_FEED.name)]
    for app, platform in product(apps, platforms):
        requests.append(FetchRequest("installs", app, platform))
        requests += [
            FetchRequest("revenue", app, platform, channel)
            for channel in (*channels, None)
        ]
    return requests


def check_fetch_completeness(
    payloads: DataFrame, expected_requests: Sequence[FetchRequest]
) -> DataFrame:
    """Return the ``status`` of each expected or observed request, for every date with at least one payload.

    The status is ``missing``, ``failed`` (only errors), ``incomplete`` (fewer pages than reported, or a truncated
    page), ``empty`` or ``complete``. Retried pages are deduplicated by hash, so bodies are never shuffled.
    """
    group_key = ("run_date", *FetchRequest._fields)
    run_date = col("fetched_at").cast("date").alias("run_date")
    reported_pages = when(
        col("feed") == NETWORK_SPEND_FEED.name, parse_page_count(col("body"))
    )
    enriched_df = add_audit_columns(payloads).withColumns(
        {"digest": sha2("body", 256), "announced": reported_pages}
    )
    audit_df = enriched_df.select(
        run_date, *FetchRequest._fields, "status", "row_count", "digest", "announced"
    )
    distinct_pages_df = audit_df.groupBy(*audit_df.columns).agg(
        count("*").alias("copies")
    )

    def to_struct(request: FetchRequest) -> Column:
        return struct(
            *(
                lit(value).cast("string").alias(name)
                for name, value in request._asdict().items()
            )
        )

    if expected_requests:
        expected_df = (
            payloads.select(run_date)
            .distinct()
            .dropna()
            .select("*", inline(array(*map(to_struct, expected_requests))))
        )
        distinct_pages_df = distinct_pages_df.unionByName(
            expected_df, allowMissingColumns=True
        )
    requests_df = distinct_pages_df.groupBy(*group_key).agg(
        total(when(isnull("row_count"), col("copies"))).alias("errors"),
        count("row_count").alias("pages"),
        total("row_count").alias("row_count"),
        F.max(when(isnotnull("row_count"), col("announced"))).alias("expected_pages"),
        count_if(col("status") == "truncated").alias("truncated"),
    )
    pages = col("pages")
    expected_pages = col("expected_pages")
    missing_pages = when(expected_pages > pages, expected_pages - pages).when(
        expected_pages.isNotNull(), 0
    )
    status = (
        when(pages + col("errors") == 0, "missing")
        .when(pages == 0, "failed")
        .when((missing_pages > 0) | (col("truncated") > 0), "incomplete")
        .when(col("row_count") == 0, "empty")
        .otherwise("complete")
    )
    return requests_df.withColumns(
        {"missing_pages": missing_pages, "status": status}
    ).drop("truncated")
