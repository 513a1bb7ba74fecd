"""Streaming jobs for metrics that vendors restate.

Stored rows include their fetch timestamp, so a late-arriving older fetch never overwrites
a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct
from pyspark.sql.types import StructType

from cohortflow.feeds import analytics, payloads, social
from cohortflow.functions.dates import days_until_fetch
from cohortflow.functions.numbers import sum_money, safe_divide, total
from cohortflow.jobs.intake import process_new_pages, take_in
from cohortflow.jobs.run import Run
from cohortflow.operators import merge
from cohortflow.schemas import (
    LONG,
    DATE,
    DOUBLE,
    INSTALLS,
    INSTALLS_KEY,
    INT,
    TIMESTAMP_NTZ,
    MONEY,
    make_struct,
    string_fields,
)
from cohortflow.sources import sinks
from cohortflow.streaming.runner import StreamingJob, read_landing_stream

_FETCH_ORDER_SCHEMA = make_struct(
    fetched_at=TIMESTAMP_NTZ, payload_id=LONG, row_pos=INT
)
_LIVE_INSTALLS_SCHEMA = StructType(
    [
        *INSTALLS,
        *make_struct(first_fetch=_FETCH_ORDER_SCHEMA, last_fetch=_FETCH_ORDER_SCHEMA),
    ]
)

_AD_METRICS_KEY = ("date", "campaign_id", "adset_id", "ad_id", "country")
_AD_METRICS_SCHEMA = make_struct(
    date=DATE,
    **string_fields(*_AD_METRICS_KEY[1:]),
    fetched_at=TIMESTAMP_NTZ,
    insight_id=LONG,
    spend=MONEY,
    installs=LONG,
)
_DAILY_CPI_SCHEMA = make_struct(
    date=DATE,
    **string_fields("app", "platform"),
    figures=LONG,
    spend=MONEY,
    installs=LONG,
    cpi=DOUBLE,
)


def live_installs(run: Run) -> StreamingJob:
    """Build the job that upserts installs from each payload, limited to the lookback window of its fetch.

    Raw responses are listed on executors: there are too many for a file stream, which also skips zero-byte files.
    """
    table_name = "live/installs"
    feed = analytics.INSTALLS_FEED
    table = run.warehouse.by_day(table_name, _LIVE_INSTALLS_SCHEMA, "install_date")
    if not table.version:
        # Null fields sort first, so the seeded rows count as older than any fetch.
        null_fetch = struct(
            *(
                lit(None).cast(field.dataType).alias(field.name)
                for field in _FETCH_ORDER_SCHEMA
            )
        )
        table.overwrite(
            run.read("stored_installs").withColumns(
                {"first_fetch": null_fetch, "last_fetch": null_fetch}
            )
        )

    def upsert_pages(pages: DataFrame) -> None:
        installs = analytics.install_rows(
            feed.dated_rows(pages), run.read("campaign_aliases"), run.studio
        )
        installs_in_window = installs.where(
            days_until_fetch("install_date").between(0, run.studio.look_back_days)
        )
        fetch_order = struct(*payloads.ARRIVAL_ORDER)
        fetched = installs_in_window.select(
            *INSTALLS.names,
            fetch_order.alias("first_fetch"),
            fetch_order.alias("last_fetch"),
        )
        sinks.merge_into(table, fetched, _merge_installs)

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        take_in(run, feed, batch_df, upsert_pages, "live_installs")

    if run.landing.has_raw_responses:
        return StreamingJob.polling(
            lambda: process_new_pages(
                run, feed, table_name, upsert_pages, "live_installs"
            ),
            table,
        )
    return StreamingJob(
        read_landing_stream(run, "vendor_payloads", table_name).where(
            col("feed") == feed.name
        ),
        apply_batch,
        table,
    )


def _merge_installs(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    return (
        stored.unionByName(fetched)
        .groupBy(*INSTALLS_KEY)
        .agg(
            min_by("source", "first_fetch").alias("source"),
            max_by("installs", "last_fetch").alias("installs"),
            F.min("first_fetch").alias("first_fetch"),
            F.max("last_fetch").alias("last_fetch"),
        )
    )


def live_ad_spend(run: Run) -> StreamingJob:
    """Build the job that aggregates the latest social ad metrics into spend and cost per install by day, app and platform."""
    table_name = "live/ad_spend"
    metrics_table = run.warehouse.by_day("live/ad_figures", _AD_METRICS_SCHEMA, "date")
    daily_cpi_table = run.warehouse.by_month(table_name, _DAILY_CPI_SCHEMA, "date")

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        affected_partitions = sinks.merge_into(
            metrics_table, batch_df, _merge_latest_metrics
        )
        targeting = social.flatten_adset_targeting(run.read("adsets"), run.studio)
        segments = (
            metrics_table.read(affected_partitions)
            .join(targeting, "adset_id", "left")
            .groupBy("date", "app", "platform")
        )
        totals = segments.agg(
            count("*").alias("figures"),
            sum_money("spend").alias("spend"),
            total("installs").alias("installs"),
        )
        sinks.replace_keys(
            daily_cpi_table,
            totals.withColumn("cpi", safe_divide("spend", "installs")),
            ["date"],
        )

    insights = social.normalize_insights(
        read_landing_stream(run, "ad_insights", table_name), run.studio
    )
    return StreamingJob(
        insights.select(*_AD_METRICS_SCHEMA.names), apply_batch, daily_cpi_table
    )


def _merge_latest_metrics(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    arrivals = merge.with_arrival_order(
        stored.unionByName(fetched), *social.ARRIVAL_ORDER
    )
    return merge.deduplicate_arrivals(
        arrivals, _AD_METRICS_KEY, measures=(*social.ARRIVAL_ORDER, "spend", "installs")
    )
