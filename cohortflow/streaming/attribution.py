"""Streaming jobs over the attribution vendor's log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, greatest, isnotnull

from cohortflow.feeds.attribution import ARRIVAL_ORDER, normalize_attribution_rows
from cohortflow.jobs.run import Run
from cohortflow.operators.conversions import (
    TIMESTAMPS_SCHEMA,
    PAIR_KEY,
    PAIRS_SCHEMA,
    find_new_pairs,
    extract_log_timestamps,
    get_candidate_days,
)
from cohortflow.operators.merge import (
    get_first_arrivals,
    with_arrival_order,
    anti_join_keys,
)
from cohortflow.operators.quality import assign_log_slices
from cohortflow.schemas import (
    ATTRIBUTION,
    ATTRIBUTION_KEY,
    INSTALL_RECORD,
    PURCHASE_RECORD,
)
from cohortflow.session import ScratchDir
from cohortflow.sources import sinks
from cohortflow.streaming.runner import StreamingJob, read_landing_stream


def live_attribution(run: Run) -> StreamingJob:
    """Ingest and deduplicate attribution records, however late they arrive. Existing rows are never updated."""
    name = "live/attribution"
    table = run.warehouse.by_day(name, ATTRIBUTION, "event_date", ATTRIBUTION_KEY)

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        deduplicated_df = get_first_arrivals(
            with_arrival_order(batch_df, *ARRIVAL_ORDER), ATTRIBUTION_KEY
        )
        sinks.insert_if_absent(table, deduplicated_df, ATTRIBUTION_KEY)

    attribution_df = normalize_attribution_rows(
        read_landing_stream(run, "attribution_log", name), run.studio
    )
    return StreamingJob(
        attribution_df.where(isnotnull("event_date")), apply_batch, table
    )


def live_slice_totals(run: Run) -> StreamingJob:
    """Count log rows per network and half-day slice, flagging slices that reach the per-request row limit."""
    name = "live/slice_totals"
    key = ("ad_network", "slice_start")
    install_count, purchase_count = (
        count_if(col("record_type") == record_type)
        for record_type in (INSTALL_RECORD, PURCHASE_RECORD)
    )
    totals_df = (
        assign_log_slices(read_landing_stream(run, "attribution_log", name))
        .groupBy(*key)
        .agg(
            install_count.alias("install_rows"),
            purchase_count.alias("event_rows"),
            (
                greatest(install_count, purchase_count)
                >= run.studio.attribution.slice_row_cap
            ).alias("capped"),
        )
    )
    return StreamingJob.of_totals(
        totals_df, run.warehouse.by_month(name, totals_df.schema, "slice_start"), key
    )


def live_conversions(run: Run) -> StreamingJob:
    """Join each install to that installation's purchases in the following week, regardless of arrival order.

    Past installs and purchases are stored in a date-partitioned table, and each micro-batch reads only dates within a
    week of its own rows. Unlike stream-stream join state, this lets each batch split skewed keys as finely as needed.
    """
    name = "live/conversions"
    pairs_table = run.warehouse.by_day(name, PAIRS_SCHEMA, "purchased_at")
    timestamps_table = run.warehouse.by_day(
        f"{name}/moments", TIMESTAMPS_SCHEMA, "moment"
    )

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        with ScratchDir(run.spark, "conversions") as scratch:
            incoming_df = scratch.table(batch_df.distinct())
            existing_df = timestamps_table.read(
                timestamps_table.partitions_of(get_candidate_days(incoming_df))
            )
            new_df = (
                scratch.table(
                    anti_join_keys(incoming_df, existing_df, TIMESTAMPS_SCHEMA.names)
                )
                if timestamps_table.partitions
                else incoming_df
            )
            # Write pairs first: after a failure between the writes, the retry recomputes them without adding duplicates.
            sinks.insert_if_absent(
                pairs_table, find_new_pairs(existing_df, new_df), PAIR_KEY
            )
            timestamps_table.append(new_df)

    return StreamingJob(
        extract_log_timestamps(read_landing_stream(run, "attribution_log", name)),
        apply_batch,
        pairs_table,
    )
