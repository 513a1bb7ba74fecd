"""Streaming aggregations over raw app events."""

from __future__ import annotations

from pyspark.sql.functions import col, count, when

from cohortflow.functions.marketing import net_revenue_ticks, source_class
from cohortflow.functions.numbers import to_dollars, total
from cohortflow.jobs.run import Run
from cohortflow.operators.cohorts import horizon_column
from cohortflow.operators.players import DAILY_COHORT, is_new_player, player_age
from cohortflow.operators.purchases import get_raw_purchases
from cohortflow.streaming.runner import StreamingJob, read_landing_stream

EARLY_HORIZONS = (1, 7, 30)


def live_new_users(run: Run) -> StreamingJob:
    """Maintain an exact distinct count of new players per app, platform, day and source class."""
    name = "live/new_users"
    key = ("app", "platform", "day", "source")
    new_player_events_df = read_landing_stream(run, "app_events", name).where(
        is_new_player()
    )
    players_df = new_player_events_df.withColumn(
        "source", source_class(col("channel"), run.studio)
    ).select(*key, "user_id")
    totals_df = players_df.dropDuplicates().groupBy(*key).agg(count("*").alias("users"))
    return StreamingJob.of_totals(
        totals_df, run.warehouse.by_month(name, totals_df.schema, "day"), key
    )


def live_cohort_revenue(run: Run) -> StreamingJob:
    """Aggregate each daily cohort's purchase count, total net revenue and net revenue at each early horizon."""
    name = "live/cohort_revenue"
    purchases_df = get_raw_purchases(
        read_landing_stream(run, "app_events", name), run.stream_day, run.studio
    ).select(
        "event_id",
        "app",
        "platform",
        col("birth_day").alias("install_date"),
        player_age().alias("age"),
        net_revenue_ticks("amount_usd", "day", run.studio).alias("net"),
    )
    net_revenue = col("net")
    totals_df = (
        purchases_df.dropDuplicates(["event_id"])
        .groupBy(*DAILY_COHORT)
        .agg(
            count("*").alias("purchases"),
            to_dollars(total(net_revenue)).alias("total_revenue"),
            *(
                to_dollars(total(when(col("age") <= horizon, net_revenue))).alias(
                    horizon_column(horizon)
                )
                for horizon in EARLY_HORIZONS
            ),
        )
    )
    table = run.warehouse.by_month(name, totals_df.schema, "install_date")
    return StreamingJob.of_totals(totals_df, table, DAILY_COHORT)
