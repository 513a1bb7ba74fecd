"""Per-campaign conversion funnel from install to repeat purchase.

Each stage joins its events to the players who reached the previous stage and immediately aggregates with ``min``.
Events are never collected or sorted per player, so the id shared by all untracked devices does not cause task skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lag, lit, sequence, struct

from cohortflow.config import Studio
from cohortflow.functions.numbers import coalesce_zero, safe_divide
from cohortflow.operators.campaigns import classify_source
from cohortflow.operators.joins import match
from cohortflow.operators.ordered import compute_exact_medians
from cohortflow.operators.players import is_new_player
from cohortflow.operators.purchases import is_valid_purchase
from cohortflow.session import ScratchDir

_PLAYER_KEY = ("app", "user_id")
_SEGMENT_KEY = ("app", "platform", "source", "campaign")


def get_purchase_steps(as_of: date, studio: Studio) -> list[Column]:
    """Return the funnel step conditions: level completion, store view, valid purchase and repeat purchase."""
    event_name = col("event_name")
    is_purchase = is_valid_purchase(as_of, studio)
    return [
        event_name == "Level Completed",
        event_name == "Store Viewed",
        is_purchase,
        is_purchase,
    ]


def build_conversion_funnel(
    events_df: DataFrame,
    aliases_df: DataFrame,
    steps: Sequence[Column],
    as_of: date,
    studio: Studio,
) -> DataFrame:
    """Compute ``players``, ``conversion`` and ``median_seconds`` since install per acquisition segment and ``stage``.

    Stage 1 is a player's first event on a new device. Each later stage is the first event after the previous
    stage that meets its condition in ``steps``. Events are ordered by time and then id, so a redelivered event
    does not advance the funnel. Stages with no players are still included in the output.
    """
    player_events_df = events_df.where(isnotnull("user_id") & (col("day") <= as_of))
    player_events_df = player_events_df.withColumn(
        "moment", struct("event_time", "event_id")
    )
    first_event = F.min(
        struct("moment", "platform", "country", "channel", "campaign", "adset")
    ).alias("origin")
    installs_df = (
        player_events_df.where(is_new_player())
        .groupBy(*_PLAYER_KEY)
        .agg(first_event)
        .select(*_PLAYER_KEY, "origin.*")
    )
    player_cols = ("user_id", *_SEGMENT_KEY, "installed_at")

    with ScratchDir(events_df.sparkSession, "funnel") as scratch:
        players_df = classify_source(installs_df, aliases_df, studio).withColumn(
            "installed_at", col("moment.event_time")
        )
        stage_dfs = [
            scratch.table(
                players_df.select(*player_cols, col("moment").alias("reached"))
            )
        ]
        for step in steps:
            candidates_df = match(
                player_events_df.where(step).select(*_PLAYER_KEY, "moment"),
                stage_dfs[-1],
                _PLAYER_KEY,
                "inner",
            )
            next_stage_df = (
                candidates_df.where("moment > reached")
                .groupBy(*player_cols)
                .agg(F.min("moment").alias("reached"))
            )
            stage_dfs.append(scratch.table(next_stage_df))
        seconds = (
            (col("reached.event_time") - col("installed_at"))
            .cast("decimal(20,6)")
            .alias("seconds")
        )
        duration_dfs = (
            df.select(*_SEGMENT_KEY, lit(stage).alias("stage"), seconds)
            for stage, df in enumerate(stage_dfs, start=1)
        )
        medians_df = compute_exact_medians(
            reduce(DataFrame.union, duration_dfs), [*_SEGMENT_KEY, "stage"], "seconds"
        )

    all_stages = explode(sequence(lit(1), lit(len(stage_dfs)))).alias("stage")
    funnel_df = match(
        medians_df.where("stage = 1").select(*_SEGMENT_KEY, all_stages),
        medians_df,
        [*_SEGMENT_KEY, "stage"],
    )
    previous_count = lag("count").over(
        Window.partitionBy(*_SEGMENT_KEY).orderBy("stage")
    )
    return funnel_df.select(
        *_SEGMENT_KEY,
        "stage",
        coalesce_zero("count").alias("players"),
        safe_divide(coalesce_zero("count"), previous_count).alias("conversion"),
        col("median").alias("median_seconds"),
    )
