"""Estimate confidence intervals for first-week revenue per player using the Poisson bootstrap.

Resampling with replacement is approximated by giving each player a Poisson(1) weight per replicate
(Chamandy et al., "Estimating Uncertainty for Massive Data Streams", 2012), which needs no
coordination between tasks.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    lit,
    pandas_udf,
    percentile,
    posexplode_outer,
    shiftrightunsigned,
    when,
    xxhash64,
)

from cohortflow.config import Studio
from cohortflow.functions.numbers import safe_divide, to_dollars, to_ticks, total
from cohortflow.operators.players import is_new_player, player_age
from cohortflow.operators.purchases import get_valid_purchases

FIRST_WEEK_DAYS = 7

_GROUP_KEY = ("app", "channel")


def compute_first_week_values(
    events: DataFrame, as_of: date, studio: Studio
) -> DataFrame:
    """Return first-week revenue for each player whose first week is complete."""
    player_keys = (*_GROUP_KEY, "user_id", "birth_day")
    eligible_events = events.where(
        isnotnull("user_id") & (col("birth_day") < as_of - timedelta(FIRST_WEEK_DAYS))
    )
    new_players = eligible_events.where(is_new_player()).select(
        *player_keys, lit(True).alias("is_new")
    )
    purchases = get_valid_purchases(
        eligible_events.where(player_age() <= FIRST_WEEK_DAYS),
        as_of,
        studio,
        (*player_keys, "amount_usd"),
    )
    by_player = new_players.unionByName(purchases, allowMissingColumns=True).groupBy(
        *player_keys
    )
    return by_player.agg(
        bool_or("is_new").alias("is_new"), total("amount_usd").alias("value")
    ).where("is_new")


def bootstrap_arpu_interval(
    players: DataFrame, confidence: float = 0.9, n_replicates: int = 500
) -> DataFrame:
    """Return the mean player ``value`` (ARPU) and its percentile bootstrap interval per app and channel.

    The n players with the same value share one draw, since their weights sum to exactly Poisson(n). There are few
    price points and most players pay nothing, so the cost scales with the number of distinct values rather
    than players. Draws are seeded by group and value, so task retries are deterministic.
    """

    @pandas_udf("array<bigint>")
    def sample_weights(seeds: pd.Series, counts: pd.Series) -> pd.Series:
        generators = map(np.random.default_rng, seeds)
        return pd.Series(
            [
                np.append(n, rng.poisson(n, n_replicates))
                for rng, n in zip(generators, counts)
            ]
        )

    value_counts = players.groupBy(*_GROUP_KEY, to_ticks("value").alias("ticks")).agg(
        count("*").alias("size")
    )
    seed = shiftrightunsigned(xxhash64(*_GROUP_KEY, "ticks"), 1)
    weighted_values = value_counts.select(
        "*", posexplode_outer(sample_weights(seed, "size")).alias("replicate", "weight")
    )
    replicate_means = weighted_values.groupBy(*_GROUP_KEY, "replicate").agg(
        F.sum("size").alias("players"),
        total(when(col("ticks") > 0, col("size"))).alias("payers"),
        safe_divide(
            to_dollars(F.sum(col("ticks") * col("weight"))), F.sum("weight")
        ).alias("mean"),
    )
    # Replicate 0 is the original sample.
    is_original_sample = col("replicate") == 0
    resampled_mean = when(~is_original_sample, col("mean"))
    tail_prob = (1 - confidence) / 2
    return replicate_means.groupBy(*_GROUP_KEY, "players", "payers").agg(
        F.max(when(is_original_sample, col("mean"))).alias("arpu"),
        percentile(resampled_mean, tail_prob).alias("low"),
        percentile(resampled_mean, 1 - tail_prob).alias("high"),
    )
