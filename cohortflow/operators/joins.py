"""Equi-join and broadcast helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

MAX_BROADCAST_BYTES = 32 << 20
TILE_ROWS = 2048


def match(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has few rows per key, using null-safe equality.

    There is no broadcast hint: Spark broadcasts the lookup only if its size is below the threshold.
    Above it, the null-safe keys force a dedicated shuffle on both sides, even if the lookup was just
    grouped by the same columns. This plan lets adaptive query execution (AQE) split a skewed key
    of ``df`` across multiple tasks.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def broadcast_if_small(lookup_df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized ``lookup_df`` if its estimated size is within the limit.

    Intended for joins whose other side is wide and expensive to shuffle. Larger lookups fall back to
    a shuffle join. No hint is added if the session has disabled broadcast joins.
    """
    if lookup_df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-"):
        return lookup_df
    size_bytes = lookup_df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(lookup_df) if size_bytes <= MAX_BROADCAST_BYTES else lookup_df


def tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Inner join deduplicated inputs, salting keys that may be skewed on both sides. Null keys never match.

    AQE detects skew by input size, so it misses a key whose few megabytes produce billions of pairs. Each key's
    rows are counted and hashed into a grid of independently joined tiles, with about ``tile_rows`` rows per side.
    A key within that size uses a single tile and is not replicated. Both inputs are read twice.
    """
    salt_count_cols = ("_left_cuts", "_right_cuts")
    salt_cols = ("_left_tile", "_right_tile")
    tagged_keys_df = left_df.select(*join_keys, lit(0).alias("_side")).union(
        right_df.select(*join_keys, lit(1))
    )
    salt_count_exprs = (
        ceil(count_if(col("_side") == side) / tile_rows).alias(name)
        for side, name in enumerate(salt_count_cols)
    )
    skewed_keys_df = (
        tagged_keys_df.groupBy(*join_keys)
        .agg(*salt_count_exprs)
        .where(greatest(*salt_count_cols) > 1)
    )
    # An explicit partition count prevents AQE from coalescing tiles because of their small input size.
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(df: DataFrame, side: int) -> DataFrame:
        num_salts, num_replicas = (
            greatest(salt_count_cols[index], lit(1)) for index in (side, 1 - side)
        )
        salted_df = match(df, skewed_keys_df, join_keys).withColumn(
            salt_cols[side], pmod(xxhash64(*df.columns), num_salts)
        )
        replicated_df = salted_df.withColumn(
            salt_cols[1 - side], explode(sequence(lit(0), num_replicas - 1))
        )
        return replicated_df.drop(*salt_count_cols).repartition(
            num_partitions, *join_keys, *salt_cols
        )

    # Force a sort-merge join: Spark's size estimate ignores the replicated rows and could trigger a broadcast.
    return (
        salt_and_replicate(left_df, 0)
        .join(salt_and_replicate(right_df, 1).hint("merge"), [*join_keys, *salt_cols])
        .drop(*salt_cols)
    )
