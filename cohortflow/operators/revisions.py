"""Version history (SCD Type 2) for restated metrics, with one row per period in which the values were unchanged."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
)

from cohortflow.operators.merge import ARRIVAL_COLUMN


def build_version_history(
    updates_df: DataFrame, key_cols: Sequence[str], measure_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and ``version`` of its measures, with fetch times as ``valid_from`` and ``valid_to``.

    Each fetch is deduplicated to the last-arriving row per key. This is done by aggregation, so a window partition
    holds at most one row per fetch. Change detection is null-safe.
    """
    grouped_by_fetch = updates_df.groupBy(
        *key_cols, col("fetched_at").alias("valid_from")
    )
    deduplicated_df = grouped_by_fetch.agg(
        max_by(struct(*measure_cols), ARRIVAL_COLUMN).alias("figures")
    )
    version_window = Window.partitionBy(*key_cols).orderBy("valid_from")
    has_changed = ~col("figures").eqNullSafe(lag("figures").over(version_window))
    return (
        deduplicated_df.withColumn("is_new", has_changed)
        .where("is_new")
        .select(
            *key_cols,
            row_number().over(version_window).alias("version"),
            "valid_from",
            lead("valid_from").over(version_window).alias("valid_to"),
            "figures.*",
        )
    )


def get_versions_as_of(history_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each record that was current at ``as_of``."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    return history_df.where(
        (col("valid_from") <= as_of_ts)
        & (isnull("valid_to") | (col("valid_to") > as_of_ts))
    )
