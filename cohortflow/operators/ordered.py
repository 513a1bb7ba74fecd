"""Skew-resistant ordered computations that never process an entire large group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    isnotnull,
    lead,
    posexplode,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from cohortflow.functions.numbers import coalesce_zero
from cohortflow.operators.joins import match
from cohortflow.session import checkpoint


class _RangePartitionedBlocks:
    """Ordered groups of any size, range-partitioned into balanced blocks that can be windowed independently.

    Range boundaries are sampled, so a checkpoint keeps the partitioning stable. When a group spans
    several blocks, its ``rows`` hold the aggregate over its preceding blocks in ``_before`` and the
    aggregate over all its blocks in ``_in_all``.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[Column | str],
        values: Mapping[str, Column],
        agg_func: Callable[[Column | str], Column],
    ) -> None:
        blocks = checkpoint(
            rows.repartitionByRange(*group_cols, *order_cols).withColumn(
                "_block", spark_partition_id()
            )
        )
        block_keys = [*group_cols, "_block"]
        group_key = struct(*group_cols)

        # Only a block's first and last groups can span blocks, so both broadcasts have at most two rows per block.
        block_bounds = blocks.groupBy("_block").agg(
            F.min(group_key).alias("_first"), F.max(group_key).alias("_last")
        )
        is_boundary_group = (group_key == col("_first")) | (group_key == col("_last"))
        boundary_rows = blocks.join(broadcast(block_bounds), "_block").where(
            is_boundary_group
        )
        partial_aggs = boundary_rows.groupBy(*block_keys).agg(
            *(agg_func(value).alias(name) for name, value in values.items())
        )

        group_window = Window.partitionBy(*group_cols)
        preceding_window = group_window.orderBy("_block").rowsBetween(
            Window.unboundedPreceding, -1
        )
        cross_block_aggs = partial_aggs.select(
            *block_keys,
            struct(
                *(agg_func(name).over(preceding_window).alias(name) for name in values)
            ).alias("_before"),
            struct(
                *(agg_func(name).over(group_window).alias(name) for name in values)
            ).alias("_in_all"),
        )
        self.rows = match(blocks, broadcast(cross_block_aggs), block_keys)
        self.piece = Window.partitionBy(*block_keys)
        self.so_far = self.piece.orderBy(*order_cols).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a running sum ``<name>`` and a group total ``<name>_in_all`` for each entry in ``values``.

    ``order_cols`` must have no ties within a group.
    """
    blocks = _RangePartitionedBlocks(rows, group_cols, order_cols, values, F.sum)
    sums = {}
    for name, value in values.items():
        sums[name] = coalesce_zero(f"_before.{name}") + coalesce_zero(
            F.sum(value).over(blocks.so_far)
        )
        sums[f"{name}_in_all"] = coalesce(
            f"_in_all.{name}", F.sum(value).over(blocks.piece)
        )
    return blocks.rows.withColumns(sums).select(*rows.columns, *sums)


def with_running_max(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    column: str,
) -> DataFrame:
    """Replace ``column`` with its running maximum per group. ``order_cols`` must have no ties within a group."""
    blocks = _RangePartitionedBlocks(
        rows, group_cols, order_cols, {column: col(column)}, F.max
    )
    running_max = greatest(f"_before.{column}", F.max(column).over(blocks.so_far))
    return blocks.rows.withColumn(column, running_max).select(*rows.columns)


def compute_exact_medians(
    rows: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    """Compute each group's non-null ``count`` and exact ``median``, averaging the middle two values for even counts."""
    value_counts = (
        rows.where(isnotnull(column))
        .groupBy(*group_cols, column)
        .agg(F.count("*").alias("copies"))
    )
    ranked = with_running_totals(
        value_counts, group_cols, [column], {"rank": col("copies")}
    )
    count = col("rank_in_all")
    first_rank = col("rank") - col("copies") + 1
    last_rank = col("rank")
    lower, upper = (
        F.max(
            when(
                shiftright(count + offset, 1).between(first_rank, last_rank),
                col(column),
            )
        )
        for offset in (1, 2)
    )
    return ranked.groupBy(*group_cols).agg(
        F.max(count).alias("count"),
        ((lower + upper).cast("double") / 2).alias("median"),
    )


def forward_fill(
    rows: DataFrame, group_cols: Sequence[str], position_col: str, last: Column
) -> DataFrame:
    """Forward-fill gaps in ``position_col`` within each group, extending the final row through ``last``.

    ``is_step`` marks the original rows. Groups stay small because they hold one row per day or month,
    and the filled rows are generated after the last shuffle.
    """
    next_position = lead(position_col).over(
        Window.partitionBy(*group_cols).orderBy(position_col)
    )
    spans = rows.withColumn(
        "_span", sequence(position_col, coalesce(next_position - 1, last))
    )
    exploded = spans.drop(position_col).select(
        "*", posexplode("_span").alias("_repeat", position_col)
    )
    return exploded.withColumn("is_step", col("_repeat") == 0).drop("_span", "_repeat")
