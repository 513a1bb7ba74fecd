"""Graph algorithms implemented as iterative joins. Even long chains converge in few iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from cohortflow.functions.numbers import coalesce_zero
from cohortflow.operators.joins import match
from cohortflow.session import IterationCheckpointer


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum id in its component. Roots have no row of their own.

    ``input_edges_df`` has two columns of non-null ids. This is the alternating large-star, small-star algorithm
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The number of edges never
    grows, and a node's neighbours are aggregated with ``min`` and joined back rather than collected.
    """
    src_col, dst_col = input_edges_df.columns
    edges_df = input_edges_df.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    checkpointer = IterationCheckpointer("links")
    edges_df = checkpointer.advance(edges_df.where("high != low").distinct())
    while True:
        edges_df = checkpointer.advance(_small_star(_large_star(edges_df)))
        if edges_df.where("moved").isEmpty():
            return edges_df.select(col("high").alias("node"), col("low").alias("root"))


def _get_min_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = match(edges_df, _get_min_neighbours(edges_df, "low"), ["low"])
    return joined_df.select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = match(edges_df, _get_min_neighbours(edges_df, "high"), ["high"])
    needs_relink = col("low") != col("lowest")
    relinked_df = joined_df.select(
        when(needs_relink, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        (col("moved") | needs_relink).alias("moved"),
    )
    return relinked_df.groupBy("high", "low").agg(bool_or("moved").alias("moved"))


def resolve_chains(pointers_df: DataFrame) -> DataFrame:
    """Resolve each ``name`` to its final ``target`` by pointer jumping, counting the ``hops``.

    ``pointers_df`` has one row per name. A chain ends at a name that has no pointer or points to
    itself; ``settled`` is false if it leads into a cycle instead. Each iteration doubles the distance
    covered and resolves at least the unresolved name nearest to a chain's end, so an iteration that
    resolves none means every remaining chain leads into a cycle.
    """
    has_hop = col("name") != col("target")
    state_df = pointers_df.select(
        "name",
        "target",
        has_hop.cast("bigint").alias("hops"),
        (~has_hop).alias("settled"),
    )
    checkpointer = IterationCheckpointer("chains")
    state_df = checkpointer.advance(state_df)
    previous_count = None
    unresolved_count = state_df.where("NOT settled").count()
    while unresolved_count not in (0, previous_count):
        state_df = checkpointer.advance(
            state_df.where("settled").unionByName(_jump_pointers(state_df))
        )
        previous_count = unresolved_count
        unresolved_count = state_df.where("NOT settled").count()
    return state_df


def _jump_pointers(state_df: DataFrame) -> DataFrame:
    successors_df = state_df.select(
        col("name").alias("target"), struct("target", "hops", "settled").alias("onward")
    )
    return match(state_df.where("NOT settled"), successors_df, ["target"]).select(
        "name",
        coalesce("onward.target", "target").alias("target"),
        (col("hops") + coalesce_zero("onward.hops")).alias("hops"),
        coalesce("onward.settled", lit(True)).alias("settled"),
    )
