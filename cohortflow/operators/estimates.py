"""Approximate dashboard metrics from mergeable sketches. Only fixed-size sketches are shuffled, never raw ids."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count,
    flatten,
    from_json,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    to_json,
    trunc,
    unix_date,
    when,
)

from cohortflow.functions.marketing import coalesce_device_id
from cohortflow.functions.numbers import safe_divide
from cohortflow.operators.players import is_new_player
from cohortflow.schemas import ADVERTISING_IDS, INSTALL_RECORD

# 2**14 registers or samples per sketch give a standard error under 1%.
SKETCH_BITS = 14
CPI_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_new_users_cube(events_df: DataFrame) -> DataFrame:
    """Estimate distinct new players for every combination of app, platform, country and channel.

    Events are sketched once at the finest grain; the sixteen grouping sets only merge those sketches.
    ``rolled_up`` is the grouping id, with a bit set for each dimension that the row aggregates over.
    """
    dimensions = ("app", "platform", "country", "channel")
    new_players_df = events_df.where(is_new_player()).withColumn(
        "country", lower("country")
    )
    sketches_df = new_players_df.groupBy(*dimensions).agg(
        hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch")
    )
    cube_df = sketches_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
    )
    return cube_df.select("rolled_up", *dimensions, "users")


def estimate_rolling_active_users(events_df: DataFrame) -> DataFrame:
    """Estimate distinct players over rolling 1-, 7- and 30-day windows by merging daily sketches."""
    grouped_by_day = events_df.where(col("user_id").isNotNull()).groupBy(
        "app", "platform", "day"
    )
    daily_sketches_df = grouped_by_day.agg(
        hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch")
    )
    date_window = Window.partitionBy("app", "platform").orderBy(unix_date("day"))
    estimates = {
        name: hll_sketch_estimate(
            hll_union_agg("sketch").over(date_window.rangeBetween(1 - window_days, 0))
        )
        for name, window_days in (("dau", 1), ("wau", 7), ("mau", 30))
    }
    return daily_sketches_df.withColumns(estimates).drop("sketch")


def estimate_cpi_quantiles(spend_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate per-row cost per install quantiles by network, platform and month, with rank error up to 1/``accuracy``."""
    valid_spend_df = spend_df.where((col("spend") > 0) & (col("installs") > 0))
    quantiles = percentile_approx(
        safe_divide("spend", "installs"), list(CPI_QUANTILES.values()), accuracy
    )
    return valid_spend_df.groupBy(
        "acquire_source", "platform", trunc("date", "month").alias("month")
    ).agg(
        count("*").alias("row_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(CPI_QUANTILES)),
    )


def _sketch_merge_salt() -> Column:
    """Return a salt that distributes a global sketch merge, so no single task merges every input partition's sketch."""
    return spark_partition_id() % 256


def find_top_sub_sites(log_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every site with at least ``min_share`` of the attributed install rows, and none below half that share.

    Each salt group produces an approximate top-k list. The lists are long enough to keep the error in a site's
    total share below a quarter of ``min_share``, so filtering at 75% of ``min_share`` satisfies both bounds.
    """
    site_cols = ["publisher_name", "publisher_sub_site_id"]
    installs_df = log_df.where(col("record_type") == INSTALL_RECORD).dropna(
        subset=site_cols
    )
    k = lit(round(10 / min_share))
    max_items_tracked = lit(round(20 / min_share))
    top_k = call_function(
        "approx_top_k", to_json(array(*site_cols)), k, max_items_tracked
    )
    partial_top_k_df = installs_df.groupBy(_sketch_merge_salt()).agg(
        count("*").alias("rows"), top_k.alias("leaders")
    )
    merged_df = partial_top_k_df.agg(
        F.sum("rows").alias("total_rows"),
        flatten(collect_list("leaders")).alias("leaders"),
    )

    grouped_by_site = merged_df.select("total_rows", inline("leaders")).groupBy(
        "item", "total_rows"
    )
    meets_threshold = col("install_rows") >= 0.75 * min_share * col("total_rows")
    top_sites_df = grouped_by_site.agg(F.sum("count").alias("install_rows")).where(
        meets_threshold
    )
    site_key = from_json("item", "array<string>")
    return top_sites_df.select(
        site_key[0].alias("ad_network"),
        site_key[1].alias("sub_site_id"),
        "install_rows",
        "total_rows",
    )


def estimate_network_overlap(log_df: DataFrame, networks: Sequence[str]) -> DataFrame:
    """Estimate the union and intersection sizes of attributed devices for each pair of networks."""
    installs_df = log_df.where(
        (col("record_type") == INSTALL_RECORD) & col("publisher_name").isin(*networks)
    )
    partial_sketches_df = installs_df.groupBy(
        "publisher_name", _sketch_merge_salt()
    ).agg(
        theta_sketch_agg(coalesce_device_id(*ADVERTISING_IDS), SKETCH_BITS).alias(
            "sketch"
        )
    )
    sketches = {
        name: theta_union_agg(
            when(col("publisher_name") == name, col("sketch")), SKETCH_BITS
        )
        for name in networks
    }
    pairs = [
        struct(
            lit(network_a).alias("network_a"),
            lit(network_b).alias("network_b"),
            theta_sketch_estimate(
                theta_union(sketches[network_a], sketches[network_b], SKETCH_BITS)
            ).alias("either_devices"),
            theta_sketch_estimate(
                theta_intersection(sketches[network_a], sketches[network_b])
            ).alias("shared_devices"),
        )
        for network_a, network_b in combinations(sorted(networks), 2)
    ]
    return partial_sketches_df.agg(array(*pairs).alias("pairs")).select(inline("pairs"))
