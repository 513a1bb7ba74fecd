"""Named queries for install and purchase attribution by network, publisher and device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.feeds.attribution import deduplicate_attribution_log
from cohortflow.operators import devices, estimates
from cohortflow.plans.settings import open_run


def sub_publisher_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payers, first-week revenue and invalid purchases per network and sub-publisher."""
    run = open_run(spark, data_dir)
    attribution_df = deduplicate_attribution_log(
        run.read("attribution_log"), run.studio, devices.QUALITY_COLUMNS
    )
    return devices.compute_sub_publisher_quality(attribution_df)


def attribute_to_last_install(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to its device's latest install to show how reinstalls reattribute revenue."""
    run = open_run(spark, data_dir)
    attribution_df = deduplicate_attribution_log(
        run.read("attribution_log"), run.studio, devices.ATTRIBUTION_COLUMNS
    )
    return devices.attribute_to_last_install(attribution_df)


def device_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster installs by shared advertising IDs to detect reinstalls and device farms."""
    return devices.build_identity_clusters(
        open_run(spark, data_dir).read("attribution_log")
    )


def approx_top_sub_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sub-sites that account for at least 1% of attributed install traffic."""
    return estimates.find_top_sub_sites(
        open_run(spark, data_dir).read("attribution_log")
    )


def approx_network_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap in attributed devices for each pair of tracked networks."""
    run = open_run(spark, data_dir)
    return estimates.estimate_network_overlap(
        run.read("attribution_log"), run.studio.attribution.networks
    )
