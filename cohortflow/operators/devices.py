"""Device-level analyses of attributed installs and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnotnull,
    struct,
    when,
)

from cohortflow.functions.dates import combine_date_time, seconds_between
from cohortflow.functions.marketing import coalesce_device_id
from cohortflow.functions.numbers import sum_money, safe_divide
from cohortflow.operators.graph import connected_components
from cohortflow.operators.joins import match
from cohortflow.operators.ordered import with_running_max
from cohortflow.schemas import (
    ADVERTISING_IDS,
    INSTALL_RECORD,
    INVALID,
    PURCHASE_RECORD,
    VERIFIED,
)
from cohortflow.session import materialize

# Columns that each analysis reads in addition to the record key.
QUALITY_COLUMNS = (
    "ad_network",
    "sub_publisher_id",
    "install_date",
    "revenue_usd",
    "purchase_validation_status",
)
ATTRIBUTION_COLUMNS = ("log_id", "app", "ad_network", "revenue_usd", *ADVERTISING_IDS)


def compute_sub_publisher_quality(records_df: DataFrame) -> DataFrame:
    """Aggregate installs, payers, first-week revenue and invalid purchases by network and sub-publisher."""
    is_purchase = col("record_type") == PURCHASE_RECORD
    status = col("purchase_validation_status")
    is_verified = is_purchase & (status == VERIFIED)
    in_first_week = datediff("event_date", "install_date").between(0, 7)
    installations_df = records_df.groupBy(
        "ad_network", "sub_publisher_id", "mat_id"
    ).agg(
        bool_or(col("record_type") == INSTALL_RECORD).alias("installed"),
        bool_or(is_verified).alias("paid"),
        count_if(is_purchase).alias("purchases"),
        count_if(is_purchase & (status == INVALID)).alias("invalid_purchases"),
        F.sum(when(is_verified & in_first_week, col("revenue_usd"))).alias(
            "d7_revenue"
        ),
    )
    has_mat_id = col("mat_id").isNotNull()
    publishers_df = installations_df.groupBy("ad_network", "sub_publisher_id").agg(
        count_if(has_mat_id & col("installed")).alias("installs"),
        F.sum("purchases").alias("purchases"),
        F.sum("invalid_purchases").alias("invalid_purchases"),
        count_if(has_mat_id & col("paid")).alias("payers"),
        sum_money("d7_revenue").alias("d7_revenue"),
    )
    return publishers_df.withColumns(
        {
            "d7_arpu": safe_divide("d7_revenue", "installs"),
            "invalid_share": safe_divide("invalid_purchases", "purchases"),
        }
    )


def attribute_to_last_install(records_df: DataFrame) -> DataFrame:
    """Attribute each purchase to the latest install at or before it for the same app and device.

    The latest install is forward-filled over a single timeline of installs and purchases, which avoids
    a many-to-many join between a device's installs and its purchases.
    """
    device_records_df = records_df.withColumns(
        {
            "device": coalesce_device_id(*ADVERTISING_IDS, "mat_id"),
            "moment": combine_date_time(col("event_date"), col("event_time")),
        }
    )
    is_eligible_install = (
        (col("record_type") == INSTALL_RECORD) & isnotnull("device") & isnotnull("app")
    )
    timeline_df = device_records_df.select(
        *("app", "device", "moment", "log_id", "ad_network", "revenue_usd"),
        (col("record_type") == PURCHASE_RECORD).alias("is_purchase"),
        when(is_eligible_install, struct("moment", "log_id", "ad_network")).alias(
            "install"
        ),
    )
    filled_df = with_running_max(
        timeline_df, ["app", "device"], ["moment", "is_purchase", "log_id"], "install"
    )
    return filled_df.where("is_purchase").select(
        "log_id",
        "ad_network",
        "revenue_usd",
        col("install.log_id").alias("install_log_id"),
        col("install.ad_network").alias("credited_network"),
        seconds_between(col("install.moment"), col("moment")).alias("seconds_since"),
    )


def build_identity_clusters(log_df: DataFrame) -> DataFrame:
    """Cluster installations that are transitively connected by shared advertising ids."""
    identifiers_df = log_df.where(isnotnull("mat_id")).select(
        "mat_id",
        "publisher_name",
        *(coalesce_device_id(name).alias(name) for name in ADVERTISING_IDS),
    )
    identifiers_df = materialize(identifiers_df.distinct(), "sightings")

    # Link installations that share an advertising id to their minimum mat_id to avoid generating all pairs.
    ad_ids_df = identifiers_df.select(
        "mat_id", explode(array(*ADVERTISING_IDS)).alias("ad_id")
    ).dropna()
    min_mat_ids_df = ad_ids_df.groupBy("ad_id").agg(
        F.min("mat_id").alias("lowest_holder")
    )
    roots_df = connected_components(
        match(ad_ids_df, min_mat_ids_df, ["ad_id"]).select("mat_id", "lowest_holder")
    )

    members_df = match(
        identifiers_df, roots_df.withColumnRenamed("node", "mat_id"), ["mat_id"]
    ).select("mat_id", coalesce("root", "mat_id").alias("cluster_id"), "publisher_name")
    clusters_df = members_df.groupBy("cluster_id").agg(
        count_distinct("mat_id").alias("cluster_size"),
        count_distinct("publisher_name").alias("networks"),
    )
    return match(
        members_df.select("mat_id", "cluster_id").distinct(),
        clusters_df,
        ["cluster_id"],
    )
