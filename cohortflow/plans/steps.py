"""Individual job steps exposed as standalone queries, for tracing a metric back to its source."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortflow import schemas
from cohortflow.feeds import aggregator, analytics, attribution, payloads, social, video
from cohortflow.functions import marketing
from cohortflow.functions.numbers import to_dollars
from cohortflow.jobs import ad_revenue, daily_load, ltv_refresh
from cohortflow.jobs.run import Run, import_history
from cohortflow.jobs.spend_report import write_spend_report
from cohortflow.operators import (
    benchmark,
    campaigns,
    cohorts,
    ltv,
    merge,
    players,
    spend,
)
from cohortflow.operators.cohorts import ACQUIRE_SOURCE, ADSET, COUNTRY
from cohortflow.plans.settings import open_database, open_run, read_stored_cohorts
from cohortflow.sources import sinks
from cohortflow.sources.database import DatabaseTable


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored spending rows in the reload window, using partition pruning."""
    run = open_run(spark, data_dir)
    import_history(run, "spending")
    return run.warehouse.facts("spending").read_days(run.window)


def filter_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the fetched ad insights to the studio's own accounts."""
    run = open_run(spark, data_dir)
    studio_insights_df = social.filter_accounts(
        run.read("ad_insights"), run.studio.social.accounts
    )
    return studio_insights_df.select(
        "insight_id",
        "fetched_at",
        "account_id",
        "account_name",
        "campaign_id",
        "adset_id",
        "ad_id",
    )


def classify_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new players in raw events by warehouse segment, classified as organic, cross-promoted or paid."""
    run = open_run(spark, data_dir)
    new_users_df = players.count_new_users(run.read("app_events"))
    return campaigns.classify_source(
        new_users_df, run.read("campaign_aliases"), run.studio
    ).select(*schemas.SEGMENT_COLUMNS, "day", "users")


def union_revenue_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the social channels' raw purchase extracts with the extract for all other channels."""
    run = open_run(spark, data_dir)
    raw_df = analytics.build_revenue_feed(run.studio).rows(run.read("vendor_payloads"))
    return analytics.union_revenue_channels(raw_df, run.studio)


def price_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw price string with its parsed amount and gross revenue."""
    priced_df = analytics.add_revenue_columns(union_revenue_channels(spark, data_dir))
    return priced_df.select(
        *payloads.LINEAGE_COLUMNS, "price", "occurrences", "amount_usd", "revenue"
    )


def resolve_app_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each aggregator row's app, platform and country from its bundle ID and campaign name."""
    run = open_run(spark, data_dir)
    raw_df = aggregator.NETWORK_SPEND_FEED.rows(run.read("vendor_payloads"))
    normalized_df = aggregator.normalize_network_rows(
        raw_df, run.read("campaign_aliases"), run.studio
    )
    resolved_df = aggregator.resolve_app_platform(normalized_df, run.studio)
    return resolved_df.select(
        *payloads.LINEAGE_COLUMNS, "bundle_id", "campaign", "app", "platform", "country"
    )


def enrich_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each social ad's stored spend with its current targeting and creative, which may have changed since."""
    run = open_run(spark, data_dir)
    ad_spend_df = run.read("stored_spending").where(
        col("ad_id") != schemas.NOT_APPLICABLE
    )
    totals_df = spend.sum_spend_and_installs(ad_spend_df, "adset_id", "ad_id")
    return social.enrich_ad_spend(
        totals_df, run.read("adsets"), run.read("ad_creatives"), run.studio
    )


def enrich_campaign_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the video vendor's spend rows with the campaign name, app and platform from its campaign list."""
    run = open_run(spark, data_dir)
    payloads_df = run.read("vendor_payloads")
    aliases_df = run.read("campaign_aliases")
    campaigns_df = video.get_advertised_campaigns(
        video.CAMPAIGN_LIST_FEED.rows(payloads_df), aliases_df, run.studio
    )
    spend_df = video.build_campaign_spend_rows(
        video.CAMPAIGN_SPEND_FEED.rows(payloads_df), campaigns_df, run.studio
    )
    return spend_df.select(
        "payload_id",
        "row_pos",
        "date",
        "spend",
        "campaign_id",
        "campaign",
        "app",
        "platform",
    )


def union_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all records from both spend feeds in the spending table's schema, before merging."""
    run = open_run(spark, data_dir)
    network_spend_df = aggregator.NETWORK_SPEND_FEED.rows(run.read("vendor_payloads"))
    insights_df = social.normalize_insights(run.read("ad_insights"), run.studio)
    return daily_load.union_spend(run, insights_df, network_spend_df).select(
        "fetched_at", *schemas.SPENDING.names
    )


def union_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return install and purchase rows together, with the purchase fields filled in for installs."""
    run = open_run(spark, data_dir)
    return attribution.normalize_attribution_rows(
        run.read("attribution_log"), run.studio
    ).select(
        "log_id",
        "record_type",
        "install_date",
        "install_time",
        "revenue_usd",
        "purchase_validation_status",
    )


def upsert_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all fetched social spend, including corrections older than the reload window, and return the table."""
    run = open_run(spark, data_dir)
    import_history(run, "spending")
    table = run.warehouse.facts("spending")
    insights_df = social.normalize_insights(run.read("ad_insights"), run.studio)
    spend_df = social.spend_rows(
        insights_df, run.read("adsets"), run.read("ad_creatives"), run.studio
    )
    updates_df = merge.with_arrival_order(spend_df, *social.ARRIVAL_ORDER)
    sinks.upsert_measures(
        table, updates_df, schemas.SPENDING_KEY, schemas.SPENDING_MEASURES
    )
    return table.read()


def restate_recent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily installs load and return the inserted or updated rows."""
    run = open_run(spark, data_dir)
    import_history(run, "installs")
    before_df = run.warehouse.facts("installs").read_days(run.window)
    daily_load.load_table(run, "installs")
    return run.warehouse.facts("installs").read_days(run.window).exceptAll(before_df)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new attribution records from the earlier fetches, then from the latest, and return the table."""
    run = open_run(spark, data_dir)
    log_df = run.read("attribution_log")
    table = run.warehouse.facts("attribution")
    is_before_run_date = col("fetched_at").cast("date") < run.as_of
    for batch_df in (
        log_df.where(is_before_run_date),
        log_df.where(~is_before_run_date),
    ):
        sinks.insert_if_absent(
            table,
            attribution.deduplicate_attribution_log(batch_df, run.studio),
            schemas.ATTRIBUTION_KEY,
        )
    return table.read()


def _refresh_ad_revenue_twice(spark: SparkSession, data_dir: str) -> Run:
    run = open_run(spark, data_dir)
    previous_run = replace(run, as_of=run.as_of - timedelta(1))
    import_history(previous_run, "ad_revenue")
    ad_revenue.refresh_ad_revenue(previous_run)
    ad_revenue.refresh_ad_revenue(run)
    return run


def replace_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ad revenue table after yesterday's and today's refreshes overwrite their overlapping date ranges."""
    return (
        _refresh_ad_revenue_twice(spark, data_dir)
        .warehouse.facts("ad_revenue")
        .read()
        .drop("loaded_on")
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged summary of rows deleted and inserted by yesterday's and today's ad revenue refreshes."""
    return ad_revenue.read_refresh_log(_refresh_ad_revenue_twice(spark, data_dir)).drop(
        "table_version"
    )


def cohort_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each stored install row is in scope for country cohorts and for adset cohorts."""
    run = open_run(spark, data_dir)
    in_country_scope, in_adset_scope = (
        cohorts.in_scope(read_stored_cohorts(run, grain)) for grain in (COUNTRY, ADSET)
    )
    return run.read("stored_installs").withColumns(
        {"in_country_scope": in_country_scope, "in_adset_scope": in_adset_scope}
    )


def cohort_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the install rows of adset cohorts, with worldwide campaigns and the social channels rolled up."""
    adset_cohorts = read_stored_cohorts(open_run(spark, data_dir), ADSET)
    return cohorts.get_cohort_rows(adset_cohorts.installs, adset_cohorts)


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add net revenue, after promotions and store fees, to each stored revenue row."""
    run = open_run(spark, data_dir)
    return run.read("stored_revenue").withColumn(
        "net", to_dollars(marketing.net_revenue_ticks("revenue", "date", run.studio))
    )


def cohort_revenue_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join country cohorts to their daily revenue, keeping cohorts with no revenue."""
    return cohorts.join_sizes_with_daily_revenue(
        read_stored_cohorts(open_run(spark, data_dir), COUNTRY)
    )


def fill_cohort_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each adset cohort's cumulative ARPU at every age, forward-filling days without revenue."""
    return cohorts.cumulative_arpu(
        read_stored_cohorts(open_run(spark, data_dir), ADSET)
    )


def benchmark_revenue_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the benchmark population's revenue by install age, omitting ages with no revenue."""
    run = open_run(spark, data_dir)
    revenue_by_age_df = benchmark.aggregate_revenue_by_age(
        run.read("stored_revenue"), [run.as_of], run.studio
    )
    return revenue_by_age_df.select("install_age", col("revenue").cast("double"))


def benchmark_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark population's revenue and install count for each observed install age."""
    run = open_run(spark, data_dir)
    installs_df = run.read("stored_installs")
    revenue_df = run.read("stored_revenue")
    inputs_df = benchmark.build_benchmark_inputs(
        installs_df, revenue_df, [run.as_of], run.studio
    )
    observed_df = inputs_df.where("install_age <= last_observed")
    return observed_df.select("install_age", "installs", col("revenue").cast("double"))


def project_young_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project LTV for country cohorts under 60 days old using the benchmark's growth."""
    return ltv.compute_ltv_by_model(
        read_stored_cohorts(open_run(spark, data_dir), COUNTRY), ltv.YOUNG
    )


def project_mature_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project LTV for country cohorts aged 60 days or more using their own fitted curves."""
    return ltv.compute_ltv_by_model(
        read_stored_cohorts(open_run(spark, data_dir), COUNTRY), ltv.MATURE
    )


def replace_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh cohort revenue by country, then by network without changing the country rows, and return the table."""
    run = open_run(spark, data_dir)
    for grain in (COUNTRY, ACQUIRE_SOURCE):
        ltv_refresh.refresh_ltv(run, read_stored_cohorts(run, grain), [grain])
    return ltv_refresh.cohort_revenue_table(run).read()


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily spend report to CSV and read it back as its recipients would see it."""
    run = open_run(spark, data_dir)
    report = write_spend_report(run, run.read("stored_spending"))
    return spark.read.csv(
        report.path, report.rows.schema, header=True, enforceSchema=False
    )


def append_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all stored ad revenue to the database table if it is empty, then read back the reload window."""
    run = open_run(spark, data_dir)
    table = DatabaseTable(spark, open_database(spark), "ad_revenue", "date")
    if not table.days():
        table.append(run.read("stored_ad_revenue"))
    return table.read(run.window.first, run.window.last)
