"""Load jobs. Each seeds its tables from the stored tables in ``data_dir`` and returns its output."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortflow.feeds import video
from cohortflow.functions.dates import DateRange
from cohortflow.jobs import ad_revenue, incremental_ltv
from cohortflow.jobs.daily_load import (
    LOADED_TABLES,
    UPSERT_SPECS,
    compute_control_totals,
    daily_load,
)
from cohortflow.jobs.database_jobs import COHORT_REVENUE, DatabaseJobs
from cohortflow.jobs.nightly import run_nightly_pipeline
from cohortflow.jobs.rename_backfill import backfill_campaign_names
from cohortflow.jobs.run import import_history
from cohortflow.jobs.spend_history import extend_spend_history
from cohortflow.operators.cohorts import ACQUIRE_SOURCE, ADSET
from cohortflow.plans.settings import open_database, open_run
from cohortflow.schemas import SEGMENT_COLUMNS
from cohortflow.session import materialize, run_concurrently


def _reload_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    run = open_run(spark, data_dir)
    daily_load(run, [table], with_history=True)
    return run.warehouse.facts(table).read()


def load_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the last eight days of installs and return the table."""
    return _reload_table(spark, data_dir, "installs")


def load_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the last eight days of revenue and return the table."""
    return _reload_table(spark, data_dir, "revenue")


def load_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the last eight days of spending from both spend feeds and return the table."""
    return _reload_table(spark, data_dir, "spending")


def load_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all overlapping attribution fetches and return the deduplicated table."""
    run = open_run(spark, data_dir)
    daily_load(run, ["attribution"])
    return run.warehouse.facts("attribution").read()


def daily_marketing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four daily loads and return each table's control totals by date."""
    run = open_run(spark, data_dir)
    daily_load(run, with_history=True)
    return compute_control_totals(
        {name: run.warehouse.facts(name).read() for name in LOADED_TABLES}
    )


def nightly_load_ltv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load, refresh LTV, write the spend report and return the cohort revenue table."""
    return run_nightly_pipeline(open_run(spark, data_dir), with_history=True)


def cohort_ltv_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update yesterday's LTV from today's loads, reporting added, removed and changed cohorts."""
    run = open_run(spark, data_dir)
    tables = ("installs", "revenue")
    import_history(run, *tables)
    if not incremental_ltv.get_last_refresh_date(run):
        incremental_ltv.refresh_incrementally(
            replace(run, as_of=run.as_of - timedelta(1))
        )
    daily_load(run, tables)
    incremental_ltv.refresh_incrementally(run)
    return incremental_ltv.get_nightly_changes(run)


def spend_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each spend record with its validity period (SCD Type 2)."""
    return extend_spend_history(open_run(spark, data_dir)).read()


def refresh_ad_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the last eight days of ad revenue with the run date's fetch and return the table."""
    run = open_run(spark, data_dir)
    run_concurrently(
        spark,
        lambda: import_history(run, "ad_revenue"),
        lambda: ad_revenue.stage_ad_revenue_pages(run),
    )
    ad_revenue.refresh_ad_revenue(run)
    return run.warehouse.facts("ad_revenue").read().drop("loaded_on")


def ad_revenue_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the ad revenue refresh would delete from and insert into the stored table (dry run)."""
    run = open_run(spark, data_dir)
    batch_df = ad_revenue.get_run_date_earnings(
        run, video.AD_REVENUE_FEED.pages(run.read("vendor_payloads"))
    )
    return ad_revenue.build_refresh_summary(
        run, run.read("stored_ad_revenue"), batch_df
    )


def ad_revenue_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh ad revenue for every landed day, skipping days whose fetch failed, and return the table."""
    run = open_run(spark, data_dir)
    import_history(run, "ad_revenue")
    ad_revenue.catch_up(run)
    return run.warehouse.facts("ad_revenue").read()


def campaign_rename_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill install history with final campaign names, merging cohorts that were split by renames."""
    run = open_run(spark, data_dir)
    return backfill_campaign_names(run, {"installs": run.read("stored_installs")})[
        "installs"
    ]


def campaign_rename_revenue_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill revenue and spend history with final campaign names to match the renamed installs."""
    run = open_run(spark, data_dir)
    backfilled_dfs = backfill_campaign_names(
        run, {name: run.read(f"stored_{name}") for name in ("revenue", "spending")}
    )
    revenue_df, spending_df = (
        df.withColumn("table_name", lit(name)) for name, df in backfilled_dfs.items()
    )
    return revenue_df.unionByName(spending_df, allowMissingColumns=True).select(
        *(
            "table_name",
            *SEGMENT_COLUMNS,
            "install_date",
            "date",
            "amount_usd",
            "occurrences",
            "revenue",
        ),
        *("campaign_id", "adset_id", "ad_id", "spend", "installs", "merged_rows"),
    )


def export_installs_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the database's installs table and read back the last five months of paid installs.

    The connection is configured by ``spark.cohortflow.jdbcUrl``, which is optional in local mode.
    """
    run = open_run(spark, data_dir)
    jobs = DatabaseJobs(run, open_database(spark))
    jobs.table("installs").overwrite(run.read("stored_installs"))
    return jobs.paid_installs(DateRange.months_before(run.as_of, ADSET.history_months))


def database_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load against a database and return its tables' control totals by date and campaign."""
    jobs = DatabaseJobs(open_run(spark, data_dir), open_database(spark))
    jobs.import_history(UPSERT_SPECS)
    jobs.daily_load()
    loaded_dfs = {name: jobs.table(name).read() for name in LOADED_TABLES}
    return materialize(compute_control_totals(loaded_dfs, "app", "campaign"), "totals")


def database_ltv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh LTV from database tables as of last month and today, write the spend report and return cohort revenue."""
    run = open_run(spark, data_dir)
    database = open_database(spark)
    jobs = DatabaseJobs(run, database)
    jobs.import_history(UPSERT_SPECS)
    if not jobs.table(COHORT_REVENUE).days():
        jobs.refresh_ltv([ACQUIRE_SOURCE])
    DatabaseJobs(
        replace(run, as_of=DateRange.months_before(run.as_of, 1).first), database
    ).refresh_ltv()
    jobs.refresh_ltv()
    jobs.write_spend_report()
    return materialize(jobs.table(COHORT_REVENUE).read(), COHORT_REVENUE)


def database_cohort_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five LTV inputs, pushing aggregation down to the database so only grouped rows are transferred."""
    jobs = DatabaseJobs(open_run(spark, data_dir), open_database(spark))
    jobs.import_history(["installs", "revenue"])
    return materialize(jobs.sums().inputs(), "cohort-inputs")
