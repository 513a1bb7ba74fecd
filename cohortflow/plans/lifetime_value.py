"""Named queries for cohorts, revenue curves and lifetime value (LTV)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cohortflow.jobs import ltv_refresh
from cohortflow.operators import benchmark, cohorts, event_cohorts, ltv, ltv_reports
from cohortflow.operators.cohorts import ACQUIRE_SOURCE, ADSET, COUNTRY, Cohorts, Grain
from cohortflow.plans.settings import open_run, read_stored_cohorts

BACKTEST_DAYS = 90


def _stored(spark: SparkSession, data_dir: str, grain: Grain) -> Cohorts:
    return read_stored_cohorts(open_run(spark, data_dir), grain)


def _refresh_ltv(spark: SparkSession, data_dir: str, grain: Grain) -> DataFrame:
    run = open_run(spark, data_dir)
    ltv_df = ltv_refresh.refresh_ltv(run, read_stored_cohorts(run, grain), [grain])
    return ltv_df.drop(*set(ADSET.keys) - set(grain.keys))


def cohort_ltv_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh observed or projected net revenue at ten horizons for each country cohort."""
    return _refresh_ltv(spark, data_dir, COUNTRY)


def cohort_ltv_adset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh observed or projected net revenue at ten horizons for each recent paid adset cohort."""
    return _refresh_ltv(spark, data_dir, ADSET)


def cohort_ltv_acquire_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh observed or projected net revenue at ten horizons for each recent paid network cohort."""
    return _refresh_ltv(spark, data_dir, ACQUIRE_SOURCE)


def cohort_ltv_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the adset and country rows of the cohort revenue table and return the updated table."""
    run = open_run(spark, data_dir)
    return ltv_refresh.refresh_ltv(run, read_stored_cohorts(run, COUNTRY))


def cohort_ltv_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute country LTV from raw events only, to cross-check the analytics vendor."""
    run = open_run(spark, data_dir)
    events_df = run.read("app_events")
    aliases_df = run.read("campaign_aliases")
    return ltv.compute_cohort_ltv(
        event_cohorts.build_purchase_cohorts(
            events_df, aliases_df, COUNTRY, run.as_of, run.studio
        )
    )


def cohort_ltv_ad_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh ad revenue at ten horizons per country cohort, stored alongside purchases as a second revenue type."""
    run = open_run(spark, data_dir)
    tables = map(run.read, ("app_events", "ad_rates", "campaign_aliases"))
    return ltv_refresh.refresh_ltv(
        run,
        event_cohorts.build_ad_cohorts(*tables, COUNTRY, run.as_of, run.studio),
        [COUNTRY],
    )


def country_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each country cohort with more than ten installs."""
    return cohorts.compute_cohort_sizes(_stored(spark, data_dir, COUNTRY))


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue per country cohort and purchase date."""
    return cohorts.compute_daily_revenue(_stored(spark, data_dir, COUNTRY))


def adset_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each recent paid adset cohort with at least five installs."""
    return cohorts.compute_cohort_sizes(_stored(spark, data_dir, ADSET))


def adset_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue per recent paid adset cohort and purchase date."""
    return cohorts.compute_daily_revenue(_stored(spark, data_dir, ADSET))


def benchmark_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 300-day curve of pooled revenue per install used to project immature cohorts."""
    run = open_run(spark, data_dir)
    curve_df = benchmark.build_benchmark_curve(
        run.read("stored_installs"), run.read("stored_revenue"), [run.as_of], run.studio
    )
    return curve_df.drop("as_of")


def cumulative_arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative net revenue and revenue per install for each country cohort and day since install."""
    return cohorts.cumulative_arpu(_stored(spark, data_dir, COUNTRY))


def observed_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each adset cohort's observed revenue at the horizons it has reached, without projections."""
    return cohorts.observed_horizons(_stored(spark, data_dir, ADSET))


def fit_log_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logarithmic revenue curve to each mature country cohort and return its slope and intercept."""
    return ltv.compute_log_curve_coefficients(_stored(spark, data_dir, COUNTRY))


def calendar_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly net revenue from existing players."""
    return ltv.forecast_monthly_revenue(_stored(spark, data_dir, COUNTRY))


def ltv_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest LTV projections as of 90 days ago against actual cohort revenue."""
    country_cohorts = _stored(spark, data_dir, COUNTRY)
    return ltv_reports.backtest(
        country_cohorts, projected_on=country_cohorts.as_of - timedelta(BACKTEST_DAYS)
    )


def ltv_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return daily country LTV snapshots for the last eight days."""
    run = open_run(spark, data_dir)
    ltv_refresh.backfill_snapshots(run, read_stored_cohorts(run, COUNTRY), run.window)
    return ltv_refresh.snapshot_history(run, run.window)


def revenue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much stored revenue is included in country LTV, with exclusion reasons for the rest."""
    return ltv_reports.compute_revenue_coverage(_stored(spark, data_dir, COUNTRY))


def monthly_cohort_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cohort triangle of net revenue by install month and months since install, for finance reporting."""
    run = open_run(spark, data_dir)
    return ltv_reports.build_monthly_triangle(
        run.read("stored_installs"), run.read("stored_revenue"), run.as_of, run.studio
    )
