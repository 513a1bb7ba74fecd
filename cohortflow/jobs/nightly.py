"""Nightly pipeline: run the daily load, then build LTV projections and the spend report from the loaded data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortflow.jobs.daily_load import daily_load
from cohortflow.jobs.incremental_ltv import refresh_incrementally
from cohortflow.jobs.ltv_refresh import refresh_ltv
from cohortflow.jobs.run import Run
from cohortflow.jobs.spend_report import reported_spending, write_spend_report
from cohortflow.operators.cohorts import COUNTRY
from cohortflow.session import run_concurrently


def run_nightly_pipeline(
    run: Run,
    report_folder: str | None = None,
    incremental: bool = False,
    with_history: bool = False,
) -> DataFrame:
    """Run every stage and return the refreshed cohort revenue.

    Downstream stages start only after all four loads have committed. Every stage is idempotent, so
    an interrupted run can simply be retried. With ``incremental``, lifetime value is refreshed
    incrementally instead of from the full history. With ``with_history``, new tables are seeded
    from their stored historical rows while the deliveries are parsed.
    """
    daily_load(run, with_history=with_history)
    cohort_revenue, _ = run_concurrently(
        run.spark,
        lambda: (
            refresh_incrementally(run)
            if incremental
            else refresh_ltv(run, run.loaded_cohorts(COUNTRY))
        ),
        lambda: write_spend_report(run, reported_spending(run), report_folder),
    )
    return cohort_revenue
