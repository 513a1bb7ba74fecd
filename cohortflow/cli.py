"""Command-line interface: ``python -m cohortflow <command> ...``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from cohortflow.config import Studio
from cohortflow.jobs import ad_revenue
from cohortflow.jobs.attribution_responses import load_responses
from cohortflow.jobs.daily_load import LOADED_TABLES, UPSERT_SPECS, daily_load
from cohortflow.jobs.database_jobs import COHORT_REVENUE, EXPORTED_TABLES, DatabaseJobs
from cohortflow.jobs.field_watch import require_no_lost_fields
from cohortflow.jobs.incremental_ltv import refresh_incrementally
from cohortflow.jobs.intake import require_complete_fetch
from cohortflow.jobs.ltv_refresh import backfill_snapshots, refresh_ltv
from cohortflow.jobs.nightly import run_nightly_pipeline
from cohortflow.jobs.rename_backfill import backfill_campaign_names
from cohortflow.jobs.run import HISTORY_TABLES, Run, import_history
from cohortflow.jobs.spend_history import extend_spend_history
from cohortflow.jobs.spend_report import reported_spending, write_spend_report
from cohortflow.operators.cohorts import ACQUIRE_SOURCE, ADSET, COUNTRY
from cohortflow.plans import settings
from cohortflow.plans.catalog import named_queries
from cohortflow.session import build_session
from cohortflow.sources.database import Database
from cohortflow.sources.landing import LandingZone
from cohortflow.streaming import app_events, attribution, milestones, vendor_figures
from cohortflow.streaming.runner import run_continuously

COHORT_GRAINS = {"adset": ADSET, "country": COUNTRY, "acquire-source": ACQUIRE_SOURCE}
STREAMING_QUERIES = {
    "installs": vendor_figures.live_installs,
    "ad-spend": vendor_figures.live_ad_spend,
    "attribution": attribution.live_attribution,
    "slice-totals": attribution.live_slice_totals,
    "conversions": attribution.live_conversions,
    "new-users": app_events.live_new_users,
    "cohort-revenue": app_events.live_cohort_revenue,
    "payer-milestones": milestones.live_payer_milestones,
}


def _create_database_jobs(run: Run, options: argparse.Namespace) -> DatabaseJobs:
    return DatabaseJobs(run, Database(options.jdbc_url))


def _run_import_history(run: Run, options: argparse.Namespace) -> None:
    """Start the warehouse from the landing folder's stored_* tables."""
    if options.jdbc_url:
        _create_database_jobs(run, options).import_history(options.tables)
    else:
        import_history(run, *options.tables)


def _run_load(run: Run, options: argparse.Namespace) -> None:
    """Restate the last days of spend, installs, revenue and attribution."""
    if options.jdbc_url:
        _create_database_jobs(run, options).daily_load(options.tables)
    else:
        daily_load(run, options.tables)


def _run_attribution_responses(run: Run, options: argparse.Namespace) -> None:
    """Append the unseen records of the attribution vendor's raw responses."""
    load_responses(run, options.responses)


def _run_spend_history(run: Run, _: argparse.Namespace) -> None:
    """Extend the history of every spend figure by the fetches that have landed."""
    extend_spend_history(run)


def _run_ad_revenue(run: Run, options: argparse.Namespace) -> None:
    """Replace the last days of rewarded-video earnings."""
    ad_revenue.refresh_ad_revenue(run, options.guarded)


def _run_ad_revenue_catch_up(run: Run, _: argparse.Namespace) -> None:
    """Refresh rewarded-video earnings for every landed day, and print the days whose fetch failed."""
    for day in ad_revenue.catch_up(run):
        print(day)


def _run_ltv(run: Run, options: argparse.Namespace) -> None:
    """Project the cohorts and replace their rows in the cohort revenue table."""
    grains = [COHORT_GRAINS[name] for name in options.grains]
    if options.jdbc_url:
        _create_database_jobs(run, options).refresh_ltv(grains)
    elif options.incremental:
        refresh_incrementally(run, grains)
    else:
        refresh_ltv(run, run.loaded_cohorts(COUNTRY), grains)


def _run_ltv_history(run: Run, _: argparse.Namespace) -> None:
    """Write a lifetime-value snapshot for each day of the window."""
    backfill_snapshots(run, run.loaded_cohorts(COUNTRY), run.window)


def _run_report(run: Run, options: argparse.Namespace) -> None:
    """Write the spend report as CSV and print its path."""
    if options.jdbc_url:
        print(
            _create_database_jobs(run, options).write_spend_report(options.reports).path
        )
    else:
        print(write_spend_report(run, reported_spending(run), options.reports).path)


def _run_nightly(run: Run, options: argparse.Namespace) -> None:
    """Run load, ltv and report in one go."""
    run_nightly_pipeline(run, options.reports, options.incremental)


def _run_rename_backfill(run: Run, _: argparse.Namespace) -> None:
    """Write install, revenue and spend history under current campaign names."""
    backfill_campaign_names(
        run, {name: run.warehouse.facts(name).read() for name in UPSERT_SPECS}
    )


def _run_export(run: Run, options: argparse.Namespace) -> None:
    """Copy warehouse tables to a relational database, in place of their last copy."""
    for name in options.tables:
        _create_database_jobs(run, options).export(name)


def _stream(run: Run, options: argparse.Namespace) -> None:
    """Keep a live table current as files land."""
    if options.every:
        run_continuously(STREAMING_QUERIES[options.name], run, options.every)
    else:
        STREAMING_QUERIES[options.name](run).catch_up()


def _create_run(spark: SparkSession, options: argparse.Namespace) -> Run:
    studio = Studio.load(options.studio)
    if options.look_back_days is not None:
        studio = replace(studio, look_back_days=options.look_back_days)
    landing = LandingZone(spark, options.landing)
    as_of = options.as_of or date.today()
    return Run(
        landing,
        options.warehouse,
        as_of,
        studio,
        follows_calendar=not options.as_of,
        sweeps=options.sweep,
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    spark.conf.set(settings.AS_OF_CONF, str(options.as_of or date.today()))
    spark.conf.set(settings.STUDIO_CONF, options.studio or "")
    result_df = named_queries()[options.name](spark, options.landing)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--landing", required=True, help="folder of the input tables"
    )
    common_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="run date (default: today)"
    )
    common_parser.add_argument(
        "--studio", help="TOML file of business rules (default: the sample studio's)"
    )

    parser = argparse.ArgumentParser(
        prog="cohortflow", description="Marketing loads, lifetime value and reports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job(
        name: str, action: Callable[[Run, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, parents=[common_parser], help=action.__doc__
        )
        command.add_argument(
            "--warehouse", required=True, help="folder of the tables that the jobs keep"
        )
        command.add_argument(
            "--look-back-days", type=int, help="days before the run date to restate"
        )
        command.set_defaults(
            action=action, require_complete=False, require_fields=False, sweep=False
        )
        return command

    history = add_job("import-history", _run_import_history)
    load = add_job("load", _run_load)
    ltv = add_job("ltv", _run_ltv)
    history.add_argument(
        "--tables", nargs="+", choices=HISTORY_TABLES, default=HISTORY_TABLES
    )
    load.add_argument(
        "--tables", nargs="+", choices=LOADED_TABLES, default=LOADED_TABLES
    )
    ltv.add_argument(
        "--grains", nargs="+", choices=COHORT_GRAINS, default=["adset", "country"]
    )
    report = add_job("report", _run_report)
    nightly = add_job("nightly", _run_nightly)
    ad_refresh = add_job("ad-revenue", _run_ad_revenue)
    ltv_source = ltv.add_mutually_exclusive_group()
    for command in (history, load, ltv_source, report):
        command.add_argument(
            "--jdbc-url",
            help="work on the tables of this database instead of the warehouse's",
        )
    for command in (ltv_source, nightly):
        command.add_argument(
            "--incremental",
            action="store_true",
            help="carry lifetime value forward from last night",
        )
    for command in (load, nightly):
        command.add_argument(
            "--require-complete",
            action="store_true",
            help="stop if a request or page is missing",
        )
    for command in (load, nightly, ad_refresh):
        command.add_argument(
            "--require-fields",
            action="store_true",
            help="stop if a vendor has dropped a known field",
        )
    for command in (report, nightly):
        command.add_argument(
            "--reports",
            help="folder of the CSV files (default: reports in the warehouse)",
        )

    responses = add_job("attribution-responses", _run_attribution_responses)
    responses.add_argument(
        "--responses", required=True, help="folder of the vendor's JSON files"
    )
    spend_history = add_job("spend-history", _run_spend_history)

    ad_refresh.add_argument(
        "--guarded",
        action="store_true",
        help="stop if the fetch failed; count retried pages once",
    )
    catch_up = add_job("ad-revenue-catch-up", _run_ad_revenue_catch_up)
    add_job("ltv-history", _run_ltv_history)
    add_job("rename-backfill", _run_rename_backfill)

    export = add_job("export", _run_export)
    export.add_argument("--jdbc-url", required=True)
    export.add_argument(
        "--tables",
        nargs="+",
        choices=EXPORTED_TABLES,
        default=["installs", COHORT_REVENUE],
    )

    stream = add_job("stream", _stream)
    stream.add_argument("name", choices=STREAMING_QUERIES)
    stream.add_argument(
        "--every",
        help='batch interval such as "5 minutes" (default: stop once caught up)',
    )
    for command in (
        load,
        nightly,
        responses,
        spend_history,
        ad_refresh,
        catch_up,
        stream,
    ):
        command.add_argument(
            "--sweep",
            action="store_true",
            help="also take in files that came into closed folders",
        )

    query = subparsers.add_parser(
        "query", parents=[common_parser], help="Run a named query."
    )
    query.add_argument("name", choices=named_queries(), metavar="name")
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show the first rows)",
    )
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortflow").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in named_queries().items():
            print(f"{name:30} {query.__doc__.splitlines()[0]}")
    elif options.command == "query":
        _run_query(build_session(f"cohortflow {options.name}"), options)
    else:
        run = _create_run(build_session(f"cohortflow {options.command}"), options)
        if options.require_complete:
            require_complete_fetch(run)
        if options.require_fields:
            require_no_lost_fields(run)
        options.action(run, options)
