"""Daily incremental load of spend, installs, revenue and attribution over the look-back window.

Vendors revise recent metrics, so each run reloads its whole window. Corrections inside the window are
applied, older ones are ignored, and rows deleted at the source are retained. A run parses only the
files that have landed since the previous run, and reads and writes only the affected dates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from cohortflow import schemas
from cohortflow.feeds import aggregator, analytics, attribution, payloads, social
from cohortflow.functions.dates import DateRange
from cohortflow.functions.numbers import sum_money
from cohortflow.jobs.intake import (
    UNDATED_ROWS,
    process_new_files,
    record_findings,
    read_window_rows,
    staged_rows,
)
from cohortflow.jobs.run import Run, import_history
from cohortflow.operators.merge import with_arrival_order
from cohortflow.session import create_empty_df, run_concurrently
from cohortflow.sources import sinks
from cohortflow.sources.table import DatePartitionedTable
from cohortflow.sources.warehouse import FACT_TABLES


def _read_install_updates(run: Run) -> DataFrame:
    feed_rows = read_window_rows(run, analytics.INSTALLS_FEED)
    installs = analytics.install_rows(
        feed_rows, run.read("campaign_aliases"), run.studio
    )
    return with_arrival_order(installs, *payloads.ARRIVAL_ORDER)


def _read_revenue_updates(run: Run) -> DataFrame:
    """Read the purchases made in the window by players in any tracked cohort."""
    feed_rows = read_window_rows(run, analytics.build_revenue_feed(run.studio))
    revenue = analytics.build_revenue_rows(
        feed_rows, run.read("campaign_aliases"), run.studio
    )
    cohort_range = DateRange(run.studio.analytics.first_cohort, run.as_of)
    return with_arrival_order(
        revenue.where(cohort_range.covers("install_date")), *payloads.ARRIVAL_ORDER
    )


def staged_insights(run: Run) -> DatePartitionedTable:
    """Stage the social network's new ad insights and return the full staging table, partitioned by report date."""
    schema = social.normalize_insights(
        create_empty_df(run.spark, schemas.AD_INSIGHTS), run.studio
    ).schema
    get_staging_table = partial(
        run.warehouse.by_day, "staged/ad_insights", column="date"
    )

    def stage_batch(batch: DataFrame) -> None:
        normalized = social.normalize_insights(batch, run.studio, keep_undated=True)
        undated = (
            get_staging_table(normalized.schema)
            .append_dated(normalized)
            .select("undated.*")
        )
        record_findings(
            run,
            "ad_insights",
            UNDATED_ROWS,
            social.get_undated_insights(undated, run.studio),
        )

    process_new_files(
        run, run.landing.table_files("ad_insights"), "staged/ad_insights", stage_batch
    )
    return get_staging_table(schema)


def stage_spend_feeds(run: Run) -> list[DatePartitionedTable]:
    """Stage new social network and aggregator files concurrently, and return both staging tables."""
    tasks = partial(staged_insights, run), partial(
        staged_rows, run, aggregator.NETWORK_SPEND_FEED
    )
    return run_concurrently(run.spark, *tasks)


def union_spend(run: Run, insights: DataFrame, network_rows: DataFrame) -> DataFrame:
    """Union social network and aggregator spend, filling missing columns with null."""
    social_spend = social.spend_rows(
        insights, run.read("adsets"), run.read("ad_creatives"), run.studio
    )
    network_spend = aggregator.build_spend_rows(
        network_rows, run.read("campaign_aliases"), run.studio
    )
    return with_arrival_order(social_spend, *social.ARRIVAL_ORDER, lit(0)).unionByName(
        with_arrival_order(network_spend, *payloads.ARRIVAL_ORDER),
        allowMissingColumns=True,
    )


def _read_spend_updates(run: Run) -> DataFrame:
    return union_spend(
        run, *(staged.read_days(run.window) for staged in stage_spend_feeds(run))
    )


class UpsertSpec(NamedTuple):
    """A table's source of updates, merge key and measures. Only the measures are updated for existing keys."""

    arrivals: Callable[[Run], DataFrame]
    key: Sequence[str]
    measures: Sequence[str]


UPSERT_SPECS = {
    "spending": UpsertSpec(
        _read_spend_updates, schemas.SPENDING_KEY, schemas.SPENDING_MEASURES
    ),
    "installs": UpsertSpec(_read_install_updates, schemas.INSTALLS_KEY, ["installs"]),
    "revenue": UpsertSpec(
        _read_revenue_updates, schemas.REVENUE_KEY, ["occurrences", "revenue"]
    ),
}
LOADED_TABLES = (*UPSERT_SPECS, "attribution")

# The measure used to reconcile each loaded table.
_CONTROL_MEASURES = {
    "spending": "spend",
    "installs": "installs",
    "revenue": "revenue",
    "attribution": "revenue_usd",
}


def process_new_attribution(
    run: Run, consumer: str, insert: Callable[[DataFrame], object]
) -> None:
    """Call ``insert`` with the deduplicated records of newly landed fetches, each limited to its own window."""

    def load_batch(log_df: DataFrame) -> None:
        run_concurrently(
            run.spark,
            partial(
                insert, attribution.deduplicate_attribution_log(log_df, run.studio)
            ),
            partial(
                record_findings,
                run,
                "attribution_log",
                UNDATED_ROWS,
                attribution.get_invalid_timestamp_rows(log_df, run.studio),
            ),
        )

    process_new_files(
        run, run.landing.table_files("attribution_log"), consumer, load_batch
    )


def load_table(run: Run, name: str, with_history: bool = False) -> None:
    """Upsert the window for a table in ``UPSERT_SPECS``, or append the attribution records that are not stored yet.

    If ``with_history`` is set, a new upsert table is seeded with its historical rows while incoming files are parsed.
    """
    if name in UPSERT_SPECS:
        read_updates, key, measures = UPSERT_SPECS[name]
        history_tasks = [partial(import_history, run, name)] if with_history else []
        updates, *_ = run_concurrently(
            run.spark, partial(read_updates, run), *history_tasks
        )
        sinks.upsert_measures(run.warehouse.facts(name), updates, key, measures)
    else:
        table = run.warehouse.facts(name)
        process_new_attribution(
            run,
            name,
            lambda records: sinks.insert_if_absent(
                table, records, schemas.ATTRIBUTION_KEY
            ),
        )


def daily_load(
    run: Run, tables: Iterable[str] = LOADED_TABLES, with_history: bool = False
) -> None:
    """Load the tables concurrently. If one load fails, the others still finish before the error is raised."""
    run_concurrently(
        run.spark, *(partial(load_table, run, name, with_history) for name in tables)
    )


def compute_control_totals(
    tables: Mapping[str, DataFrame], *dimensions: str
) -> DataFrame:
    """Compute row counts and measure totals by table, date and ``dimensions``, to reconcile with vendor dashboards."""

    def select_control_measure(name: str) -> DataFrame:
        day = col(FACT_TABLES[name].date_column)
        measure = col(_CONTROL_MEASURES[name]).cast(schemas.MONEY)
        df = tables[name].withColumn("table_name", lit(name))
        return df.select(
            "table_name", day.alias("date"), *dimensions, measure.alias("figure")
        )

    grouped = reduce(DataFrame.union, map(select_control_measure, tables)).groupBy(
        "table_name", "date", *dimensions
    )
    return grouped.agg(
        count("*").alias("row_count"), sum_money("figure").alias("total")
    )
