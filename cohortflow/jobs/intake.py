"""Ingestion of vendor deliveries: parse each landed file once and record any unusable data.

Each consumer checkpoints its progress per delivery folder. Rows from new files are staged in the warehouse,
partitioned by row date, so a load reads only its window and late-arriving fetches are still included.

Data quality findings are deduplicated and written to the warehouse under ``quality/<feed>/``. They never fail a load.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, lit
from pyspark.sql.types import StructType

from cohortflow.config import PLATFORMS
from cohortflow.feeds.completeness import (
    FetchRequest,
    build_daily_requests,
    check_fetch_completeness,
)
from cohortflow.feeds.payloads import (
    PAGE_STATUS_SCHEMA,
    Feed,
    split_rejects,
    add_page_status,
)
from cohortflow.jobs.run import Run
from cohortflow.schemas import LONG, DATE, TIMESTAMP_NTZ, STRING, make_struct
from cohortflow.session import cached, run_concurrently
from cohortflow.sources import sinks
from cohortflow.sources.deliveries import (
    LandedFileSource,
    for_new_deliveries,
    process_late_files,
)
from cohortflow.sources.landing import responses_to_payloads
from cohortflow.sources.table import DatePartitionedTable, Table

logger = logging.getLogger(__name__)

SUSPECT_PAYLOADS = "suspect_payloads"
UNDATED_ROWS = "undated_rows"

# Sink for a feed's parsed pages: a staging table or a callback.
Destination = DatePartitionedTable | Callable[[DataFrame], object]

_FINDINGS_SCHEMAS = {
    SUSPECT_PAYLOADS: make_struct(
        payload_id=LONG,
        fetched_at=TIMESTAMP_NTZ,
        status=STRING,
        row_count=LONG,
        file=STRING,
    ),
    UNDATED_ROWS: make_struct(source_id=LONG, fetched_at=TIMESTAMP_NTZ, record=STRING),
}


class IncompleteFetchError(RuntimeError):
    """Raised when fetches for the run date are missing or incomplete, so loading could understate metrics."""


def require_complete_fetch(run: Run) -> None:
    """Raise :class:`IncompleteFetchError` unless all pages of every daily request were fetched on the run date."""
    expected = build_daily_requests(
        run.studio.app_names, PLATFORMS, run.studio.social.channels
    )
    fetched = run.landing.payloads_fetched_on(run.as_of)
    complete_fetches = check_fetch_completeness(fetched, []).where(
        col("status").isin("complete", "empty")
    )
    landed = set(map(tuple, complete_fetches.select(*FetchRequest._fields).collect()))
    if missing := [
        "/".join(filter(None, request)) for request in expected if request not in landed
    ]:
        raise IncompleteFetchError(f"not complete on {run.as_of}: {', '.join(missing)}")


def get_findings_table(run: Run, feed: str, kind: str) -> Table:
    """Return a feed's ``suspect_payloads`` or ``undated_rows`` table."""
    return run.warehouse.by_month(
        f"quality/{feed}/{kind}", _FINDINGS_SCHEMAS[kind], "fetched_at"
    )


def record_findings(run: Run, feed: str, kind: str, rows: DataFrame) -> None:
    """Insert the data quality findings that have not been recorded yet."""
    table = get_findings_table(run, feed, kind)
    previous_version = table.version
    sinks.insert_if_absent(table, rows.to(table.schema), table.schema.names)
    if table.partitions and table.version > previous_version:
        logger.warning(
            "%s: new %s, listed in %s", feed, kind.replace("_", " "), table.path
        )


def record_suspects(run: Run, name: str, pages: DataFrame) -> None:
    """Record misnamed, failed, empty or truncated pages. ``pages`` must have a ``rows`` or ``status`` column."""
    pages_with_status = add_page_status(pages) if "rows" in pages.columns else pages
    record_findings(
        run, name, SUSPECT_PAYLOADS, pages_with_status.where(col("status") != "ok")
    )


def checked_rows(run: Run, feed: Feed) -> DataFrame:
    """Record the feed's failed, empty and truncated payloads, then return all its dated rows."""
    payloads = run.read("vendor_payloads")
    record_suspects(run, feed.name, feed.unread().pages(payloads))
    return feed.rows(payloads)


def take_in(
    run: Run, feed: Feed, payloads: DataFrame, load: Destination, name: str
) -> None:
    """Parse payloads, send the pages to ``load``, and record suspect payloads and undated rows under ``name``.

    If ``load`` is a staging table, a single pass appends the dated rows and separates the rejects. A callback
    cannot do that, so the pages are cached and scanned for rejects separately.
    """
    if isinstance(load, DatePartitionedTable):
        _record_rejects(
            run,
            feed,
            load.append_dated(feed.dated_rows(feed.pages(payloads), keep_rejects=True)),
            name,
        )
        logger.info("%s: new payloads staged", name)
        return
    with cached(feed.pages(payloads)) as pages:
        # Counting also populates the cache, which the concurrent steps would otherwise race to compute.
        count_exprs = (
            count("*"),
            count_if(col("status") != "ok"),
            count_if(feed.has_undated_rows()),
        )
        page_count, suspect_count, undated_page_count = (
            add_page_status(pages).agg(*count_exprs).first()
        )
        logger.info("%s: %d new payloads", name, page_count)
        steps = [lambda: load(pages)]
        if suspect_count:
            steps.append(lambda: record_suspects(run, name, pages))
        if undated_page_count:
            steps.append(
                lambda: record_findings(
                    run, name, UNDATED_ROWS, feed.undated_rows(pages)
                )
            )
        run_concurrently(run.spark, *steps)


def _record_rejects(run: Run, feed: Feed, rejects: DataFrame, name: str) -> None:
    if rejects.inputFiles():
        suspects, undated = split_rejects(rejects)
        run_concurrently(
            run.spark,
            partial(record_suspects, run, name, suspects),
            partial(
                record_findings, run, name, UNDATED_ROWS, feed.undated_rows(undated)
            ),
        )


def process_new_files(
    run: Run,
    source: LandedFileSource,
    consumer: str,
    process_batch: Callable[[DataFrame], object],
) -> None:
    """Call ``process_batch``, which must be idempotent, on the files this consumer has not finished processing."""
    if run.sweeps:
        process_late_files(source, run.progress(consumer), process_batch)
    for_new_deliveries(source, run.progress(consumer), run.as_of, process_batch)


def list_fetch_dates(run: Run) -> list[date]:
    """Return the sorted dates on which any payload was fetched. Scans only new files and reads no payload bodies."""
    name, landing = "staged/fetch_days", run.landing
    dates_table = run.warehouse.by_value(name, make_struct(day=DATE))

    def record_fetch_dates(payloads: DataFrame) -> None:
        dates_table.overwrite(
            dates_table.read()
            .union(payloads.select(col("fetched_at").cast("date")))
            .dropna()
            .distinct()
        )

    if landing.has_raw_responses:
        process_new_files(
            run, landing.responses(), f"{name}/responses", record_fetch_dates
        )
    else:
        process_new_files(
            run, landing.table_files("vendor_payloads"), name, record_fetch_dates
        )
    return sorted(day for (day,) in dates_table.read().collect())


def stage_pages(run: Run, feed: Feed, destination: Destination) -> None:
    """Parse the feed's newly landed payloads and send their pages to ``destination``."""
    process_new_pages(run, feed, f"staged/{feed.name}", destination, feed.name)


def process_new_pages(
    run: Run, feed: Feed, consumer: str, load: Destination, name: str
) -> None:
    """Call :func:`take_in` on the feed's payloads that this consumer has not finished processing."""
    parse = partial(take_in, run, feed, load=load, name=name)

    def parse_responses(files: DataFrame) -> None:
        is_readable = isnotnull("number") & (col("bytes") > 0)
        unreadable = files.where(~is_readable).withColumn(
            "rows", lit(None).cast("array<string>")
        )
        record_suspects(run, name, unreadable.withColumnRenamed("number", "payload_id"))
        parse(responses_to_payloads(files.where(is_readable)))

    if run.landing.has_raw_responses:
        process_new_files(
            run,
            run.landing.responses(feed=feed.name),
            f"{consumer}/responses",
            parse_responses,
        )
    else:
        process_new_files(
            run, run.landing.table_files("vendor_payloads"), consumer, parse
        )


def staged_rows(run: Run, feed: Feed) -> DatePartitionedTable:
    """Stage new payloads and return the table of all the feed's rows, partitioned by row date.

    The table may contain duplicates after an interrupted run.
    """
    name = f"staged/{feed.name}"
    stage_pages(
        run,
        feed,
        run.warehouse.by_day(
            name, StructType([*feed.row_schema, *PAGE_STATUS_SCHEMA]), "row_date"
        ),
    )
    return run.warehouse.by_day(name, feed.row_schema, "row_date")


def read_window_rows(run: Run, feed: Feed) -> DataFrame:
    """Return the feed's rows dated within the run's lookback window, regardless of fetch time."""
    return staged_rows(run, feed).read_days(run.window)
