"""Ad revenue refresh: replace the window's rewarded-video earnings with the rows fetched on the run date.

The table has no key, so its rows cannot be upserted. Rows from the manually maintained source and
rows with a null source are never replaced.

Multiple daily runs are applied in a single write: each row is tagged with the run that inserts it and the run that
deletes it, and the write tasks count those tags before dropping the deleted rows.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    date_add,
    datediff,
    get,
    isnull,
    lit,
    max_by,
    sequence,
    when,
)

from cohortflow.feeds import video
from cohortflow.feeds.video import AD_REVENUE_FEED
from cohortflow.functions.dates import DateRange
from cohortflow.jobs.intake import list_fetch_dates, stage_pages
from cohortflow.jobs.run import Run
from cohortflow.operators import merge
from cohortflow.schemas import DATE, long_fields, make_struct
from cohortflow.session import with_cloned_session, create_literal_df
from cohortflow.sources import sinks
from cohortflow.sources.table import DatePartitionedTable, Table

logger = logging.getLogger(__name__)

# ``pages`` is the number of distinct valid pages used by a guarded refresh.
_SUMMARY_SCHEMA = make_struct(
    start_date=DATE,
    end_date=DATE,
    **long_fields("rows_deleted", "rows_inserted", "table_version", "pages"),
)


class FailedFetchError(RuntimeError):
    """Raised before anything is deleted when the run date has no valid, non-empty page."""


def _is_vendor_source(run: Run) -> Column:
    return col("ad_source") != run.studio.video.hand_kept_source


def _run_date() -> Column:
    return col("fetched_at").cast("date")


def _build_earnings_rows(run: Run, pages: DataFrame) -> DataFrame:
    return video.build_ad_revenue_rows(
        AD_REVENUE_FEED.dated_rows(pages), run.studio
    ).withColumn("loaded_on", _run_date())


def get_run_date_earnings(run: Run, pages: DataFrame) -> DataFrame:
    """Return the earnings rows fetched on the run date."""
    return _build_earnings_rows(run, pages.where(_run_date() == run.as_of))


def build_refresh_summary(run: Run, existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return one row with the date range and the delete and insert counts for refreshing ``existing`` with ``batch``."""
    row_counts = merge.count_replacements(
        existing, batch, run.window.covers("date") & _is_vendor_source(run)
    )
    return row_counts.select(
        lit(run.window.first).alias("start_date"),
        lit(run.window.last).alias("end_date"),
        "*",
    )


def read_refresh_log(run: Run) -> DataFrame:
    """Read the summary of every committed refresh, including the ``table_version`` it created."""
    return _read_committed_summaries(run).drop("pages")


def _read_committed_summaries(run: Run) -> DataFrame:
    return (
        _get_summary_table(run)
        .read()
        .where(col("table_version") <= run.warehouse.facts("ad_revenue").version)
    )


def refresh_ad_revenue(run: Run, guarded: bool = False) -> None:
    """Delete and insert the window's rows in a single commit, and record the row counts.

    If there are no pages, the range is just cleared. A ``guarded`` refresh raises :class:`FailedFetchError`
    instead, and deduplicates retried pages.
    """
    pages = stage_ad_revenue_pages(run).read_days(DateRange(run.as_of, run.as_of))
    page_count = None
    if guarded:
        pages = _deduplicate_valid_pages(pages)
        if not (page_count := pages.count()):
            raise FailedFetchError(
                f"no sound page with rows was fetched on {run.as_of}"
            )
    _apply_refreshes(run, pages, {run.as_of: page_count})


def catch_up(run: Run) -> list[date]:
    """Backfill a guarded refresh for every fetch date in a single commit, and return the dates that failed.

    Dates already refreshed are skipped, unless a page for that date or an earlier one has landed since.
    """
    staged = stage_ad_revenue_pages(run)
    page_counts = dict(
        _deduplicate_valid_pages(staged.read()).groupBy("run_date").count().collect()
    )
    applied_counts = dict(
        _read_committed_summaries(run)
        .groupBy("end_date")
        .agg(max_by("pages", "table_version"))
        .collect()
    )
    if pending_dates := [
        day
        for day, page_count in page_counts.items()
        if applied_counts.get(day) != page_count
    ]:
        window = DateRange(min(pending_dates), max(page_counts))
        _apply_refreshes(
            run,
            _deduplicate_valid_pages(staged.read_days(window)),
            {day: page_counts[day] for day in window.days if day in page_counts},
        )

    failed_dates = [day for day in list_fetch_dates(run) if day not in page_counts]
    for day in failed_dates:
        logger.warning("ad_revenue: no sound page with rows was fetched on %s", day)
    return failed_dates


def _get_summary_table(run: Run) -> Table:
    return run.warehouse.by_value("ad_revenue_refreshes", _SUMMARY_SCHEMA)


def stage_ad_revenue_pages(run: Run) -> DatePartitionedTable:
    """Stage new pages and return the table of all pages received so far, partitioned by fetch date."""
    staged = run.warehouse.by_day(
        f"staged/{AD_REVENUE_FEED.name}", AD_REVENUE_FEED.page_schema, "fetched_at"
    )
    stage_pages(
        run,
        AD_REVENUE_FEED,
        lambda pages: sinks.insert_if_absent(
            staged, pages, ["fetched_at", "payload_id"]
        ),
    )
    return staged


def _deduplicate_valid_pages(pages: DataFrame) -> DataFrame:
    """Keep non-empty pages and deduplicate retries within each run date."""
    non_empty_pages = pages.where(array_size("rows.date") > 0).withColumn(
        "run_date", _run_date()
    )
    return non_empty_pages.dropDuplicates(["run_date", "body_digest"])


def _apply_refreshes(
    run: Run, pages: DataFrame, page_counts: Mapping[date, int | None]
) -> None:
    """Replace each run date's window, in date order, with the rows from the ``pages`` fetched on that date."""
    table = run.warehouse.facts("ad_revenue")
    look_back_days = run.studio.look_back_days
    windows = {day: DateRange.ending(day, look_back_days) for day in page_counts}
    affected_partitions = {
        table.partition_of(day) for window in windows.values() for day in window.days
    }

    fetched = _build_earnings_rows(run, pages).where(
        _is_vendor_source(run)
        & datediff("loaded_on", "date").between(0, look_back_days)
    )
    inserts = fetched.select(*table.schema.names, col("loaded_on").alias("added_by"))
    covering_dates = sequence("date", date_add("date", look_back_days))
    later_runs = F.filter(
        covering_dates,
        lambda day: day.isin(*windows) & ~(day <= col("added_by")).eqNullSafe(True),
    )
    candidates = table.read(affected_partitions).unionByName(
        inserts, allowMissingColumns=True
    )
    tagged = candidates.withColumn(
        "deleted_by", when(_is_vendor_source(run), get(later_runs, 0))
    )

    observation = Observation()

    def observe_and_drop_deleted(df: DataFrame) -> DataFrame:
        # Spark counts each task exactly once, even if retried after executor loss, only in a job's final stage.
        tags = ((tag, day) for day in windows for tag in ("deleted_by", "added_by"))
        count_exprs = (
            count_if(col(tag) == day).alias(f"{tag} {day}") for tag, day in tags
        )
        return df.observe(observation, *count_exprs).where(isnull("deleted_by"))

    # Clone the session: running an observation makes it unserialisable, which breaks MLlib's fitted models.
    written = table.write(with_cloned_session(tagged), observe_and_drop_deleted)
    version = table.version + 1
    metrics = observation.get
    summary_rows = [
        (
            windows[day].first,
            day,
            metrics[f"deleted_by {day}"],
            metrics[f"added_by {day}"],
            version,
            page_count,
        )
        for day, page_count in page_counts.items()
    ]

    # Write the summaries first, under the version that the commit will create. If the job stops before
    # the commit, they stay hidden and the next refresh overwrites them.
    summary_table = _get_summary_table(run)
    previous_summaries = summary_table.read().where(col("table_version") < version)
    summary_table.overwrite(
        previous_summaries.union(
            create_literal_df(run.spark, _SUMMARY_SCHEMA, summary_rows)
        )
    )
    table.commit(written, also_clear=affected_partitions)
    for start_date, end_date, deleted, inserted, *_ in summary_rows:
        logger.info(
            "ad_revenue %s..%s: %d rows deleted, %d inserted",
            start_date,
            end_date,
            deleted,
            inserted,
        )
