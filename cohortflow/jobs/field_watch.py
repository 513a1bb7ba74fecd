"""Detect schema drift on the day a vendor renames a field or changes its type.

Upserts can overwrite a measure with null, so a renamed price field would erase a whole window of revenue. Each run's
field types are therefore stored in ``quality/field_types``, and a run scans only its own payloads to compare with them.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Row

from cohortflow.config import Studio
from cohortflow.feeds import aggregator, analytics, drift, video
from cohortflow.feeds.payloads import Feed
from cohortflow.jobs.run import Run


class LostFieldError(RuntimeError):
    """Raised when a required field is missing from the run date's fetch, so loading would null out its values."""


def get_payload_feeds(studio: Studio) -> list[Feed]:
    """Return every feed in ``vendor_payloads``."""
    daily_feeds = (
        analytics.INSTALLS_FEED,
        analytics.build_revenue_feed(studio),
        aggregator.NETWORK_SPEND_FEED,
    )
    return [
        *daily_feeds,
        video.AD_REVENUE_FEED,
        video.CAMPAIGN_SPEND_FEED,
        video.CAMPAIGN_LIST_FEED,
    ]


def track_schema_drift(run: Run) -> DataFrame:
    """Record the run date's field types, and return the fields lost relative to the recorded dates in its window.

    The previous day is also recorded if missing, so that the first run has a baseline.
    """
    table = run.warehouse.by_value(
        "quality/field_types", drift.FIELD_TYPES_SCHEMA, "run_date"
    )
    feeds = get_payload_feeds(run.studio)
    previous_day = run.as_of - timedelta(1)
    fetch_dates = (
        [run.as_of]
        if str(previous_day) in table.partitions
        else [previous_day, run.as_of]
    )
    payloads = reduce(
        DataFrame.union, map(run.landing.payloads_fetched_on, fetch_dates)
    )
    table.replace_partitions(drift.profile_field_types(payloads, feeds))
    recent_types = table.read(map(str, {previous_day, *run.window.days}))
    return drift.find_lost_fields(
        drift.detect_drift_from_types(recent_types, feeds), run.as_of
    )


def require_no_lost_fields(run: Run) -> None:
    """Raise :class:`LostFieldError` if :func:`track_schema_drift` finds lost fields.

    Collects at most one row per declared field.
    """
    if lost_fields := track_schema_drift(run).collect():
        raise LostFieldError(
            f"lost on {run.as_of}: {'; '.join(sorted(map(_format_lost_field, lost_fields)))}"
        )


def _format_lost_field(lost: Row) -> str:
    hint = (
        f", perhaps now {lost.successor}"
        if lost.successor and lost.found == "absent"
        else ""
    )
    return f"{lost.feed}/{lost.field} ({lost.found}{hint})"
