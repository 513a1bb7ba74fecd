"""Version history (SCD Type 2) of the spend values that the daily upsert overwrites.

A late-arriving fetch can split a version or shift its ``valid_from``, and the new boundaries depend on refetches
that were no-ops at the time. Every date with new data is therefore recomputed from all of its staged rows.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

from cohortflow.jobs.daily_load import stage_spend_feeds, union_spend
from cohortflow.jobs.run import Run
from cohortflow.operators.revisions import build_version_history
from cohortflow.schemas import (
    INT,
    TIMESTAMP_NTZ,
    SPENDING,
    SPENDING_KEY,
    SPENDING_MEASURES,
    make_struct,
)
from cohortflow.sources.table import DatePartitionedTable

_HISTORY_SCHEMA = StructType(
    [
        *(SPENDING[name] for name in SPENDING_KEY),
        *make_struct(version=INT, valid_from=TIMESTAMP_NTZ, valid_to=TIMESTAMP_NTZ),
        *(SPENDING[name] for name in SPENDING_MEASURES),
    ]
)


def get_spend_history_table(run: Run) -> DatePartitionedTable:
    return run.warehouse.by_day("spend_history", _HISTORY_SCHEMA, "date")


def extend_spend_history(run: Run) -> DatePartitionedTable:
    """Ingest newly landed fetches of any age and rewrite only the affected date partitions."""
    history = get_spend_history_table(run)
    feeds = dict(zip(("social", "networks"), stage_spend_feeds(run)))
    changed_days = {
        day
        for name, staged in feeds.items()
        for day in staged.changed_since(history.note.get(name, {}))
    }
    if changed_days:
        staged_spend = union_spend(
            run, *(staged.read(changed_days) for staged in feeds.values())
        )
        source_metadata = {name: staged.contents for name, staged in feeds.items()}
        history.replace_partitions(
            build_version_history(staged_spend, SPENDING_KEY, SPENDING_MEASURES),
            changed_days,
            source_metadata,
        )
    return history
