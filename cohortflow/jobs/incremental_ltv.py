"""Incremental nightly refresh of lifetime value (LTV) that avoids rescanning the full history.

The ``ltv/sums`` table stores running sums per cohort, along with the contribution (``share``) of each installs
and revenue partition. Each run subtracts the old contributions of changed partitions, reads only those partitions
and adds their new contributions. Sums, contributions and source metadata are committed atomically, so an
interrupted run never double counts. Past the last horizon, a cohort occupies a few rows regardless of its age.
Running sums are partitioned by cohort type, so each grain and the benchmark read only their own rows.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when
from pyspark.sql.types import StructType

from cohortflow.jobs.ltv_refresh import (
    NIGHTLY_GRAINS,
    cohort_revenue_table,
    project_ledgers,
)
from cohortflow.jobs.run import Run
from cohortflow.operators import cohort_sums
from cohortflow.operators.cohorts import (
    IN_APP_PURCHASES,
    Cohorts,
    Grain,
    horizon_column,
)
from cohortflow.schemas import STRING, make_struct
from cohortflow.session import run_concurrently
from cohortflow.sources.table import Table

logger = logging.getLogger(__name__)

_SOURCE_TABLES = ("installs", "revenue")
_RUNNING_PARTITION = "running"


def get_last_refresh_date(run: Run) -> date | None:
    """Return the as-of date of the last update to the sums, or ``None`` if there has been none."""
    as_of = _get_sums_table(run).note.get("as_of")
    return as_of and date.fromisoformat(as_of)


def refresh_incrementally(
    run: Run, grains: Sequence[Grain] = NIGHTLY_GRAINS
) -> DataFrame:
    """Refresh the cohort revenue table for ``grains`` as of the run date and return the refreshed rows.

    The result matches a full refresh. The full history is read on the first run, after the grains or
    business rules change, and when the run date is earlier than the last refresh date.
    """
    sums, _ = run_concurrently(
        run.spark,
        lambda: _update_sums(run, grains),
        lambda: _save_previous_snapshot(run),
    )
    ledgers = {
        grain: cohort_sums.sums_to_ledger(
            _get_running_partition(sums, grain.cohort_type), grain, run.as_of
        )
        for grain in grains
    }
    benchmark = cohort_sums.sums_to_benchmark(
        _get_running_partition(sums, cohort_sums.BENCHMARK_COHORT_TYPE),
        run.as_of,
        run.studio,
    )
    table = cohort_revenue_table(run)
    table.commit(
        table.write(project_ledgers(ledgers, benchmark, run.studio.ltv), regroup=False)
    )
    return table.read(_get_grain_partitions(run, grains))


def get_nightly_changes(
    run: Run, grains: Sequence[Grain] = NIGHTLY_GRAINS
) -> DataFrame:
    """Return the cohorts added, dropped or changed by the last :func:`refresh_incrementally`.

    Rerunning the same date does not change the result.
    """
    before, after = (
        table.read(_get_grain_partitions(run, grains))
        for table in (_get_previous_snapshot_table(run), cohort_revenue_table(run))
    )
    return cohort_sums.diff_cohorts(before, after, _get_compared_columns(run))


def _get_grain_partitions(run: Run, grains: Sequence[Grain]) -> list[str]:
    return [
        run.warehouse.value_partition(grain.cohort_type, IN_APP_PURCHASES)
        for grain in grains
    ]


def _get_compared_columns(run: Run) -> list[str]:
    return ["installs", "total_revenue", horizon_column(max(run.studio.ltv.horizons))]


def _get_previous_snapshot_table(run: Run) -> Table:
    revenue_schema = cohort_revenue_table(run).schema
    schema = StructType(
        [
            revenue_schema[name]
            for name in (
                *cohort_sums.COHORT_KEY,
                "rev_type",
                *_get_compared_columns(run),
            )
        ]
    )
    return run.warehouse.by_value(
        "ltv/previous_night", schema, "cohort_type", "rev_type"
    )


def _save_previous_snapshot(run: Run) -> None:
    """Snapshot cohort revenue before it is overwritten, unless an earlier attempt for this date already did."""
    snapshot = _get_previous_snapshot_table(run)
    metadata = {"replaced_on": str(run.as_of)}
    if snapshot.note != metadata:
        snapshot.overwrite(cohort_revenue_table(run).read(), metadata)


def _get_sums_table(run: Run) -> Table:
    return run.warehouse.by_value(
        "ltv/sums",
        StructType([*make_struct(share=STRING), *cohort_sums.SUMS_SCHEMA]),
        "share",
    )


def _get_running_partition(sums: Table, cohort_type: str) -> DataFrame:
    """Read a cohort type's running sums. Legacy tables keep all types in one partition until their next update."""
    return sums.read([f"{_RUNNING_PARTITION} {cohort_type}", _RUNNING_PARTITION])


def _update_sums(run: Run, grains: Sequence[Grain]) -> Table:
    table = _get_sums_table(run)
    sources = {name: run.warehouse.facts(name) for name in _SOURCE_TABLES}
    rules = repr((replace(run.studio, look_back_days=0), sorted(grains, key=repr)))
    metadata = {
        "as_of": str(run.as_of),
        "rules": hashlib.sha256(rules.encode()).hexdigest(),
    }
    is_incremental = (
        table.note.get("rules") == metadata["rules"]
        and table.note["as_of"] <= metadata["as_of"]
    )
    metadata |= {name: source.contents for name, source in sources.items()}
    if metadata == table.note:
        return table

    changed = {
        name: source.changed_since(table.note[name] if is_incremental else {})
        for name, source in sources.items()
    }
    contribution_partitions = [
        f"{name} {partition}" for name in sources for partition in changed[name]
    ]
    logger.info(
        "ltv: reading %d changed partitions of installs and revenue",
        len(contribution_partitions),
    )
    installs, revenue = (
        source.read(changed[name]).withColumns(
            {"table": lit(name), "start": source.partition_start}
        )
        for name, source in sources.items()
    )
    cohorts = Cohorts(installs, revenue, grains[0], run.as_of, run.studio)
    partition = coalesce(
        *(
            when(col("table") == name, sources[name].partition_at("start"))
            for name in sources
        )
    )
    partition_sums = cohort_sums.compute_cohort_sums(cohorts, grains, "table", "start")
    new_contributions = table.write(
        partition_sums.withColumn("share", concat_ws(" ", "table", partition)),
        regroup=False,
    )
    partial_sums = table.read_written(new_contributions)
    running_partitions = [
        name for name in table.partitions if name.startswith(_RUNNING_PARTITION)
    ]
    if is_incremental:
        # Read each cohort type separately to avoid skew: one scan would pack files with the widest rows into the same tasks.
        partial_sums = reduce(
            DataFrame.union,
            [partial_sums, *(table.read([name]) for name in running_partitions)],
        )
        partial_sums = partial_sums.unionByName(
            cohort_sums.negate_sums(table.read(contribution_partitions))
        )
    running_sums = cohort_sums.compact_sums(
        partial_sums, grains, run.as_of, run.studio.ltv
    )
    running_sums = running_sums.withColumn(
        "share", concat_ws(" ", lit(_RUNNING_PARTITION), "cohort_type")
    )
    superseded = (
        [*running_partitions, *contribution_partitions]
        if is_incremental
        else table.partitions
    )
    table.commit(
        new_contributions | table.write(running_sums, regroup=False),
        superseded,
        metadata,
    )
    return table
