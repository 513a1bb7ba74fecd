"""Write operations that apply a batch to a stored table.

Each operation is atomic and idempotent, and rewrites only the partitions
affected by the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from cohortflow.functions.dates import DateRange
from cohortflow.operators import merge
from cohortflow.session import cached
from cohortflow.sources.bucketed import BucketedTable
from cohortflow.sources.table import DatePartitionedTable, Table


def merge_into(
    table: Table,
    batch_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> list[str]:
    """Overwrite the affected partitions with ``merge_fn(target_df, batch_df)`` and return their names."""
    if not table.partitions:
        table.overwrite(merge_fn(table.read(), batch_df))
        return table.partitions
    with cached(batch_df):
        affected_partitions = table.partitions_of(batch_df)
        if affected_partitions:
            table.replace_partitions(
                merge_fn(table.read(affected_partitions), batch_df), affected_partitions
            )
    return affected_partitions


def upsert_measures(
    table: Table, updates_df: DataFrame, key: Sequence[str], measures: Sequence[str]
) -> None:
    """Insert new keys and update existing keys with the measures from their last record in arrival order."""
    latest_df = merge.deduplicate_arrivals(
        updates_df.select(*table.schema.names, merge.ARRIVAL_COLUMN), key, measures
    )
    merge_into(
        table,
        latest_df,
        lambda target_df, batch_df: merge.upsert_measures(
            target_df, batch_df, key, measures
        ),
    )


def replace_keys(table: Table, rows: DataFrame, key: Sequence[str]) -> None:
    """Replace all existing rows for each key in ``rows``. The key must determine the partition."""
    merge_into(
        table,
        rows,
        lambda target_df, batch_df: merge.replace_keys(target_df, batch_df, key),
    )


def move_keys(
    table: Table, rows: DataFrame, previous_df: DataFrame, key: Sequence[str]
) -> None:
    """Like :func:`replace_keys`, for keys whose existing rows may be in the partitions of ``previous_df``."""
    affected_partitions = table.partitions_of(rows.unionByName(previous_df))
    if affected_partitions:
        table.replace_partitions(
            merge.replace_keys(table.read(affected_partitions), rows, key),
            affected_partitions,
        )


def replace_date_range(
    table: DatePartitionedTable,
    batch_df: DataFrame,
    date_range: DateRange,
    predicate: Column,
) -> None:
    """Replace rows in ``date_range`` matching ``predicate`` with ``batch_df``, even on dates absent from the batch."""
    affected_partitions = set(map(table.partition_of, date_range.days))
    table.replace_partitions(
        merge.replace_where(
            table.read(affected_partitions),
            batch_df,
            table.covers(date_range) & predicate,
        ),
        affected_partitions,
    )


def insert_if_absent(table: Table, rows: DataFrame, key: Sequence[str]) -> None:
    """Append rows whose key is not in the table, leaving existing rows unchanged. ``rows`` must be unique by key."""
    if not table.partitions:
        table.append(rows)
        return
    with cached(rows):
        if isinstance(table, BucketedTable) and table.key == tuple(key):
            with table.absent(rows) as new_df:
                table.append(new_df)
        else:
            table.append(
                merge.anti_join_keys(rows, table.read(table.partitions_of(rows)), key)
            )
