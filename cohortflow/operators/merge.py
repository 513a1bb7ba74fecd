"""Deduplicate newly fetched rows and merge them into stored tables.

Vendors deliver the same record many times, so "first" and "last" are determined by an explicit arrival
column, never by row order. Deduplication uses either an aggregation or a window group limit, both of
which reduce a hot key's duplicates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from cohortflow.functions.numbers import as_column
from cohortflow.operators.joins import match

ARRIVAL_COLUMN = "arrival"

_KEY_HASH_COLUMN = "_key_hash"


def with_arrival_order(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Add the arrival column, a struct that sorts by ``order_cols``."""
    fields = (
        as_column(column).alias(f"part{position}")
        for position, column in enumerate(order_cols)
    )
    return df.withColumn(ARRIVAL_COLUMN, struct(*fields))


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Sorting is fast only when the leading column has high cardinality, but keys start with columns like the app name.
    return df.withColumn(_KEY_HASH_COLUMN, xxhash64(struct(*keys)))


def deduplicate_arrivals(
    arrivals: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return one row per key, with measures from the last arrival and all other columns from the first."""
    output_cols = [name for name in arrivals.columns if name != ARRIVAL_COLUMN]
    attribute_cols = [name for name in output_cols if name not in (*keys, *measures)]
    deduplicated = (
        _with_key_hash(arrivals, keys)
        .groupBy(_KEY_HASH_COLUMN, *keys)
        .agg(
            min_by(struct(*attribute_cols), ARRIVAL_COLUMN).alias("first"),
            max_by(struct(*measures), ARRIVAL_COLUMN).alias("last"),
        )
    )
    return deduplicated.select(*keys, "first.*", "last.*").select(*output_cols)


def get_first_arrivals(arrivals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first row to arrive for each key. A window group limit avoids packing wide rows into an aggregate."""
    row_number = F.row_number().over(
        Window.partitionBy(_KEY_HASH_COLUMN, *keys).orderBy(ARRIVAL_COLUMN)
    )
    return (
        _with_key_hash(arrivals, keys)
        .withColumn(ARRIVAL_COLUMN, row_number)
        .where(col(ARRIVAL_COLUMN) == 1)
        .drop(ARRIVAL_COLUMN, _KEY_HASH_COLUMN)
    )


def anti_join_keys(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key does not occur in ``other``."""
    return match(df, other.select(*keys).distinct(), keys, "left_anti")


def upsert_measures(
    stored: DataFrame, updates: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``stored``: overwrite the measures of matching keys, even with nulls, and insert new keys.

    ``updates`` must have one row per key. All stored rows are retained, including duplicate keys. A left
    join plus an anti-join replaces a full outer join, for which Spark cannot split skewed partitions.
    """
    revision = col("revision")
    joined = match(
        stored, updates.select(*keys, struct(*measures).alias("revision")), keys
    )
    updated = joined.withColumns(
        {
            name: when(revision.isNotNull(), revision[name]).otherwise(col(name))
            for name in measures
        }
    )
    return updated.drop("revision").unionByName(anti_join_keys(updates, stored, keys))


def replace_keys(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the rows of ``stored`` whose key occurs in ``batch``, then append ``batch``."""
    return anti_join_keys(stored, batch, keys).unionByName(batch)


def replace_where(stored: DataFrame, batch: DataFrame, predicate: Column) -> DataFrame:
    """Replace the rows of ``stored`` that match ``predicate`` with the matching rows of ``batch``.

    Batch rows that do not match are skipped to keep reruns idempotent: they would never be deleted,
    so every run would insert them again.
    """
    retained = stored.where(~coalesce(predicate, lit(False)))
    return retained.unionByName(batch.where(predicate).select(*stored.columns))


def count_replacements(
    stored: DataFrame, batch: DataFrame, predicate: Column
) -> DataFrame:
    """Return one row with the ``rows_deleted`` and ``rows_inserted`` counts for :func:`replace_where`."""
    deleted = stored.where(predicate).select(lit(True).alias("leaves"))
    inserted = batch.where(predicate).select(lit(False).alias("leaves"))
    return deleted.union(inserted).agg(
        count_if("leaves").alias("rows_deleted"),
        count_if(~col("leaves")).alias("rows_inserted"),
    )
