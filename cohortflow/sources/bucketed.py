"""A date-partitioned table bucketed by record key, so that key lookups never shuffle stored rows.

Spark supports bucketing only for catalog tables, so the directories are temporarily registered as an
external table during writes and lookups. Dropping the catalog entry does not delete the data files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, to_json
from pyspark.sql.types import StructType

from cohortflow.session import is_local
from cohortflow.sources.table import (
    PARTITION_COLUMN,
    DatePartitionedTable,
    with_concurrent_writers,
)

_KEY_COLUMN = "record_key"
_LOCAL_BUCKETS = 2


class BucketedTable(DatePartitionedTable):
    """A date-partitioned table bucketed by ``key``.

    ``buckets`` defaults to the existing bucket count or, for a new table on a cluster, the shuffle partition count.
    Partitions that are unbucketed or have a different bucket count are rewritten on their next lookup.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        column: str,
        daily_from: date,
        key: Sequence[str],
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, path, schema, column, daily_from)
        self.key = tuple(key)
        default_buckets = (
            _LOCAL_BUCKETS
            if is_local(spark)
            else int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self.buckets = (
            buckets
            or max(self._buckets_in(self.partitions), default=0)
            or default_buckets
        )
        self._folder_suffix = f"-{self.buckets}-buckets"

    @contextmanager
    def absent(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows of ``df`` whose key is not stored (null-safe anti join). Valid only in the ``with`` block."""
        affected_partitions = self.partitions_of(df)
        if outdated_partitions := [
            partition
            for partition in affected_partitions
            if self._buckets_in([partition]) - {self.buckets}
        ]:
            self.replace_partitions(self.read(outdated_partitions))
        locations = [
            f"{self._folder.uri}/{folder}"
            for partition in affected_partitions
            for folder in self.contents.get(partition, ())
        ]
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({_KEY_COLUMN} STRING, folder INT) USING parquet PARTITIONED BY (folder) "
                f"CLUSTERED BY ({_KEY_COLUMN}) INTO {self.buckets} BUCKETS LOCATION {_sql_string_literal(self._folder.uri)}"
            )
            partition_specs = (
                f"PARTITION (folder = {index}) LOCATION {_sql_string_literal(location)}"
                for index, location in enumerate(locations)
            )
            if locations:
                self.spark.sql(
                    f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}"
                )
            # Hint a sort-merge join; otherwise Spark might collect and broadcast the stored keys.
            yield self._in_buckets(df).join(
                self.spark.table(table_name).hint("merge"), _KEY_COLUMN, "left_anti"
            )

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        # Serialize the composite key to one string, because a null-safe join on its columns cannot use bucketing.
        key = to_json(array(*(col(name).cast("string") for name in self.key)))
        return (
            df
            if _KEY_COLUMN in df.columns
            else df.withColumn(_KEY_COLUMN, key).repartition(self.buckets, _KEY_COLUMN)
        )

    def _distributed(self, df: DataFrame) -> DataFrame:
        return with_concurrent_writers(self._in_buckets(df))

    def _save(self, df: DataFrame, target_dir: str) -> None:
        writer = (
            df.select(*self.schema.names, _KEY_COLUMN, PARTITION_COLUMN)
            .write.partitionBy(PARTITION_COLUMN)
            .bucketBy(self.buckets, _KEY_COLUMN)
        )
        with self._catalog_entry() as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=f"{self._folder.uri}/{target_dir}"
            )

    def _buckets_in(self, partitions: Iterable[str]) -> set[int]:
        folders = (
            folder
            for partition in partitions
            for folder in self.contents.get(partition, ())
        )
        return {
            int(match[1]) if (match := re.search(r"-(\d+)-buckets/", folder)) else 0
            for folder in folders
        }

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        table_name = f"cohortflow_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _sql_string_literal(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
