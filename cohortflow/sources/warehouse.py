"""Warehouse tables maintained by the jobs, and their partitioning schemes."""

from __future__ import annotations

import json
import threading
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import concat_ws, lit
from pyspark.sql.types import StructType

from cohortflow import schemas
from cohortflow.sources.bucketed import BucketedTable
from cohortflow.sources.files import Folder
from cohortflow.sources.table import DatePartitionedTable, Table, month_of

BUCKETS_CONF = "spark.cohortflow.buckets"

_SETTINGS_FILE = "warehouse.json"
_SEPARATOR = "+"
_CREATION_LOCK = threading.Lock()


class FactTable(NamedTuple):
    """A fact table's schema and the date column used for restatements. Insert-only tables are bucketed by key."""

    schema: StructType
    date_column: str
    bucket_key: Sequence[str] = ()


FACT_TABLES = {
    "spending": FactTable(schemas.SPENDING, "date"),
    "installs": FactTable(schemas.INSTALLS, "install_date"),
    "revenue": FactTable(schemas.REVENUE, "date"),
    "attribution": FactTable(
        schemas.ATTRIBUTION, "event_date", schemas.ATTRIBUTION_KEY
    ),
    "ad_revenue": FactTable(schemas.LOADED_AD_REVENUE, "date"),
}


class Warehouse:
    """A folder of tables on storage shared by all executors.

    Date-partitioned tables have one partition per day, so a reload rewrites only the affected dates.
    History before ``daily_from`` is rarely restated and is partitioned by month instead. That date is
    fixed when the warehouse is first opened; later values are ignored.
    """

    def __init__(
        self, spark: SparkSession, path: str, daily_from: date = date(1970, 1, 1)
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        with _CREATION_LOCK:
            if not self._folder.has(_SETTINGS_FILE):
                self._folder.publish_text(
                    _SETTINGS_FILE, json.dumps({"daily_from": daily_from.isoformat()})
                )
        self.daily_from = date.fromisoformat(
            json.loads(self._folder.read_text(_SETTINGS_FILE))["daily_from"]
        )

    def facts(self, name: str) -> DatePartitionedTable:
        """Open a fact table by name."""
        return self.by_day(name, *FACT_TABLES[name])

    def by_day(
        self, name: str, schema: StructType, column: str, bucket_key: Sequence[str] = ()
    ) -> DatePartitionedTable:
        """Open a table partitioned on a date or timestamp ``column``, for data updated a few days at a time.

        With a ``bucket_key``, the session config ``spark.cohortflow.buckets`` overrides the number of buckets.
        """
        table_args = self.spark, self._folder / name, schema, column, self.daily_from
        if bucket_key:
            return BucketedTable(
                *table_args, bucket_key, int(self.spark.conf.get(BUCKETS_CONF, "0"))
            )
        return DatePartitionedTable(*table_args)

    def by_month(self, name: str, schema: StructType, column: str) -> Table:
        """Open a table partitioned by month, for daily aggregates too small to justify daily partitions."""
        return Table(self.spark, self._folder / name, schema, month_of(column))

    def by_value(self, name: str, schema: StructType, *columns: str) -> Table:
        """Open a table partitioned by ``columns``, or with a single partition if none are given."""
        partition_expr = concat_ws(_SEPARATOR, *columns) if columns else lit("all")
        return Table(self.spark, self._folder / name, schema, partition_expr)

    @staticmethod
    def value_partition(*values: object) -> str:
        """Return the partition name for ``values`` in a :meth:`by_value` table."""
        return _SEPARATOR.join(map(str, values))
