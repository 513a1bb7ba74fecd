"""A partitioned Parquet table with atomic commits.

Overwriting Parquet in place deletes before it writes, so a failure in between loses data. Instead,
each change is written to a new folder and committed with a small version file listing the folders
that make up the table. Readers see the previous snapshot until that file is published.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif, substring, trunc, when
from pyspark.sql.types import StructType

from cohortflow.functions.dates import DateRange
from cohortflow.session import create_empty_df, with_cloned_session
from cohortflow.sources.files import Folder, VersionedDocument

PARTITION_COLUMN = "part"
# Maps each partition name to its data folders.
Manifest = dict[str, list[str]]

# Partition names are never empty, so version files store commit metadata under the empty key.
_NOTE_KEY = ""
_DEFAULT_PARTITION = "unknown"
_MAX_FOLDERS_PER_PARTITION = 32
_MAX_OPEN_FILES = 32


class Table:
    """A snapshot of a table at the time it was opened, plus changes committed through this instance.

    ``partition_expr`` is a string expression over the table's columns that gives each row's partition name. A commit
    can include a ``note`` of metadata, such as lineage, which is published atomically with the data.
    """

    _folder_suffix = ""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_expr: Column
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema.toNullable()
        self.partition = coalesce(
            nullif(partition_expr, lit("")), lit(_DEFAULT_PARTITION)
        )
        self._folder = Folder(spark, path)
        self._journal = VersionedDocument(self._folder)
        self.contents: Manifest = dict(self._journal.latest)
        self.note: dict = self.contents.pop(_NOTE_KEY, {})

    @property
    def version(self) -> int:
        return self._journal.version

    @property
    def partitions(self) -> list[str]:
        return sorted(self.contents)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names for ``df``, including any not yet in the table."""
        return [row[0] for row in df.select(self.partition).distinct().collect()]

    def changed_since(self, previous_manifest: Mapping[str, list[str]]) -> list[str]:
        """Return the partitions added, modified or removed since ``previous_manifest``."""
        return sorted(
            name
            for name in {*previous_manifest, *self.contents}
            if previous_manifest.get(name) != self.contents.get(name)
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the full table, or only the given partitions."""
        names = self.partitions if partitions is None else partitions
        return self._read(
            folder for name in names for folder in self.contents.get(name, ())
        )

    def read_written(self, manifest: Manifest) -> DataFrame:
        """Read the output of a :meth:`write`, whether or not it has been committed."""
        return self._read(folder for folders in manifest.values() for folder in folders)

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [self._folder / folder for folder in folders]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def append(
        self, df: DataFrame, regroup: bool = True, hold_back: Iterable[str] = ()
    ) -> Manifest:
        """Append rows. Existing data is rewritten only to compact partitions fragmented by repeated appends.

        Partitions in ``hold_back`` are staged but not committed. Their manifest is returned for :meth:`read_written`.
        """
        staged = self.write(df, regroup=regroup)
        uncommitted = {name: staged.pop(name) for name in hold_back if name in staged}
        self.commit(
            {
                name: self.contents.get(name, []) + new_folders
                for name, new_folders in staged.items()
            }
        )
        fragmented = [
            name
            for name in staged
            if len(self.contents[name]) > _MAX_FOLDERS_PER_PARTITION
        ]
        if fragmented:
            self.replace_partitions(self.read(fragmented))
        return uncommitted

    def replace_partitions(
        self, df: DataFrame, also_clear: Iterable[str] = (), note: dict | None = None
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``also_clear``."""
        self.commit(self.write(df), also_clear, note)

    def overwrite(self, df: DataFrame, note: dict | None = None) -> None:
        """Overwrite the entire table."""
        self.replace_partitions(df, self.partitions, note)

    def write(
        self,
        df: DataFrame,
        pre_write_transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        regroup: bool = True,
    ) -> Manifest:
        """Stage rows for :meth:`commit`. ``pre_write_transform`` runs in the write tasks and can use extra columns.

        With ``regroup=False`` there is no shuffle, and each task writes one file per table partition in its input.
        This suits data already in a few evenly sized Spark partitions, such as the output of a scan or aggregation.
        """
        extra_fields = [
            field for field in df.schema if field.name not in self.schema.names
        ]
        output_df = df.to(StructType([*self.schema, *extra_fields])).withColumn(
            PARTITION_COLUMN, self.partition
        )
        output_dir = f"data/{uuid.uuid4().hex}{self._folder_suffix}"
        self._save(
            pre_write_transform(
                self._distributed(output_df)
                if regroup
                else with_concurrent_writers(output_df)
            ),
            output_dir,
        )
        return {
            unquote(folder.partition("=")[2]): [folder]
            for folder in self._written(output_dir)
        }

    def commit(
        self, staged: Manifest, also_clear: Iterable[str] = (), note: dict | None = None
    ) -> None:
        """Commit staged partitions, replacing existing partitions with the same names."""
        cleared_partitions = set(also_clear)
        note = self.note if note is None else note
        manifest = {
            name: folders
            for name, folders in self.contents.items()
            if name not in cleared_partitions
        } | staged
        if (
            cleared_partitions
            or not self.version
            or (manifest, note) != (self.contents, self.note)
        ):
            self._journal.publish(manifest | {_NOTE_KEY: note})
            self.contents, self.note = manifest, note

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders left by partition overwrites and interrupted runs.

        They are safe to delete while no job has the table open.
        """
        referenced_folders = {
            folder for folders in self.contents.values() for folder in folders
        }
        all_folders = (
            folder
            for write_dir in self._folder.names("data")
            for folder in self._written(f"data/{write_dir}")
        )
        return [
            self._folder / folder
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def _distributed(self, df: DataFrame) -> DataFrame:
        # Rebalancing keeps the file count per partition low while still splitting skewed partitions across tasks.
        return df.hint("rebalance", PARTITION_COLUMN)

    def _save(self, df: DataFrame, output_dir: str) -> None:
        df.select(*self.schema.names, PARTITION_COLUMN).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(self._folder / output_dir)

    def _written(self, output_dir: str) -> list[str]:
        return [
            f"{output_dir}/{name}"
            for name in self._folder.names(output_dir)
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]


class DatePartitionedTable(Table):
    """A table partitioned by day from ``daily_from`` onward, and by month before that."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        column: str,
        daily_from: date,
    ) -> None:
        self._day = col(column).cast("date")
        self._daily_from = daily_from
        super().__init__(spark, path, schema, self.partition_at(column))

    @property
    def partition_start(self) -> Column:
        """The start date of a row's partition, which is much cheaper to compute and group by than its name."""
        return when(self._day >= self._daily_from, self._day).otherwise(
            trunc(self._day, "month")
        )

    def partition_at(self, column: str) -> Column:
        """Return the partition name for the date or timestamp in ``column``."""
        day = col(column).cast("date")
        return coalesce(
            when(day >= self._daily_from, day.cast("string")),
            month_of(column),
            lit(_DEFAULT_PARTITION),
        )

    def partition_of(self, day: date) -> str:
        return str(day) if day >= self._daily_from else str(day)[: len("yyyy-MM")]

    def covers(self, date_range: DateRange) -> Column:
        return self._day.between(date_range.first, date_range.last)

    def append_dated(self, df: DataFrame) -> DataFrame:
        """Append rows with a non-null date and return the rest. Evaluates ``df`` once, without a shuffle."""
        return self.read_written(
            self.append(df, regroup=False, hold_back=[_DEFAULT_PARTITION])
        )

    def read_days(self, date_range: DateRange) -> DataFrame:
        """Read the rows in ``date_range``. Other partitions are pruned without being listed."""
        first = self.partition_of(date_range.first)
        last = self.partition_of(date_range.last)
        return self.read(
            name for name in self.partitions if first <= name <= last
        ).where(self.covers(date_range))


def with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Return ``df`` with concurrent output writers enabled. A task sorts only if it exceeds the open file limit."""
    isolated_df = with_cloned_session(df)
    isolated_df.sparkSession.conf.set(
        "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
    )
    return isolated_df


def month_of(column: str) -> Column:
    return substring(col(column).cast("string"), 1, len("yyyy-MM"))
