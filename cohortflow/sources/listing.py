"""List and read small files on the executors.

Spark's built-in file readers collect every path on the driver and skip zero-byte files. With one file per vendor
response, collecting paths does not scale and skipping empty files hides failed fetches.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from cohortflow.schemas import LONG, STRING, make_struct
from cohortflow.session import add_library_to_worker_path
from cohortflow.sources.files import is_hidden

LISTING_SCHEMA = make_struct(name=STRING, bytes=LONG)

_BYTES_PER_TASK = 64 << 20
# Estimated cost of opening a file, in equivalent bytes read.
_FILE_OPEN_COST_BYTES = 16 << 10


class _ListingPartition(NamedTuple):
    folder: str
    with_subfolders: bool


class FileListingDataSource(DataSource):
    """A data source that lists files in ``folders`` under ``root``, distributing their subfolders across tasks."""

    @classmethod
    def name(cls) -> str:
        return "file_listing"

    def schema(self) -> str:
        return "name string, bytes bigint"

    def reader(self, schema: object) -> DataSourceReader:
        return _ListingReader(**json.loads(self.options["request"]))


class _ListingReader(DataSourceReader):
    def __init__(
        self,
        root: str,
        folders: list[str],
        labels: dict[str, str | None],
        max_tasks: int,
    ) -> None:
        self._root = root
        self._folders = folders
        self._labels = labels
        self._max_tasks = max_tasks

    def partitions(self) -> list[InputPartition]:
        splits = [_ListingPartition(folder, False) for folder in self._folders]
        for folder in self._folders:
            splits += [
                _ListingPartition(name, True)
                for name, entry in self._entries(folder)
                if not entry.is_file
            ]
        num_tasks = max(min(len(splits), self._max_tasks), 1)
        return [
            InputPartition(splits[task_index::num_tasks])
            for task_index in range(num_tasks)
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple[str, int]]:
        pending = list(partition.value)
        while pending:
            split = pending.pop()
            for name, entry in self._entries(split.folder):
                if entry.is_file:
                    yield name, entry.size
                elif split.with_subfolders:
                    pending.append(_ListingPartition(name, True))

    def _entries(self, folder: str) -> Iterator[tuple[str, FileInfo]]:
        fs, root = resolve_filesystem(self._root)
        for entry in fs.get_file_info(
            FileSelector(f"{root}/{folder}".rstrip("/"), allow_not_found=True)
        ):
            key, _, value = entry.base_name.partition("=")
            if not is_hidden(entry.base_name) and self._labels.get(key, value) == value:
                yield f"{folder}/{entry.base_name}".lstrip("/"), entry


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified Hadoop URI."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def list_files(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    labels: Mapping[str, str | None],
) -> DataFrame:
    """Recursively list visible files in ``folders``, with their ``name`` relative to ``root`` and size in ``bytes``.

    A ``key=value`` subfolder is skipped if ``labels`` maps that key to a different value.
    """
    add_library_to_worker_path(spark)
    if (
        not spark._jsparkSession.sessionState()
        .dataSourceManager()
        .dataSourceExists(FileListingDataSource.name())
    ):
        spark.dataSource.register(FileListingDataSource)
    max_tasks = 2 * spark.sparkContext.defaultParallelism
    request = {
        "root": root,
        "folders": list(folders),
        "labels": dict(labels),
        "max_tasks": max_tasks,
    }
    # Spark resolves Python data sources through the thread's active session, which is unset in a new thread.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    return spark.read.load(
        format=FileListingDataSource.name(), request=json.dumps(request)
    )


def with_file_content(listing_df: DataFrame, root: str, column: str) -> DataFrame:
    """Add each file's content to a materialized listing, repartitioning first to avoid skew between folders.

    Reads are lazy: a file is opened only if its row and this column are used.
    """

    @arrow_udf("string")
    def read_contents(names: pa.Array) -> pa.Array:
        fs, folder = resolve_filesystem(root)

        def read_file(name: str) -> str:
            with fs.open_input_stream(f"{folder}/{name}", compression=None) as stream:
                return stream.read().decode("utf-8-sig", "replace")

        return pa.array(map(read_file, names.to_pylist()), pa.string())

    total_cost_bytes = (
        listing_df.agg(F.sum(col("bytes") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        math.ceil(total_cost_bytes / _BYTES_PER_TASK),
        listing_df.sparkSession.sparkContext.defaultParallelism,
    )
    return listing_df.repartition(num_partitions, "name").withColumn(
        column, read_contents("name")
    )
