"""Read vendor and app data from the landing zone using explicit schemas."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming import DataStreamReader

from cohortflow.schemas import INPUT_TABLES, VENDOR_PAYLOADS
from cohortflow.session import create_empty_df
from cohortflow.sources import deliveries
from cohortflow.sources.deliveries import ResponseFiles, TableFiles
from cohortflow.sources.files import Folder

_FORMATS = ("parquet", "json")
_PAYLOADS_TABLE = "vendor_payloads"
_RESPONSES_DIR = "responses"
_REQUEST_LABELS = ("feed", "app", "platform", "channel")
# By default, a file stream ignores files modified more than a week before the latest one.
_MAX_FILE_AGE = "36500d"


class LandingZone:
    """A folder of input tables, each stored as ``<name>.parquet`` or as JSON Lines in ``<name>.json``.

    A table may be a single file or a folder of files. Files are immutable once landed.
    ``vendor_payloads`` may instead be landed as raw vendor JSON responses, one per file, with
    the request parameters encoded in the path::

        responses/landed=2017-03-01/feed=revenue/app=Tilvo/platform=iOS/channel=Pictaro/20170301T050000_42.json

    The file name holds the fetch time and payload ID, and ``feed`` is the only required label. Using
    ``landed`` folders, here or within a table's folder, lets loads skip listing old deliveries.
    """

    def __init__(
        self, spark: SparkSession, path: str, files_per_batch: int = 1000
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._files_per_batch = files_per_batch

    @property
    def has_raw_responses(self) -> bool:
        return self._folder.has(_RESPONSES_DIR) and not any(
            self._folder.has(f"{_PAYLOADS_TABLE}.{file_format}")
            for file_format in _FORMATS
        )

    def read(self, name: str) -> DataFrame:
        """Read the full table. Downstream filters and projections are pushed down to the scan."""
        if name == _PAYLOADS_TABLE and self.has_raw_responses:
            return responses_to_payloads(self.responses().read())
        return self._scan(self.spark.read, name)

    def payloads_fetched_on(self, fetch_date: date) -> DataFrame:
        """Read the ``vendor_payloads`` fetched on ``fetch_date``, without listing older delivery folders."""
        if self.has_raw_responses:
            responses = self.responses()
            payloads_df = responses_to_payloads(
                responses.read(
                    deliveries.list_folders_since(responses.folder, fetch_date)
                )
            )
        else:
            files = self.table_files(_PAYLOADS_TABLE)
            if (
                payloads_df := files.read(
                    deliveries.list_folders_since(files.folder, fetch_date)
                )
            ) is None:
                return create_empty_df(self.spark, VENDOR_PAYLOADS)
        return payloads_df.where(col("fetched_at").cast("date") == fetch_date)

    def stream(self, name: str, source_glob: str | None = None) -> DataFrame:
        """Read the table as a file stream that processes each file once, ``files_per_batch`` at a time.

        ``source_glob`` restricts the stream to matching delivery folders and may change between runs.
        """
        reader = self.spark.readStream.options(
            maxFileAge=_MAX_FILE_AGE, maxFilesPerTrigger=self._files_per_batch
        )
        return self._scan(reader, name, source_glob)

    def table_files(self, name: str) -> TableFiles:
        file_format = self._format_of(name)
        return TableFiles(
            self.spark,
            self._folder / f"{name}.{file_format}",
            file_format,
            INPUT_TABLES[name],
        )

    def responses(self, **label_filters: str) -> ResponseFiles:
        """Return the raw response source. ``feed=...`` selects that feed's files and any without a feed label."""
        return ResponseFiles(
            self.spark, self._folder / _RESPONSES_DIR, _REQUEST_LABELS, label_filters
        )

    def _format_of(self, name: str) -> str:
        for file_format in _FORMATS:
            if self._folder.has(f"{name}.{file_format}"):
                return file_format
        raise FileNotFoundError(f"{self._folder.path} holds no table {name}")

    def _scan(
        self,
        reader: DataFrameReader | DataStreamReader,
        name: str,
        source_glob: str | None = None,
    ) -> DataFrame:
        file_format = self._format_of(name)
        relative_path = f"{name}.{file_format}"
        if source_glob:
            reader = reader.option("recursiveFileLookup", True)
            relative_path = f"{relative_path}/{source_glob}"
        elif not self._folder.has_file(relative_path):
            has_dated_folders = bool(
                deliveries.list_dated_folders(self._folder.subfolder(relative_path))
            )
            reader = reader.option("recursiveFileLookup", has_dated_folders)
        elif isinstance(reader, DataStreamReader):
            # A file stream accepts a folder or a glob, but not a plain file name.
            relative_path = f"{{{relative_path}}}"
        return reader.load(
            self._folder / relative_path, file_format, INPUT_TABLES[name]
        )


def responses_to_payloads(responses_df: DataFrame) -> DataFrame:
    """Convert raw responses to ``vendor_payloads`` rows. Files with an invalid path get a null ID and body."""
    body = when(isnotnull("number"), col("body"))
    return responses_df.withColumns({"payload_id": col("number"), "body": body}).select(
        *VENDOR_PAYLOADS.names
    )
