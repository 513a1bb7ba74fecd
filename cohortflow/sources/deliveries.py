"""Track landed files by delivery folder, with a checkpoint for each consumer.

Files go into a ``landed=<date>`` folder by *arrival* date, regardless of when they were fetched. After a short grace
period a consumer closes the folder and tracks only its name, so a nightly run lists only recent folders and any it
has not seen before. Files outside a dated folder are treated as a single folder that never closes.

A file added to a closed folder is a *late-arriving file*. A periodic sweep finds and processes these.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    get,
    get_json_object,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    try_url_decode,
    when,
)
from pyspark.sql.types import StructType

from cohortflow.session import materialize
from cohortflow.sources.files import Folder, VersionedDocument, is_hidden
from cohortflow.sources.listing import LISTING_SCHEMA, list_files, with_file_content

logger = logging.getLogger(__name__)

LANDED_PARTITION_KEY = "landed"
# Days a folder stays open after its date, to allow for uploads still in progress at midnight.
GRACE_DAYS = 1

_UNDATED = ""
_DATED_FOLDER_PATTERN = re.compile(rf"{LANDED_PARTITION_KEY}=\d{{4}}-\d\d-\d\d")
# File source log in the checkpoint of a single-source query, with one JSON line per file.
_SOURCE_LOG_DIR = "sources/0"
_RESPONSE_NAME_PATTERN = r"(?:^|/)(\d{8}T\d{6}(?:\.\d{1,6})?)_(\d+)\.json$"


class LandedFileSource(Protocol):
    """A source of landed files that can be read incrementally."""

    folder: Folder

    def take(
        self, folders: Sequence[str], manifests: Sequence, checkpoint: Folder
    ) -> tuple[DataFrame | None, object]:
        """Return rows from files not yet in ``manifests`` (or ``None``), and a manifest of all files in ``folders``."""


def list_dated_folders(folder: Folder) -> list[str]:
    return list(
        filter(
            _DATED_FOLDER_PATTERN.fullmatch,
            folder.names(pattern=f"{LANDED_PARTITION_KEY}=*"),
        )
    )


def list_folders_since(folder: Folder, start_date: date) -> list[str]:
    """List folders that may hold files fetched on or after ``start_date``. The vendor's date may be ahead of ours."""
    return [
        _UNDATED,
        *(
            name
            for name in list_dated_folders(folder)
            if not _is_past_grace_period(name, start_date)
        ),
    ]


def _is_past_grace_period(name: str, today: date) -> bool:
    return name < f"{LANDED_PARTITION_KEY}={today - timedelta(GRACE_DAYS)}"


def _get_folders_to_close(dated_folders: Sequence[str], today: date) -> set[str]:
    # Always keep the latest folder open, so a run with an incorrect date cannot close it early.
    return {name for name in dated_folders[:-1] if _is_past_grace_period(name, today)}


def for_new_deliveries(
    source: LandedFileSource,
    checkpoint: Folder,
    today: date,
    apply_batch: Callable[[DataFrame], object],
) -> None:
    """Call ``apply_batch`` with any data landed since the last call, then update the checkpoint.

    The same files are replayed after a failure, so ``apply_batch`` must be idempotent.
    """
    commit_log = VersionedDocument(checkpoint)
    closed_folders = set(commit_log.latest.get("closed", ()))
    manifest = commit_log.latest.get("taken")
    dated_folders = list_dated_folders(source.folder)
    open_folders = [
        _UNDATED,
        *(name for name in dated_folders if name not in closed_folders),
    ]
    new_df, manifest = source.take(
        open_folders, [manifest] if manifest else [], checkpoint
    )
    if new_df is not None:
        apply_batch(new_df)
    if (
        state := {
            "closed": sorted(
                closed_folders | _get_folders_to_close(dated_folders, today)
            ),
            "taken": manifest,
        }
    ) != commit_log.latest:
        commit_log.publish(state)


def process_late_files(
    source: LandedFileSource,
    checkpoint: Folder,
    apply_batch: Callable[[DataFrame], object],
) -> None:
    """Call ``apply_batch`` with files that arrived after :func:`for_new_deliveries` closed their folders.

    Lists all closed folders in one pass and opens only files missing from the manifests of the last sweep and of
    later nightly runs that closed a folder. The same files are replayed after a failure.
    """
    nightly_log = VersionedDocument(checkpoint)
    sweep_log = VersionedDocument(checkpoint.subfolder("sweeps"))
    if not (closed_folders := nightly_log.latest.get("closed")):
        return
    manifests = [sweep_log.latest.get("taken")]
    closed_count = sweep_log.latest.get("folders", 0)
    for version in range(sweep_log.latest.get("night", 0) + 1, nightly_log.version + 1):
        if len((state := nightly_log.read(version))["closed"]) > closed_count:
            manifests.append(state["taken"])
            closed_count = len(state["closed"])
    late_df, manifest = source.take(
        closed_folders, list(filter(None, manifests)), checkpoint
    )
    if late_df is not None:
        logger.warning("%s: files have landed in closed folders", source.folder.path)
        apply_batch(late_df)
    sweep_log.publish(
        {
            "night": nightly_log.version,
            "folders": len(closed_folders),
            "taken": manifest,
        }
    )


def prune_source_glob(
    spark: SparkSession, folder: Folder, checkpoint: Folder, today: date
) -> str | None:
    """Close old folders fully logged by a file stream. Return a glob for the rest, or ``None`` if none is closed.

    Spark lists the entire source path on every micro-batch, so use this glob as the path. It also matches folders
    created later, whatever their date. Files in the checkpoint's source log are read even if the path changes, so
    this is safe regardless of how the previous run ended.
    """
    commit_log = VersionedDocument(checkpoint.subfolder("folders"))
    closed_folders = set(commit_log.latest.get("closed", ()))
    if (
        candidates := _get_folders_to_close(list_dated_folders(folder), today)
        - closed_folders
    ) and checkpoint.names(_SOURCE_LOG_DIR, "[0-9]*"):
        path = get_json_object("value", "$.path")
        folder_name = regexp_extract(
            path,
            f"/{re.escape(folder.path.rpartition('/')[2])}/({_DATED_FOLDER_PATTERN.pattern})/",
            1,
        )
        logged_counts = dict(
            spark.read.text(checkpoint / _SOURCE_LOG_DIR)
            .groupBy(folder_name)
            .agg(count_distinct(path))
            .collect()
        )
        if completed_folders := {
            name
            for name in candidates & logged_counts.keys()
            if logged_counts[name] == len(folder.files(name))
        }:
            closed_folders |= completed_folders
            commit_log.publish({"closed": sorted(closed_folders)})
    return build_exclusion_glob(closed_folders) if closed_folders else None


def build_exclusion_glob(excluded_folders: Iterable[str]) -> str:
    """Build a Hadoop glob matching every visible entry except the given dated folders.

    Other names are a prefix of one, differ at some character, or are longer. Grows by about 100 alternatives a year.
    """
    next_chars_by_prefix = defaultdict(set, {"": set("._")})
    for name in excluded_folders:
        for length, char in enumerate(name):
            next_chars_by_prefix[name[:length]].add(char)
    mismatch_patterns = (
        f"{prefix}[!{''.join(sorted(chars))}]*"
        for prefix, chars in next_chars_by_prefix.items()
    )
    return (
        "{"
        + ",".join(
            sorted(
                [
                    *filter(None, next_chars_by_prefix),
                    *mismatch_patterns,
                    f"{LANDED_PARTITION_KEY}=????-??-???*",
                ]
            )
        )
        + "}"
    )


class TableFiles:
    """A table stored as one Parquet or JSON Lines file, or a folder of them. Assumes a few large files."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str, schema: StructType
    ) -> None:
        self.folder = Folder(spark, path)
        self._reader = lambda: spark.read.format(file_format).schema(schema)

    def read(self, folders: Sequence[str]) -> DataFrame | None:
        """Read the files in ``folders``, or return ``None`` if there are none."""
        return self._unknown(folders, set())[0]

    def take(
        self, folders: Sequence[str], manifests: Sequence[list], checkpoint: Folder
    ) -> tuple[DataFrame | None, list]:
        return self._unknown(folders, set().union(*manifests))

    def _unknown(
        self, folders: Sequence[str], processed_files: set[str]
    ) -> tuple[DataFrame | None, list[str]]:
        if self.folder.has_file(""):
            return None if processed_files else self._reader().load(self.folder.path), [
                _UNDATED
            ]
        entries = self.folder.names()
        selected_folders = set(folders)
        selected_entries = (
            entry
            for entry in entries
            if (entry if _DATED_FOLDER_PATTERN.fullmatch(entry) else _UNDATED)
            in selected_folders
        )
        listed_files = [
            name
            for entry in selected_entries
            if not is_hidden(entry)
            for name in self.folder.files(entry)
        ]
        new_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.folder / name)
            for name in sorted({*listed_files} - processed_files)
        ]
        # Without dated folders, let Spark's partition discovery derive columns from subfolders.
        options = (
            {}
            if any(map(_DATED_FOLDER_PATTERN.fullmatch, entries))
            else {"basePath": self.folder.path}
        )
        return (
            self._reader().load(new_paths, **options) if new_paths else None
        ), listed_files


class ResponseFiles:
    """Raw responses, one per file, named ``<fetch time>_<number>.json`` in subfolders named ``<label>=<value>``.

    There are many small files, so listing runs on the executors and manifests are stored as Parquet.
    ``label_filters`` prunes subfolders that have a different value for a given label.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        labels: Sequence[str],
        label_filters: Mapping[str, str] | None = None,
    ) -> None:
        self.folder = Folder(spark, path)
        self._spark = spark
        self._labels = labels
        self._only = label_filters or {}

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read all files, or those in ``folders``, with ``bytes``, ``body`` and :func:`with_path_metadata` columns."""
        listing_df = self._listing(
            [_UNDATED, *list_dated_folders(self.folder)] if folders is None else folders
        )
        return self._opened(materialize(listing_df, "listing"))

    def take(
        self, folders: Sequence[str], manifests: Sequence[str], checkpoint: Folder
    ) -> tuple[DataFrame | None, str]:
        manifest_path = f"listings/{uuid.uuid4().hex}"
        self._listing(folders).write.parquet(checkpoint / manifest_path)
        new_files_df = self._spark.read.schema(LISTING_SCHEMA).parquet(
            checkpoint / manifest_path
        )
        if manifests:
            processed_files_df = self._spark.read.schema(LISTING_SCHEMA).parquet(
                *(checkpoint / manifest for manifest in manifests)
            )
            new_files_df = new_files_df.join(
                processed_files_df, LISTING_SCHEMA.names, "left_anti"
            )
        return (
            None if new_files_df.isEmpty() else self._opened(new_files_df)
        ), manifest_path

    def _listing(self, folders: Sequence[str]) -> DataFrame:
        return list_files(
            self._spark,
            self.folder.uri,
            folders,
            {LANDED_PARTITION_KEY: None, **self._only},
        )

    def _opened(self, listing_df: DataFrame) -> DataFrame:
        path = concat(
            lit(re.sub(r"^[\w+.-]+:(//[^/]*)?", "", f"{self.folder.uri}/")), "name"
        )
        files_df = with_path_metadata(
            with_file_content(listing_df, self.folder.uri, "body"),
            col("name"),
            self._labels,
        )
        return files_df.withColumn("file", path).drop("name")


def percent_decode(text: Column) -> Column:
    """Decode ``%HH`` escapes. Text containing a malformed escape is returned unchanged."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def with_path_metadata(
    files_df: DataFrame, path: Column, labels: Sequence[str]
) -> DataFrame:
    """Add labels, ``fetched_at`` and ``number`` from the path. ``number`` is null without a timestamp or first label."""
    timestamp_str, number = (
        regexp_extract(path, _RESPONSE_NAME_PATTERN, group) for group in (1, 2)
    )
    fetched_at = regexp_replace(
        timestamp_str, r"^(....)(..)(..)T(..)(..)", "$1-$2-$3 $4:$5:"
    ).try_cast("timestamp_ntz")
    label_columns = {
        key: percent_decode(
            get(regexp_extract_all(path, lit(f"(?:^|/){key}=([^/]*)/")), 0)
        )
        for key in labels
    }
    is_valid_path = fetched_at.isNotNull() & label_columns[labels[0]].isNotNull()
    number = when(is_valid_path, number.try_cast("bigint"))
    return files_df.withColumns(
        {**label_columns, "fetched_at": fetched_at, "number": number}
    )
