"""Read and write web pages as byte-for-byte reproducible WARC 1.1 archives.

Records are range-partitioned into shards and sorted by ``page_id`` and payload digest. Each shard is written
by one task, with one gzip member per record. A file is renamed to its final name, which includes its checksum,
only once it is complete, and writing the manifest commits the archive. Tasks are idempotent: a retry writes
identical bytes, so executor loss and interrupted runs are safe.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import math
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    coalesce,
    col,
    count,
    from_json,
    get,
    length,
    lit,
    ntile,
    nullif,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortflow.llm.texts import map_batches, slice_batches, text_or_empty
from cohortflow.operators.joins import match
from cohortflow.session import ScratchDir
from cohortflow.sources.files import Folder
from cohortflow.sources.table import Table

_SLICE_BYTES = 8 << 20
_SAMPLES_PER_SHARD = 32
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string(), "sha256": pa.string()}
    | dict.fromkeys(
        ("shard", "sequence", "records", "bytes", "first_page_id", "last_page_id"),
        pa.int64(),
    )
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "file": pa.string(),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when an archive file does not match its record digests or its manifest checksum."""


@dataclass(frozen=True)
class ArchiveSettings:
    """Writer options. ``shard_bytes`` is uncompressed payload size; files roll over at ``file_bytes`` compressed."""

    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC)
    min_revisit_bytes: int = 1000
    shard_bytes: int = 2 << 30
    min_shards: int = 24
    file_bytes: int = 256 << 20
    compression_level: int = 4


def write_archive(
    pages_df: DataFrame, path: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets
    the response record and the others get revisit records. A null ``html`` becomes an empty payload, a missing
    ``url`` becomes ``about:blank`` and null ids sort first. Duplicate rows each get a record of the same type.
    Payloads are never truncated, other columns are ignored, and empty input produces an empty
    manifest. Raises ``FileExistsError`` if ``path`` already contains an archive.
    """
    spark = pages_df.sparkSession
    manifest = _get_manifest_table(spark, path)
    if manifest.version:
        raise FileExistsError(f"{path} already holds an archive")
    url = coalesce(nullif(text_or_empty("url"), lit("")), lit("about:blank"))
    records_df = pages_df.select(
        col("page_id").cast("bigint"),
        url.alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", unhex(F.sha1("payload")))
    with ScratchDir(spark, "warc") as scratch:
        index_df = scratch.table(
            records_df.withColumn("size", length("payload")).drop("payload")
        )
        sorted_df = _partition_and_sort_records(
            records_df,
            _find_revisits(index_df, settings),
            _compute_shard_boundaries(index_df, settings),
        )
        write_fn = partial(
            _write_shards, folder=Folder(spark, path).uri, settings=settings
        )
        manifest.overwrite(map_batches(sorted_df, write_fn, _MANIFEST_SCHEMA))
    return manifest.read()


def read_records(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """Read all records from the files in the manifest, verifying record digests and file checksums.

    For revisit records, ``payload`` is null, but ``payload_bytes`` and ``payload_digest`` still
    describe the full payload.
    """
    manifest = _get_manifest_table(spark, path)
    if not manifest.version:
        raise FileNotFoundError(f"{path} holds no complete archive")
    files_df = manifest.read()
    read_fn = partial(_read_files, folder=Folder(spark, path).uri, payloads=payloads)
    records_df = map_batches(
        files_df.repartition(max(files_df.count(), 1)), read_fn, _RECORD_SCHEMA
    )
    return records_df if payloads else records_df.drop("payload")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return the archived ``page_id``, ``url`` and ``html``, resolving each revisit to its response's payload."""
    responses_df = read_records(spark, path, payloads=True).where(
        "record_type = 'response'"
    )
    revisits_df = read_records(spark, path).where("record_type = 'revisit'")
    originals_df = responses_df.join(
        revisits_df.select("payload_digest").distinct(), "payload_digest"
    )
    payload_lookup_df = originals_df.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    pages_df = responses_df.unionByName(
        match(revisits_df, payload_lookup_df, ["payload_digest"])
    )
    return pages_df.select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )


def _get_manifest_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark, f"{path}/manifest", from_arrow_schema(_MANIFEST_SCHEMA), lit("files")
    )


def _find_revisits(index_df: DataFrame, settings: ArchiveSettings) -> DataFrame:
    candidates_df = index_df.where(col("size") >= settings.min_revisit_bytes)
    digest_groups_df = candidates_df.groupBy("digest").agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("n")
    )
    duplicates_df = match(
        candidates_df, digest_groups_df.where("n > 1"), ["digest"], "inner"
    )
    return duplicates_df.where("NOT page_id <=> original.page_id").select(
        "page_id", "digest", "original"
    )


def _sort_key() -> Column:
    """Return the sort key, which includes the digest so that a skewed ``page_id`` can be split across shards."""
    return struct("page_id", F.hex("digest").alias("digest"))


def _compute_shard_boundaries(
    index_df: DataFrame, settings: ArchiveSettings
) -> list[dict]:
    """Return the inclusive lower-bound key of every shard except the first.

    Spark's range partitioner resamples on every run. Sampling by key hash, weighted by size,
    keeps the boundaries deterministic regardless of input order and partitioning.
    """
    weight = col("size") + 1
    total_weight = index_df.agg(F.sum(weight)).first()[0] or 0
    num_shards = max(
        settings.min_shards, math.ceil(total_weight / settings.shard_bytes)
    )
    sample_interval = max(total_weight // (num_shards * _SAMPLES_PER_SHARD), 1)
    sample_df = index_df.where(
        pmod(xxhash64("page_id", "digest"), lit(sample_interval)) < weight
    )
    keys_df = sample_df.select(_sort_key().alias("key")).distinct()
    shard_keys_df = keys_df.withColumn(
        "shard", ntile(num_shards).over(Window.orderBy("key"))
    ).where("shard > 1")
    return [
        min_key.asDict()
        for _, min_key in sorted(
            shard_keys_df.groupBy("shard").agg(F.min("key")).collect()
        )
    ]


def _find_shard_index(key: Column, boundaries: list[dict]) -> Column:
    """Return the shard index: the number of sorted ``boundaries`` <= ``key``, found by binary search."""
    boundary_array = from_json(
        lit(json.dumps(boundaries)), "array<struct<page_id: bigint, digest: string>>"
    )
    steps = lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])
    return aggregate(
        steps,
        lit(0),
        lambda low, step: when(
            get(boundary_array, low + step - 1) <= key, low + step
        ).otherwise(low),
    )


def _partition_and_sort_records(
    records_df: DataFrame, revisits_df: DataFrame, boundaries: list[dict]
) -> DataFrame:
    """Partition by shard and sort. Revisit markers are unioned, not joined, so payloads are shuffled only once."""
    combined_df = records_df.unionByName(revisits_df, allowMissingColumns=True)
    combined_df = combined_df.withColumn(
        "shard", _find_shard_index(_sort_key(), boundaries)
    ).repartitionById(len(boundaries) + 1, "shard")
    return combined_df.sortWithinPartitions("page_id", "digest", asc_nulls_first("url"))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), os.path.normpath(uri.removeprefix("file:"))
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _write_shards(
    batches: Iterable[pa.RecordBatch], folder: str, settings: ArchiveSettings
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    rows = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, _SLICE_BYTES, "payload")
    )
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        fs.create_dir(root)
        members = _members(shard_rows, settings)
        for sequence, first_member in enumerate(members):
            manifest_entry = _write_file(
                fs,
                root,
                f"pages-{shard:06}-{sequence:05}",
                chain([first_member], members),
                settings,
            )
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "sequence": sequence, **manifest_entry}],
                _MANIFEST_SCHEMA,
            )


def _members(
    rows: Iterable[dict], settings: ArchiveSettings
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each page's id and gzip member. A revisit marker has a null URL and sorts just before its page."""
    for _, page_rows in groupby(rows, itemgetter("page_id", "digest")):
        original = None
        for url, url_rows in groupby(page_rows, itemgetter("url")):
            for duplicate_index, row in enumerate(url_rows):
                if url is None:
                    original = row["original"]
                else:
                    record = _serialise_record(row, duplicate_index, original, settings)
                    yield row["page_id"], zlib.compress(
                        record, settings.compression_level, 16 + zlib.MAX_WBITS
                    )


def _write_file(
    fs: FileSystem,
    root: str,
    stem: str,
    members: Iterator[tuple[int | None, bytes]],
    settings: ArchiveSettings,
) -> dict:
    """Write gzip members to a temporary file until it reaches ``file_bytes``, rename it and return its metadata."""
    temp_path = f"{root}/_{stem}.{uuid.uuid4().hex}.open"
    checksum = hashlib.sha256()
    stats = {"records": 0, "bytes": 0}
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for page_id, member in members:
            stream.write(member)
            checksum.update(member)
            stats.setdefault("first_page_id", page_id)
            stats.update(
                last_page_id=page_id,
                records=stats["records"] + 1,
                bytes=stats["bytes"] + len(member),
            )
            if stats["bytes"] >= settings.file_bytes:
                break
    file_name = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
    if fs.get_file_info(f"{root}/{file_name}").type == FileType.NotFound:
        fs.move(temp_path, f"{root}/{file_name}")
    else:
        fs.delete_file(temp_path)
    return {"file": file_name, "sha256": checksum.hexdigest(), **stats}


def _serialise_record(
    page: dict, duplicate_index: int, original: dict | None, settings: ArchiveSettings
) -> bytes:
    def make_record_id(target_page: dict, duplicate_index: int = 0) -> str:
        name = f"{target_page['url']} {target_page['page_id']} {page['digest'].hex()} {duplicate_index}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    block = http_headers.encode() + b"\r\n\r\n" + (b"" if original else page["payload"])
    captured_at = f"{settings.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page, duplicate_index),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(page["url"], safe=punctuation),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _format_digest(page["digest"]),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": quote(original["url"], safe=punctuation),
            "WARC-Refers-To-Date": captured_at,
            "WARC-Refers-To-Page-ID": original["page_id"],
            "WARC-Truncated": "length",
        }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


class _HashingReader:
    """Stream wrapper that computes a SHA-256 checksum of the bytes read."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.checksum = hashlib.sha256()

    def read(self, size: int) -> bytes:
        self.checksum.update(data := self._stream.read(size))
        return data


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str, payloads: bool
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    for manifest_entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        buffered_records, buffered_bytes = [], 0
        with (
            fs.open_input_stream(
                f"{root}/{manifest_entry['file']}", compression=None
            ) as raw_stream,
            gzip.open(hashing_reader := _HashingReader(raw_stream)) as stream,
        ):
            for record in _parse_records(stream, manifest_entry["file"]):
                buffered_records.append(
                    record if payloads else record | {"payload": None}
                )
                buffered_bytes += record["payload_bytes"] + len(record["url"])
                if buffered_bytes >= _SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_records, _RECORD_SCHEMA)
                    buffered_records, buffered_bytes = [], 0
        if hashing_reader.checksum.hexdigest() != manifest_entry["sha256"]:
            raise CorruptArchiveError(
                f"{manifest_entry['file']} differs from the manifest"
            )
        yield pa.RecordBatch.from_pylist(buffered_records, _RECORD_SCHEMA)


def _parse_records(stream: BinaryIO, file_name: str) -> Iterator[dict]:
    def parse_optional_int(text: str | None) -> int | None:
        return None if text is None else int(text)

    while stream.readline():
        headers = dict(
            line.decode().split(": ", 1)
            for line in iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        )
        block = stream.read(int(headers["Content-Length"]))
        http_headers, _, payload = block.partition(b"\r\n\r\n")
        is_response = headers["WARC-Type"] == "response"
        digest_inputs = {"WARC-Block-Digest": block} | (
            {"WARC-Payload-Digest": payload} if is_response else {}
        )
        digests_match = all(
            headers[name] == _format_digest(hashlib.sha1(data).digest())
            for name, data in digest_inputs.items()
        )
        if not digests_match or stream.read(4) != b"\r\n\r\n":
            raise CorruptArchiveError(
                f"record {headers['WARC-Record-ID']} of {file_name} is damaged"
            )
        yield {
            "page_id": parse_optional_int(headers.get("WARC-Page-ID")),
            "payload_bytes": (
                len(payload)
                if is_response
                else int(http_headers.rpartition(b"Content-Length: ")[2])
            ),
            "payload_digest": base64.b32decode(
                headers["WARC-Payload-Digest"].removeprefix("sha1:")
            ).hex(),
            "record_type": headers["WARC-Type"],
            "refers_to": parse_optional_int(headers.get("WARC-Refers-To-Page-ID")),
            "url": headers["WARC-Target-URI"],
            "file": file_name,
            "payload": payload if is_response else None,
        }
