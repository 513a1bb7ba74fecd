"""Tests for WARC archives: round trips, file rollover, determinism and commits."""

import base64
import gzip
import hashlib
import re
from dataclasses import replace

import pytest
from pyspark.errors import PythonException

from cohortflow.llm import warc
from tests.llm.corpus import (
    random_text,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import (
    Stopped,
    assert_same_rows,
    collect_rows,
    fail_before_commit,
    values,
)

SMALL_FILE_SETTINGS = warc.ArchiveSettings(min_shards=3, file_bytes=12_000)
PAGES = [
    (key, f"https://example.com/{key}", random_text(key % 50, 300)) for key in range(60)
]


def make_pages_df(spark, rows):
    return table(spark, rows, "page_id", "url", "html")


def read_archives(folder):
    return {file.name: file.read_bytes() for file in sorted(folder.glob("*.warc.gz"))}


def test_edge_case_pages_round_trip_and_duplicate_payloads_reference_max_id(
    spark, tmp_path
):
    duplicate_body, small_body = "é" * 500, "x" * 999
    bodies = [
        duplicate_body,
        small_body,
        duplicate_body,
        small_body,
        duplicate_body,
        "\r\n\r\nWARC/1.1\r\n",
        "long " * 500_000,
    ]
    rows = [
        (key, "https://example.com/", html) for key, html in with_edge_case_rows(bodies)
    ]
    rows += [
        (-5, None, "no url"),
        (-6, "http://é.example/a b\r\nX: y", "odd url"),
        (None, "", duplicate_body),
    ]
    path = str(tmp_path / "with space")
    warc.write_archive(
        with_conflicting_columns(
            make_pages_df(spark, rows), "shard", "digest", "payload"
        ),
        path,
        SMALL_FILE_SETTINGS,
    )

    def make_expected_record(key, html):
        payload = (html or "").encode()
        is_revisit = html == duplicate_body and key != 4
        type_fields = ("revisit", 4) if is_revisit else ("response", None)
        return key, len(payload), hashlib.sha1(payload).hexdigest(), *type_fields

    records = collect_rows(warc.read_records(spark, path))
    assert_same_rows(
        [row[:5] for row in records],
        [make_expected_record(key, html) for key, _, html in rows],
    )
    assert {row[5] for row in records} == {
        rows[0][1],
        "about:blank",
        "http://%C3%A9.example/a%20b%0D%0AX:%20y",
    }
    restored = collect_rows(warc.read_pages(spark, path).drop("url"))
    assert_same_rows(restored, [(key, html or "") for key, _, html in rows])


def test_files_are_sorted_rolled_over_and_deterministic_across_partitioning_and_retries(
    spark, tmp_path
):
    baseline_dir = tmp_path / "one"
    retry_dir = tmp_path / "other"
    manifest = (
        warc.write_archive(
            make_pages_df(spark, PAGES), str(baseline_dir), SMALL_FILE_SETTINGS
        )
        .toPandas()
        .sort_values("file")
    )
    shuffled_df = make_pages_df(spark, PAGES[::-1]).repartition(5)
    with fail_before_commit("manifest"), pytest.raises(Stopped):
        warc.write_archive(shuffled_df, str(retry_dir), SMALL_FILE_SETTINGS)
    with pytest.raises(FileNotFoundError):
        warc.read_records(spark, str(retry_dir))
    warc.write_archive(shuffled_df, str(retry_dir), SMALL_FILE_SETTINGS)
    assert read_archives(baseline_dir) == read_archives(retry_dir) and not list(
        retry_dir.glob("*.open")
    )
    with pytest.raises(FileExistsError):
        warc.write_archive(shuffled_df, str(retry_dir), SMALL_FILE_SETTINGS)

    assert list(manifest.sha256) == [
        hashlib.sha256(content).hexdigest()
        for content in read_archives(baseline_dir).values()
    ]
    assert manifest.shard.nunique() == 3 and manifest.sequence.max() > 0
    assert (
        manifest[manifest.duplicated("shard", keep="last")]["bytes"]
        .between(12_000, 14_000)
        .all()
    )

    text = gzip.decompress(b"".join(read_archives(baseline_dir).values())).decode()
    assert re.findall(r"WARC-Page-ID: (\d+)", text) == [str(key) for key in range(60)]
    record_ids = re.findall(r"WARC-Record-ID: (\S+)", text)
    assert (
        len(set(record_ids)) == 60
        and re.findall(r"WARC-Refers-To: (\S+)", text) == record_ids[50:]
    )
    header, _, rest = text.rpartition("WARC/1.1\r\n")[2].partition("\r\n\r\n")
    block = rest.removesuffix("\r\n\r\n").encode()
    assert f"Content-Length: {len(block)}" in header
    assert (
        f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"
        in header
    )


def test_pages_with_duplicate_or_null_ids_are_distributed_across_shards(
    spark, tmp_path
):
    rows = [((None, 7)[key % 2], url, html) for key, url, html in PAGES]
    manifest = warc.write_archive(
        make_pages_df(spark, rows), str(tmp_path), warc.ArchiveSettings(min_shards=6)
    )
    assert manifest.count() == 6 and manifest.where("records > 15").isEmpty()
    assert_same_rows(collect_rows(warc.read_pages(spark, str(tmp_path))), rows)


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"original", b"tampered", "damaged"),
        (b"Page-ID: 1", b"Page-ID: 2", "differs from the manifest"),
    ],
)
def test_detects_corrupted_payload_or_header(spark, tmp_path, old, new, complaint):
    warc.write_archive(
        make_pages_df(spark, [(1, "u", "original")]),
        str(tmp_path),
        replace(SMALL_FILE_SETTINGS, min_shards=1),
    )
    ((name, content),) = read_archives(tmp_path).items()
    # Deliberately corrupted for this test.
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(content).replace(old, new))
    )
    with pytest.raises(PythonException, match=complaint):
        warc.read_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert warc.write_archive(make_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert values(warc.read_records(spark, str(tmp_path))) == []
