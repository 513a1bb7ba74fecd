"""Tests for warehouse table partitioning, versioning and batch write operations."""

from datetime import date
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from cohortflow.functions.dates import DateRange
from cohortflow.jobs.run import import_history
from cohortflow.operators import merge
from cohortflow.schemas import LONG, DATE, TIMESTAMP_NTZ, STRING, make_struct
from cohortflow.session import checkpoint
from cohortflow.sources import sinks
from cohortflow.sources.files import ConcurrentModificationError, Folder
from cohortflow.sources.warehouse import Warehouse
from tests.support import (
    TODAY,
    assert_same_rows,
    at,
    days_ago,
    make_df,
    count_spark_jobs,
    write_input_file,
    get_scanned_partitions,
    values,
)

ROW_SCHEMA = make_struct(day=DATE, ad=STRING, title=STRING, spend=LONG)
KEY_COLUMNS = ["day", "ad"]
OLD_DATE = date(2016, 5, 9)

INCOMING_ROW_SCHEMA = make_struct(
    day=DATE, ad=STRING, title=STRING, spend=LONG, arrival=LONG
)
TEXT_STRATEGY = st.sampled_from([None, "", "x", "X", "x "])
ROW_STRATEGY = st.tuples(
    st.sampled_from([TODAY, OLD_DATE]),
    TEXT_STRATEGY,
    TEXT_STRATEGY,
    st.none() | st.integers(-9, 9),
)


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(
        spark, ROW_SCHEMA, [dict(zip(ROW_SCHEMA.names, record)) for record in records]
    )


@pytest.fixture
def reopen(run):
    return lambda: run.warehouse.by_day("ads", ROW_SCHEMA, "day")


def test_history_is_partitioned_by_month_and_recent_data_by_day(spark, run):
    schema = make_struct(seen=TIMESTAMP_NTZ)
    timestamps = [
        "2016-05-09",
        "2017-02-21 23:59",
        "2017-02-22 00:00",
        "2017-02-22 13:00",
    ]
    reopened_warehouse = Warehouse(
        spark, run.warehouse.path, daily_from=date(2000, 1, 1)
    )
    table = reopened_warehouse.by_day("moments", schema, "seen")
    table.overwrite(make_df(spark, schema, [{"seen": at(ts)} for ts in timestamps]))
    assert table.partitions == ["2016-05", "2017-02", "2017-02-22"]


def test_upsert_updates_only_measures_and_rewrites_only_affected_partitions(
    rows, reopen
):
    table = reopen()
    table.overwrite(
        rows(
            (TODAY, "x", "A", 5),
            (TODAY, None, "A", 1),
            (TODAY, None, "B", 2),
            (TODAY, "y", "A", 3),
            (OLD_DATE, "x", "A", 4),
        ),
    )
    files_before = table.read(["2016-05"]).inputFiles()
    batch_df = rows(
        (TODAY, "x", "C", 9),
        (TODAY, "x", "B", 7),
        (TODAY, None, "C", None),
        (TODAY, "X", "C", 8),
        (TODAY, "X", "B", 6),
    )
    for _ in range(2):
        sinks.upsert_measures(
            table, merge.with_arrival_order(batch_df, "title"), KEY_COLUMNS, ["spend"]
        )
        assert values(reopen().read()) == [
            (OLD_DATE, "x", "A", 4),
            (TODAY, None, "A", None),
            (TODAY, None, "B", None),
            (TODAY, "X", "B", 8),
            (TODAY, "x", "A", 9),
            (TODAY, "y", "A", 3),
        ]
    assert table.read(["2016-05"]).inputFiles() == files_before


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(ROW_STRATEGY, min_size=4, max_size=12), min_size=3, max_size=3)
)
def test_batch_upsert_matches_row_by_row_upsert(spark, batches):
    expected = {}
    target_df = make_df(spark, ROW_SCHEMA, [])
    for batch in batches:
        for day, ad, title, spend in batch:
            expected[day, ad] = (*expected.get((day, ad), (day, ad, title))[:3], spend)
        incoming_rows = [
            dict(zip(INCOMING_ROW_SCHEMA.names, (*row, arrival)))
            for arrival, row in enumerate(batch)
        ]
        deduplicated_df = merge.deduplicate_arrivals(
            make_df(spark, INCOMING_ROW_SCHEMA, reversed(incoming_rows)),
            KEY_COLUMNS,
            ["spend"],
        )
        target_df = checkpoint(
            merge.upsert_measures(target_df, deduplicated_df, KEY_COLUMNS, ["spend"])
        )
    assert_same_rows(target_df.collect(), expected.values())


def test_empty_batch_does_not_create_new_version(rows, reopen):
    table = reopen()
    table.overwrite(rows((TODAY, "x", "A", 5)))
    sinks.upsert_measures(
        table, merge.with_arrival_order(rows(), "title"), KEY_COLUMNS, ["spend"]
    )
    sinks.insert_if_absent(table, rows(), KEY_COLUMNS)
    table.replace_partitions(rows())
    assert reopen().version == 1


def test_insert_if_absent_preserves_existing_rows_and_files(rows, reopen):
    sinks.insert_if_absent(reopen(), rows((TODAY, None, "A", None)), KEY_COLUMNS)
    sinks.insert_if_absent(
        reopen(), rows((TODAY, None, "B", 1), (TODAY, "x", "B", 2)), KEY_COLUMNS
    )
    assert values(reopen().read()) == [(TODAY, None, "A", None), (TODAY, "x", "B", 2)]
    assert reopen().unused_folders() == []


def test_fragmented_partition_is_compacted(rows, reopen, monkeypatch):
    monkeypatch.setattr("cohortflow.sources.table._MAX_FOLDERS_PER_PARTITION", 2)
    for spend in range(3):
        reopen().append(rows((TODAY, "x", "A", spend)))
    assert values(reopen().read(), "spend") == [(0,), (1,), (2,)]
    assert len(reopen().read().inputFiles()) == 1


def test_replace_date_range_clears_days_missing_from_batch_and_preserves_protected_rows(
    rows, reopen
):
    table = reopen()
    date_range = DateRange(days_ago(9), TODAY)
    preserved_rows = [
        (days_ago(10), "x", "stored", 1),
        (TODAY, None, "stored", 1),
        (TODAY, "kept", "stored", 1),
    ]
    table.overwrite(
        rows(
            *preserved_rows,
            (days_ago(9), "x", "stored", 1),
            (days_ago(2), "x", "stored", 1),
        )
    )
    new_row = (TODAY, "x", "fetched", 2)
    batch_df = rows(
        new_row,
        new_row,
        (TODAY, "kept", "fetched", 2),
        (days_ago(10), "x", "fetched", 2),
    )

    sinks.replace_date_range(table, batch_df, date_range, col("ad") != "kept")
    assert values(table.read()) == [*preserved_rows, new_row, new_row]
    sinks.replace_date_range(table, rows(), date_range, col("ad") != "kept")
    assert values(table.read()) == preserved_rows


def test_move_keys_relocates_rows_without_rewriting_unaffected_partitions(rows, reopen):
    table = reopen()
    table.overwrite(
        rows(
            (TODAY, "moves", "A", 1),
            (OLD_DATE, "same", "A", 2),
            (None, "undated", "A", 3),
        )
    )
    files_before = table.read(["2016-05"]).inputFiles()
    batch = [(None, "new", "B", 4), (days_ago(3), "moves", "B", 1)]
    sinks.move_keys(table, rows(*batch), rows((TODAY, "moves", "A", 1)), ["ad"])
    assert values(table.read()) == [
        batch[0],
        (None, "undated", "A", 3),
        (OLD_DATE, "same", "A", 2),
        batch[1],
    ]
    assert table.read(["2016-05"]).inputFiles() == files_before


def test_failed_write_leaves_table_unchanged(rows, reopen):
    reopen().overwrite(rows((TODAY, "x", "A", 5)))
    failing_df = (
        reopen().read().withColumn("title", raise_error("title").cast("string"))
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        reopen().overwrite(failing_df)
    assert values(reopen().read()) == [(TODAY, "x", "A", 5)]


def test_stale_writer_is_rejected_and_existing_reader_keeps_its_snapshot(rows, reopen):
    reopen().overwrite(rows((TODAY, "x", "first", 1)))
    snapshot_df = reopen().read()
    stale_table = reopen()
    reopen().overwrite(rows((TODAY, "x", "second", 1)))
    with pytest.raises(ConcurrentModificationError):
        stale_table.append(rows((TODAY, "x", "third", 1)))

    assert values(snapshot_df, "title") == [("first",)]
    assert values(reopen().read(), "title") == [("second",)]
    assert [Path(folder).is_dir() for folder in reopen().unused_folders()] == [
        True,
        True,
    ]


def test_partition_values_support_special_characters(rows, run):
    table = run.warehouse.by_value("titles", ROW_SCHEMA, "title")
    table.overwrite(rows((TODAY, "x", "a b/c=50%[x]*", 1), (TODAY, "x", "plain", 2)))
    assert values(table.read(["a b/c=50%[x]*"]), "spend") == [(1,)]


def test_read_days_prunes_partitions(rows, reopen):
    reopen().overwrite(
        rows(*((days_ago(age), "x", "A", age) for age in (0, 1, 7, 8, 9, 40)))
    )
    daily_df, daily_and_monthly_df = (
        reopen().read_days(DateRange(days_ago(age), days_ago(1))) for age in (7, 8)
    )
    assert get_scanned_partitions(daily_df) == {"2017-02-22", "2017-02-28"}
    assert get_scanned_partitions(daily_and_monthly_df) == {
        "2017-02",
        "2017-02-22",
        "2017-02-28",
    }
    assert values(daily_and_monthly_df, "spend") == [(1,), (7,), (8,)]


def test_opening_table_finds_latest_version_without_listing_files(reopen, monkeypatch):
    (versions_dir := Path(reopen().path) / "versions").mkdir(parents=True)
    monkeypatch.delattr(Folder, "names")
    for version in range(1, 20):
        (versions_dir / f"{version:010}.json").write_text("{}")
        assert reopen().version == version


def test_import_history_runs_one_spark_job_regardless_of_month_count(run, landing_dir):
    days = [
        None,
        TODAY,
        days_ago(7),
        days_ago(8),
        *(days_ago(30 * months) for months in range(1, 40)),
    ] * 2
    write_input_file(
        landing_dir,
        "stored_installs",
        [{"install_date": day, "installs": count} for count, day in enumerate(days)],
    )
    assert count_spark_jobs(run.spark, lambda: import_history(run, "installs")) == 1
    table = run.warehouse.facts("installs")
    assert values(table.read(), "installs", "install_date") == list(enumerate(days))
    assert set(table.partitions) == {
        "unknown",
        *map(table.partition_of, filter(None, days)),
    }
    assert run.spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
