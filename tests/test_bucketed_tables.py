"""Tests for insert-if-absent writes to a table bucketed by record key."""

import re

from cohortflow.schemas import LONG, DATE, STRING, make_struct
from cohortflow.sources import sinks
from cohortflow.sources.bucketed import BucketedTable
from cohortflow.sources.table import DatePartitionedTable
from tests.support import TODAY, days_ago, make_df, get_physical_plan, values

ROW_SCHEMA = make_struct(day=DATE, device=STRING, kind=STRING, batch=LONG)
KEY_COLUMNS = ("device", "day", "kind")
NEAR_DUPLICATE_KEYS = [
    (None, None),
    (None, ""),
    ("", None),
    ("null", None),
    ("a", "b"),
    ("ab", ""),
    ("A", "b"),
    ('a","b', None),
]


def make_bucketed_table(spark, folder, buckets=None):
    return BucketedTable(
        spark,
        str(folder / "it's here"),
        ROW_SCHEMA,
        "day",
        days_ago(7),
        KEY_COLUMNS,
        buckets,
    )


def make_batch_df(spark, batch_id, keys, day=TODAY):
    return make_df(
        spark,
        ROW_SCHEMA,
        [
            {"day": day, "device": device, "kind": kind, "batch": batch_id}
            for device, kind in keys
        ],
    )


def test_inserts_only_new_keys_without_shuffling_target_table(spark, tmp_path):
    for batch_id, keys in enumerate(
        [NEAR_DUPLICATE_KEYS[::3], NEAR_DUPLICATE_KEYS[:6], NEAR_DUPLICATE_KEYS[:6]]
    ):
        sinks.insert_if_absent(
            make_bucketed_table(spark, tmp_path, buckets=3),
            make_batch_df(spark, batch_id, keys),
            KEY_COLUMNS,
        )
    table = make_bucketed_table(spark, tmp_path)
    assert (table.version, table.buckets) == (2, 3)
    assert values(table.read(), "batch") == [(0,)] * 3 + [(1,)] * 4

    with table.absent(make_batch_df(spark, 9, NEAR_DUPLICATE_KEYS)) as new_rows_df:
        assert values(new_rows_df, "device") == [('a","b',)]
        plan = get_physical_plan(new_rows_df)
    assert (
        len(re.findall(r"\(\d+\) \w*Exchange", plan)) == 1 and "Bucketed: true" in plan
    )
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("cohortflow")
    ]


def test_partitions_with_missing_or_mismatched_bucketing_are_rewritten_on_lookup(
    spark, tmp_path
):
    keys = [(str(i), "x") for i in range(40)]
    unbucketed_table = DatePartitionedTable(
        spark, make_bucketed_table(spark, tmp_path).path, ROW_SCHEMA, "day", days_ago(7)
    )
    unbucketed_table.append(
        make_batch_df(spark, 0, keys[:20]).union(
            make_batch_df(spark, 0, keys[:1], days_ago(1))
        )
    )
    for batch_id, buckets in ((1, 4), (2, 3)):
        sinks.insert_if_absent(
            make_bucketed_table(spark, tmp_path, buckets),
            make_batch_df(spark, batch_id, keys[: 20 + 10 * batch_id]),
            KEY_COLUMNS,
        )
    table = make_bucketed_table(spark, tmp_path)
    assert values(table.read().groupBy("batch").count()) == [(0, 21), (1, 10), (2, 10)]
    assert table.changed_since(unbucketed_table.contents) == [str(TODAY)]
