"""Test first-week install-purchase pairs against a brute-force reference. All log rows are synthetic."""

import random
from collections import Counter
from datetime import timedelta

from pyspark.sql.functions import spark_partition_id

from cohortflow.operators.conversions import TIMESTAMPS_SCHEMA, find_new_pairs
from cohortflow.streaming.attribution import live_conversions
from tests.support import (
    assert_same_rows,
    at,
    collect_rows,
    make_df,
    write_input_file,
    get_physical_plan,
    unreadable,
    values,
)

START = at("2017-01-02 00:00")


def make_moments_df(spark, rows):
    return make_df(
        spark,
        TIMESTAMPS_SCHEMA,
        [dict(zip(TIMESTAMPS_SCHEMA.names, row)) for row in rows],
    )


def get_expected_conversions(rows):
    installs, purchases = (
        [row[1:] for row in rows if row[0] == record_type]
        for record_type in ("install", "event")
    )
    return {
        (
            install_device,
            installed_at,
            purchased_at,
            int((purchased_at - installed_at).total_seconds()),
        )
        for install_device, installed_at in installs
        for purchase_device, purchased_at in purchases
        if install_device == purchase_device
        and installed_at <= purchased_at <= installed_at + timedelta(7)
    }


def test_new_timestamps_add_exactly_the_missing_pairs(spark):
    rng = random.Random(1)
    devices = ["hot"] * 10 + list("abcdefghijklmnopqrst")
    random_rows = {
        (
            rng.choice(["install", "event"]),
            rng.choice(devices),
            START + timedelta(hours=rng.randrange(700)),
        )
        for _ in range(900)
    }
    rows = sorted(
        random_rows
        | {
            ("install", "never buys", START + timedelta(minutes=minute))
            for minute in range(50)
        }
    )
    rng.shuffle(rows)
    new_pairs_df = find_new_pairs(
        make_moments_df(spark, rows[:500]),
        make_moments_df(spark, rows[500:]),
        tile_rows=7,
    )
    assert_same_rows(
        collect_rows(new_pairs_df),
        get_expected_conversions(rows) - get_expected_conversions(rows[:500]),
    )


def test_hot_key_pairs_are_balanced_across_partitions(spark):
    rows = [
        (record_type, "hot", START + timedelta(seconds=second))
        for record_type in ("install", "event")
        for second in range(400)
    ]
    pairs_df = find_new_pairs(
        make_moments_df(spark, []), make_moments_df(spark, rows), tile_rows=20
    )
    partition_counts = Counter(collect_rows(pairs_df.select(spark_partition_id())))
    assert partition_counts.total() == 400 * 401 // 2
    assert (
        len(partition_counts) == 8
        and max(partition_counts.values()) < 1.5 * partition_counts.total() / 8
    )
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin")
        if node in get_physical_plan(pairs_df)
    ]


def test_batch_reads_only_partitions_within_a_week_of_its_dates(run, landing_dir):
    def process_batch(*records):
        rows = [
            {"record_type": record_type, "mat_id": "m", "created": f"{day}T10:00:00"}
            for record_type, day in records
        ]
        write_input_file(landing_dir, "attribution_log", rows)
        return values(live_conversions(run).catch_up(), "seconds_to_purchase")

    assert (
        process_batch(
            ("install", "2016-11-01"),
            ("install", "2017-01-25"),
            ("event", "2017-02-28"),
        )
        == []
    )
    with unreadable(
        run.warehouse.by_day(
            "live/conversions/moments", TIMESTAMPS_SCHEMA, "moment"
        ).read(["2016-11"])
    ):
        assert process_batch(("event", "2017-02-01"), ("install", "2017-02-21")) == [
            (604_800,),
            (604_800,),
        ]
