"""Tests for streaming queries with out-of-order input across micro-batches, mid-batch failures and restarts."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortflow.operators.conversions import extract_log_timestamps
from cohortflow.plans import settings, sql, streams
from cohortflow.session import get_shared_dir
from cohortflow.streaming import app_events, attribution, milestones
from tests.support import (
    TODAY,
    assert_same_rows,
    at,
    days_ago,
    collect_rows,
    write_input_file,
    fail_before_commit,
    values,
)

STATIC_TABLES = ("campaign_aliases", "stored_installs", "adsets")


@pytest.fixture
def interrupted(spark, sample_dir, landing_dir, run):
    """Yield a function that streams a randomly ordered table in two batches, failing and retrying the second."""

    def run_with_restart(query, source, last_table):
        for name in STATIC_TABLES:
            write_input_file(
                landing_dir, name, pq.read_table(f"{sample_dir}/{name}.parquet")
            )
        source_table = pq.read_table(f"{sample_dir}/{source}.parquet")
        first_indices, second_indices = np.array_split(
            np.random.default_rng(3).permutation(len(source_table)), 2
        )

        write_input_file(landing_dir, source, source_table.take(first_indices))
        initial_df = query(spark, str(landing_dir))
        write_input_file(landing_dir, source, source_table.take(second_indices))
        with fail_before_commit(last_table), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            query(spark, str(landing_dir))
        return collect_rows(initial_df), collect_rows(query(spark, str(landing_dir)))

    spark.conf.set(settings.WAREHOUSE_CONF, run.warehouse_path)
    yield run_with_restart
    spark.conf.unset(settings.WAREHOUSE_CONF)


@pytest.mark.parametrize(
    ("query", "source", "last_table"),
    [
        (streams.stream_installs_upsert, "vendor_payloads", "installs"),
        (streams.stream_ad_spend_cpi, "ad_insights", "ad_spend"),
        (streams.stream_slice_totals, "attribution_log", "slice_totals"),
        (streams.stream_install_purchase_pairs, "attribution_log", "conversions"),
        (streams.stream_new_users, "app_events", "new_users"),
        (streams.stream_cohort_revenue, "app_events", "cohort_revenue"),
        (streams.stream_payer_milestones, "app_events", "payer_milestones"),
    ],
)
def test_result_is_independent_of_batching_order_and_restarts(
    interrupted, duck, query, source, last_table
):
    initial_rows, final_rows = interrupted(query, source, last_table)
    assert initial_rows
    assert_same_rows(
        final_rows, duck.sql(sql.load_statement(query.__name__)).fetchall()
    )


def test_attribution_records_are_written_once_and_never_updated(interrupted, duck):
    initial_rows, final_rows = interrupted(
        streams.stream_attribution_dedup, "attribution_log", "attribution"
    )
    source_rows = duck.sql(
        "SELECT mat_id, event_date, event_time, record_type, log_id, app, ad_network, revenue_usd, "
        f"purchase_validation_status FROM ({sql.load_statement('ingest_attribution_log')}) WHERE event_date IS NOT NULL"
    ).fetchall()
    assert set(initial_rows) < set(final_rows) <= set(source_rows)
    assert_same_rows([row[:4] for row in final_rows], {row[:4] for row in source_rows})


def test_replaying_a_batch_is_idempotent(run, landing_dir):
    records = [
        ("event", "01-08T10:00:00"),
        ("event", "01-08T10:00:01"),
        ("event", "01-01T10:00:00"),
        ("event", "01-01T09:59:59"),
    ]
    records += [("install", "01-01T10:00:00")] * 2
    write_input_file(
        landing_dir,
        "attribution_log",
        [
            {"record_type": record_type, "mat_id": "m", "created": f"2017-{ts}"}
            for record_type, ts in records
        ],
    )
    with fail_before_commit("moments"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        attribution.live_conversions(run).catch_up()
    stream = attribution.live_conversions(run)
    stream.catch_up()
    stream.apply_batch(extract_log_timestamps(run.read("attribution_log")), 0)
    assert values(stream.table.read(), "seconds_to_purchase") == [(0,), (604_800,)]


def purchase(event_id, hour, price, day=TODAY):
    return {
        "event_id": event_id,
        "user_id": 1,
        "app": "Fernix",
        "platform": "Android",
        "birth_day": TODAY,
        "day": day,
        "event_time": at(f"{day} {hour}:00"),
        "event_name": "PurchaseMade",
        "attributes": {"a:CompletionType": "Success", "a:Price_USD": price},
    }


def test_calendar_following_stream_accepts_events_after_its_start_date(
    run, landing_dir
):
    write_input_file(
        landing_dir,
        "app_events",
        [purchase(1, 12, "10", days_ago(-3)), purchase(2, 12, "10", date(2999, 1, 1))],
    )
    totals_df = app_events.live_cohort_revenue(
        replace(run, follows_calendar=True)
    ).catch_up()
    assert values(totals_df, "purchases", "d1_rev", "d7_rev") == [(1, 0, 7)]


def test_late_arriving_purchase_moves_milestones_earlier(run, landing_dir):
    write_input_file(
        landing_dir,
        "app_events",
        [purchase(1, 12, "5"), purchase(2, 13, "95"), purchase(3, 14, "7")],
    )
    write_input_file(
        landing_dir, "app_events", [purchase(1, 12, "5"), purchase(4, 11, "45")]
    )
    write_input_file(landing_dir, "app_events", [])
    milestones_df = milestones.live_payer_milestones(run).catch_up()
    assert values(milestones_df, "milestone", "event_id", "total") == [
        (10, 4, 45),
        (50, 1, 50),
        (100, 2, 145),
    ]


def test_small_batch_updates_only_affected_payer_state_and_leaves_no_temp_files(
    run, landing_dir
):
    write_input_file(
        landing_dir,
        "app_events",
        [purchase(i, 12, "10", days_ago(i % 3)) | {"user_id": i} for i in range(30)],
    )
    milestones.live_payer_milestones(run).catch_up()
    write_input_file(
        landing_dir, "app_events", [purchase(99, 13, "40") | {"user_id": 0}]
    )
    stream = milestones.live_payer_milestones(run)
    temp_dir = Path(get_shared_dir(run.spark).removeprefix("file:"))
    yesterday_files = stream.table.read([str(days_ago(1))]).inputFiles()
    temp_paths_before = set(temp_dir.rglob("*"))

    (query := stream.start()).awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsUpdated"] == 1
    assert values(
        stream.table.read().where("user_id = 0"), "milestone", "reached_at"
    ) == [
        (10, at(f"{TODAY} 12:00")),
        (50, at(f"{TODAY} 13:00")),
    ]
    assert stream.table.read([str(days_ago(1))]).inputFiles() == yesterday_files
    assert set(temp_dir.rglob("*")) <= temp_paths_before
