"""Test spend history and the conversion funnel against hand-computed results on synthetic rows."""

import pytest
from pyspark.sql.functions import col

from cohortflow import schemas
from cohortflow.jobs.spend_history import extend_spend_history
from cohortflow.operators.funnel import build_conversion_funnel
from cohortflow.operators.revisions import get_versions_as_of
from tests.support import (
    TODAY,
    Stopped,
    at,
    days_ago,
    make_df,
    write_input_file,
    make_payload,
    fail_before_commit,
    values,
)


def morning_timestamp(age):
    return at(f"{days_ago(age)} 05:00")


def make_spend_payload(payload_id, fetched_days_ago, *amounts, age=6):
    rows = [
        {"day": str(days_ago(age)), "ad_network": "adlark", "spend": amount}
        for amount in amounts
    ]
    return make_payload(
        payload_id,
        "network_spend",
        {"data": rows},
        fetched_at=morning_timestamp(fetched_days_ago),
    )


def test_late_arriving_fetch_splits_version_and_rewrites_only_its_partition(
    run, landing_dir
):
    for name in ("ad_insights", "adsets", "ad_creatives", "campaign_aliases"):
        write_input_file(landing_dir, name, [])
    payloads = [
        make_spend_payload(1, 5, 9, 1),
        make_spend_payload(2, 3, "1.0"),
        make_spend_payload(3, 2, None),
        make_spend_payload(4, 2, 8, age=60),
    ]
    write_input_file(landing_dir, "vendor_payloads", payloads)
    initial_history = extend_spend_history(run)
    assert values(initial_history.read(), "version", "spend") == [
        (1, 1),
        (1, 8),
        (2, None),
    ]

    write_input_file(
        landing_dir,
        "vendor_payloads",
        [make_spend_payload(5, 4, 2), make_spend_payload(6, 1, None)],
    )
    with fail_before_commit("spend_history"), pytest.raises(Stopped):
        extend_spend_history(run)
    history = extend_spend_history(run)
    assert history.changed_since(initial_history.contents) == [str(days_ago(6))]
    assert values(
        history.read([str(days_ago(6))]), "version", "spend", "valid_from", "valid_to"
    ) == [
        (1, 1, morning_timestamp(5), morning_timestamp(4)),
        (2, 2, morning_timestamp(4), morning_timestamp(3)),
        (3, 1, morning_timestamp(3), morning_timestamp(2)),
        (4, None, morning_timestamp(2), None),
    ]
    assert values(
        get_versions_as_of(history.read(), morning_timestamp(4)), "spend"
    ) == [(2,)]
    assert extend_spend_history(run).version == history.version


def test_funnel_enforces_stage_order_and_ignores_duplicate_events(spark, studio):
    # Each user's events as (name, minute). User 4 has no new-device event.
    events_by_user = {
        1: [("new", 0), ("level", 1), ("buy", 2), ("buy", 2)],
        2: [
            ("level", 0),
            ("new", 1),
            ("buy", 2),
            ("level", 5),
            ("new", 6),
            ("buy", 11),
        ],
        3: [("new", 0), ("buy", 1), ("buy", 2)],
        4: [("level", 0), ("buy", 1)],
        None: [("new", 0)],
    }
    flattened_events = [
        (user_id, name, minute)
        for user_id, user_events in events_by_user.items()
        for name, minute in user_events
    ]
    events = [
        {
            "event_id": event_id,
            "app": "Tilvo",
            "user_id": user_id,
            "event_name": name,
            "day": TODAY,
        }
        | {
            "event_time": at(f"{TODAY} 10:{minute:02}"),
            "new_device": "t" if name == "new" else "f",
        }
        for event_id, (user_id, name, minute) in enumerate(flattened_events)
    ]
    steps = [
        col("event_name") == name for name in ("level", "buy", "buy", "buy", "buy")
    ]
    input_dfs = make_df(spark, schemas.APP_EVENTS, events * 2), make_df(
        spark, schemas.CAMPAIGN_ALIASES, []
    )
    funnel_df = build_conversion_funnel(*input_dfs, steps, TODAY, studio)
    assert values(funnel_df, "stage", "players", "conversion", "median_seconds") == [
        (1, 3, None, 0),
        (2, 2, 2 / 3, 150),
        (3, 2, 1, 360),
        (4, 1, 0.5, 120),
        (5, 0, 0, None),
        (6, 0, None, None),
    ]
