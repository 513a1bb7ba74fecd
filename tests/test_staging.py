"""Tests that staging scans its input once and still records every rejected row. All inputs are synthetic."""

from collections.abc import Callable
from unittest import mock

import pytest

from cohortflow.feeds import analytics, payloads, social
from cohortflow.jobs import intake
from cohortflow.jobs.daily_load import staged_insights
from cohortflow.sources.table import Table
from tests.support import (
    TODAY,
    Stopped,
    assert_same_rows,
    at,
    collect_rows,
    write_input_file,
    make_payload,
    get_physical_plan,
    fail_before_commit,
    values,
)


def capture_write_plans(action: Callable[[], object]) -> list[str]:
    """Run ``action`` and return the physical plan of each table write it performs."""
    plans, original_save = [], Table._save

    def record_plan_and_save(table, df, target):
        plans.append(get_physical_plan(df))
        original_save(table, df, target)

    with mock.patch.object(Table, "_save", record_plan_and_save):
        action()
    return plans


def land_insights(run, landing_dir, *days):
    base_row = {
        "fetched_at": at(f"{TODAY} 05:00"),
        "account_id": run.studio.social.accounts[0],
        "spend": "1.50",
    }
    actions = [
        None,
        [],
        [None, {"action_type": social.INSTALL_ACTION, "value": "2"}, {}],
    ]
    rows = [
        base_row
        | {
            "insight_id": i,
            "date_start": day,
            "unique_actions": actions[i % len(actions)],
        }
        for i, day in enumerate(days)
    ]
    write_input_file(
        landing_dir,
        "ad_insights",
        [*rows, *rows, base_row | {"account_id": "foreign"}, {}],
    )


def test_ad_insights_are_scanned_once_and_raw_undated_rows_are_recorded(
    run, landing_dir
):
    land_insights(run, landing_dir, str(TODAY), None, "", "2017-02-30", "2016-01-05")
    plans = capture_write_plans(lambda: staged_insights(run))
    assert sum("ad_insights.parquet" in plan for plan in plans) == 1

    raw_df = run.read("ad_insights")
    staged_table = staged_insights(run)
    assert staged_table.partitions == ["2016-01", str(TODAY)]
    assert_same_rows(
        collect_rows(staged_table.read()),
        collect_rows(social.normalize_insights(raw_df, run.studio)),
    )
    undated_rows = collect_rows(
        intake.get_findings_table(run, "ad_insights", intake.UNDATED_ROWS).read()
    )
    assert len(undated_rows) == 6
    assert_same_rows(
        undated_rows, collect_rows(social.get_undated_insights(raw_df, run.studio))
    )


def test_retry_records_undated_insights_after_post_staging_failure(run, landing_dir):
    land_insights(run, landing_dir, str(TODAY), None)
    with fail_before_commit(intake.UNDATED_ROWS), pytest.raises(Stopped):
        staged_insights(run)
    assert set(values(staged_insights(run).read(), "insight_id")) == {(0,)}
    assert values(
        intake.get_findings_table(run, "ad_insights", intake.UNDATED_ROWS).read(),
        "source_id",
    ) == [(1,), (1,)]


def test_payloads_are_staged_and_audited_in_one_uncached_pass(run, landing_dir):
    feed = analytics.build_revenue_feed(run.studio)
    valid_row = {"day": str(TODAY), "birth_day": "2016-01-05"}
    mixed_rows = [
        valid_row,
        None,
        {},
        7,
        valid_row | {"birth_day": ""},
        valid_row | {"day": "2017-02-30"},
        None,
    ]
    truncated_rows = [valid_row] * payloads.TRUNCATION_ROW_LIMIT
    bodies = [
        *({"results": rows} for rows in ([valid_row], mixed_rows, [], truncated_rows)),
        None,
        "",
        '{"results": [',
    ]
    pages = [
        make_payload(payload_id, "revenue", body)
        for payload_id, body in enumerate(bodies)
    ]
    extra_payloads = [
        make_payload(None, "revenue", {"results": [valid_row, {}]}),
        make_payload(9, "installs", None),
        {},
    ]
    write_input_file(
        landing_dir, "vendor_payloads", [*pages, *pages[1:3], *extra_payloads]
    )

    plans = capture_write_plans(lambda: intake.staged_rows(run, feed))
    assert sum("vendor_payloads.parquet" in plan for plan in plans) == 1
    assert not any("InMemoryTableScan" in plan for plan in plans)

    parsed_df = feed.pages(run.read("vendor_payloads"))
    assert_same_rows(
        intake.staged_rows(run, feed).read().collect(),
        feed.dated_rows(parsed_df).collect(),
    )
    undated_rows = collect_rows(
        intake.get_findings_table(run, "revenue", intake.UNDATED_ROWS).read()
    )
    assert len(undated_rows) == 13
    assert_same_rows(undated_rows, collect_rows(feed.undated_rows(parsed_df)))
    suspect_payloads_df = intake.get_findings_table(
        run, "revenue", intake.SUSPECT_PAYLOADS
    ).read()
    assert values(suspect_payloads_df, "payload_id", "status", "row_count") == [
        (None, "misnamed", 2),
        *[(2, "empty", 0)] * 2,
        (3, "truncated", payloads.TRUNCATION_ROW_LIMIT),
        *((payload_id, "error", None) for payload_id in (4, 5, 6)),
    ]


def test_valid_payloads_need_one_write_and_retry_recovers_findings(run, landing_dir):
    feed = analytics.INSTALLS_FEED
    valid_body = {"results": [{"day": str(TODAY)}]}
    write_input_file(
        landing_dir, "vendor_payloads", [make_payload(1, "installs", valid_body)]
    )
    assert len(capture_write_plans(lambda: intake.staged_rows(run, feed))) == 1

    write_input_file(
        landing_dir,
        "vendor_payloads",
        [make_payload(2, "installs", valid_body), make_payload(3, "installs", None)],
    )
    with fail_before_commit(intake.SUSPECT_PAYLOADS), pytest.raises(Stopped):
        intake.staged_rows(run, feed)
    assert set(values(intake.staged_rows(run, feed).read(), "payload_id")) == {
        (1,),
        (2,),
    }
    assert values(
        intake.get_findings_table(run, "installs", intake.SUSPECT_PAYLOADS).read(),
        "payload_id",
    ) == [(3,)]
