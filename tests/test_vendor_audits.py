"""Tests for missing pages, schema drift and capped slices, using synthetic responses and hand-computed results."""

from dataclasses import replace
from itertools import pairwise

import pytest

from cohortflow import cli, schemas
from cohortflow.config import PLATFORMS
from cohortflow.feeds.completeness import build_daily_requests, check_fetch_completeness
from cohortflow.jobs.field_watch import LostFieldError, require_no_lost_fields
from cohortflow.jobs.intake import IncompleteFetchError, require_complete_fetch
from cohortflow.operators.refetch import build_refetch_plan
from cohortflow.plans import audits
from tests.support import (
    TODAY,
    make_arrow_table,
    at,
    days_ago,
    make_df,
    write_input_file,
    make_payload,
    unreadable,
    values,
)


def make_fetch_metadata(age_days):
    return {"fetched_at": at(f"{days_ago(age_days)} 05:00")}


def test_missing_page_marks_request_incomplete(spark):
    request = {"app": "Tilvo", "platform": "iOS"}
    pages = [{"total_pages": 3, "data": [{}]}] * 2 + [
        {"total_pages": "2", "data": [{}, {}]},
        '{"total_pages": 9, "da',
    ]
    payloads = [
        make_payload(payload_id, "network_spend", body)
        for payload_id, body in enumerate(pages)
    ]
    payloads += [
        make_payload(payload_id, "installs", None, **request) for payload_id in (4, 5)
    ]
    payloads += [
        make_payload(6, "revenue", {"results": []}, **request),
        make_payload(
            7,
            "revenue",
            {"results": [{}], "total_pages": 5},
            **request,
            channel="pictaro",
        ),
        make_payload(
            8,
            "network_spend",
            {"total_pages": 1.5, "data": [0] * 49_999},
            **make_fetch_metadata(1),
        ),
    ]
    expected_requests = build_daily_requests(["Tilvo"], ["iOS"], ["Pictaro"])
    report_df = check_fetch_completeness(
        make_df(spark, schemas.VENDOR_PAYLOADS, payloads), expected_requests
    )
    assert values(report_df.drop("app", "platform")) == [
        (days_ago(1), "installs", None, 0, 0, 0, None, None, "missing"),
        (days_ago(1), "network_spend", None, 0, 1, 49_999, None, None, "incomplete"),
        (days_ago(1), "revenue", None, 0, 0, 0, None, None, "missing"),
        (days_ago(1), "revenue", "Pictaro", 0, 0, 0, None, None, "missing"),
        (TODAY, "installs", None, 2, 0, 0, None, None, "failed"),
        (TODAY, "network_spend", None, 1, 2, 3, 3, 1, "incomplete"),
        (TODAY, "revenue", None, 0, 1, 0, None, None, "empty"),
        (TODAY, "revenue", "Pictaro", 0, 0, 0, None, None, "missing"),
        (TODAY, "revenue", "pictaro", 0, 1, 1, None, None, "complete"),
    ]


def test_require_complete_fails_until_all_pages_arrive(run, landing_dir):
    requests = build_daily_requests(
        run.studio.app_names, PLATFORMS, run.studio.social.channels
    )
    body = {"results": [], "total_pages": 2, "data": [{}]}
    write_input_file(
        landing_dir,
        "vendor_payloads",
        [
            make_payload(i, body=body, **request._asdict())
            for i, request in enumerate(requests)
        ],
    )
    cli_args = [
        "--landing",
        str(landing_dir),
        "--warehouse",
        run.warehouse_path,
        "--as-of",
        str(TODAY),
    ]
    with pytest.raises(IncompleteFetchError, match=": network_spend$"):
        cli.main(["nightly", "--require-complete", *cli_args])
    write_input_file(
        landing_dir,
        "vendor_payloads",
        [make_payload(99, "network_spend", {"data": [{}, {}]})],
    )
    require_complete_fetch(run)


def test_field_drift_reports_renamed_retyped_and_dotted_fields(spark, landing_dir):
    drifted_json = '{"a:PriceUSD": 1.5, "occurrences": 1, "occurrences": "1", "site.name": "x", "site": {"name": 1}}'
    payloads = [
        make_payload(
            1,
            "revenue",
            {"results": [{"a:Price_USD": "0.99", "occurrences": 1}]},
            **make_fetch_metadata(2),
        ),
        make_payload(
            2, "revenue", {"results": [{"occurrences": None}]}, **make_fetch_metadata(1)
        ),
        make_payload(
            3,
            "revenue",
            f'{{"results": [{drifted_json}, {{}}, {{"site.name": true}}, [1], "{{}}", null]}}',
        ),
        make_payload(4, "revenue", '{"results": [{"trailing": 1}]} text'),
        make_payload(
            5,
            "ad_revenue",
            [{"data": [{"revenue": 1, "ECPM": [2]}, 3]}, {"data": {"revenue": 1}}],
        ),
    ]
    write_input_file(landing_dir, "vendor_payloads", payloads)
    drift_rows = values(audits.payload_field_drift(spark, str(landing_dir)))
    assert [row for row in drift_rows if row[5] and row[1] == TODAY] == [
        ("ad_revenue", TODAY, "nested", "ECPM", 1, 1, "array", 0, "undeclared"),
        ("ad_revenue", TODAY, "nested", "revenue", 1, 1, "number", 0, "ok"),
        ("ad_revenue", TODAY, "row", "data", 2, 2, "array", 1, "ok"),
        ("revenue", TODAY, "row", "a:PriceUSD", 3, 1, "number", 0, "undeclared"),
        ("revenue", TODAY, "row", "occurrences", 3, 1, "string", 0, "retyped"),
        ("revenue", TODAY, "row", "site", 3, 1, "object", 0, "undeclared"),
        ("revenue", TODAY, "row", "site.name", 3, 2, "boolean", 1, "undeclared"),
    ]
    assert (
        "revenue",
        TODAY,
        "row",
        "a:Price_USD",
        3,
        0,
        None,
        0,
        "absent",
    ) in drift_rows
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_renamed_price_field_fails_nightly_run_without_reading_older_payloads(
    run, landing_dir
):
    def write_revenue_payload(age_days, row):
        table = make_arrow_table(
            schemas.VENDOR_PAYLOADS,
            [
                make_payload(
                    age_days,
                    "revenue",
                    {"results": [row]},
                    **make_fetch_metadata(age_days),
                )
            ],
        )
        write_input_file(
            landing_dir / f"vendor_payloads.parquet/landed={days_ago(age_days)}",
            "pages",
            table,
        )

    write_revenue_payload(5, {"a:Price_USD": 0.99, "occurrences": 1, "country": "us"})
    write_revenue_payload(
        4,
        {
            "a:Price_USD": "0.99",
            "occurrences": "1",
            "country": "us",
            "note": "only quoted",
        },
    )
    require_no_lost_fields(replace(run, as_of=days_ago(4)))

    cli_args = [
        "--landing",
        str(landing_dir),
        "--warehouse",
        run.warehouse_path,
        "--as-of",
        str(TODAY),
    ]
    with unreadable(run.read("vendor_payloads")), pytest.raises(
        LostFieldError
    ) as exc_info:
        write_revenue_payload(
            0,
            {
                "a:PriceUSD": 0.99,
                "occurrences": 1,
                "country": {"code": "us"},
                "note": "",
            },
        )
        cli.main(["nightly", "--require-fields", *cli_args])
    assert str(exc_info.value).endswith(
        "revenue/a:Price_USD (absent, perhaps now a:PriceUSD); revenue/country (object)"
    )
    assert not run.warehouse.facts("revenue").version


def test_capped_slice_is_bisected_until_each_range_is_under_cap_or_one_second(
    spark, studio
):
    session = spark.newSession()
    session.conf.set("spark.sql.cteRecursionRowLimit", 5)
    times = ["00:00:00", "03:00:00", "05:59:59+09:00", *["23:59:59"] * 3, "noon"]
    rows = [
        {
            "record_type": "event",
            "publisher_name": "Adlark",
            "created": f"2017-03-12T{time}",
        }
        for time in times
    ]
    plan_df = build_refetch_plan(
        make_df(session, schemas.ATTRIBUTION_LOG, rows), [3], studio
    )
    ranges = values(plan_df, "range_start", "range_end", "row_count", "unsplittable")
    assert [(start.hour, end.hour, count) for start, end, count, _ in ranges[:4]] == [
        (0, 3, 1),
        (3, 6, 2),
        (6, 12, 0),
        (12, 18, 0),
    ]
    assert all(previous[1] == current[0] for previous, current in pairwise(ranges))
    assert [row for row in ranges if row[3]] == [
        (at("2017-03-12 23:59:59"), at("2017-03-13"), 3, True)
    ]
