"""End-to-end job tests on synthetic data, from landing files to output tables, including failures and reruns."""

import csv
import json
from dataclasses import replace
from pathlib import Path

import pytest

from cohortflow import schemas
from cohortflow.feeds.payloads import audit_payloads
from cohortflow.functions.dates import DateRange
from cohortflow.jobs import daily_load, intake
from cohortflow.jobs.run import import_history
from cohortflow.operators.cohorts import COUNTRY, Cohorts
from cohortflow.plans import sql
from tests.support import (
    TODAY,
    at,
    days_ago,
    make_df,
    write_input_file,
    values,
)

SEGMENT = {
    "app": "Tilvo",
    "platform": "iOS",
    "country": "us",
    "acquire_source": "Adlark",
    "source": "Paid",
    "campaign": "Unspecified",
    "adset": "Unspecified",
}


def test_loads_raw_json_responses_and_records_data_quality_findings(run, landing_dir):
    def make_response_body(*daily_counts):
        return json.dumps(
            {
                "results": [
                    {"day": str(day), "country": "us", "channel": "Adlark", "users": n}
                    for day, n in daily_counts
                ]
            },
            indent=2,
        )

    responses_dir = (
        landing_dir / "responses" / "feed=installs" / "app=Tilvo" / "platform=iOS"
    )
    responses_dir.mkdir(parents=True)
    (responses_dir / "20170301T050000_1.json").write_text(
        make_response_body((days_ago(7), 30), (days_ago(8), 30), ("unknown", 1))
    )
    (responses_dir / "20170228T050000_2.json").write_text(
        make_response_body((days_ago(7), 20), (days_ago(1), 20))
    )
    (responses_dir / "20170301T050100_3.json").write_text("<html>Bad gateway</html>")
    (responses_dir / "20170301T050200_4.json").write_text(make_response_body())
    (responses_dir / "20170301T050300_5.json").write_text("")
    (responses_dir / "20170301T050400_6.json").write_text(
        make_response_body((TODAY, 99)) + '],"x":[1'
    )
    for invalid_filename in ("20170301T050000_3.retry.json", "20171301T050000_7.json"):
        (responses_dir / invalid_filename).write_text(make_response_body((TODAY, 99)))
    (landing_dir / "campaign_aliases.json").write_text(
        '{"alias_id": 1, "raw_name": "a", "canonical_name": "b"}\n'
    )
    write_input_file(
        landing_dir,
        "stored_installs",
        [
            {**SEGMENT, "install_date": days_ago(age), "installs": 10}
            for age in (6, 7, 8)
        ],
    )

    import_history(run, "installs")
    for _ in range(2):
        daily_load.load_table(run, "installs")
    loaded_rows = values(
        run.warehouse.facts("installs").read(), "install_date", "installs"
    )
    assert loaded_rows == [
        (days_ago(8), 10),
        (days_ago(7), 30),
        (days_ago(6), 10),
        (days_ago(1), 20),
    ]
    suspect_df = intake.get_findings_table(
        run, "installs", intake.SUSPECT_PAYLOADS
    ).read()
    expected_findings = [(None, "misnamed")] * 2 + [
        (3, "error"),
        (4, "empty"),
        (5, "error"),
        (6, "error"),
    ]
    assert values(suspect_df, "payload_id", "status") == expected_findings
    assert (str(responses_dir / "20170301T050000_3.retry.json"),) in values(
        suspect_df, "file"
    )
    assert (
        values(
            audit_payloads(run.read("vendor_payloads")).where("status != 'ok'"),
            "payload_id",
            "status",
        )
        == expected_findings
    )
    assert values(
        intake.get_findings_table(run, "installs", intake.UNDATED_ROWS).read(),
        "source_id",
    ) == [(1,)]


def test_request_metadata_round_trips_through_file_path(run, landing_dir):
    responses_dir = (
        landing_dir / "responses" / "feed=revenue" / "channel=Ads + Mail 100%"
    )
    responses_dir.mkdir(parents=True)
    (responses_dir / "20170312T023000_7.json").write_text("{}")
    assert values(run.read("vendor_payloads")) == [
        (7, "revenue", at("2017-03-12 02:30"), None, None, "Ads + Mail 100%", "{}")
    ]


def test_missing_table_error_includes_table_name(run):
    with pytest.raises(FileNotFoundError, match="adsets"):
        run.read("adsets")


def make_cohorts(spark, studio, *ages):
    installs_df = make_df(
        spark,
        schemas.INSTALLS,
        [{**SEGMENT, "install_date": days_ago(age), "installs": 20} for age in ages],
    )
    return Cohorts(
        installs_df, make_df(spark, schemas.REVENUE, []), COUNTRY, TODAY, studio
    )
