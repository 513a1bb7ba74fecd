"""Tests for CLI commands other than the nightly run, using a small synthetic landing directory."""

from pathlib import Path

import pytest

from cohortflow import cli
from cohortflow.jobs import ad_revenue
from cohortflow.plans import settings
from cohortflow.schemas import INPUT_TABLES
from cohortflow.streaming.attribution import live_attribution
from tests.support import TODAY, days_ago, write_input_file, make_payload, values

COHORT = {
    "app": "Fernix",
    "platform": "iOS",
    "country": "us",
    "acquire_source": "Adlark",
    "source": "Paid",
    "campaign": "old name",
    "adset": "broad",
    "install_date": days_ago(2),
}


@pytest.fixture
def command(run, landing_dir):
    """Populate a small landing directory and return a function that runs a CLI job against it."""
    earnings = [
        {"date": str(days_ago(age)), "providerName": "Adlark", "data": [{"revenue": 2}]}
        for age in (1, 3)
    ]
    tables = {
        "stored_installs": [{**COHORT, "installs": 20}],
        "stored_revenue": [{**COHORT, "date": days_ago(1), "revenue": 10}],
        "vendor_payloads": [make_payload(1, "ad_revenue", earnings)],
        "campaign_aliases": [
            {"alias_id": 1, "raw_name": "old name", "canonical_name": "new name"}
        ],
        "attribution_log": [
            {"log_id": 1, "publisher_name": "Adlark", "created": "2017-02-27T10:00:00"}
        ],
    }
    for name in INPUT_TABLES:
        write_input_file(landing_dir, name, tables.get(name, []))
    common_args = [
        "--landing",
        str(landing_dir),
        "--warehouse",
        run.warehouse_path,
        "--as-of",
        str(TODAY),
    ]
    return lambda *args: cli.main([*args, *common_args])


def test_look_back_option_sets_refresh_window(command, run):
    for _ in range(2):
        command("ad-revenue", "--look-back-days", "2")
    assert values(
        run.warehouse.facts("ad_revenue").read(), "date", "total_revenue"
    ) == [(days_ago(1), 2)]
    assert values(ad_revenue.read_refresh_log(run)) == [
        (days_ago(2), TODAY, 0, 1, 1),
        (days_ago(2), TODAY, 1, 1, 2),
    ]


@pytest.mark.usefixtures("command")
def test_queries_are_listed_and_run_as_of_the_given_date(
    spark, landing_dir, tmp_path, capsys
):
    cli.main(["list"])
    assert "cohort_ltv_country " in capsys.readouterr().out

    output_path = str(tmp_path / "result")
    cli.main(
        [
            "query",
            "observed_horizons",
            "--landing",
            str(landing_dir),
            "--as-of",
            "2017-03-09",
            "--output",
            output_path,
        ]
    )
    for conf_key in (settings.AS_OF_CONF, settings.STUDIO_CONF):
        spark.conf.unset(conf_key)
    assert values(spark.read.parquet(output_path), "cohort_age", "d7_rev") == [(10, 7)]
