"""Test progress tracking by delivery folder and executor-side listing of raw responses. All deliveries are synthetic."""

import json
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from cohortflow import cli
from cohortflow.feeds.analytics import INSTALLS_FEED
from cohortflow.jobs import attribution_responses, intake
from cohortflow.jobs.daily_load import daily_load
from cohortflow.schemas import ATTRIBUTION_LOG, VENDOR_PAYLOADS
from cohortflow.sources.deliveries import (
    build_exclusion_glob,
    for_new_deliveries,
    process_late_files,
)
from cohortflow.sources.files import Folder, VersionedDocument
from cohortflow.streaming.attribution import live_slice_totals
from cohortflow.streaming.runner import run_continuously
from cohortflow.streaming.vendor_figures import live_installs
from tests.support import (
    TODAY,
    Stopped,
    make_arrow_table,
    at,
    days_ago,
    write_input_file,
    make_payload,
    get_physical_plan,
    fail_before_commit,
    unreadable,
    values,
)


def write_response(folder, name, body):
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(body if isinstance(body, str) else json.dumps(body))


def write_installs_response(landing_dir, age, payload_id, **users_by_country):
    rows = [
        {"day": str(days_ago(7)), "country": country, "users": count}
        for country, count in users_by_country.items()
    ]
    name = f"landed={days_ago(age)}/feed=installs/{days_ago(age):%Y%m%d}T050000_{payload_id}.json"
    write_response(
        landing_dir / "responses", name, {"results": rows} if users_by_country else ""
    )


def land_attribution_log(landing_dir, age, log_id):
    row = {
        "log_id": log_id,
        "record_type": "install",
        "publisher_name": str(log_id),
        "created": "2017-02-01T10:00:00",
    }
    write_input_file(
        landing_dir / f"attribution_log.parquet/landed={days_ago(age)}",
        "log",
        make_arrow_table(ATTRIBUTION_LOG, [row]),
    )


def test_old_folders_are_closed_and_their_files_not_listed_or_tracked(
    spark, run, landing_dir, tmp_path
):
    progress = Folder(spark, str(tmp_path / "progress"))

    def write_delivery(age, log_id, name="log"):
        table = make_arrow_table(ATTRIBUTION_LOG, [{"log_id": log_id}])
        write_input_file(
            landing_dir / "attribution_log.parquet" / f"landed={days_ago(age)}",
            name,
            table,
        )

    def run_nightly_load(age):
        processed_rows = []
        source = run.landing.table_files("attribution_log")
        for_new_deliveries(
            source,
            progress,
            days_ago(age),
            lambda df: processed_rows.extend(values(df, "log_id")),
        )
        return [log_id for (log_id,) in processed_rows]

    for age in (9, 6, 5):
        write_delivery(age, age)
    assert run_nightly_load(5) == [5, 6, 9] and run_nightly_load(5) == []

    write_delivery(6, 60, "finished after midnight [1]")
    write_delivery(9, 90)
    write_delivery(30, 30)
    write_delivery(0, 0)
    write_delivery(0, 1, "_unfinished")
    assert run_nightly_load(0) == [0, 30, 60] and run_nightly_load(0) == []
    closed_folders = [f"landed={days_ago(age)}" for age in (30, 9, 6, 5)]
    assert VersionedDocument(progress).latest == {
        "closed": closed_folders,
        "taken": [f"landed={TODAY}/log.parquet/0000.parquet"],
    }
    assert run.read("attribution_log").count() == 7

    run_nightly_load(-400)
    write_delivery(0, 2)
    assert run_nightly_load(0) == [2]


def test_late_arriving_fetch_is_loaded_without_file_paths_in_the_plan(run, landing_dir):
    def write_delivery(
        landed_days_ago, fetched_days_ago, payload_id, **users_by_country
    ):
        rows = [
            {"day": str(days_ago(7)), "country": country, "users": count}
            for country, count in users_by_country.items()
        ]
        name = f"landed={days_ago(landed_days_ago)}/feed=installs/{days_ago(fetched_days_ago):%Y%m%d}T050000_{payload_id}.json"
        write_response(
            landing_dir / "responses",
            name,
            {"results": rows} if users_by_country else "",
        )

    write_input_file(landing_dir, "campaign_aliases", [])
    write_delivery(5, 5, 1, us=10)
    write_delivery(3, 3, 2, gb=20)
    daily_load(replace(run, as_of=days_ago(3)), ["installs"])
    write_delivery(5, 5, 3, closed=99)
    write_delivery(0, 6, 4, us=1, fr=2)
    write_delivery(0, 0, 5)
    write_response(landing_dir / "responses", f"landed={TODAY}/notes.txt", "stray")
    daily_load(run, ["installs"])

    assert values(run.warehouse.facts("installs").read(), "country", "installs") == [
        ("fr", 2),
        ("gb", 20),
        ("us", 10),
    ]
    suspect_df = intake.get_findings_table(
        run, "installs", intake.SUSPECT_PAYLOADS
    ).read()
    assert values(suspect_df, "payload_id", "status") == [
        (None, "misnamed"),
        (5, "error"),
    ]
    payloads_df = run.read("vendor_payloads")
    assert values(payloads_df, "payload_id") == [(None,), (1,), (2,), (3,), (4,), (5,)]
    assert "LocalTableScan" not in get_physical_plan(payloads_df)
    assert not [file for file in payloads_df.inputFiles() if file.endswith(".json")]


def test_attribution_responses_with_dotted_keys_load_exactly_once_after_failure(
    run, landing_dir
):
    def make_record(device, campaign, /, **fields):
        defaults = {
            "created": "2017-02-28T10:00:00-05:00",
            "publisher.name": "Adlark",
            "site.name": "Tilvo",
        }
        return defaults | {"mat_id": device, "campaign.name": campaign, **fields}

    def run_load():
        common_args = [
            "--landing",
            str(landing_dir),
            "--warehouse",
            run.warehouse_path,
            "--as-of",
            str(TODAY),
        ]
        cli.main(
            ["attribution-responses", "--responses", str(landing_dir), *common_args]
        )

    first_page = [
        make_record("a", 'l\'été "x": 1.5', revenue_usd=0.0001),
        make_record(None, ""),
        make_record("b", "", created="soon"),
    ]
    nested_record = make_record(
        "c", None, campaign={"name": "not the same as a dotted key"}
    )
    pages = {
        0: {"data": first_page},
        1: {"data": [make_record("a", "copy"), nested_record]},
        2: {"errors": []},
        3: "",
    }
    for page, body in pages.items():
        write_response(
            landing_dir,
            f"record_type=event/network=Adlark/20170301T050000_{page}.json",
            body,
        )
    with fail_before_commit("progress"), pytest.raises(Stopped):
        run_load()
    write_response(
        landing_dir,
        "record_type=event/20170301T060000.25_0.json",
        {"data": [make_record(None, "copy"), make_record("d", "")]},
    )
    run_load()

    columns = (
        "mat_id",
        "app",
        "campaign",
        "revenue_usd",
        "fetched_at",
        "page",
        "row_pos",
    )
    assert values(attribution_responses.get_records_table(run).read(), *columns) == [
        (None, "Tilvo", "", None, at("2017-03-01 05:00"), 0, 1),
        ("a", "Tilvo", 'l\'été "x": 1.5', 0.0001, at("2017-03-01 05:00"), 0, 0),
        ("c", "Tilvo", None, None, at("2017-03-01 05:00"), 1, 1),
        ("d", "Tilvo", "", None, at("2017-03-01 06:00:00.25"), 0, 1),
    ]
    finding_types = intake.SUSPECT_PAYLOADS, intake.UNDATED_ROWS
    suspect_df, undated_df = (
        intake.get_findings_table(
            run, attribution_responses.TABLE_NAME, finding_type
        ).read()
        for finding_type in finding_types
    )
    assert (
        values(suspect_df, "payload_id", "status") == [(2, "error"), (3, "error")]
        and undated_df.count() == 1
    )


def test_sweep_processes_only_late_files_and_replays_them_after_failure(
    run, landing_dir
):
    progress = run.progress("consumer")
    processed_ids = []

    def collect_log_ids(df):
        processed_ids.extend(log_id for (log_id,) in values(df, "log_id"))

    def run_nightly_load(age):
        for_new_deliveries(
            run.landing.table_files("attribution_log"),
            progress,
            days_ago(age),
            collect_log_ids,
        )

    def sweep_late_files():
        processed_ids.clear()
        process_late_files(
            run.landing.table_files("attribution_log"), progress, collect_log_ids
        )
        return processed_ids

    for age in (12, 9, 6, 3):
        land_attribution_log(landing_dir, age, age)
        run_nightly_load(age)
    for age in (12, 6, 3):
        land_attribution_log(landing_dir, age, 100 + age)
    with fail_before_commit("sweeps"), pytest.raises(Stopped):
        sweep_late_files()
    assert sweep_late_files() == [106, 112] and sweep_late_files() == []

    land_attribution_log(landing_dir, 0, 0)
    run_nightly_load(0)
    assert processed_ids == [0, 103]
    land_attribution_log(landing_dir, 12, 212)
    land_attribution_log(landing_dir, 3, 203)
    assert sweep_late_files() == [203, 212] and sweep_late_files() == []


def test_load_with_sweep_ingests_responses_in_closed_folders_once(run, landing_dir):
    def run_load(*options):
        common_args = [
            "--landing",
            str(landing_dir),
            "--warehouse",
            run.warehouse_path,
            "--as-of",
            str(TODAY),
        ]
        cli.main(["load", "--tables", "installs", *common_args, *options])
        return values(run.warehouse.facts("installs").read(), "country", "installs")

    write_input_file(landing_dir, "campaign_aliases", [])
    write_installs_response(landing_dir, 5, 1, us=10)
    write_installs_response(landing_dir, 0, 2, gb=20)
    assert run_load("--sweep") == [("gb", 20), ("us", 10)]
    write_installs_response(landing_dir, 5, 3, fr=30, gb=1)
    write_installs_response(landing_dir, 5, 4)
    assert run_load("--sweep") == [("fr", 30), ("gb", 20), ("us", 10)]
    assert values(intake.staged_rows(run, INSTALLS_FEED).read(), "payload_id") == [
        (1,),
        (2,),
        (3,),
        (3,),
    ]
    assert values(
        intake.get_findings_table(run, "installs", intake.SUSPECT_PAYLOADS).read(),
        "payload_id",
    ) == [(4,)]


def test_glob_excludes_exactly_the_closed_and_hidden_entries(spark, tmp_path):
    dated_names = [f"landed={days_ago(age)}" for age in range(-40, 800)]
    closed_names = {
        name for index, name in enumerate(dated_names) if index > 45 and index % 50
    }
    other_names = [
        "l",
        "landed",
        "landed=",
        "landed=2016-03-0",
        f"{min(closed_names)}-again",
        "log.parquet",
        "0000.parquet",
    ]
    for name in (*dated_names, *other_names, "_SUCCESS", ".crc"):
        (tmp_path / name).touch()
    assert Folder(spark, str(tmp_path)).names(
        pattern=build_exclusion_glob(closed_names)
    ) == sorted({*dated_names, *other_names} - closed_names)
    assert build_exclusion_glob(closed_names).count(",") < len(closed_names) / 2


def test_stateful_stream_skips_closed_folders_until_sweep(run, landing_dir):
    def run_and_get_log_ids(stream):
        totals = values(stream.catch_up(), "ad_network", "install_rows")
        assert {row_count for _, row_count in totals} == {1}
        return sorted(int(network) for network, _ in totals)

    for age, log_id in [(9, 8), (9, 9), (1, 1)]:
        land_attribution_log(landing_dir, age, log_id)
    with fail_before_commit("slice_totals"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        live_slice_totals(run).catch_up()
    assert run_and_get_log_ids(live_slice_totals(run)) == [1, 8, 9]

    pruned_stream = live_slice_totals(run)
    for age, log_id in [(9, 90), (30, 30), (1, 10)]:
        land_attribution_log(landing_dir, age, log_id)
    assert run_and_get_log_ids(pruned_stream) == [1, 8, 9, 10, 30]
    assert run_and_get_log_ids(live_slice_totals(replace(run, sweeps=True))) == [
        1,
        8,
        9,
        10,
        30,
        90,
    ]


def test_continuous_stream_sweeps_once_and_is_rebuilt_daily(run):
    build_stream = mock.Mock()
    query = build_stream.return_value.start.return_value
    query.awaitTermination.side_effect = [False, True]
    run_continuously(
        build_stream, replace(run, sweeps=True, follows_calendar=True), "1 minute"
    )
    build_settings = [
        (call.args[0].sweeps, call.args[0].as_of > TODAY)
        for call in build_stream.call_args_list
    ]
    assert (
        build_settings == [(True, False), (False, False), (False, True)]
        and query.stop.call_count == 1
    )


def test_installs_stream_ingests_raw_responses_and_reports_invalid_ones(
    run, landing_dir
):
    for name in ("campaign_aliases", "stored_installs"):
        write_input_file(landing_dir, name, [])
    write_installs_response(landing_dir, 3, 1, us=10, gb=20)
    assert values(live_installs(run).catch_up(), "country", "installs") == [
        ("gb", 20),
        ("us", 10),
    ]
    write_installs_response(landing_dir, 5, 2, us=1, fr=2)
    with fail_before_commit("live/installs"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        live_installs(run).catch_up()
    write_installs_response(landing_dir, 0, 3, gb=25)
    write_installs_response(landing_dir, 0, 4)
    write_response(landing_dir / "responses", f"landed={TODAY}/notes.txt", "stray")
    assert values(live_installs(run).catch_up(), "country", "installs") == [
        ("fr", 2),
        ("gb", 25),
        ("us", 10),
    ]
    suspect_df = intake.get_findings_table(
        run, "live_installs", intake.SUSPECT_PAYLOADS
    ).read()
    assert values(suspect_df, "payload_id", "status") == [
        (None, "misnamed"),
        (4, "error"),
    ]


def test_daily_payload_and_fetch_date_lookups_skip_old_files(run, landing_dir):
    def write_delivery(landed_days_ago, fetched_days_ago, payload_id):
        rows = [
            make_payload(
                payload_id,
                "installs",
                None,
                fetched_at=at(f"{days_ago(fetched_days_ago)} 05:00"),
            )
        ]
        folder = (
            landing_dir / f"vendor_payloads.parquet/landed={days_ago(landed_days_ago)}"
        )
        write_input_file(folder, "pages", make_arrow_table(VENDOR_PAYLOADS, rows))

    write_delivery(9, 9, 1)
    assert intake.list_fetch_dates(run) == [days_ago(9)]
    with unreadable(run.read("vendor_payloads")):
        assert run.landing.payloads_fetched_on(days_ago(2)).isEmpty()
        for payload_id, (landed_days_ago, fetched_days_ago) in enumerate(
            [(3, 2), (2, 2), (0, 2), (0, 0)], start=2
        ):
            write_delivery(landed_days_ago, fetched_days_ago, payload_id)
        assert values(run.landing.payloads_fetched_on(days_ago(2)), "payload_id") == [
            (2,),
            (3,),
            (4,),
        ]
        assert intake.list_fetch_dates(run) == [days_ago(9), days_ago(2), TODAY]


def test_fetch_dates_include_raw_responses(run, landing_dir):
    write_installs_response(landing_dir, 5, 1, us=10)
    write_installs_response(landing_dir, 0, 2)
    write_response(landing_dir / "responses", f"landed={TODAY}/notes.txt", "stray")
    assert intake.list_fetch_dates(run) == [days_ago(5), TODAY]
    assert values(run.landing.payloads_fetched_on(TODAY), "payload_id") == [(2,)]
