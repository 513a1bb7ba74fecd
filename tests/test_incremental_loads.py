"""Incremental load tests on synthetic data: only new files are parsed, and late-arriving payloads are included."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from cohortflow.jobs import ad_revenue, intake
from cohortflow.jobs.daily_load import daily_load
from cohortflow.jobs.run import import_history
from cohortflow.plans import sql
from cohortflow.sources.landing import LandingZone
from tests.support import (
    TODAY,
    Stopped,
    at,
    days_ago,
    count_spark_jobs,
    write_input_file,
    make_payload,
    fail_before_commit,
    values,
)


def make_installs_payload(payload_id, fetched_days_ago, **users_by_country):
    rows = [
        {"day": str(days_ago(5)), "country": country, "users": count}
        for country, count in users_by_country.items()
    ]
    return make_payload(
        payload_id,
        "installs",
        {"results": rows},
        fetched_at=at(f"{days_ago(fetched_days_ago)} 05:00"),
    )


def make_attribution_record(log_id, mat_id, age):
    record = {
        "log_id": log_id,
        "mat_id": mat_id,
        "record_type": "install",
        "publisher_name": "Adlark",
    }
    return {
        **record,
        "created": f"{days_ago(age)}T10:00:00",
        "fetched_at": at(f"{days_ago(1)} 12:00"),
    }


def make_ad_revenue_payload(payload_id, fetched_days_ago, revenue_by_age):
    rows = [
        {
            "date": str(days_ago(age)),
            "providerName": "Adlark",
            "data": [{"revenue": revenue}],
        }
        for age, revenue in revenue_by_age.items()
    ]
    return make_payload(
        payload_id,
        "ad_revenue",
        rows,
        fetched_at=at(f"{days_ago(fetched_days_ago)} 05:00"),
    )


def test_incremental_load_skips_processed_files_and_orders_late_payloads_by_fetch_time(
    run, landing_dir
):
    write_input_file(landing_dir, "campaign_aliases", [])
    write_input_file(
        landing_dir,
        "vendor_payloads",
        [
            make_installs_payload(1, 1, us=10, gb=20),
            make_payload(2, "installs", "broken"),
        ],
    )
    write_input_file(
        landing_dir,
        "attribution_log",
        [make_attribution_record(1, "a", 6), make_attribution_record(2, "b", 2)],
    )
    daily_load(replace(run, as_of=days_ago(1)), ["installs", "attribution"])

    # Deliberately corrupt these files so the second load fails if it reads any of them.
    unaffected_partition_files = (
        run.warehouse.facts("attribution").read([str(days_ago(6))]).inputFiles()
    )
    old_files = [
        Path(file.removeprefix("file:")) for file in unaffected_partition_files
    ]
    old_files += [
        landing_dir / f"{name}.parquet/0000.parquet"
        for name in ("vendor_payloads", "attribution_log")
    ]
    original_contents = {file: file.read_bytes() for file in old_files}
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))

    write_input_file(
        landing_dir,
        "vendor_payloads",
        [make_installs_payload(3, 4, us=1, fr=2), make_installs_payload(4, 0, gb=21)],
    )
    write_input_file(
        landing_dir,
        "attribution_log",
        [make_attribution_record(3, "b", 2), make_attribution_record(4, "c", 2)],
    )
    daily_load(run, ["installs", "attribution"])
    for file, content in original_contents.items():
        file.write_bytes(content)

    assert values(run.warehouse.facts("installs").read(), "country", "installs") == [
        ("fr", 2),
        ("gb", 21),
        ("us", 10),
    ]
    assert values(run.warehouse.facts("attribution").read(), "log_id") == [
        (1,),
        (2,),
        (4,),
    ]
    assert values(
        intake.get_findings_table(run, "installs", intake.SUSPECT_PAYLOADS).read(),
        "payload_id",
    ) == [(2,)]


def test_refresh_log_stays_consistent_after_failure_before_either_commit(
    spark, run, duck, sample_dir
):
    run = replace(run, landing=LandingZone(spark, sample_dir))
    import_history(run, "ad_revenue")
    with pytest.raises(ad_revenue.FailedFetchError):
        ad_revenue.refresh_ad_revenue(replace(run, as_of=days_ago(-1)), guarded=True)
    for table in ("ad_revenue_refreshes", "warehouse/ad_revenue"):
        with fail_before_commit(table), pytest.raises(Stopped):
            ad_revenue.refresh_ad_revenue(run)
        assert ad_revenue.read_refresh_log(run).isEmpty()

    for _ in range(2):
        ad_revenue.refresh_ad_revenue(run)
    ((*_, deleted, inserted),) = duck.sql(
        sql.load_statement("ad_revenue_load_summary")
    ).fetchall()
    log_rows = values(
        ad_revenue.read_refresh_log(run),
        "table_version",
        "rows_deleted",
        "rows_inserted",
    )
    assert log_rows == [(2, deleted, inserted), (3, inserted, inserted)]


def test_catch_up_skips_failed_days_and_deduplicates_retried_pages(run, landing_dir):
    existing_rows = [
        ("Adlark", 12),
        ("Adlark", 11),
        ("Housedeal", 5),
        (None, 5),
        ("Adlark", 1),
    ]
    write_input_file(
        landing_dir,
        "stored_ad_revenue",
        [{"ad_source": name, "date": days_ago(age)} for name, age in existing_rows],
    )
    payloads = [
        make_ad_revenue_payload(1, 4, {11: 1, 5: 2}),
        make_ad_revenue_payload(2, 3, {5: 3}),
        make_ad_revenue_payload(3, 3, {5: 3}),
    ]
    payloads += [
        make_ad_revenue_payload(4, 2, {}),
        make_ad_revenue_payload(5, 1, {}) | {"body": "<html>"},
        make_installs_payload(6, 0),
    ]
    write_input_file(landing_dir, "vendor_payloads", payloads)

    import_history(run, "ad_revenue")
    assert ad_revenue.catch_up(run) == [days_ago(2), days_ago(1), TODAY]
    assert values(
        run.warehouse.facts("ad_revenue").read(),
        "date",
        "ad_source",
        "total_revenue",
        "loaded_on",
    ) == [
        (days_ago(12), "Adlark", None, None),
        (days_ago(11), "Adlark", 1, days_ago(4)),
        (days_ago(5), None, None, None),
        (days_ago(5), "Adlark", 3, days_ago(3)),
        (days_ago(5), "Housedeal", None, None),
        (days_ago(1), "Adlark", None, None),
    ]
    assert values(
        ad_revenue.read_refresh_log(run), "rows_deleted", "rows_inserted"
    ) == [(1, 1), (1, 2)]


def test_catch_up_commits_once_with_constant_spark_job_count(spark, run, tmp_path):
    def count_catch_up_jobs(num_days):
        base_dir = tmp_path / str(num_days)
        write_input_file(
            base_dir,
            "vendor_payloads",
            [
                make_ad_revenue_payload(age, age, {age: 1, age + 1: 2})
                for age in range(num_days)
            ],
        )
        isolated_run = replace(
            run,
            landing=LandingZone(spark, str(base_dir)),
            warehouse_path=str(base_dir / "warehouse"),
        )
        job_count = count_spark_jobs(spark, lambda: ad_revenue.catch_up(isolated_run))
        log_rows = values(
            ad_revenue.read_refresh_log(isolated_run),
            "rows_deleted",
            "rows_inserted",
            "table_version",
        )
        assert log_rows == [(0, 2, 1)] + [(2, 2, 1)] * (num_days - 1)
        return job_count

    assert count_catch_up_jobs(2) == count_catch_up_jobs(9)


def test_catch_up_rerun_is_noop_until_late_page_arrives(run, landing_dir):
    write_input_file(
        landing_dir,
        "vendor_payloads",
        [
            make_ad_revenue_payload(1, 3, {10: 1, 5: 1}),
            make_ad_revenue_payload(2, 0, {5: 2}),
        ],
    )
    for _ in range(2):
        ad_revenue.catch_up(run)
    assert run.warehouse.facts("ad_revenue").version == 1

    write_input_file(
        landing_dir, "vendor_payloads", [make_ad_revenue_payload(3, 3, {9: 7, 5: 7})]
    )
    ad_revenue.catch_up(run)
    table = run.warehouse.facts("ad_revenue")
    assert table.version == 2
    assert values(table.read(), "date", "total_revenue") == [
        (days_ago(10), 1),
        (days_ago(9), 7),
        (days_ago(5), 2),
    ]


def test_empty_refresh_logs_zero_row_counts(run, landing_dir):
    write_input_file(landing_dir, "vendor_payloads", [])
    ad_revenue.refresh_ad_revenue(run)
    assert values(
        ad_revenue.read_refresh_log(run), "rows_deleted", "rows_inserted"
    ) == [(0, 0)]


def test_session_can_apply_fitted_model_after_refresh(spark, run, landing_dir):
    write_input_file(
        landing_dir, "vendor_payloads", [make_ad_revenue_payload(1, 0, {1: 1})]
    )
    ad_revenue.refresh_ad_revenue(run)
    assembler = VectorAssembler(inputCols=["id"], outputCol="features")
    training_df = assembler.transform(
        spark.range(0, 4, 1, 1).selectExpr("id", "id % 2 AS label")
    )
    assert (
        len(
            LogisticRegression(maxIter=1)
            .fit(training_df)
            .transform(training_df)
            .select("prediction")
            .collect()
        )
        == 4
    )
