"""Tests for incremental lifetime value (LTV) refreshes on synthetic cohorts."""

import random
from dataclasses import replace
from decimal import Decimal
from unittest import mock

import pytest

from cohortflow import schemas
from cohortflow.jobs.incremental_ltv import refresh_incrementally, get_nightly_changes
from cohortflow.operators import cohort_sums
from cohortflow.operators.cohorts import COUNTRY
from cohortflow.sources.table import Table
from tests.support import (
    TODAY,
    Stopped,
    days_ago,
    make_df,
    get_physical_plan,
    fail_before_commit,
    values,
)

SEGMENT = dict.fromkeys(schemas.SEGMENT_COLUMNS, "x") | {
    "app": "Tilvo",
    "platform": "iOS",
    "country": "US",
    "source": "Paid",
}


def store_installs_and_purchases(run, installs_by_age, purchases):
    """Append installs by cohort age and (cohort age, days ago, USD amount) purchases to the fact tables."""
    install_rows = [
        SEGMENT | {"install_date": days_ago(age), "installs": count}
        for age, count in installs_by_age.items()
    ]
    revenue_rows = [
        SEGMENT
        | {
            "install_date": days_ago(cohort_age),
            "date": days_ago(purchase_age),
            "amount_usd": amount,
            "revenue": amount,
        }
        for cohort_age, purchase_age, amount in purchases
    ]
    run.warehouse.facts("installs").append(
        make_df(run.spark, schemas.INSTALLS, install_rows)
    )
    run.warehouse.facts("revenue").append(
        make_df(run.spark, schemas.REVENUE, revenue_rows)
    )


def test_nightly_changes_are_consistent_after_failures_and_reruns(run):
    store_installs_and_purchases(
        run,
        {1: 11, 2: 11, 3: 11, 4: 11, 300: 11},
        [(2, 0, 10), (3, 2, 10), (300, 5, 10)],
    )
    refresh_incrementally(replace(run, as_of=days_ago(1)), [COUNTRY])
    store_installs_and_purchases(run, {4: -1}, [(300, 5, 20)])
    for table in ("ltv/sums", "cohort_revenue"):
        with fail_before_commit(table), pytest.raises(Stopped):
            refresh_incrementally(run, [COUNTRY])
    for _ in range(2):
        refresh_incrementally(run, [COUNTRY])
    changes_df = get_nightly_changes(run, [COUNTRY])
    assert values(
        changes_df, "install_date", "status", "previous_total_revenue", "total_revenue"
    ) == [
        (days_ago(300), "changed", 7, 21),
        (days_ago(4), "dropped", 0, None),
        (days_ago(3), "same", 7, 7),
        (days_ago(2), "changed", 0, 7),
        (days_ago(1), "added", None, 0),
    ]
    full_share_run = replace(
        run, studio=replace(run.studio, developer_share=Decimal(1))
    )
    assert values(
        refresh_incrementally(full_share_run, [COUNTRY]), "total_revenue"
    ) == [(0,), (10,), (10,), (30,)]


def test_old_cohort_is_compacted_to_one_row_per_horizon(run):
    store_installs_and_purchases(run, {}, [])
    rows = [
        SEGMENT
        | {"install_date": days_ago(900), "date": days_ago(purchase_age), "revenue": 1}
        for purchase_age in range(900)
    ]
    cohorts = replace(
        run.loaded_cohorts(COUNTRY), revenue=make_df(run.spark, schemas.REVENUE, rows)
    )
    compacted_df = cohort_sums.compact_sums(
        cohort_sums.compute_cohort_sums(cohorts, [COUNTRY]),
        [COUNTRY],
        TODAY,
        run.studio.ltv,
    )
    assert [age for (age,) in values(compacted_df, "install_age")] == [
        *run.studio.ltv.horizons,
        271,
    ]


def test_revenue_is_aggregated_once_per_grain_and_once_for_benchmark(run):
    store_installs_and_purchases(
        run, {2: 11, 50: 11}, [(2, 1, 10), (50, 45, 10), (50, 3, 5 * 10**11)]
    )
    with mock.patch.object(
        Table, "_save", autospec=True, side_effect=Table._save
    ) as mock_save:
        totals = values(refresh_incrementally(run, [COUNTRY]), "total_revenue")
    assert (
        sum(
            get_physical_plan(call.args[1]).count("revenue:decimal")
            for call in mock_save.call_args_list
        )
        == 2
    )
    assert totals == [(7,), (pytest.approx(35 * 10**10 + 7, abs=0.001),)]
