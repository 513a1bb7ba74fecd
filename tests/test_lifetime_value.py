"""Tests for cohort curves and LTV projections against hand-computed values and NumPy reference results."""

import math
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortflow.operators import ltv
from cohortflow.operators.benchmark import build_benchmark_curve
from cohortflow.operators.cohorts import (
    ADSET,
    COUNTRY,
    Cohorts,
    compute_cohort_sizes,
    cumulative_arpu,
    observed_horizons,
)
from cohortflow.schemas import DATE, DOUBLE, INSTALLS, INT, REVENUE, make_struct
from tests.support import TODAY, assert_same_rows, days_ago, make_df, values

SEGMENT = {
    "app": "Fernix",
    "platform": "iOS",
    "country": "us",
    "acquire_source": "Adlark",
    "source": "Paid",
    "campaign": "plain",
    "adset": "broad",
}
HORIZONS = (1, 2, 3, 7, 14, 30, 45, 90, 180, 270)


def make_cohort_rows(age, installs, revenue_by_age=None, **segment_overrides):
    """Return the install row and revenue rows for one cohort."""
    cohort_key = {**SEGMENT, "install_date": days_ago(age), **segment_overrides}
    revenue_rows = [
        {**cohort_key, "date": days_ago(age - day), "revenue": amount}
        for day, amount in (revenue_by_age or {}).items()
    ]
    return {**cohort_key, "installs": installs}, revenue_rows


@pytest.fixture(scope="module")
def cohorts_of(spark, studio):
    """Return a Cohorts factory that uses a 100% developer share to keep expected values simple."""

    def build_cohorts(*cohort_rows, grain=COUNTRY):
        installs_df = make_df(
            spark, INSTALLS, [install_row for install_row, _ in cohort_rows]
        )
        revenue_df = make_df(
            spark,
            REVENUE,
            [row for _, revenue_rows in cohort_rows for row in revenue_rows],
        )
        return Cohorts(
            installs_df, revenue_df, grain, TODAY, replace(studio, developer_share=1)
        )

    return build_cohorts


def make_benchmark_df(spark, arpu_fn):
    schema = make_struct(as_of=DATE, install_age=INT, arpu=DOUBLE)
    return make_df(
        spark,
        schema,
        [
            {"as_of": TODAY, "install_age": age, "arpu": arpu_fn(age)}
            for age in range(300)
        ],
    )


def get_horizon_revenues(ltv_df):
    (row,) = ltv_df.collect()
    return [row[f"d{horizon}_rev"] for horizon in HORIZONS]


def get_curve_increments(curve):
    return dict(enumerate(np.diff(np.round(curve, 6), prepend=0).round(6)))


def fit_weighted_log_curve(curve):
    days = np.arange(1, len(curve) + 1)
    return np.polyfit(np.log(days), curve, 1, w=(days / len(curve)) ** 50)


def test_install_thresholds_apply_after_cohort_aggregation(cohorts_of):
    cohort_rows = [
        make_cohort_rows(1, 4),
        make_cohort_rows(2, 5),
        make_cohort_rows(3, 10),
        make_cohort_rows(4, 6),
        make_cohort_rows(4, 5, country="US"),
        make_cohort_rows(5, None),
        make_cohort_rows(0, 99),
    ]
    assert values(compute_cohort_sizes(cohorts_of(*cohort_rows)), "installs") == [(11,)]
    assert values(
        compute_cohort_sizes(cohorts_of(*cohort_rows, grain=ADSET)), "installs"
    ) == [(5,), (10,), (11,)]


def test_grains_differ_in_filters_and_home_country_grouping(cohorts_of):
    cohort_rows = [
        make_cohort_rows(1, 20, campaign="a_WW_b"),
        make_cohort_rows(
            1, 21, campaign="glowworm", country="de", acquire_source="Pictaro"
        ),
        make_cohort_rows(1, 22, source="Organic"),
        make_cohort_rows(1, 23, source="Organic", country="de"),
        make_cohort_rows(152, 24),
    ]
    country_df, adset_df = (
        compute_cohort_sizes(cohorts_of(*cohort_rows, grain=grain))
        for grain in (COUNTRY, ADSET)
    )
    assert values(country_df, "installs", "country") == [
        (20, "us"),
        (21, "ww"),
        (22, "us"),
        (24, "us"),
    ]
    assert values(adset_df, "installs", "country", "acquire_source") == [
        (20, "ww", "Adlark"),
        (21, "ww", "Socialo"),
    ]


def test_cumulative_arpu_is_dense_from_install_date_to_as_of_date(cohorts_of):
    cohort_rows = [
        make_cohort_rows(4, 20, {0: 10, 2: None, 3: 6}),
        make_cohort_rows(2, 20),
        make_cohort_rows(1, 20, {-1: 2, 0: 3, 2: 9}),
        make_cohort_rows(3, 1, {0: 5}),
    ]
    points = values(
        cumulative_arpu(cohorts_of(*cohort_rows)),
        "install_date",
        "install_age",
        "cum_revenue",
        "arpu",
    )
    assert [cum_revenue for _, _, cum_revenue, _ in points] == [
        10,
        10,
        10,
        16,
        16,
        0,
        0,
        0,
        5,
        5,
    ]
    assert [arpu for *_, arpu in points[:5]] == [0.5, 0.5, 0.5, 0.8, 0.8]


def test_revenue_join_uses_all_cohort_keys_and_is_null_safe(cohorts_of):
    cohort_rows = [
        make_cohort_rows(2, 5, {0: 1}, campaign=None),
        make_cohort_rows(2, 6, {0: 2}),
        make_cohort_rows(2, 7, {1: 4}, acquire_source="Tapwren"),
    ]
    observed_df = observed_horizons(cohorts_of(*cohort_rows, grain=ADSET))
    assert values(observed_df, "installs", "d2_rev", "d3_rev") == [
        (5, 1, None),
        (6, 2, None),
        (7, 4, None),
    ]


def test_young_cohort_projection_applies_benchmark_growth_from_previous_day(
    spark, cohorts_of
):
    ltv_df = ltv.compute_cohort_ltv(
        cohorts_of(make_cohort_rows(4, 20, {0: 10, 3: 6})),
        make_benchmark_df(spark, lambda age: 0.1 * (age + 1)),
    )
    assert get_horizon_revenues(ltv_df) == [
        10,
        10,
        16,
        32,
        60,
        124,
        184,
        364,
        724,
        1084,
    ]


def test_benchmark_starting_at_zero_shifts_base_or_yields_null_projections(
    spark, cohorts_of
):
    young_cohorts = cohorts_of(make_cohort_rows(1, 20, {0: 4, 1: 6}))
    assert get_horizon_revenues(
        ltv.compute_cohort_ltv(
            young_cohorts, make_benchmark_df(spark, lambda age: 0.1 * age)
        )
    )[:4] == [10, 8, 12, 28]
    assert (
        get_horizon_revenues(
            ltv.compute_cohort_ltv(
                young_cohorts, make_benchmark_df(spark, lambda age: 0.0)
            )
        )
        == [10] + [None] * 9
    )


def test_mature_cohort_projection_uses_cohort_log_fit(cohorts_of):
    curve = 100 * (0.5 * np.log(np.arange(1, 62)) + 1)
    projected = get_horizon_revenues(
        ltv.compute_cohort_ltv(
            cohorts_of(make_cohort_rows(60, 100, get_curve_increments(curve)))
        )
    )
    assert [projected[0], *projected[6:]] == [
        134.657,
        291.432,
        324.990,
        359.648,
        379.921,
    ]


def test_flat_and_empty_curves_fit_exactly(cohorts_of):
    coefficients_df = ltv.compute_log_curve_coefficients(
        cohorts_of(
            make_cohort_rows(60, 20, {0: 10}),
            make_cohort_rows(5000, 20),
            make_cohort_rows(59, 20, {1: 1}),
        )
    )
    assert values(coefficients_df, "points", "slope", "intercept") == [
        (61, 0, 0.5),
        (5001, 0, 0),
    ]


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.integers(60, 3000), st.integers(0, 2**32), min_size=5, max_size=12
    )
)
def test_sparse_fit_matches_dense_weighted_polyfit(cohorts_of, seeds_by_age):
    curves = {}
    for age, seed in sorted(seeds_by_age.items()):
        rng = np.random.default_rng(seed)
        curves[age] = (
            np.cumsum(rng.integers(-200, 5000, age + 1) * (rng.random(age + 1) < 0.2))
            / 100
        )
    cohort_rows = [
        make_cohort_rows(
            age,
            20,
            {
                day: increment
                for day, increment in get_curve_increments(curve).items()
                if increment
            },
        )
        for age, curve in curves.items()
    ]
    fits = values(
        ltv.compute_log_curve_coefficients(cohorts_of(*cohort_rows)),
        "points",
        "slope",
        "intercept",
    )
    np.testing.assert_allclose(
        fits,
        [
            (len(curve), *fit_weighted_log_curve(curve / 20))
            for curve in curves.values()
        ],
        atol=1e-6,
        rtol=1e-8,
    )


def collect_arpu_curve(cohorts):
    benchmark_df = build_benchmark_curve(
        cohorts.installs, cohorts.revenue, [TODAY], cohorts.studio
    )
    return values(benchmark_df, "install_age", "arpu", "projected")


def test_benchmark_is_observed_for_sixty_days_then_extrapolated(cohorts_of):
    points = collect_arpu_curve(
        cohorts_of(
            make_cohort_rows(
                100, 1000, get_curve_increments(1000 * np.sqrt(np.arange(1, 90)))
            ),
            make_cohort_rows(101, 7),
            make_cohort_rows(39, 7),
        )
    )
    assert [projected for *_, projected in points] == [False] * 60 + [True] * 240
    assert points[270][1] == pytest.approx(3.842335185 * math.log(270) - 7.985904979)


def test_short_benchmark_fills_gaps_and_extrapolates_from_last_observed_age(cohorts_of):
    points = collect_arpu_curve(
        cohorts_of(make_cohort_rows(40, 10, {-1: 99, 0: 10, 2: 5}))
    )
    assert points[:3] == [(0, 1, False), (1, 1, False), (2, 1.5, False)]
    assert points[9] == (
        9,
        pytest.approx(1.5 + 0.5 / math.log(1.5) * math.log(3)),
        True,
    )


@pytest.mark.parametrize(
    ("listed", "known"),
    [
        ([], 0),
        ([make_cohort_rows(50, 0, {0: 1, 5: 1})], 0),
        ([make_cohort_rows(50, 9, {0: 1})], 1),
    ],
)
def test_benchmark_is_null_without_installs_or_second_point(cohorts_of, listed, known):
    assert [arpu is None for _, arpu, _ in collect_arpu_curve(cohorts_of(*listed))] == [
        False
    ] * known + [True] * (300 - known)


def test_multi_date_snapshots_match_separate_runs(cohorts_of):
    revenue_by_age = {0: 5, 1: 3, 8: 2, 44: 7, 57: 1, 62: 4}
    cohorts = cohorts_of(
        *(
            make_cohort_rows(age, 20, revenue_by_age)
            for age in (2, 10, 45, 63, 104, 155)
        ),
        grain=ADSET,
    )
    single_date_snapshots = [
        ltv.compute_ltv_snapshots(replace(cohorts, as_of=day)).collect()
        for day in (days_ago(6), TODAY)
    ]
    assert_same_rows(
        ltv.compute_ltv_snapshots(cohorts, [days_ago(6)]).collect(),
        single_date_snapshots[0] + single_date_snapshots[1],
    )
