"""Tests for models and optimisers against brute-force results, holdout data and simulated effects."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import GroupedData

from cohortflow import schemas
from cohortflow.models import (
    bootstrap,
    curve_shapes,
    early_forecast,
    propensity,
    response,
    task_fits,
)
from cohortflow.models.organic_uplift import (
    estimate_market_uplift,
    estimate_organic_uplift,
)
from cohortflow.models.task_fits import ConvergenceError, fit_power_curves
from cohortflow.operators.cohorts import ADSET, COUNTRY, Cohorts
from cohortflow.plans import predictions, sql
from cohortflow.plans.settings import open_run, read_stored_cohorts
from cohortflow.schemas import DOUBLE, MONEY, STRING, make_struct
from cohortflow.session import ScratchDir
from tests.support import (
    TODAY,
    assert_same_rows,
    days_ago,
    collect_rows,
    make_df,
    values,
)

COHORT = {
    "app": "Fernix",
    "platform": "iOS",
    "source": "Paid",
    "country": "us",
    "campaign": "c",
}


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def make_small_cohorts(spark, studio, *cohort_revenues):
    """Build one 20-install cohort per age-to-revenue mapping, each at least 70 days old."""
    install_rows, revenue_rows = [], []
    for age, revenue_by_age in enumerate(cohort_revenues, start=70):
        cohort_key = {**COHORT, "install_date": days_ago(age)}
        install_rows.append({**cohort_key, "installs": 20})
        revenue_rows += [
            {**cohort_key, "date": days_ago(age - day), "revenue": amount}
            for day, amount in revenue_by_age.items()
        ]
    return Cohorts(
        make_df(spark, schemas.INSTALLS, install_rows),
        make_df(spark, schemas.REVENUE, revenue_rows),
        COUNTRY,
        TODAY,
        studio,
    )


def test_d90_forecast_beats_baseline_without_data_leakage(spark, duck, sample_dir):
    forecast_df = predictions.predict_cohort_d90(spark, sample_dir)
    forecast_pdf = forecast_df.toPandas()
    ((growth_ratio, holdout_count),) = duck.sql(
        f"""SELECT sum(cum_revenue) FILTER (install_age = 90 AND is_training)
                   / sum(cum_revenue) FILTER (install_age = 7 AND is_training),
                   count(*) FILTER (install_age = 7 AND NOT is_training)
            FROM (SELECT *, install_date < '2016-10-01' AS is_training FROM ({sql.load_statement("cumulative_arpu")}))"""
    ).fetchall()
    assert len(forecast_pdf) == holdout_count
    np.testing.assert_allclose(
        forecast_pdf.baseline_d90, forecast_pdf.d7_rev * growth_ratio
    )
    assert (forecast_pdf.predicted_d90 >= forecast_pdf.d7_rev).all()
    for observed_pdf in (
        forecast_pdf.dropna(),
        forecast_pdf.dropna().query("installs <= 50"),
    ):
        squared_errors = (
            observed_pdf[["predicted_d90", "baseline_d90"]]
            .sub(observed_pdf.d90_rev, axis=0)
            .pow(2)
            .sum()
        )
        assert squared_errors.predicted_d90 < 0.8 * squared_errors.baseline_d90

    cohorts = read_stored_cohorts(open_run(spark, sample_dir), COUNTRY)
    censored_revenue_df = cohorts.revenue.where(
        "install_date < '2016-10-01' OR datediff(date, install_date) <= 7"
    )
    censored_forecast_df = early_forecast.predict_d90(
        replace(cohorts, revenue=censored_revenue_df), date(2016, 10, 1)
    )
    assert_same_rows(
        collect_rows(censored_forecast_df.drop("d90_rev")),
        collect_rows(forecast_df.drop("d90_rev")),
        tolerance=0,
    )


def test_forecast_falls_back_to_d7_revenue_without_training_cohorts(spark, studio):
    forecast_df = early_forecast.predict_d90(
        make_small_cohorts(spark, studio, {0: 10, 9: 10}, {}), date(2000, 1, 1)
    )
    assert values(forecast_df, "d7_rev", "baseline_d90", "predicted_d90") == [
        (0, None, 0),
        (7, None, 7),
    ]


def test_conversion_scores_rank_holdout_players_without_data_leakage(
    spark, duck, sample_dir, studio
):
    scores_df = predictions.predict_payer_conversion(spark, sample_dir)
    expected_labels = duck.sql(
        f"""SELECT DISTINCT app, user_id, birth_day, (app, user_id, birth_day) IN (
                SELECT (app, user_id, birth_day) FROM ({sql.load_statement("filter_valid_purchases")})
                WHERE day - birth_day BETWEEN 2 AND 30 AND user_id IS NOT NULL)
            FROM app_events
            WHERE new_device = 't' AND user_id IS NOT NULL AND birth_day BETWEEN '2016-12-15' AND '2017-01-29'"""
    )
    assert_same_rows(collect_rows(scores_df.drop("score")), expected_labels.fetchall())
    scores_pdf = scores_df.toPandas()
    assert scores_pdf.score.between(0, 1).all()
    assert compute_roc_auc(scores_pdf.converted, scores_pdf.score) >= 0.8

    censored_events_df = (
        open_run(spark, sample_dir)
        .read("app_events")
        .where("birth_day < '2016-12-15' OR datediff(day, birth_day) <= 1")
    )
    censored_scores_df = propensity.score_conversion_propensity(
        censored_events_df, date(2016, 12, 15), TODAY, studio
    )
    assert set(collect_rows(censored_scores_df.drop("converted"))) <= set(
        collect_rows(scores_df.drop("converted"))
    )


def test_invalid_purchase_scores_rank_holdout_purchases(spark, duck, sample_dir):
    scores_df = predictions.predict_invalid_purchases(spark, sample_dir)
    expected_labels = duck.sql(
        f"""SELECT log_id, CASE purchase_validation_status WHEN 1 THEN true WHEN 0 THEN false END
            FROM ({sql.load_statement("load_attribution")}) WHERE record_type = 'event' AND event_date >= '2017-02-01'"""
    )
    assert_same_rows(collect_rows(scores_df.drop("score")), expected_labels.fetchall())
    scores_pdf = scores_df.toPandas()
    assert scores_pdf.score.between(0, 1).all()
    assert (
        compute_roc_auc(
            scores_pdf.dropna().invalid.astype(bool), scores_pdf.dropna().score
        )
        >= 0.75
    )


def test_single_class_training_data_falls_back_to_smoothed_base_rate(spark):
    rows = [
        {
            "record_type": "event",
            "event_date": days_ago(age),
            "purchase_validation_status": 0,
        }
        for age in (0, 1, 2)
    ]
    scores_df = propensity.score_invalid_purchases(
        make_df(spark, schemas.ATTRIBUTION, rows), TODAY
    )
    assert values(scores_df, "score") == [(0.25,)]


def test_power_fit_is_no_worse_than_grid_search(spark, duck, sample_dir):
    curves = duck.sql(
        f"""SELECT (app, install_date, platform, source, country), list(arpu ORDER BY install_age) AS curve
            FROM ({sql.load_statement("cumulative_arpu")}) GROUP BY ALL HAVING len(curve) > 60 AND curve[60] > 0"""
    )
    curves = dict(curves.fetchall())
    fits = {
        row[:5]: row[5:]
        for row in collect_rows(predictions.fit_power_curve(spark, sample_dir))
    }
    assert fits.keys() == curves.keys()

    days = np.arange(1, 61)
    arpu = np.array([curves[key][:60] for key in fits])
    level, exponent, explained, d270_arpu = np.array(list(fits.values())).T
    squared_errors = ((arpu - level[:, None] * days ** exponent[:, None]) ** 2).sum(
        axis=1
    )
    np.testing.assert_allclose(
        explained, 1 - squared_errors / (arpu**2).sum(axis=1), atol=1e-12
    )
    np.testing.assert_allclose(d270_arpu, level * 271**exponent)
    grid_curves = days ** np.linspace(0, 1, 5001)[:, None]
    grid_explained = ((arpu @ grid_curves.T) ** 2 / (grid_curves**2).sum(axis=1)).max(
        axis=1
    ) / (arpu**2).sum(axis=1)
    assert (explained >= grid_explained - 1e-10).all()


def test_power_fit_recovers_exponents_and_clips_to_bounds():
    exponents = np.array([-0.5, 0, 0.001, 0.3711, 0.9995, 1, 3])
    fits = fit_power_curves(2 * np.arange(1, 61) ** exponents[:, None])
    np.testing.assert_allclose(fits["exponent"], exponents.clip(0, 1), atol=2e-5)


def test_clusters_are_compact_deterministic_and_report_centroid_distances(
    spark, duck, sample_dir
):
    cluster_rows = collect_rows(predictions.cluster_cohort_curves(spark, sample_dir))
    observed_rows = duck.sql(
        f"FROM ({sql.load_statement('observed_horizons')}) WHERE d45_rev > 0"
    ).fetchall()
    shapes_by_cohort = {
        row[:8]: np.array(row[11:17]) / row[17] for row in observed_rows
    }
    assert sorted(row[:8] for row in cluster_rows) == sorted(shapes_by_cohort)

    shapes = np.array([shapes_by_cohort[row[:8]] for row in cluster_rows])
    labels = np.array([row[9] for row in cluster_rows])
    centroids = np.array([shapes[labels == label].mean(axis=0) for label in range(4)])
    distances = ((shapes[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    np.testing.assert_allclose(
        [row[10] for row in cluster_rows], assigned_distances, atol=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        assigned_distances.sum() <= 0.35 * ((shapes - shapes.mean(axis=0)) ** 2).sum()
    )
    assert_same_rows(
        collect_rows(predictions.cluster_cohort_curves(spark, sample_dir)),
        cluster_rows,
        tolerance=0,
    )


@pytest.mark.parametrize("earners", [0, 2])
def test_curve_models_handle_few_or_no_cohorts_with_revenue(spark, studio, earners):
    cohorts = make_small_cohorts(spark, studio, {3: None}, *[{0: 10}] * earners)
    assert (
        values(curve_shapes.cluster_curves(cohorts), "d7_share", "cluster", "distance")
        == [(1, 0, 0)] * earners
    )
    fits = values(curve_shapes.fit_cohort_power_curves(cohorts), "level", "explained")
    assert fits == [pytest.approx((0.35, 1), rel=1e-4)] * earners


def test_budget_allocation_equalises_marginal_installs(spark):
    rng = np.random.default_rng(4)
    schema = make_struct(
        app=STRING,
        campaign_id=STRING,
        mean_spend=DOUBLE,
        elasticity=DOUBLE,
        intercept=DOUBLE,
    )
    curves_pdf = pd.DataFrame(
        {
            "app": ["many"] * 200 + ["alone", "implausible"],
            "campaign_id": [str(i) for i in range(202)],
            "mean_spend": rng.lognormal(3, 2, 202),
            "elasticity": [0.05, 0.95, *rng.uniform(0.05, 0.95, 199), 0.96],
            "intercept": rng.normal(0, 0.5, 202),
        }
    )
    allocation_pdf = (
        response.allocate_budget(make_df(spark, schema, curves_pdf.to_dict("records")))
        .toPandas()
        .merge(curves_pdf)
    )
    assert allocation_pdf.app.value_counts().to_dict() == {"many": 200, "alone": 1}
    np.testing.assert_allclose(
        allocation_pdf.expected_installs,
        np.exp(allocation_pdf.intercept)
        * allocation_pdf.planned_spend**allocation_pdf.elasticity,
    )
    assert (
        allocation_pdf.query("app == 'alone'").eval("planned_spend == mean_spend").all()
    )

    campaigns_pdf = allocation_pdf.query("app == 'many'")
    spend_ratio = campaigns_pdf.planned_spend / campaigns_pdf.mean_spend
    marginal_installs = (
        campaigns_pdf.elasticity
        * campaigns_pdf.expected_installs
        / campaigns_pdf.planned_spend
    )
    assert campaigns_pdf.planned_spend.sum() == pytest.approx(
        campaigns_pdf.mean_spend.sum(), rel=1e-9
    )
    assert spend_ratio.between(0.5, 2).all()
    unconstrained_marginals = marginal_installs[
        spend_ratio.between(0.5, 2, inclusive="neither")
    ]
    np.testing.assert_allclose(
        unconstrained_marginals, unconstrained_marginals.mean(), rtol=1e-9
    )
    assert (
        marginal_installs[spend_ratio == 0.5].max()
        <= unconstrained_marginals.mean()
        <= marginal_installs[spend_ratio == 2].min()
    )


def test_sample_budget_allocation_preserves_total_spend_without_reducing_installs(
    spark, duck, sample_dir
):
    curves_pdf = (
        duck.sql(sql.load_statement("install_response_curves"))
        .df()
        .query("0.05 <= elasticity <= 0.95")
    )
    baseline_installs = (
        (np.exp(curves_pdf.intercept) * curves_pdf.mean_spend**curves_pdf.elasticity)
        .groupby(curves_pdf.app)
        .sum()
    )
    allocation_pdf = (
        predictions.budget_allocation(spark, sample_dir).toPandas().groupby("app").sum()
    )
    np.testing.assert_allclose(
        allocation_pdf.planned_spend,
        curves_pdf.groupby("app").mean_spend.sum(),
        rtol=1e-9,
    )
    assert (allocation_pdf.expected_installs >= baseline_installs).all()


def test_bootstrap_intervals_match_player_level_resampling(spark):
    rng = np.random.default_rng(5)
    samples = {
        "price points": rng.choice(
            [0, 0.99, 4.99, 99.99], 3000, p=[0.9, 0.07, 0.028, 0.002]
        ),
        "all different": rng.lognormal(1, 1, 80).round(2),
        "one player": np.array([4.99]),
        None: np.zeros(100),
    }
    rows = [
        {"channel": channel, "value": value}
        for channel, sample in samples.items()
        for value in sample
    ]
    players_df = make_df(
        spark, make_struct(app=STRING, channel=STRING, value=MONEY), rows
    )
    intervals = bootstrap.bootstrap_arpu_interval(players_df).collect()
    assert_same_rows(
        bootstrap.bootstrap_arpu_interval(players_df.repartition(5)).collect(),
        intervals,
        tolerance=0,
    )
    for row in intervals:
        sample = samples[row.channel]
        assert (row.players, row.payers, row.arpu) == (
            len(sample),
            (sample > 0).sum(),
            pytest.approx(sample.mean()),
        )
        expected = np.percentile(
            rng.choice(sample, (4000, len(sample))).mean(axis=1), [5, 95]
        )
        assert [row.low, row.high] == pytest.approx(
            expected, abs=0.4 * sample.std() / len(sample) ** 0.5 + 1e-9
        )


def test_bootstrap_point_estimates_match_sql_on_sample_data(spark, duck, sample_dir):
    expected = duck.sql(
        f"""WITH players AS (
                SELECT DISTINCT app, channel, user_id, birth_day FROM app_events
                WHERE new_device = 't' AND user_id IS NOT NULL AND birth_day <= '2017-02-21'
            ), valued AS (
                SELECT *, (SELECT coalesce(sum(amount_usd), 0) FROM ({sql.load_statement("judged_purchases")}) j
                           WHERE outcome = 'valid' AND j.day <= j.birth_day + 7
                             AND j.channel IS NOT DISTINCT FROM p.channel
                             AND j.app = p.app AND j.user_id = p.user_id AND j.birth_day = p.birth_day) AS paid
                FROM players p
            )
            SELECT app, channel, count(*), count(*) FILTER (paid > 0), avg(paid)::DOUBLE FROM valued GROUP BY ALL"""
    )
    intervals = collect_rows(predictions.arpu_bootstrap_interval(spark, sample_dir))
    assert_same_rows([row[:5] for row in intervals], expected.fetchall())
    assert all(low <= high for *_, low, high in intervals)


def test_organic_uplift_recovers_simulated_effect_without_false_positives(
    spark, studio
):
    rng, num_days = np.random.default_rng(6), 400
    spend_by_network = {
        network: (rng.exponential(100, num_days) * (rng.random(num_days) < 0.5)).round(
            2
        )
        for network in ("Adlark", "Tapwren")
    }
    adstock = pd.Series(spend_by_network["Adlark"]).ewm(alpha=0.6, adjust=False).mean()
    true_uplift = 300 * adstock / (adstock + 200)
    organic_installs = (
        500
        + np.arange(num_days) / 2
        + 80 * (np.arange(num_days) % 7 == 0)
        + true_uplift
        + rng.normal(0, 5, num_days)
    ).round()

    market = {"app": "Tilvo", "platform": "iOS"}
    install_rows = [
        {
            **market,
            "source": "Organic",
            "install_date": days_ago(num_days - day),
            "installs": int(count),
        }
        for day, count in enumerate(organic_installs)
    ]
    spend_rows = [
        {
            **market,
            "acquire_source": network,
            "date": days_ago(num_days - day),
            "spend": amount,
        }
        for network, amounts in spend_by_network.items()
        for day, amount in enumerate(amounts)
    ]
    spend_rows += [
        {"app": "Gemra", "platform": "iOS", "date": days_ago(3), "spend": 5},
        {"date": days_ago(3)},
    ]
    uplift_df = estimate_organic_uplift(
        make_df(spark, schemas.INSTALLS, install_rows),
        make_df(spark, schemas.SPENDING, spend_rows),
        TODAY,
        studio,
    )

    unfitted_df = uplift_df.where("status != 'fitted'")
    assert values(unfitted_df, "app", "network", "status") == [
        (None, None, "no installs"),
        ("Gemra", None, "no installs"),
    ]
    effect_fit, no_effect_fit = (
        uplift_df.where("status = 'fitted'").orderBy("network").collect()
    )
    assert effect_fit.supported
    assert (effect_fit.network, effect_fit.carry_over, effect_fit.half_saturation) == (
        "adlark",
        0.4,
        2,
    )
    assert effect_fit.uplift_installs == pytest.approx(true_uplift.sum(), rel=0.1)
    assert 0 <= no_effect_fit.uplift_installs < 0.03 * true_uplift.sum()
    assert (
        no_effect_fit.uplift_installs
        < 3 * no_effect_fit.standard_error
        < effect_fit.uplift_installs / 10
    )
    assert effect_fit.holdout_r2 > 0.95 > effect_fit.baseline_r2


def test_organic_uplift_share_is_plausible_on_sample_data(spark, sample_dir):
    uplift_pdf = predictions.organic_uplift_model(spark, sample_dir).toPandas()
    assert (
        not uplift_pdf.empty
        and not uplift_pdf.duplicated(["app", "platform", "network"]).any()
    )
    assert (
        uplift_pdf.query("status == 'fitted'")
        .drop(columns="network")
        .notna()
        .all(axis=None)
    )
    assert not uplift_pdf.query("holdout_r2 <= baseline_r2").supported.any()
    assert (
        uplift_pdf.groupby(["app", "platform"]).organic_share.sum().between(0, 1).all()
    )


def test_uplift_returns_one_row_per_market_and_network(spark, studio):
    rng = np.random.default_rng(7)
    days_by_market = {1: 200, 2: 55, 3: 4, 4: 60}
    networks_by_market = {1: [*map(str, range(25)), None], 2: ["a"], 3: ["a"], 4: ["a"]}
    market_days = [
        {"market_id": market, "date": days_ago(age + 1)}
        for market in days_by_market
        for age in range(days_by_market[market])
    ]
    install_rows = [
        {**day, "installs": 5 if day["market_id"] == 4 else int(rng.poisson(50))}
        for day in market_days
    ]
    spend_rows = [
        {**day, "network": network, "spend": rng.integers(9)}
        for day in market_days
        for network in networks_by_market[day["market_id"]]
    ]
    spend_rows.append({**market_days[0], "network": "refund", "spend": -5})
    input_dfs = make_df(spark, schemas.MARKET_INSTALLS, install_rows), make_df(
        spark, schemas.MARKET_SPEND, spend_rows
    )
    uplift_pdf = estimate_market_uplift(
        *input_dfs, ["market_id"], TODAY, studio
    ).toPandas()

    expected_counts = {
        (1, "fitted"): 26,
        (1, "no spend"): 1,
        (2, "fitted"): 1,
        (3, "too few days"): 1,
        (4, "fitted"): 1,
    }
    assert (
        uplift_pdf.groupby(["market_id", "status"]).size().to_dict() == expected_counts
    )
    assert (uplift_pdf.uplift_installs.notna() == (uplift_pdf.status == "fitted")).all()
    assert uplift_pdf.query("market_id == 4").uplift_installs.item() == pytest.approx(
        0, abs=0.1
    )


def test_multi_year_uplift_matches_daily_fit_with_bounded_group_sizes(
    spark, studio, monkeypatch
):
    rng, num_days = np.random.default_rng(8), 1500
    spend = (rng.exponential(100, num_days) * (rng.random(num_days) < 0.3)).round(2)
    spend[0], spend[600:1200] = 250, 0
    adstock = pd.Series(spend).ewm(alpha=0.1, adjust=False).mean().to_numpy()
    saturated_adstock = adstock / (adstock + 0.5 * spend[spend > 0].mean())
    installs = (500 + 300 * saturated_adstock + rng.normal(0, 3, num_days)).round()
    market_days = [
        {"market_id": 1, "date": days_ago(num_days - day)} for day in range(num_days)
    ]
    install_rows = [
        {**day, "installs": int(count)} for day, count in zip(market_days, installs)
    ]
    spend_rows = [
        {**day, "network": "a", "spend": amount}
        for day, amount in zip(market_days, spend)
        if amount
    ]

    original_apply_in_pandas = GroupedData.applyInPandas
    group_sizes = []

    def record_group_sizes(grouped_data, *args):
        group_sizes.extend(row["count"] for row in grouped_data.count().collect())
        return original_apply_in_pandas(grouped_data, *args)

    monkeypatch.setattr(GroupedData, "applyInPandas", record_group_sizes)
    input_dfs = make_df(spark, schemas.MARKET_INSTALLS, install_rows), make_df(
        spark, schemas.MARKET_SPEND, spend_rows
    )
    (fit,) = estimate_market_uplift(*input_dfs, ["market_id"], TODAY, studio).collect()

    day = np.arange(num_days)
    trend = (day - day.mean()) / 365.25
    annual_phase = 2 * np.pi * day / 365.25
    baseline = np.column_stack(
        [
            np.eye(7)[day % 7],
            trend,
            trend**2,
            np.sin(annual_phase),
            np.cos(annual_phase),
        ]
    )
    residuals = (
        saturated_adstock
        - baseline @ np.linalg.lstsq(baseline, saturated_adstock, rcond=None)[0]
    )
    assert (fit.carry_over, fit.half_saturation, fit.days) == (0.9, 0.5, num_days)
    assert fit.uplift_installs == pytest.approx(
        residuals @ installs / (1.05 * residuals @ residuals) * saturated_adstock.sum(),
        rel=1e-9,
    )
    assert len(group_sizes) == 12 and max(group_sizes) < 200


def test_uplift_scores_match_daily_fit_without_materialising_daily_rows_per_grid_point(
    spark, studio, monkeypatch
):
    rng, num_days = np.random.default_rng(9), 700
    spend = (
        rng.exponential(100, (num_days, 2)) * (rng.random((num_days, 2)) < 0.4)
    ).round(2)
    spend[:450, 1] = 0
    adstock = pd.DataFrame(spend).ewm(alpha=0.3, adjust=False).mean().to_numpy()
    saturated_adstock = adstock / (adstock + 2 * spend.mean(axis=0, where=spend > 0))
    installs = (
        500 + saturated_adstock @ [900, 600] + rng.normal(0, 3, num_days)
    ).round()
    market_days = [
        {"market_id": 1, "date": days_ago(num_days - day)} for day in range(num_days)
    ]
    install_rows = [
        {**day, "installs": int(count)} for day, count in zip(market_days, installs)
    ]
    spend_rows = [
        {
            **market_days[day],
            "network": "ab"[network_idx],
            "spend": spend[day, network_idx],
        }
        for day, network_idx in np.argwhere(spend)
    ]

    original_table, row_counts = ScratchDir.table, []

    def record_row_count(scratch, df):
        row_counts.append((materialised_df := original_table(scratch, df)).count())
        return materialised_df

    monkeypatch.setattr(ScratchDir, "table", record_row_count)
    input_dfs = make_df(spark, schemas.MARKET_INSTALLS, install_rows), make_df(
        spark, schemas.MARKET_SPEND, spend_rows
    )
    fit = estimate_market_uplift(*input_dfs, ["market_id"], TODAY, studio).first()

    day = (TODAY - date(1970, 1, 1)).days - num_days + np.arange(num_days)
    trend = (day - day.mean()) / 365.25
    annual_phase = 2 * np.pi * day / 365.25
    is_holdout = day // 7 % 4 == 0
    baseline = np.column_stack(
        [
            np.eye(7)[day % 7],
            trend,
            trend**2,
            np.sin(annual_phase),
            np.cos(annual_phase),
        ]
    )
    assert (fit.carry_over, fit.half_saturation) == (0.7, 2)
    for score, spend_features in (
        (fit.holdout_r2, saturated_adstock),
        (fit.baseline_r2, saturated_adstock[:, :0]),
    ):
        weights, effects = task_fits._fit_nonnegative_effects(
            *(x[~is_holdout] for x in (baseline, spend_features, installs))
        )
        residuals = (installs - baseline @ weights - spend_features @ effects)[
            is_holdout
        ]
        assert score == pytest.approx(
            1 - (residuals**2).mean() / installs[is_holdout].var(), abs=1e-9
        )
    assert max(row_counts) <= len(install_rows) + len(spend_rows)


def test_spend_features_improve_holdout_r2_for_most_established_markets(
    spark, duck, sample_dir
):
    uplift_pdf = predictions.market_organic_uplift(spark, sample_dir).toPandas()
    markets_with_spend_pdf = duck.sql(
        "SELECT market_id FROM market_spend WHERE date < '2017-03-01'"
    ).df()
    assert set(uplift_pdf.market_id) == set(markets_with_spend_pdf.market_id)
    established_pdf = (
        uplift_pdf.query("days > 180")
        .dropna(subset="holdout_r2")
        .drop_duplicates("market_id")
    )
    assert (established_pdf.holdout_r2 > established_pdf.baseline_r2).mean() > 0.7


def test_clusters_are_independent_of_partitioning(spark, sample_dir):
    multi_partition_spark = spark.newSession()
    multi_partition_spark.conf.set("spark.sql.shuffle.partitions", 5)
    multi_partition_spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", False
    )
    default_rows, multi_partition_rows = (
        collect_rows(predictions.cluster_cohort_curves(session, sample_dir))
        for session in (spark, multi_partition_spark)
    )
    assert_same_rows(default_rows, multi_partition_rows, tolerance=0)


def test_bootstrap_draws_poisson_weights_for_any_group_size(spark):
    counts_by_value = {0: 31, 1: 2}
    rows = [
        {"value": value}
        for value, count in counts_by_value.items()
        for _ in range(count)
    ]
    players_df = make_df(
        spark, make_struct(app=STRING, channel=STRING, value=MONEY), rows
    )
    seeds = dict(
        values(
            players_df.selectExpr(
                "value", "shiftrightunsigned(xxhash64(app, channel, value * 1E8), 1)"
            )
        )
    )
    non_payer_weights, payer_weights = (
        np.random.default_rng(seeds[value]).poisson(count, 500)
        for value, count in counts_by_value.items()
    )
    expected = np.percentile(
        payer_weights / (non_payer_weights + payer_weights), [5, 95]
    )
    assert values(bootstrap.bootstrap_arpu_interval(players_df), "low", "high") == [
        pytest.approx(tuple(expected))
    ]


def test_fits_raise_convergence_error_at_iteration_limit(
    spark, sample_dir, monkeypatch
):
    with pytest.raises(ConvergenceError):
        curve_shapes.cluster_curves(
            read_stored_cohorts(open_run(spark, sample_dir), ADSET), max_passes=1
        )
    with pytest.raises(ConvergenceError):
        task_fits._fit_nonnegative_effects(
            np.ones((9, 1)), np.vander(np.arange(9.0), 3), np.arange(9.0), sweeps=1
        )
    monkeypatch.setattr(propensity, "MAX_PASSES", 2)
    with pytest.raises(ConvergenceError):
        predictions.predict_invalid_purchases(spark, sample_dir)
