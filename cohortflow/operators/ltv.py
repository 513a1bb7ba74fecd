"""Lifetime value (LTV): each cohort's net revenue at fixed horizons, observed if reached and projected otherwise.

Let C[k] be a cohort's cumulative net revenue through age k, T its current age and G the benchmark curve.
The projection for a horizon N > T is

* ``C[T] * G[N] / G[T-1]`` for a young cohort, or ``C[T-1] * G[N] / G[T]`` when G[T-1] is 0;
* ``a * ln(N) + b`` for a mature cohort, fitted to its own curve with later ages weighted more heavily.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    lag,
    last_day,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform_values,
    try_divide,
    when,
)

from cohortflow.config import LtvConfig
from cohortflow.functions.log_fit import LogCurve, LogFit
from cohortflow.functions.numbers import (
    safe_divide,
    to_dollars,
    to_rounded_dollars,
    total,
)
from cohortflow.operators.benchmark import build_benchmark_curve
from cohortflow.operators.cohorts import (
    Cohorts,
    Grain,
    aggregate_cohort_totals,
    horizon_column,
    build_cohort_ledger,
    sum_revenue_through,
)

YOUNG = "young"
MATURE = "mature"
HORIZON_DECIMALS = 3


def get_value_columns(ltv_config: LtvConfig) -> list[str]:
    return ["total_revenue", *map(horizon_column, ltv_config.horizons)]


def compute_cohort_ltv(
    cohorts: Cohorts, benchmark: DataFrame | None = None
) -> DataFrame:
    """Return one row per cohort with its revenue to date and at each horizon.

    Pass ``benchmark`` to reuse one curve across grains; by default it is built from the cohorts' tables.
    """
    return compute_ltv_snapshots(cohorts, benchmark=benchmark).select(
        *cohorts.keys,
        "installs",
        lit(cohorts.grain.cohort_type).alias("cohort_type"),
        lit(cohorts.rev_type).alias("rev_type"),
        *get_value_columns(cohorts.studio.ltv),
    )


def compute_ltv_from_ledger(
    ledger: DataFrame, grain: Grain, benchmark: DataFrame, ltv_config: LtvConfig
) -> DataFrame:
    """Compute each cohort's installs, revenue to date and LTV at each horizon from a pre-aggregated ledger."""
    totals = _with_projection_inputs(
        ledger, grain, benchmark, ltv_config, ltv_config.horizons
    )
    revenue_to_date = to_dollars("total_revenue").alias("total_revenue")
    return totals.select(
        *grain.keys, "installs", revenue_to_date, *_build_horizon_columns(ltv_config)
    )


def compute_ltv_snapshots(
    cohorts: Cohorts,
    earlier_dates: Sequence[date] = (),
    benchmark: DataFrame | None = None,
) -> DataFrame:
    """Compute LTV snapshots for the as-of date and for each of ``earlier_dates``."""
    ltv_config = cohorts.studio.ltv
    return _build_projection_inputs(
        cohorts, ltv_config.horizons, earlier_dates, benchmark
    ).select(
        "as_of",
        *cohorts.keys,
        "installs",
        "cohort_age",
        when(col("cohort_age") < ltv_config.mature_age, YOUNG)
        .otherwise(MATURE)
        .alias("model"),
        to_dollars("total_revenue").alias("total_revenue"),
        *_build_horizon_columns(ltv_config),
    )


def compute_ltv_by_model(cohorts: Cohorts, model: str) -> DataFrame:
    """Compute LTV for only the ``young`` or only the ``mature`` cohorts, pruning the scan by install date."""
    is_young = col("install_date") > cohorts.as_of - timedelta(
        cohorts.studio.ltv.mature_age
    )
    model_filter = is_young if model == YOUNG else ~is_young
    benchmark = build_benchmark_curve(
        cohorts.installs, cohorts.revenue, [cohorts.as_of], cohorts.studio
    )
    filtered_cohorts = replace(
        cohorts,
        installs=cohorts.installs.where(model_filter),
        revenue=cohorts.revenue.where(model_filter),
    )
    return compute_ltv_snapshots(
        filtered_cohorts, benchmark=benchmark.where(lit(model == YOUNG))
    ).drop("as_of", "model")


def forecast_monthly_revenue(cohorts: Cohorts) -> DataFrame:
    """Forecast the incremental net revenue of existing cohorts per calendar month, up to the last horizon.

    Cohorts are aggregated across install dates. A cohort that cannot be projected is counted as
    ``unprojected`` and contributes no revenue.
    """
    ltv_config = cohorts.studio.ltv
    cohort_age = col("cohort_age")
    last_horizon = max(ltv_config.horizons)
    is_open = col("install_date") > cohorts.as_of - timedelta(last_horizon)
    open_cohorts = _build_projection_inputs(cohorts, range(last_horizon + 1)).where(
        is_open
    )

    def cumulative_revenue_at(day: Column) -> Column:
        target_age = least(datediff(day, "install_date"), lit(last_horizon))
        return when(target_age <= cohort_age, col("total_revenue")).otherwise(
            _project_revenue(target_age, ltv_config)
        )

    first_month, last_month = (
        day.replace(day=1)
        for day in (cohorts.as_of, cohorts.as_of + timedelta(last_horizon - 1))
    )
    months = explode(
        sequence(lit(first_month), lit(last_month), expr("INTERVAL 1 MONTH"))
    )
    monthly_revenue = cumulative_revenue_at(last_day("month")) - cumulative_revenue_at(
        date_sub("month", 1)
    )
    is_projected = _project_revenue(lit(last_horizon), ltv_config).isNotNull()
    segment_keys = [key for key in cohorts.keys if key != "install_date"]
    return (
        open_cohorts.withColumn("month", months)
        .groupBy(*segment_keys, "month")
        .agg(
            count("*").alias("cohorts"),
            count_if(~is_projected).alias("unprojected"),
            to_rounded_dollars(
                total(when(is_projected, monthly_revenue)), HORIZON_DECIMALS
            ).alias("revenue"),
        )
    )


def _build_projection_inputs(
    cohorts: Cohorts,
    ages: Sequence[int],
    earlier_dates: Sequence[date] = (),
    benchmark: DataFrame | None = None,
) -> DataFrame:
    """Build each cohort's observed horizon values and the inputs :func:`_project_revenue` needs for ``ages``."""
    if benchmark is None:
        benchmark = build_benchmark_curve(
            cohorts.installs,
            cohorts.revenue,
            [*earlier_dates, cohorts.as_of],
            cohorts.studio,
        )
    return _with_projection_inputs(
        build_cohort_ledger(cohorts, earlier_dates),
        cohorts.grain,
        benchmark,
        cohorts.studio.ltv,
        ages,
    )


def _with_projection_inputs(
    ledger: DataFrame,
    grain: Grain,
    benchmark: DataFrame,
    ltv_config: LtvConfig,
    ages: Sequence[int],
) -> DataFrame:
    observed_sums = [
        sum_revenue_through(horizon).alias(horizon_column(horizon))
        for horizon in ltv_config.horizons
    ]
    revenue_through_yesterday = sum_revenue_through(col("cohort_age") - 1).alias(
        "until_yesterday"
    )
    fitted = _aggregate_with_log_fit(
        ledger, grain, ltv_config, max(ages), revenue_through_yesterday, *observed_sums
    )
    # Safe to broadcast: one row per as-of date and young cohort age, regardless of input size.
    return fitted.join(
        broadcast(_compute_benchmark_growth(benchmark, ltv_config, ages)),
        ["as_of", "cohort_age"],
        "left",
    )


def compute_log_curve_coefficients(cohorts: Cohorts) -> DataFrame:
    """Fit a log curve to revenue per install for every mature cohort, including those past the last horizon."""
    ltv_config = cohorts.studio.ltv
    first_install_date = (
        cohorts.installs.agg(F.min("install_date")).first()[0] or cohorts.as_of
    )
    mature_ledger = build_cohort_ledger(cohorts).where(
        col("cohort_age") >= ltv_config.mature_age
    )
    curve = _cohort_log_curve()
    return _aggregate_with_log_fit(
        mature_ledger,
        cohorts.grain,
        ltv_config,
        (cohorts.as_of - first_install_date).days,
    ).select(
        *cohorts.keys,
        curve.points.alias("points"),
        F.round(safe_divide(to_dollars(curve.slope), "installs"), 6).alias("slope"),
        safe_divide(to_dollars(curve.intercept), "installs").alias("intercept"),
    )


def _aggregate_with_log_fit(
    ledger: DataFrame,
    grain: Grain,
    ltv_config: LtvConfig,
    max_age: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute cohort totals and the log fit of each mature cohort aged up to ``max_age`` in a single aggregation."""
    fit = LogFit(max_age, ltv_config.weight_exponent)
    last_age = when(
        col("cohort_age").between(ltv_config.mature_age, max_age), col("cohort_age")
    )
    wv, wuv = fit.step_terms(col("install_age"), col("revenue"), last_age)
    sums = (
        total("revenue").alias("total_revenue"),
        total(wv).alias("wv"),
        total(wuv).alias("wuv"),
    )
    totals = aggregate_cohort_totals(ledger, grain, *sums, *extra_aggs)
    curve = fit.solve(col("wv"), col("wuv"), col("total_revenue"), last_age)
    return totals.withColumns({"fit_slope": curve.slope, "fit_end": curve.end})


def _cohort_log_curve() -> LogCurve:
    return LogCurve(col("fit_slope"), col("fit_end"), col("cohort_age") + 1)


def _compute_benchmark_growth(
    benchmark: DataFrame, ltv_config: LtvConfig, ages: Sequence[int]
) -> DataFrame:
    """Compute the benchmark's growth factor from each young ``cohort_age`` to each of ``ages``."""
    age_window = Window.partitionBy("as_of").orderBy("install_age")
    full_curve_window = age_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_entry = when(col("install_age").isin(*ages), struct("install_age", "arpu"))
    points = benchmark.withColumns(
        {
            "yesterday": lag("arpu").over(age_window),
            "targets": map_from_entries(
                collect_list(target_entry).over(full_curve_window)
            ),
        }
    )
    is_previous_arpu_zero = col("yesterday") == 0
    base_arpu = when(is_previous_arpu_zero, col("arpu")).otherwise(col("yesterday"))
    return points.where(col("install_age") < ltv_config.mature_age).select(
        "as_of",
        col("install_age").alias("cohort_age"),
        is_previous_arpu_zero.alias("starts_today"),
        transform_values(
            "targets", lambda _, target_arpu: try_divide(target_arpu, base_arpu)
        ).alias("growth"),
    )


def _project_by_benchmark(age: Column) -> Column:
    base_revenue = when(col("starts_today"), col("until_yesterday")).otherwise(
        col("total_revenue")
    )
    return base_revenue * col("growth")[age]


def _project_revenue(age: Column, ltv_config: LtvConfig) -> Column:
    """Project a cohort's cumulative revenue, in ticks, at a future age."""
    return when(
        col("cohort_age") < ltv_config.mature_age, _project_by_benchmark(age)
    ).otherwise(_cohort_log_curve().at(age))


def _build_horizon_columns(ltv_config: LtvConfig) -> list[Column]:
    columns = []
    for horizon in ltv_config.horizons:
        name = horizon_column(horizon)
        age = lit(horizon)
        projected = (
            _project_revenue(age, ltv_config)
            if horizon > ltv_config.mature_age
            else _project_by_benchmark(age)
        )
        ticks = when(col("cohort_age") >= age, col(name)).otherwise(projected)
        columns.append(to_rounded_dollars(ticks, HORIZON_DECIMALS).alias(name))
    return columns
