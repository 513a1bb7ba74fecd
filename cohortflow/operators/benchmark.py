"""Build the benchmark curve of pooled revenue per install by age, used to scale immature cohorts.

Every window is partitioned by as-of date, so each partition is one curve with a fixed number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, least, lit, lower, when

from cohortflow.config import LtvConfig, Studio
from cohortflow.functions.dates import DateRange
from cohortflow.functions.log_fit import LogFit
from cohortflow.functions.numbers import coalesce_zero, safe_divide, total
from cohortflow.operators.cohorts import cross_join_dates


def is_benchmark_segment(config: LtvConfig) -> Column:
    """Return whether a row's platform and country match the benchmark segment."""
    return (col("platform") == config.benchmark_platform) & lower("country").isin(
        *config.benchmark_countries
    )


def _filter_benchmark_population(
    df: DataFrame, dates: Sequence[date], config: LtvConfig
) -> DataFrame:
    min_age = config.benchmark_youngest
    max_age = config.benchmark_oldest
    install_range = DateRange(
        min(dates) - timedelta(max_age), max(dates) - timedelta(min_age)
    )
    population = df.where(
        install_range.covers("install_date") & is_benchmark_segment(config)
    )
    return cross_join_dates(population, dates).where(
        datediff("as_of", "install_date").between(min_age, max_age)
    )


def aggregate_revenue_by_age(
    revenue: DataFrame, dates: Sequence[date], studio: Studio
) -> DataFrame:
    """Sum the benchmark population's revenue by age, net of store fees. Ages without revenue rows are omitted.

    No promotion discount is applied, because the curve is meant to describe ordinary days.
    """
    benchmark_revenue = _filter_benchmark_population(revenue, dates, studio.ltv).where(
        "date BETWEEN install_date AND as_of"
    )
    by_age = benchmark_revenue.groupBy(
        "as_of", datediff("date", "install_date").alias("install_age")
    )
    return by_age.agg((total("revenue") * studio.developer_share).alias("revenue"))


def build_benchmark_inputs(
    installs: DataFrame, revenue: DataFrame, dates: Sequence[date], studio: Studio
) -> DataFrame:
    """Return revenue at every age of the curve, with the population's total installs and ``last_observed`` age."""
    return _densify_ages(
        _sizes(installs, dates, studio.ltv),
        aggregate_revenue_by_age(revenue, dates, studio),
        dates,
        studio.ltv,
    )


def _sizes(installs: DataFrame, dates: Sequence[date], config: LtvConfig) -> DataFrame:
    return (
        _filter_benchmark_population(installs, dates, config)
        .groupBy("as_of")
        .agg(total("installs").alias("installs"))
    )


def _densify_ages(
    install_totals: DataFrame,
    revenue_by_age: DataFrame,
    dates: Sequence[date],
    config: LtvConfig,
) -> DataFrame:
    age_spine = install_totals.sparkSession.range(
        0, config.benchmark_length, numPartitions=1
    )
    combined = revenue_by_age.unionByName(
        install_totals.withColumn("install_age", lit(0)), allowMissingColumns=True
    ).unionByName(
        cross_join_dates(age_spine.selectExpr("int(id) AS install_age"), dates),
        allowMissingColumns=True,
    )
    by_age = combined.repartition("as_of").groupBy("as_of", "install_age")
    curve_window = Window.partitionBy("as_of")
    last_revenue_age = F.max(
        when(isnotnull("revenue"), col("install_age")).otherwise(-1)
    ).over(curve_window)
    return by_age.agg(
        F.sum("installs").alias("installs"), F.sum("revenue").alias("revenue")
    ).select(
        "as_of",
        "install_age",
        coalesce_zero(F.sum("installs").over(curve_window)).alias("installs"),
        coalesce_zero("revenue").alias("revenue"),
        least(last_revenue_age, lit(config.mature_age - 1)).alias("last_observed"),
    )


def build_benchmark_curve(
    installs: DataFrame, revenue: DataFrame, dates: Sequence[date], studio: Studio
) -> DataFrame:
    """Compute cumulative ``arpu`` by age for each ``as_of`` date.

    Ages beyond the observed data are extrapolated with the log fit and flagged as ``projected``.
    """
    return build_curve_from_aggregates(
        _sizes(installs, dates, studio.ltv),
        aggregate_revenue_by_age(revenue, dates, studio),
        dates,
        studio.ltv,
    )


def build_curve_from_aggregates(
    install_totals: DataFrame,
    revenue_by_age: DataFrame,
    dates: Sequence[date],
    config: LtvConfig,
) -> DataFrame:
    """Build the curve from total ``installs`` per ``as_of`` date and the output of :func:`aggregate_revenue_by_age`."""
    age = col("install_age")
    last_observed = col("last_observed")
    curve_window = Window.partitionBy("as_of")
    fit = LogFit(config.mature_age, config.weight_exponent)
    sum_wv, sum_wuv = (
        F.sum(term).over(curve_window)
        for term in fit.step_terms(age, col("revenue"), last_observed)
    )
    cumulative_revenue = F.sum(when(age <= last_observed, col("revenue"))).over(
        curve_window.orderBy(age)
    )
    fit_inputs = _densify_ages(
        install_totals, revenue_by_age, dates, config
    ).withColumns({"sum_wv": sum_wv, "sum_wuv": sum_wuv, "earned": cumulative_revenue})
    projected_revenue = fit.solve(
        col("sum_wv"), col("sum_wuv"), col("earned"), last_observed
    ).at(age)
    return fit_inputs.select(
        "as_of",
        "install_age",
        "installs",
        col("revenue").cast("double"),
        safe_divide(
            when(age <= last_observed, col("earned")).otherwise(projected_revenue),
            "installs",
        ).alias("arpu"),
        (age > last_observed).alias("projected"),
    )
