"""Per-cohort aggregates for projecting lifetime value without rescanning the install and revenue rows.

Each row holds the measures for a cohort of one ``cohort_type`` at one ``install_age``: ``installs``, revenue in
``ticks`` and the revenue row count in ``purchases``. Sums are exact and independent of the as-of date, so incremental
changes can be added and subtracted in any order. The benchmark population is stored as an additional cohort type.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    datediff,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from cohortflow.config import LtvConfig, Studio
from cohortflow.functions.numbers import TICKS_PER_DOLLAR, total
from cohortflow.operators import benchmark
from cohortflow.operators.cohorts import (
    ADSET,
    Cohorts,
    Grain,
    has_tracked_source,
    bucket_segments,
)
from cohortflow.schemas import LONG, DATE, INT, STRING, make_struct

BENCHMARK_COHORT_TYPE = "Benchmark"

_TICKS_TYPE = DecimalType(28, 0)
_KEY_TYPES = {
    "cohort_type": STRING,
    **{key: DATE if key == "install_date" else STRING for key in ADSET.keys},
}
_MEASURE_TYPES = {"installs": LONG, "ticks": _TICKS_TYPE, "purchases": LONG}
COHORT_KEY = tuple(_KEY_TYPES)
SUMS_SCHEMA = make_struct(**_KEY_TYPES, install_age=INT, **_MEASURE_TYPES)


def compute_cohort_sums(
    cohorts: Cohorts, grains: Sequence[Grain], *extra_keys: str
) -> DataFrame:
    """Compute the cohort sums needed on or after the as-of date, additionally grouped by ``extra_keys``."""
    ltv_config = cohorts.studio.ltv
    days_since_install = datediff("date", "install_date")
    gross_ticks = (col("revenue") * TICKS_PER_DOLLAR).cast(_TICKS_TYPE)
    revenue_df = cohorts.revenue.withColumns(
        {"days": days_since_install, "net": cohorts.net_revenue, "gross": gross_ticks}
    )
    # Casting double to decimal goes through a string. Exactly representable integers can go through bigint instead.
    fast_cast = when(F.abs("net") < 2**53, col("net").cast("bigint").cast(_TICKS_TYPE))
    revenue_df = revenue_df.withColumn(
        "net", fast_cast.otherwise(col("net").cast(_TICKS_TYPE))
    )
    combined_df = cohorts.installs.withColumn("days", lit(0)).unionByName(
        revenue_df, allowMissingColumns=True
    )

    def select_measures(
        df: DataFrame, cohort_type: str, keys: Sequence[str], ticks_col: str
    ) -> DataFrame:
        age = greatest("days", lit(0)).alias("install_age")
        measures = (
            "installs",
            col(ticks_col).alias("ticks"),
            isnotnull("date").cast("int").alias("purchases"),
        )
        return df.select(
            *extra_keys, lit(cohort_type).alias("cohort_type"), *keys, age, *measures
        )

    cohort_dfs = [
        select_measures(
            combined_df.where(benchmark.is_benchmark_segment(ltv_config)).where(
                "days >= 0"
            ),
            BENCHMARK_COHORT_TYPE,
            ["install_date"],
            "gross",
        )
    ]
    for grain in grains:
        grain_cohorts = replace(cohorts, grain=grain)
        bucketed_df = bucket_segments(
            combined_df.where(has_tracked_source(grain_cohorts)), grain_cohorts
        )
        cohort_dfs.append(
            select_measures(bucketed_df, grain.cohort_type, grain.keys, "net")
        )
    schema = make_struct(
        **{
            field.name: field.dataType
            for field in (*combined_df.select(*extra_keys).schema, *SUMS_SCHEMA)
        }
    )
    all_cohorts_df = reduce(
        DataFrame.union, (cohort_df.to(schema) for cohort_df in cohort_dfs)
    )
    return _aggregate_sums(
        all_cohorts_df.where(_is_needed(grains, cohorts.as_of, ltv_config)), *extra_keys
    )


def negate_sums(sums_df: DataFrame) -> DataFrame:
    return sums_df.withColumns({name: -col(name) for name in _MEASURE_TYPES})


def compact_sums(
    sums_df: DataFrame, grains: Sequence[Grain], as_of: date, ltv_config: LtvConfig
) -> DataFrame:
    """Re-aggregate the sums, keeping only the detail needed on or after ``as_of``.

    A cohort past the last horizon is never projected again, so its ages are rolled up to one row per horizon.
    """
    age = col("install_age")
    cohort_age = datediff(lit(as_of), "install_date")
    max_horizon = max(ltv_config.horizons)
    next_horizon = coalesce(
        *(when(age <= horizon, horizon) for horizon in sorted(ltv_config.horizons)),
        lit(max_horizon + 1),
    )
    compacted_age = when(
        (cohort_age >= max_horizon)
        & (age <= cohort_age)
        & (col("cohort_type") != BENCHMARK_COHORT_TYPE),
        next_horizon,
    )
    retained_df = sums_df.where(_is_needed(grains, as_of, ltv_config)).withColumn(
        "install_age", compacted_age.otherwise(age)
    )
    return _aggregate_sums(retained_df).where("installs != 0 OR purchases != 0")


def sums_to_ledger(sums_df: DataFrame, grain: Grain, as_of: date) -> DataFrame:
    """Convert a grain's sums to the output format of :func:`~cohortflow.operators.cohorts.build_cohort_ledger`."""
    grain_sums_df = sums_df.where(
        (col("cohort_type") == grain.cohort_type)
        & grain.covers("install_date", lit(as_of))
    )
    entries_df = grain_sums_df.select(
        *grain.keys,
        "install_age",
        "installs",
        col("ticks").cast("double").alias("revenue"),
    )
    ledger_df = entries_df.withColumn("as_of", lit(as_of)).withColumn(
        "cohort_age", datediff("as_of", "install_date")
    )
    return ledger_df.where("install_age <= cohort_age")


def sums_to_benchmark(sums_df: DataFrame, as_of: date, studio: Studio) -> DataFrame:
    """Build the benchmark curve for ``as_of`` from the cohort sums."""
    ltv_config = studio.ltv
    cohort_age = datediff("as_of", "install_date")
    benchmark_df = sums_df.where(
        col("cohort_type") == BENCHMARK_COHORT_TYPE
    ).withColumn("as_of", lit(as_of))
    benchmark_df = benchmark_df.where(
        cohort_age.between(ltv_config.benchmark_youngest, ltv_config.benchmark_oldest)
    )
    sizes_df = benchmark_df.groupBy("as_of").agg(total("installs").alias("installs"))
    gross_revenue = (F.sum("ticks") / TICKS_PER_DOLLAR).cast(DecimalType(28, 6))
    grouped_by_age = benchmark_df.where(col("install_age") <= cohort_age).groupBy(
        "as_of", "install_age"
    )
    revenue_df = grouped_by_age.agg(
        (gross_revenue * studio.developer_share).alias("revenue"),
        F.sum("purchases").alias("purchases"),
    )
    return benchmark.build_curve_from_aggregates(
        sizes_df,
        revenue_df.where("purchases > 0").drop("purchases"),
        [as_of],
        ltv_config,
    )


def diff_cohorts(
    previous_df: DataFrame, current_df: DataFrame, previous_cols: Sequence[str]
) -> DataFrame:
    """Compare two cohort revenue tables, labelling each cohort ``added``, ``dropped``, ``changed`` or ``same``.

    Only installs and observed revenue are compared, since projections change nightly. The output has the current
    metrics followed by the previous values of ``previous_cols``. Cohort keys are unique, so the join has no hot key.
    """
    metric_cols = [
        name for name in current_df.columns if name not in (*COHORT_KEY, "rev_type")
    ]
    previous_metrics = [col(name).alias(f"previous_{name}") for name in previous_cols]
    join_key = struct(*COHORT_KEY).alias("cohort")
    joined_df = current_df.select(join_key, *metric_cols).join(
        previous_df.select(join_key, *previous_metrics), "cohort", "full"
    )
    status = when(isnull("previous_installs"), "added").when(
        isnull("installs"), "dropped"
    )
    has_changed = expr(
        "installs != previous_installs OR total_revenue != previous_total_revenue"
    )
    status = status.when(has_changed, "changed").otherwise("same")
    return joined_df.select("cohort.*", status.alias("status"), "*").drop("cohort")


def _is_needed(grains: Sequence[Grain], as_of: date, ltv_config: LtvConfig) -> Column:
    cohort_type = col("cohort_type")
    install_date = col("install_date")
    conditions = [
        (cohort_type == BENCHMARK_COHORT_TYPE)
        & (install_date >= as_of - timedelta(ltv_config.benchmark_oldest))
    ]
    for grain in grains:
        months = grain.history_months
        is_recent = (
            install_date >= add_months(lit(as_of), -months)
            if months
            else install_date.isNotNull()
        )
        conditions.append((cohort_type == grain.cohort_type) & is_recent)
    return reduce(or_, conditions)


def _aggregate_sums(sums_df: DataFrame, *extra_keys: str) -> DataFrame:
    agg_exprs = (
        total(name).cast(data_type).alias(name)
        for name, data_type in _MEASURE_TYPES.items()
    )
    return sums_df.groupBy(*extra_keys, *COHORT_KEY, "install_age").agg(*agg_exprs)
