"""LTV reports: backtest accuracy, day-over-day changes, revenue coverage and the monthly cohort triangle."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    greatest,
    inline,
    lit,
    min_by,
    month,
    struct,
    trunc,
    unix_date,
    when,
    year,
)

from cohortflow.config import Studio
from cohortflow.functions.marketing import net_revenue_ticks
from cohortflow.functions.numbers import safe_divide, to_dollars, to_ticks, total
from cohortflow.operators.cohorts import (
    Cohorts,
    Grain,
    compute_all_cohort_sizes,
    horizon_column,
    in_scope,
    bucket_segments,
)
from cohortflow.operators.joins import match
from cohortflow.operators.ltv import compute_ltv_snapshots
from cohortflow.operators.ordered import forward_fill


def backtest(cohorts: Cohorts, projected_on: date) -> DataFrame:
    """Compare the projections as of ``projected_on`` with actual revenue, per app, model and horizon."""
    horizon_structs = [
        struct(
            lit(horizon).alias("horizon"), col(horizon_column(horizon)).alias("value")
        )
        for horizon in cohorts.studio.ltv.horizons
    ]
    snapshots = compute_ltv_snapshots(cohorts, [projected_on]).where(
        col("install_date") < projected_on
    )
    unpivoted = snapshots.select(
        "as_of", *cohorts.keys, "model", inline(array(*horizon_structs))
    )

    horizon_date = date_add("install_date", "horizon")
    is_projection = col("as_of") == projected_on
    value_ticks = to_ticks("value")
    cohort_errors = (
        unpivoted.where((horizon_date > projected_on) & (horizon_date <= cohorts.as_of))
        .groupBy(*cohorts.keys, "horizon")
        .agg(
            min_by("model", "as_of").alias("model"),
            F.max(when(is_projection, value_ticks)).alias("projected"),
            F.max(when(~is_projection, value_ticks)).alias("actual"),
        )
        .where(col("projected").isNotNull())
        .withColumn("abs_error", F.abs(col("projected") - col("actual")))
    )
    sums = (
        to_dollars(F.sum(name)).alias(name)
        for name in ("projected", "actual", "abs_error")
    )
    metrics = cohort_errors.groupBy("app", "model", "horizon").agg(
        count("*").alias("cohorts"), *sums
    )
    return metrics.withColumn("wape", safe_divide("abs_error", "actual"))


def with_previous_value(snapshots: DataFrame, grain: Grain, column: str) -> DataFrame:
    """Add ``previous_<column>``, the cohort's value in the previous day's snapshot, or null if there is none."""
    previous_day_window = (
        Window.partitionBy(*grain.keys).orderBy(unix_date("as_of")).rangeBetween(-1, -1)
    )
    return snapshots.withColumn(
        f"previous_{column}", F.max(column).over(previous_day_window)
    )


def compute_revenue_coverage(cohorts: Cohorts) -> DataFrame:
    """Aggregate all revenue rows by app, platform and LTV coverage status (``covered`` or the exclusion reason)."""
    exclusion_reason = when(~in_scope(cohorts), "out_of_scope").when(
        col("date") > cohorts.as_of, "future"
    )
    bucketed_revenue = bucket_segments(
        cohorts.revenue.withColumn("excluded", exclusion_reason), cohorts
    )
    cohort_revenue = bucketed_revenue.groupBy(*cohorts.keys, "excluded").agg(
        count("*").alias("row_count"), total(cohorts.net_revenue).alias("net")
    )
    cohort_size = col("installs")
    size_exclusion_reason = when(cohort_size.isNull(), "no_cohort").when(
        cohort_size < cohorts.grain.min_installs, "small_cohort"
    )
    status = coalesce("excluded", size_exclusion_reason, lit("covered"))
    return (
        match(cohort_revenue, compute_all_cohort_sizes(cohorts), cohorts.keys)
        .groupBy("app", "platform", status.alias("status"))
        .agg(
            F.sum("row_count").alias("row_count"),
            to_dollars(F.sum("net")).alias("net_revenue"),
        )
    )


def build_monthly_triangle(
    installs: DataFrame, revenue: DataFrame, as_of: date, studio: Studio
) -> DataFrame:
    """Compute net revenue per app, source, install month and months since install, filling in missing months."""
    keys = ("app", "source", "install_month")

    def with_install_month(df: DataFrame) -> DataFrame:
        return df.where(col("install_date") < as_of).withColumn(
            "install_month", trunc("install_date", "month")
        )

    install_rows = with_install_month(installs).select(
        *keys, lit(0).alias("months_since"), "installs"
    )
    revenue_rows = with_install_month(revenue.where(col("date") <= as_of)).select(
        *keys,
        greatest(_months_since_install(col("date")), lit(0)).alias("months_since"),
        net_revenue_ticks("revenue", "date", studio).alias("net"),
    )
    grouped_by_month = install_rows.unionByName(
        revenue_rows, allowMissingColumns=True
    ).groupBy(*keys, "months_since")
    cohort_window = Window.partitionBy(*keys)
    monthly_totals = grouped_by_month.agg(
        total("installs").alias("installs"), total("net").alias("net")
    ).withColumns(
        {
            "installs": F.sum("installs").over(cohort_window),
            "so_far": F.sum("net").over(cohort_window.orderBy("months_since")),
        }
    )
    filled = forward_fill(
        monthly_totals.where("installs > 0"),
        keys,
        "months_since",
        last=_months_since_install(lit(as_of)),
    )
    return filled.select(
        *keys,
        "months_since",
        "installs",
        when(col("is_step"), to_dollars("net")).otherwise(0.0).alias("net_revenue"),
        safe_divide(to_dollars("so_far"), "installs").alias("cum_arpu"),
    )


def _months_since_install(day: Column) -> Column:
    return (
        (year(day) - year("install_month")) * 12 + month(day) - month("install_month")
    )
