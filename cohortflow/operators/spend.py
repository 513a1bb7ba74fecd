"""Reports on the spending table.

Window functions run over daily aggregates, so even the largest campaign has at most one row per calendar day.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count_distinct,
    desc,
    get,
    grouping_id,
    row_number,
    shiftright,
    size,
    sort_array,
    trunc,
    unix_date,
    when,
)

from cohortflow.config import PLATFORMS, Studio
from cohortflow.functions.marketing import USER_ACQUISITION
from cohortflow.functions.numbers import (
    sum_money,
    safe_divide,
    to_rounded_dollars,
    to_ticks,
    total,
)
from cohortflow.schemas import MONEY

ROLLUP_LEVELS = ("app", "platform", "acquire_source", "campaign")


def filter_acquisition_spend(spend_df: DataFrame) -> DataFrame:
    """Keep user acquisition rows, excluding remarketing and brand advertising."""
    return spend_df.where(col("marketing_type") == USER_ACQUISITION)


def sum_spend_and_installs(spend_df: DataFrame, *key_cols: str) -> DataFrame:
    return spend_df.groupBy(*key_cols).agg(
        sum_money("spend").alias("spend"), total("installs").alias("installs")
    )


def spend_cpi_report(spend_df: DataFrame, studio: Studio) -> DataFrame:
    """Pivot spend and cost per install (CPI) by app and platform, with one row per date."""
    report_config = studio.report
    filtered_df = spend_df.where(
        (col("date") >= report_config.first_day)
        & (col("marketing_type") != report_config.excluded_marketing_type)
    )
    spend_ticks = to_ticks("spend")
    segments_df = sum_spend_and_installs(
        filtered_df, "date", "app", "platform"
    ).withColumns(
        {
            "spend": to_rounded_dollars(spend_ticks, 2),
            "cpi": to_rounded_dollars(safe_divide(spend_ticks, "installs"), 2),
        }
    )
    pivot_exprs = [
        agg_func(
            when((col("app") == app) & (col("platform") == platform), col(metric))
        ).alias(re.sub(r"\W+", "_", f"{app} {platform} {metric}".lower()))
        for app in studio.app_names
        for metric, agg_func in (("spend", total), ("cpi", F.max))
        for platform in PLATFORMS
    ]
    return segments_df.groupBy("date").agg(*pivot_exprs)


def spend_rollup(spend_df: DataFrame) -> DataFrame:
    """Roll up monthly totals and rates at every ``level``, from grand total (0) to campaign (4)."""
    agg_exprs = [sum_money("spend").alias("spend")]
    agg_exprs += [
        total(name).alias(name) for name in ("installs", "clicks", "impressions")
    ]
    # Pre-aggregate by campaign so the five grouping sets expand campaign totals instead of raw rows.
    campaigns_df = spend_df.groupBy(
        trunc("date", "month").alias("month"), *ROLLUP_LEVELS
    ).agg(*agg_exprs)
    grouping_sets = [
        ("month", *ROLLUP_LEVELS[:depth]) for depth in range(len(ROLLUP_LEVELS) + 1)
    ]
    level = (len(ROLLUP_LEVELS) - bit_count(grouping_id())).alias("level")
    return (
        campaigns_df.groupingSets(grouping_sets, "month", *ROLLUP_LEVELS)
        .agg(level, *agg_exprs)
        .select(
            "month",
            "level",
            *ROLLUP_LEVELS,
            "spend",
            "installs",
            "clicks",
            "impressions",
            safe_divide("spend", "installs").alias("cpi"),
            safe_divide("clicks", "impressions").alias("ctr"),
            safe_divide(1000 * col("spend"), "impressions").alias("cpm"),
        )
    )


def _daily_campaign_totals(spend_df: DataFrame) -> DataFrame:
    return sum_spend_and_installs(
        spend_df.where(col("campaign_id").isNotNull()), "campaign_id", "date"
    )


def _campaign_date_window() -> WindowSpec:
    return Window.partitionBy("campaign_id").orderBy(unix_date("date"))


def rolling_cpi(spend_df: DataFrame) -> DataFrame:
    """Compute rolling 7-day spend, installs and CPI, plus cumulative spend, per campaign and date."""
    window_7d = _campaign_date_window().rangeBetween(-6, 0)
    spend_7d = F.sum("spend").over(window_7d)
    installs_7d = F.sum("installs").over(window_7d)
    return _daily_campaign_totals(spend_df).withColumns(
        {
            "spend_7d": spend_7d.cast(MONEY),
            "installs_7d": installs_7d,
            "cpi_7d": safe_divide(spend_7d, installs_7d),
            "spend_to_date": F.sum("spend").over(_campaign_date_window()).cast(MONEY),
        }
    )


def detect_spend_anomalies(
    spend_df: DataFrame,
    lookback_days: int = 14,
    min_history_days: int = 5,
    factor: int = 3,
) -> DataFrame:
    """Return the days on which a campaign's spend exceeded ``factor`` times its median over the lookback window."""
    recent_spend = collect_list("spend").over(
        _campaign_date_window().rangeBetween(-lookback_days, -1)
    )
    daily_df = _daily_campaign_totals(spend_df).withColumn(
        "history", sort_array(recent_spend)
    )
    history_days = size("history")
    median = (
        get("history", shiftright(history_days - 1, 1))
        + get("history", shiftright(history_days, 1))
    ) / 2
    return daily_df.where(
        (history_days >= min_history_days)
        & (median > 0)
        & (col("spend") > factor * median)
    ).select(
        "campaign_id",
        "date",
        "spend",
        history_days.alias("history_days"),
        median.cast("double").alias("usual_spend"),
        safe_divide("spend", median).alias("ratio"),
    )


def top_creatives(
    spend_df: DataFrame, top_k: int = 10, min_installs: int = 50
) -> DataFrame:
    """Return the ``top_k`` creatives with the lowest CPI per app, platform and audience gender."""
    audience_cols = ("app", "platform", "gender")
    creative_cols = ("title", "ad_copy")
    creatives_df = (
        filter_acquisition_spend(spend_df)
        .dropna(subset=[*audience_cols, *creative_cols])
        .groupBy(*audience_cols, *creative_cols)
        .agg(
            count_distinct("ad_id").alias("ads"),
            sum_money("spend").alias("spend"),
            total("installs").alias("installs"),
        )
        .where((col("installs") >= min_installs) & (col("spend") > 0))
    )
    # Divide integer ticks so that equal CPIs tie exactly.
    cpi_ticks = safe_divide(to_ticks("spend"), "installs")
    position = row_number().over(
        Window.partitionBy(*audience_cols).orderBy(
            cpi_ticks, desc("installs"), *creative_cols
        )
    )
    ranked_df = creatives_df.select(
        *audience_cols,
        position.alias("position"),
        *creative_cols,
        "ads",
        "spend",
        "installs",
    )
    # Spark also pushes this limit below the window's shuffle, so no task receives all of an audience's rows.
    return ranked_df.where(col("position") <= top_k).withColumn(
        "cpi", safe_divide("spend", "installs")
    )
