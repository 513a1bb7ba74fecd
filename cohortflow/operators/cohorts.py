"""Install cohort membership, sizes and revenue.

A cohort is the set of players who share an install date and the keys of a grain. Installs and revenue
are combined in a *ledger*, the union of both tables keyed by cohort. One aggregation of the ledger
yields a cohort's size and all of its revenue metrics. This takes a single shuffle with map-side
aggregation and avoids a join that a dominant campaign could skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    datediff,
    explode,
    greatest,
    lit,
    lower,
    when,
)

from cohortflow.config import Studio
from cohortflow.functions.marketing import ORGANIC, PAID, net_revenue_ticks
from cohortflow.functions.numbers import safe_divide, to_dollars, to_ticks, total
from cohortflow.operators.joins import match
from cohortflow.operators.ordered import forward_fill

WORLDWIDE = "ww"

# Revenue types used to value cohorts.
IN_APP_PURCHASES = "IAP"
AD_EARNINGS = "Ads"


@dataclass(frozen=True)
class Grain:
    """The grouping keys and filters that define a type of cohort.

    Every grain includes paid players. With ``separates_home_market``, it also includes the home
    country's organic players and excludes that country from the worldwide bucket.
    """

    cohort_type: str
    keys: tuple[str, ...]
    min_installs: int
    history_months: int | None = None
    separates_home_market: bool = False

    def covers(
        self, date_col: str, as_of: Column, earliest_as_of: Column | None = None
    ) -> Column:
        """Check whether ``date_col`` is a completed day in the lookback window of an as-of date or date range."""
        is_complete = col(date_col) < as_of
        if self.history_months is None:
            return is_complete
        start_date = add_months(
            as_of if earliest_as_of is None else earliest_as_of, -self.history_months
        )
        return is_complete & (col(date_col) >= start_date)


COUNTRY = Grain(
    "Country",
    ("app", "install_date", "platform", "source", "country"),
    min_installs=11,
    separates_home_market=True,
)
ADSET = Grain(
    "Adset",
    (*COUNTRY.keys, "acquire_source", "campaign", "adset"),
    min_installs=5,
    history_months=5,
)
ACQUIRE_SOURCE = Grain(
    "Acquire Source",
    ("app", "install_date", "platform", "country", "acquire_source"),
    min_installs=5,
    history_months=5,
)


@dataclass(frozen=True)
class Cohorts:
    """The installs and revenue tables and the settings for computing one grain's cohorts on ``as_of``."""

    installs: DataFrame
    revenue: DataFrame
    grain: Grain
    as_of: date
    studio: Studio
    rev_type: str = IN_APP_PURCHASES

    @property
    def keys(self) -> tuple[str, ...]:
        return self.grain.keys

    @property
    def net_revenue(self) -> Column:
        """Net revenue per row, in ticks. Promotions and store fees are deducted from purchases only."""
        return (
            net_revenue_ticks("revenue", "date", self.studio)
            if self.rev_type == IN_APP_PURCHASES
            else to_ticks("revenue")
        )


def has_tracked_source(cohorts: Cohorts) -> Column:
    """Check whether an install or revenue row has a source that the grain tracks, regardless of date."""
    is_tracked = col("source") == PAID
    if cohorts.grain.separates_home_market:
        is_tracked |= (col("source") == ORGANIC) & (
            lower("country") == cohorts.studio.home_country
        )
    return is_tracked


def in_scope(cohorts: Cohorts, prior_dates: Sequence[date] = ()) -> Column:
    """Check whether an install or revenue row belongs to the grain on the as-of date or any of ``prior_dates``."""
    earliest_as_of = min([cohorts.as_of, *prior_dates])
    return has_tracked_source(cohorts) & cohorts.grain.covers(
        "install_date", lit(cohorts.as_of), lit(earliest_as_of)
    )


def bucket_segments(df: DataFrame, cohorts: Cohorts) -> DataFrame:
    """Map worldwide campaigns to a single country code, and social channels to their parent network."""
    studio = cohorts.studio
    country = lower("country")
    is_worldwide = lower("campaign").contains(WORLDWIDE)
    if cohorts.grain.separates_home_market:
        is_worldwide &= country != studio.home_country
    channel = col("acquire_source")
    return df.withColumns(
        {
            "country": when(is_worldwide, WORLDWIDE).otherwise(country),
            "acquire_source": when(
                channel.isin(*studio.social.channels), studio.social.network
            ).otherwise(channel),
        }
    )


def get_cohort_rows(
    df: DataFrame, cohorts: Cohorts, prior_dates: Sequence[date] = ()
) -> DataFrame:
    """Filter to the rows in scope and normalize their cohort keys."""
    return bucket_segments(df.where(in_scope(cohorts, prior_dates)), cohorts)


def compute_all_cohort_sizes(cohorts: Cohorts) -> DataFrame:
    """Sum installs per cohort, with no minimum cohort size."""
    return (
        get_cohort_rows(cohorts.installs, cohorts)
        .groupBy(*cohorts.keys)
        .agg(total("installs").alias("installs"))
    )


def compute_cohort_sizes(cohorts: Cohorts) -> DataFrame:
    """Sum installs per cohort, keeping only cohorts large enough to project."""
    return compute_all_cohort_sizes(cohorts).where(
        col("installs") >= cohorts.grain.min_installs
    )


def compute_daily_revenue(cohorts: Cohorts) -> DataFrame:
    """Sum net revenue per cohort key and purchase date, with the install age on that date."""
    net_ticks = F.sum(cohorts.net_revenue)
    grouped_by_date = get_cohort_rows(cohorts.revenue, cohorts).groupBy(
        *cohorts.keys, "date"
    )
    return grouped_by_date.agg(
        datediff("date", "install_date").alias("install_age"),
        to_dollars(net_ticks).alias("revenue"),
    )


def join_sizes_with_daily_revenue(cohorts: Cohorts) -> DataFrame:
    """Left join cohort sizes to daily revenue, keeping cohorts without revenue and dropping unmatched revenue."""
    return match(
        compute_cohort_sizes(cohorts), compute_daily_revenue(cohorts), cohorts.keys
    )


def cross_join_dates(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Replicate each row once per distinct ``as_of`` date."""
    return df.withColumn("as_of", explode(array(*map(lit, sorted(set(dates))))))


def build_cohort_ledger(
    cohorts: Cohorts, prior_dates: Sequence[date] = ()
) -> DataFrame:
    """Union cohort ``installs`` and net ``revenue`` in ticks by ``install_age``, adding ``as_of`` and ``cohort_age``.

    Installs, and revenue dated before the install, are assigned age 0. Revenue dated after the as-of
    date is excluded. With ``prior_dates``, the tables are still read only once, and the ledger holds
    a point-in-time snapshot for each date.
    """
    keys = cohorts.keys
    age = greatest(datediff("date", "install_date"), lit(0))
    installs_df = get_cohort_rows(cohorts.installs, cohorts, prior_dates).select(
        *keys, lit(0).alias("install_age"), "installs"
    )
    revenue_df = get_cohort_rows(
        cohorts.revenue.where(col("date") <= cohorts.as_of), cohorts, prior_dates
    ).select(*keys, age.alias("install_age"), cohorts.net_revenue.alias("revenue"))
    ledger_df = installs_df.unionByName(revenue_df, allowMissingColumns=True)
    cohort_age = datediff("as_of", "install_date")
    if not prior_dates:
        return ledger_df.withColumn("as_of", lit(cohorts.as_of)).withColumn(
            "cohort_age", cohort_age
        )

    age_totals_df = ledger_df.groupBy(*keys, "install_age").agg(
        F.sum("installs").alias("installs"), F.sum("revenue").alias("revenue")
    )
    snapshots_df = cross_join_dates(
        age_totals_df, [*prior_dates, cohorts.as_of]
    ).withColumn("cohort_age", cohort_age)
    return snapshots_df.where(cohorts.grain.covers("install_date", col("as_of"))).where(
        "install_age <= cohort_age"
    )


def aggregate_cohort_totals(
    ledger_df: DataFrame, grain: Grain, *agg_exprs: Column
) -> DataFrame:
    """Aggregate a ledger to one row per as-of date and cohort, keeping only cohorts large enough to project."""
    totals_df = ledger_df.groupBy("as_of", *grain.keys, "cohort_age").agg(
        total("installs").alias("installs"), *agg_exprs
    )
    return totals_df.where(col("installs") >= grain.min_installs)


def sum_revenue_through(max_age: Column | int) -> Column:
    """Sum a ledger's net revenue up to and including ``max_age``."""
    return total(when(col("install_age") <= max_age, col("revenue")))


def horizon_column(horizon: int) -> str:
    return f"d{horizon}_rev"


def observed_horizons(
    cohorts: Cohorts, horizons: Sequence[int] | None = None
) -> DataFrame:
    """Compute each cohort's total revenue and its revenue through each horizon (null if not yet reached)."""
    horizon_cols = {
        horizon: horizon_column(horizon)
        for horizon in horizons or cohorts.studio.ltv.horizons
    }
    horizon_exprs = (
        when(
            col("cohort_age") >= horizon, to_dollars(sum_revenue_through(horizon))
        ).alias(name)
        for horizon, name in horizon_cols.items()
    )
    total_revenue = to_dollars(total("revenue")).alias("total_revenue")
    totals_df = aggregate_cohort_totals(
        build_cohort_ledger(cohorts), cohorts.grain, total_revenue, *horizon_exprs
    )
    return totals_df.select(
        *cohorts.keys, "installs", "cohort_age", "total_revenue", *horizon_cols.values()
    )


def cumulative_arpu(cohorts: Cohorts) -> DataFrame:
    """Compute each cohort's cumulative net revenue and revenue per install at every age from 0 to its current age."""
    keys = cohorts.keys
    grouped_by_age = build_cohort_ledger(cohorts).groupBy(
        *keys, "cohort_age", "install_age"
    )
    daily_df = grouped_by_age.agg(
        total("installs").alias("installs"), total("revenue").alias("revenue")
    )
    cohort_window = Window.partitionBy(*keys)
    cumulative_window = cohort_window.orderBy("install_age").rowsBetween(
        Window.unboundedPreceding, 0
    )
    cumulative_df = daily_df.withColumns(
        {
            "installs": F.sum("installs").over(cohort_window),
            "revenue": F.sum("revenue").over(cumulative_window),
        }
    )
    arpu_df = cumulative_df.where(
        col("installs") >= cohorts.grain.min_installs
    ).withColumns(
        {
            "cum_revenue": to_dollars("revenue"),
            "arpu": safe_divide(to_dollars("revenue"), "installs"),
        }
    )
    curves_df = forward_fill(arpu_df, keys, "install_age", last=col("cohort_age"))
    return curves_df.select(*keys, "install_age", "installs", "cum_revenue", "arpu")
