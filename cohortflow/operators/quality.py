"""Data quality checks for vendor feeds and warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    first,
    isnull,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from cohortflow.config import Studio
from cohortflow.functions.dates import DateRange, days_until_fetch, truncate_to_half_day
from cohortflow.functions.numbers import sum_money, coalesce_zero, safe_divide, total
from cohortflow.functions.parsing import read_date, read_money, read_wall_clock
from cohortflow.operators.joins import match
from cohortflow.operators.purchases import is_valid_purchase, purchase_price
from cohortflow.schemas import (
    INSTALL_RECORD,
    INSTALLS_KEY,
    PURCHASE_RECORD,
    REVENUE_KEY,
    SPENDING_KEY,
)


def assign_log_slices(log: DataFrame) -> DataFrame:
    """Return ``record_type``, ``ad_network`` and ``slice_start`` for each attribution log row with a valid timestamp."""
    slice_start = truncate_to_half_day(read_wall_clock(col("created")))
    sliced_log = log.select(
        "record_type",
        col("publisher_name").alias("ad_network"),
        slice_start.alias("slice_start"),
    )
    return sliced_log.where(col("slice_start").isNotNull())


def slice_coverage(log: DataFrame, date_range: DateRange, studio: Studio) -> DataFrame:
    """Count the rows in every requested half-day slice of the attribution log.

    The vendor silently truncates responses at its row cap, so both capped and empty slices are
    flagged as potentially incomplete.
    """
    record_types = [INSTALL_RECORD, PURCHASE_RECORD]
    networks = list(studio.attribution.networks)
    first_slice, last_slice = (
        lit(text).cast("timestamp_ntz")
        for text in (f"{date_range.first} 00:00", f"{date_range.last} 12:00")
    )
    expected_slices = (
        log.sparkSession.range(1)
        .select(explode(lit(record_types)).alias("record_type"))
        .withColumn("ad_network", explode(lit(networks)))
        .withColumn(
            "slice_start",
            explode(sequence(first_slice, last_slice, expr("INTERVAL 12 HOURS"))),
        )
    )
    # Valid timestamps sort lexicographically, so the date filter is pushed down to the scan, before parsing.
    filtered_log = log.where(
        col("record_type").isin(record_types)
        & col("publisher_name").isin(networks)
        & col("created").between(f"{date_range.first}T00", f"{date_range.last}T24")
    )
    slice_rows = (
        assign_log_slices(filtered_log)
        .withColumn("is_row", lit(True))
        .unionByName(expected_slices, allowMissingColumns=True)
    )
    row_count = count("is_row")
    status = (
        when(row_count == 0, "empty")
        .when(row_count >= studio.attribution.slice_row_cap, "capped")
        .otherwise("ok")
    )
    return slice_rows.groupBy(*expected_slices.columns).agg(
        row_count.alias("row_count"), status.alias("status")
    )


def audit_stored_tables(
    installs: DataFrame, revenue: DataFrame, spending: DataFrame, as_of: date
) -> DataFrame:
    """Count the stored rows that fail each check, scanning each table once."""
    revenue_checks = {
        "before_install": col("date") < col("install_date"),
        "future_date": col("date") > as_of,
        "no_price": isnull("amount_usd"),
        "wrong_product": ~col("revenue").eqNullSafe(
            col("amount_usd") * col("occurrences")
        ),
    }
    spending_checks = {
        "bad_spend": isnull("spend") | (col("spend") < 0),
        "no_segment": isnull("app") | isnull("platform"),
    }
    return (
        _count_violations(
            "installs", installs, {"no_installs": coalesce_zero("installs") < 1}
        )
        .union(_count_violations("revenue", revenue, revenue_checks, REVENUE_KEY))
        .union(_count_violations("spending", spending, spending_checks, SPENDING_KEY))
    )


def _count_violations(
    table_name: str,
    df: DataFrame,
    checks: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    check_names = list(checks)
    counts = df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        *(count_if(is_violation).alias(name) for name, is_violation in checks.items()),
    )
    if keys:
        check_names.append("repeated_key")
        counts_per_key = counts.withColumn("repeated_key", col("row_count") - 1)
        counts = counts_per_key.agg(
            *(total(name).alias(name) for name in ("row_count", *check_names))
        )
    unpivoted = counts.unpivot("row_count", check_names, "check_name", "violations")
    return unpivoted.select(
        lit(table_name).alias("table_name"), "check_name", "row_count", "violations"
    )


def find_withdrawn_installs(
    stored: DataFrame, fetched: DataFrame, date_range: DateRange
) -> DataFrame:
    """Find stored install rows in ``date_range`` missing from the run date's fetch, with their ``last_reported`` time.

    An upsert leaves these stale rows in place. They indicate either a failed request or installs that the
    vendor has reattributed to another segment and that are now double-counted.
    """
    in_range = date_range.covers("install_date")
    latest_fetches = (
        fetched.where(in_range)
        .groupBy(*INSTALLS_KEY)
        .agg(F.max("fetched_at").alias("last_reported"))
    )
    last_reported_date = col("last_reported").cast("date")
    return match(stored.where(in_range), latest_fetches, INSTALLS_KEY).where(
        last_reported_date.isNull() | (last_reported_date < date_range.last)
    )


def restatement_drift(insights: DataFrame) -> DataFrame:
    """Compare reported spend with its latest restated value, per ad account and days of reporting lag."""
    keys = ("account_id", "date", "ad_id", "country")
    dated_insights = insights.withColumn("date", read_date(col("date_start"))).where(
        col("date").isNotNull()
    )
    daily_spend = dated_insights.groupBy(
        *keys, days_until_fetch("date").alias("lag_days")
    ).agg(
        max_by(read_money(col("spend")), struct("fetched_at", "insight_id")).alias(
            "reported"
        )
    )
    latest_first_window = Window.partitionBy(*keys).orderBy(desc("lag_days"))
    spend_with_final = daily_spend.withColumn(
        "final", first("reported").over(latest_first_window)
    )
    totals_by_lag = spend_with_final.groupBy("account_id", "lag_days").agg(
        count("*").alias("figures"),
        count_if(~col("reported").eqNullSafe(col("final"))).alias("changed"),
        sum_money("reported").alias("spend"),
        sum_money("final").alias("final_spend"),
    )
    return totals_by_lag.withColumn("completeness", safe_divide("spend", "final_spend"))


def late_event_loss(events: DataFrame, as_of: date, studio: Studio) -> DataFrame:
    """Report each day's late-arriving events, and the events and revenue that arrived after the look-back window."""
    price = when(is_valid_purchase(as_of, studio), purchase_price(studio))
    delay_days = datediff(col("received_at").cast("date"), "day")
    deduplicated = events.select(
        "event_id",
        "app",
        "platform",
        "day",
        delay_days.alias("delay"),
        price.alias("price"),
    ).distinct()
    is_missed = col("delay") > studio.look_back_days
    return deduplicated.groupBy("app", "platform", "day").agg(
        count("*").alias("events"),
        count_if(col("delay").between(1, studio.look_back_days)).alias("late_events"),
        count_if(is_missed).alias("missed_events"),
        sum_money("price").alias("revenue"),
        sum_money(when(is_missed, col("price"))).alias("missed_revenue"),
    )
