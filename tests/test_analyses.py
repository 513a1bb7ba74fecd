"""Tests for analysis edge cases that the sample tables may not cover."""

from datetime import date

from cohortflow import schemas
from cohortflow.functions.dates import DateRange
from cohortflow.operators import (
    ad_earnings,
    devices,
    purchases,
    quality,
    returns,
    spend,
)
from cohortflow.operators.cohorts import ADSET, Cohorts
from tests.support import TODAY, days_ago, make_df, values


def test_purchase_rejection_reason_is_first_failed_rule(spark, studio):
    receipt = {"a:Transaction ID": "T1"}
    cases = [
        ("valid", {}),
        (
            "valid",
            {
                "platform": "iOS",
                "jailbroken": "No",
                "attributes": {"n:Transaction ID": "T1", "a:State": None},
            },
        ),
        (
            "valid",
            {
                "app": "Gemra",
                "event_name": "PurchaseMade",
                "attributes": {"a:TransactionIdentifier": "T1"},
            },
        ),
        ("dates", {"birth_day": None, "app": "Other"}),
        ("dates", {"birth_day": date(2015, 6, 30)}),
        ("event_name", {"event_name": "PurchaseMade"}),
        ("event_name", {"app": "Other"}),
        ("jailbroken", {"platform": "iOS"}),
        ("transaction", {"platform": "iOS", "jailbroken": "No"}),
        (
            "transaction",
            {"attributes": {"a:Transaction ID": "<null>", "a:Type": "Subscription"}},
        ),
        ("transaction", {"attributes": None}),
        ("state", {"attributes": {**receipt, "a:State": "Restored Purchase"}}),
        ("state", {"app": "Fernix", "event_name": "PurchaseMade", "attributes": None}),
    ]
    defaults = {
        "app": "Tilvo",
        "platform": "Android",
        "event_name": "Purchase Made",
        "birth_day": days_ago(99),
        "attributes": receipt,
    }
    rows = [
        {"event_id": i, "day": days_ago(50 - i), **defaults, **overrides}
        for i, (_, overrides) in enumerate(cases)
    ]
    events_df = make_df(spark, schemas.APP_EVENTS, rows * 2)
    outcome_counts = values(
        purchases.count_rejection_reasons(events_df, TODAY, studio),
        "day",
        "outcome",
        "events",
    )
    assert [row[1:] for row in outcome_counts] == [(outcome, 1) for outcome, _ in cases]
    assert values(
        purchases.get_valid_purchases(events_df, TODAY, studio), "event_id"
    ) == [(0,), (1,), (2,)]


def test_impression_revenue_uses_first_entered_rate(spark):
    impressions = [
        {
            "event_id": i,
            "event_name": "Ad Watched",
            "day": TODAY,
            "platform": "iOS",
            "country": country,
        }
        for i, country in enumerate([None, None, "us", "de"])
    ]
    rates = [
        {"rate_id": i, "date": TODAY, "platform": "iOS", "country": country, "cpm": cpm}
        for i, (country, cpm) in enumerate(
            [(None, 30), (None, 90), ("us", None), ("us", 50), ("DE", 10)]
        )
    ]
    revenue_df = ad_earnings.compute_impression_revenue(
        make_df(spark, schemas.APP_EVENTS, impressions * 2),
        make_df(spark, schemas.AD_RATES, rates),
        impressions_per_rate=1000,
    )
    assert values(revenue_df, "country", "impressions", "revenue") == [
        (None, 2, 0.06),
        ("de", 1, None),
        ("us", 1, None),
    ]


def test_spend_cpi_report_handles_missing_segments_and_zero_installs(spark, studio):
    defaults = {
        "date": TODAY,
        "app": "Tilvo",
        "platform": "iOS",
        "marketing_type": "UA",
        "spend": 10,
        "installs": 4,
    }
    overrides = [
        {},
        {"platform": "Android", "spend": 5.005, "installs": 0},
        {"marketing_type": "Brand"},
        {"marketing_type": None, "date": days_ago(2)},
        {"app": "Other", "date": days_ago(1)},
    ]
    report_df = spend.spend_cpi_report(
        make_df(spark, schemas.SPENDING, [defaults | row for row in overrides]), studio
    )
    empty_segment = (0, 0, None, None)
    assert values(report_df) == [
        (days_ago(1), *empty_segment * 3),
        (TODAY, 10, 5.01, 2.5, None, *empty_segment * 2),
    ]


def test_spend_anomaly_must_exceed_three_times_rolling_median(spark):
    history = {15: 1000, 14: 1, 9: 2, 8: 3, 7: 4, 2: 5, 1: 6}
    rows = [
        {"campaign_id": campaign, "date": days_ago(age), "spend": amount}
        for campaign, latest_spend in (("at the line", 10.5), ("above it", 10.500001))
        for age, amount in {**history, 0: latest_spend}.items()
    ]
    anomalies_df = spend.detect_spend_anomalies(make_df(spark, schemas.SPENDING, rows))
    assert values(anomalies_df, "campaign_id", "history_days", "usual_spend") == [
        ("above it", 6, 3.5)
    ]


def test_top_creatives_breaks_cpi_ties_by_installs(spark):
    defaults = {
        "marketing_type": "UA",
        "app": "Tilvo",
        "platform": "iOS",
        "gender": "F",
        "ad_copy": "",
    }
    rows = [
        {
            **defaults,
            "title": str(installs),
            "spend": round(0.07 * installs, 2),
            "installs": installs,
        }
        for installs in range(49, 62)
    ]
    ranked = values(
        spend.top_creatives(make_df(spark, schemas.SPENDING, rows)),
        "position",
        "installs",
    )
    assert ranked == list(zip(range(1, 11), range(61, 51, -1)))


def test_payback_occurs_at_exact_break_even_and_is_not_reversed_by_refund(
    spark, studio
):
    key = {"app": "Fernix", "platform": "iOS", "campaign": "c"}
    revenue = [
        {
            **key,
            "source": "Paid",
            "install_date": days_ago(9),
            "date": days_ago(9 - age),
            "revenue": gross,
        }
        for age, gross in {-2: 0.1, 3: 0.2, 5: -0.1, 10: 50}.items()
    ]
    spending = [
        {**key, "marketing_type": "UA", "date": days_ago(age), "spend": 0.21}
        for age in (9, 8)
    ]
    cohorts = Cohorts(
        make_df(spark, schemas.INSTALLS, []),
        make_df(spark, schemas.REVENUE, revenue),
        ADSET,
        TODAY,
        studio,
    )
    payback_df = returns.campaign_payback(
        cohorts, make_df(spark, schemas.SPENDING, spending)
    )
    assert values(payback_df, "install_date", "payback_age", "net_revenue") == [
        (days_ago(9), 3, 0.14),
        (days_ago(8), None, 0),
    ]


def test_purchase_is_attributed_to_latest_install_at_or_before_event_time(spark):
    timeline = [
        ("event", "09:00:00", "AB"),
        ("event", "10:00:00", "ab"),
        ("install", "10:00:00", "AB"),
        ("install", "10:00:00", "ab"),
        ("event", "10:00:07", "AB"),
        ("install", "11:00:00", "AB"),
        ("install", "08:00:00", "00-0"),
        ("event", "12:00:00", "00-0"),
    ]
    rows = [
        {
            "log_id": i,
            "record_type": record_type,
            "app": "Tilvo",
            "event_date": TODAY,
            "event_time": event_time,
            "ios_ifa": device_id,
        }
        for i, (record_type, event_time, device_id) in enumerate(timeline)
    ]
    attributed_df = devices.attribute_to_last_install(
        make_df(spark, schemas.ATTRIBUTION, rows)
    )
    assert values(attributed_df, "log_id", "install_log_id", "seconds_since") == [
        (0, None, None),
        (1, 3, 0),
        (4, 3, 7),
        (7, None, None),
    ]


def test_slices_are_flagged_when_empty_or_at_row_limit(spark, studio):
    counts_by_timestamp = {
        "2017-03-01T11:59:59Z": 4999,
        "2017-03-01T12:00:00+09:00": 5000,
        "2017-03-02T00:00:00": 1,
        "2017-03-01T13": 1,
    }
    rows = [
        {"record_type": "event", "publisher_name": "Adlark", "created": timestamp}
        for timestamp, count in counts_by_timestamp.items()
        for _ in range(count)
    ]
    coverage_df = quality.slice_coverage(
        make_df(spark, schemas.ATTRIBUTION_LOG, rows), DateRange(TODAY, TODAY), studio
    )
    assert values(coverage_df, "row_count", "status") == [(0, "empty")] * 18 + [
        (4999, "ok"),
        (5000, "capped"),
    ]
