"""Test vendor feed parsing on small inputs. All payloads, including the corrupted ones, are synthetic."""

import json
from datetime import date

from cohortflow import schemas
from cohortflow.feeds import aggregator, analytics, attribution, payloads, social, video
from tests.support import at, make_df, make_payload, values

DAY = "2017-02-27"


def parse_pages(spark, feed, *bodies, **request):
    rows = [
        make_payload(payload_id, feed.name, body, **request)
        for payload_id, body in enumerate(bodies)
    ]
    return feed.pages(make_df(spark, schemas.VENDOR_PAYLOADS, rows))


def parse_dated_rows(spark, feed, *bodies, **request):
    return feed.dated_rows(parse_pages(spark, feed, *bodies, **request))


def make_aliases_df(spark, *rules):
    columns = ("raw_name", "platform", "network", "canonical_name")
    rows = [
        {"alias_id": alias_id, **dict(zip(columns, rule))}
        for alias_id, rule in enumerate(rules)
    ]
    return make_df(spark, schemas.CAMPAIGN_ALIASES, rows)


def test_audit_requires_single_complete_json_value_with_expected_array(spark):
    valid_cases = [
        ("installs", ' {\n "results" : [ {"day": 1} ] }\n', "ok", 1),
        ("installs", '{"results": [1, null, "x", [2], {}]}', "ok", 5),
        ("installs", '{"results": []}', "empty", 0),
        ("revenue", json.dumps({"results": [{}] * 49_998}), "ok", 49_998),
        ("revenue", json.dumps({"results": [{}] * 49_999}), "truncated", 49_999),
        ("ad_revenue", "[{}, 3]", "ok", 2),
        ("new_feed", '{"data": [{}]}', "ok", 1),
    ]
    # Synthetic response bodies, deliberately corrupted for this test.
    malformed_bodies = [
        None,
        "",
        "null",
        "<html>502</html>",
        '{"results": null}',
        '{"Results": []}',
        '{"results": {}}',
        '{"results": "[1]"}',
        '{"results": [1,]}',
        '{"results": [{}, {"day"',
        "{'results': []}",
        '{"results": []} x',
        '{"results": []}}',
        '{"results": []}{"results": []}',
        '{"results": []},{"results": []}',
        '[{"results": []}]',
        '{"results":[{}]}],"x":[1',
        '{"results":[{}]},{"results":[{"unread":"guess"}]}]} and more',
    ]
    invalid_cases = [("installs", body) for body in malformed_bodies] + [
        ("ad_revenue", '{"data": []}'),
        ("ad_revenue", "[]]"),
    ]
    cases = valid_cases + [(feed, body, "error", None) for feed, body in invalid_cases]
    payloads_df = make_df(
        spark,
        schemas.VENDOR_PAYLOADS,
        [make_payload(payload_id, *case[:2]) for payload_id, case in enumerate(cases)],
    )
    audit_rows = values(
        payloads.audit_payloads(payloads_df), "payload_id", "status", "row_count"
    )
    assert audit_rows == [
        (payload_id, *case[2:]) for payload_id, case in enumerate(cases)
    ]


def test_row_positions_are_preserved_with_undated_and_malformed_rows(spark, studio):
    elements = [
        7,
        {"day": "unknown", "users": 1},
        {"day": DAY, "users": "4"},
        None,
        {"day": DAY, "users": 2.0},
    ]
    truncated_body = f'{{"results": [{{"day": "{DAY}", "users": 9}}, {{"da'
    pages_df = parse_pages(
        spark, analytics.INSTALLS_FEED, {"results": elements}, truncated_body
    )
    installs_df = analytics.install_rows(
        analytics.INSTALLS_FEED.dated_rows(pages_df), make_aliases_df(spark), studio
    )
    assert values(installs_df, "row_pos", "installs", "source", "country") == [
        (2, 4, "Organic", "Unspecified"),
        (4, None, "Organic", "Unspecified"),
    ]
    undated_df = analytics.INSTALLS_FEED.undated_rows(pages_df)
    assert [json.loads(text)["row_pos"] for text, in values(undated_df, "record")] == [
        0,
        1,
        3,
    ]


def test_most_specific_then_latest_alias_is_applied_once(spark, studio):
    aliases_df = make_aliases_df(
        spark,
        ("a", "iOS", None, "by platform"),
        ("a", None, "Adlark", "by network"),
        ("a", "iOS", "Tapwren", "by both"),
        ("b", None, None, "older"),
        ("b", None, "Adlark", "by network"),
        ("b", None, None, "a"),
        ("c", "Android", None, "elsewhere"),
    )
    raw_campaigns = [
        ("a", "Adlark"),
        ("a", "Tapwren"),
        ("b", "Adlark"),
        ("b", None),
        ("c", None),
        ("a ", None),
    ]
    body = {
        "results": [
            {"day": DAY, "campaign": name, "channel": channel}
            for name, channel in raw_campaigns
        ]
    }
    installs_df = analytics.install_rows(
        parse_dated_rows(spark, analytics.INSTALLS_FEED, body, platform="iOS"),
        aliases_df,
        studio,
    )
    resolved_names = [name for _, name in values(installs_df, "row_pos", "campaign")]
    assert resolved_names == ["by platform", "by both", "by network", "a", "c", "a "]


def test_first_non_null_price_field_is_used_even_if_invalid(spark, studio):
    prices = [
        {"a:AmountUSD": "1,99"},
        {"a:Price_USD": "n/a", "a:AmountUSD": "5"},
        {"a:Price_USD": None, "a:Amount (USD)": 2},
        {},
    ]
    body = {
        "results": [
            {
                "day": DAY,
                "birth_day": DAY,
                "channel": "Adlark",
                "occurrences": 3,
                **price,
            }
            for price in prices
        ]
    }
    parsed_df = parse_dated_rows(
        spark, analytics.build_revenue_feed(studio), body, channel="Pictaro"
    )
    revenue_df = analytics.build_revenue_rows(parsed_df, make_aliases_df(spark), studio)
    assert values(revenue_df, "row_pos", "revenue") == [
        (0, 5.97),
        (1, None),
        (2, 6),
        (3, None),
    ]
    assert set(values(revenue_df, "acquire_source")) == {("Pictaro",)}


def test_unquoted_amounts_are_parsed_without_precision_loss(spark, studio):
    amounts = ["0.00001", "12345678901.123456", "1e3"]
    name = json.dumps('a":1.50,b')
    elements = ", ".join(
        f'{{"day": "{DAY}", "campaign_name": {name}, "spend" : {amount}}}'
        for amount in amounts
    )
    parsed_df = parse_dated_rows(
        spark, aggregator.NETWORK_SPEND_FEED, f'{{"data": [{elements}]}}'
    )
    spend_df = aggregator.build_spend_rows(
        parsed_df, make_aliases_df(spark), studio
    ).selectExpr("row_pos", "string(spend)", "campaign")
    assert values(spend_df) == [
        (0, "0.000010", 'a":1.50,b'),
        (1, amounts[1], 'a":1.50,b'),
        (2, None, 'a":1.50,b'),
    ]


def test_network_spend_falls_back_to_campaign_name_only_for_missing_values(
    spark, studio
):
    reported_fields = [
        {"ad_network": "SOCIALO"},
        {
            "ad_network": "pixel_yard",
            "bundle_id": "example.fernix",
            "platform": "android",
            "country": "de",
        },
        {"bundle_id": "example.beta"},
        {"platform": "tv"},
    ]
    body = {
        "data": [
            {"day": DAY, "campaign_name": "old", **fields} for fields in reported_fields
        ]
    }
    aliases_df = make_aliases_df(
        spark,
        ("old", None, None, "Gemra_iOS_us_new"),
        ("old", "iOS", None, "never fits"),
    )
    spend_df = aggregator.build_spend_rows(
        parse_dated_rows(spark, aggregator.NETWORK_SPEND_FEED, body), aliases_df, studio
    )
    assert values(
        spend_df, "row_pos", "acquire_source", "app", "platform", "country"
    ) == [
        (1, "Pixel_Yard", "Fernix", "Android", "de"),
        (2, None, "Gemra", "iOS", "US"),
        (3, None, "Gemra", None, "US"),
    ]


def test_ad_revenue_truncates_long_sources_and_defaults_unknown_amounts_to_zero(
    spark, studio
):
    names = ["Two " + "x" * 25, "Two " + "x" * 26, "y" * 40]
    body = [
        {
            "date": DAY,
            "providerName": name,
            "data": [{"countryCode": "US", "revenue": 1.5}],
        }
        for name in names
    ]
    body += [{"date": DAY, "data": [3, {"revenue": "n/a"}]}, {"date": DAY, "data": []}]
    ad_revenue_df = video.build_ad_revenue_rows(
        parse_dated_rows(spark, video.AD_REVENUE_FEED, body), studio
    )
    assert values(
        ad_revenue_df,
        "row_pos",
        "entry_pos",
        "ad_source",
        "country",
        "total_revenue",
        "ecpm",
        "impressions",
    ) == [
        (0, 0, names[0], "us", 1.5, 0, None),
        (1, 0, "Two", "us", 1.5, 0, None),
        (2, 0, "y" * 30, "us", 1.5, 0, None),
        (3, 0, None, None, 0, 0, None),
        (3, 1, None, None, 0, 0, None),
    ]


def test_campaign_spend_uses_latest_listing_and_first_entry(spark, studio):
    listings = [
        {
            "data": [
                {"campaign_id": 1, "campaign_name": "Gemra_old"},
                {"campaign_id": 2, "campaign_name": "Tilvo_old"},
            ]
        },
        {
            "data": [
                {
                    "campaign_id": "1",
                    "campaign_name": "new",
                    "bundle_id": "example.tilvodroid",
                }
            ]
        },
        {
            "data": [
                {"campaign_id": 2, "campaign_name": "Gemra_new"},
                {"campaign_name": "Tilvo_no id"},
            ]
        },
    ]
    daily_spend = [
        {
            "campaign_id": campaign_id,
            "date": DAY,
            "data": [{"expense": 150}, {"expense": 9}],
        }
        for campaign_id in (1, 2, 3, None)
    ]
    listings_df = parse_dated_rows(spark, video.CAMPAIGN_LIST_FEED, *listings)
    campaigns_df = video.get_advertised_campaigns(
        listings_df, make_aliases_df(spark), studio
    )
    spend_df = video.build_campaign_spend_rows(
        parse_dated_rows(spark, video.CAMPAIGN_SPEND_FEED, {"data": daily_spend}),
        campaigns_df,
        studio,
    )
    assert values(spend_df, "campaign_id", "campaign", "spend") == [("1", "new", 1.5)]


def test_insights_use_first_install_action_and_handle_unknown_ids(spark, studio):
    def make_actions(*install_counts):
        return [
            None,
            {"action_type": "like", "value": "9"},
            *(
                {"action_type": "mobile_app_install", "value": n}
                for n in install_counts
            ),
        ]

    overrides = [
        {"unique_actions": make_actions("2", "5")},
        {"unique_actions": make_actions("n/a", "5")},
        {"unique_actions": make_actions(), "country": "de"},
        {"unique_actions": None},
        {"account_id": "999999"},
        {"date_start": ""},
    ]
    defaults = {
        "account_id": "880101",
        "date_start": DAY,
        "campaign_name": "Tilvo_iOS_gb_x",
        "adset_id": "s",
        "ad_id": "a",
    }
    insights_df = make_df(
        spark,
        schemas.AD_INSIGHTS,
        [
            {"insight_id": insight_id, **defaults, **row}
            for insight_id, row in enumerate(overrides)
        ],
    )
    adsets_df = make_df(spark, schemas.ADSETS, [{"adset_id": "s"}])
    normalized_df = social.normalize_insights(insights_df, studio)
    spend_df = social.spend_rows(
        normalized_df, adsets_df, make_df(spark, schemas.AD_CREATIVES, []), studio
    )
    assert values(spend_df, "insight_id", "installs", "country", "gender", "title") == [
        (0, 2, "GB", "All", None),
        (1, None, "GB", "All", None),
        (2, 0, "de", "All", None),
        (3, 0, "GB", "All", None),
    ]


def test_attribution_deduplication_keeps_first_record_within_fetch_window(
    spark, studio
):
    purchase = {
        "record_type": "event",
        "publisher_name": "Adlark",
        "created": "2017-02-20T22:30:00-05:00",
    }
    log_rows = [
        {
            **purchase,
            "log_id": 1,
            "fetched_at": at("2017-02-22"),
            "purchase_validation_status": "0",
        },
        {
            **purchase,
            "log_id": 2,
            "fetched_at": at("2017-02-21"),
            "install_created": "2017-01-05T01:02:03Z",
        },
        {**purchase, "log_id": 3, "fetched_at": at("2017-02-19")},
        {**purchase, "log_id": 4, "fetched_at": at("2017-02-28"), "mat_id": "too late"},
        {
            **purchase,
            "log_id": 5,
            "fetched_at": at("2017-02-27 23:59"),
            "record_type": "install",
            "revenue_usd": "9",
        },
        {
            **purchase,
            "log_id": 6,
            "fetched_at": at("2017-02-20"),
            "publisher_name": "adlark",
        },
    ]
    deduplicated_df = attribution.deduplicate_attribution_log(
        make_df(spark, schemas.ATTRIBUTION_LOG, log_rows), studio
    )
    assert values(
        deduplicated_df,
        "log_id",
        "install_date",
        "event_time",
        "revenue_usd",
        "purchase_validation_status",
    ) == [
        (2, date(2017, 1, 5), "22:30:00", None, None),
        (5, date(2017, 2, 20), "22:30:00", 0, 1),
    ]
