"""Unit tests for column functions. The invalid values are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import array, col

from cohortflow.functions import dates, marketing, parsing
from cohortflow.functions.numbers import (
    TICKS_PER_DOLLAR,
    to_dollars,
    to_rounded_dollars,
)
from cohortflow.functions.text import title_case
from cohortflow.schemas import INT, REVENUE, STRING, make_struct
from tests.support import at, make_df, values


def apply_to_strings(spark, column_fn, texts):
    """Apply ``column_fn`` to each string and return a dict mapping inputs to results."""
    df = make_df(
        spark,
        make_struct(slot=INT, text=STRING),
        [{"slot": index, "text": text} for index, text in enumerate(texts)],
    )
    return dict(
        zip(
            texts,
            (result for _, result in values(df.select("slot", column_fn(col("text"))))),
        )
    )


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            parsing.read_count,
            {"12": 12, "-3": -3, "007": 7},
            ["1.0", "+1", " 1", "1\n", "1e3", "9" * 20, "٣"],
        ),
        (
            parsing.read_money,
            {"4.99": 4.99, "-0.5": -0.5, "3": 3},
            [".5", "5.", "1,99", "$4", "1e2", "1" * 13],
        ),
        (parsing.read_double, {"48.3": 48.3}, ["NaN", "Infinity", "1d"]),
        (parsing.read_price, {"1,99": 1.99, "1.99": 1.99}, ["1,299.00", "$4.99"]),
        (
            parsing.read_date,
            {"2016-02-29": date(2016, 2, 29)},
            ["2017-02-29", "2017-2-1", "2017-02", "2017-02-01T00:00:00", "0000-01-01"],
        ),
        (
            parsing.read_wall_clock,
            {
                "2017-03-01T22:30:00-05:00": at("2017-03-01 22:30"),
                "2017-03-01T22:30:00+09:00": at("2017-03-01 22:30"),
                "2017-03-01T22:30:00Z": at("2017-03-01 22:30"),
                "2017-03-12T02:30:00": at("2017-03-12 02:30"),
            },
            [
                "2017-03-01 22:30:00",
                "2017-03-01T24:00:00",
                "2017-02-30T10:00:00",
                "2017-03-01T10:00:00.5",
            ],
        ),
    ],
)
def test_parsers_accept_only_well_formed_strings(spark, reader, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, "", "n/a", None])
    assert apply_to_strings(spark, reader, expected) == expected


def test_title_case_starts_a_word_after_any_non_letter(spark):
    expected = {
        "GO2REACH": "Go2Reach",
        "pixel_yard": "Pixel_Yard",
        "été  ads ": "Été  Ads ",
        "": "",
        None: None,
    }
    assert apply_to_strings(spark, title_case, expected) == expected


def test_campaign_name_components_are_parsed_independently(spark, studio):
    def parse_components(name):
        return array(
            marketing.parse_campaign_app(name, studio),
            marketing.parse_campaign_platform(name),
            marketing.parse_campaign_country(name),
        )

    expected = {
        "Tilvo_iOS_WW_evergreen": ["Tilvo", "iOS", "WW"],
        "gemra_ANDROID_de": ["Gemra", "Android", "DE"],
        "Other_ios_USA_x": [None, "iOS", None],
        "Fernix _web_éa": [None, None, None],
        None: [None, None, None],
    }
    assert apply_to_strings(spark, parse_components, expected) == expected


def test_cross_promotion_requires_exact_house_channel_match(spark, studio):
    expected = {
        None: "Organic",
        "House Ads": "Cross Promo",
        "House": "Paid",
        "": "Paid",
        "house ads": "Paid",
    }
    assert (
        apply_to_strings(
            spark, lambda channel: marketing.source_class(channel, studio), expected
        )
        == expected
    )


def test_zeroed_advertising_ids_yield_null_device_id(spark):
    expected = {"AB-01": "ab-01", "0000-0000": None, "": None, None: None}
    assert (
        apply_to_strings(
            spark, lambda _: marketing.coalesce_device_id("text"), expected
        )
        == expected
    )


def test_rounding_breaks_ties_away_from_zero_despite_floating_point_error(spark):
    expected = {
        "1.0005": 1.001,
        "-1.0005": -1.001,
        "0.34649999999999": 0.347,
        "0.346499": 0.346,
        "1e12": 1e12,
    }
    rounded = apply_to_strings(
        spark,
        lambda text: to_rounded_dollars(text.cast("double") * TICKS_PER_DOLLAR, 3),
        expected,
    )
    assert rounded == expected


def test_wall_clock_intervals_ignore_daylight_saving(spark):
    def seconds_since_half_day_start(text):
        timestamp = text.cast("timestamp_ntz")
        return dates.seconds_between(dates.truncate_to_half_day(timestamp), timestamp)

    expected = {
        "2017-03-12 02:30:00": 9000,
        "2016-11-06 11:00:00": 39600,
        "2017-01-01 12:00:00": 0,
    }
    assert apply_to_strings(spark, seconds_since_half_day_start, expected) == expected


def test_net_revenue_discounts_promotions_except_at_the_lowest_price(spark, studio):
    cases = [
        ("Tilvo", 24, 4.99, 9.98, 3.493),
        ("Tilvo", 24, 0.99, 0.99, 0.693),
        ("Tilvo", 24, None, 10, 7),
        ("Tilvo", 26, 1.99, 1.99, 1.393),
        ("Gemra", 25, 9.99, 9.99, 4.1958),
        ("Fernix", 25, 9.99, 9.99, 6.993),
    ]
    rows = [
        {"app": app, "date": date(2016, 12, day), "amount_usd": price, "revenue": gross}
        for app, day, price, gross, _ in cases
    ]
    net_revenue_df = make_df(spark, REVENUE, rows).select(
        to_dollars(marketing.net_revenue_ticks("revenue", "date", studio))
    )
    assert values(net_revenue_df) == sorted((case[-1],) for case in cases)


def test_date_ranges():
    assert len(dates.DateRange.ending(date(2017, 3, 1), 7).days) == 8
    assert dates.DateRange.months_before(date(2017, 7, 31), 5) == dates.DateRange(
        date(2017, 2, 28), date(2017, 7, 30)
    )
    with pytest.raises(ValueError, match="ends before it starts"):
        dates.DateRange.ending(date(2017, 3, 1), -1)
