"""Tests for pseudonymisation. All numbers, addresses, tokens and keys here are synthetic."""

import calendar
import random
import re
from contextlib import suppress
from datetime import datetime, timedelta
from ipaddress import IPv4Address, IPv6Address

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortflow.llm import queries
from cohortflow.llm.pseudonyms import (
    FeistelCipher,
    pseudonymise,
    depseudonymise,
    rewrite_text,
)
from tests.llm.corpus import (
    passes_luhn,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_rows

KEY = b"made up for these tests"
CIPHER = FeistelCipher(KEY)


def passes_mod_97(value):
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (value[4:] + value[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


PII_CASES = [
    ("card", "4111111111111111", passes_luhn),
    ("card", "5500 0000 0000 0004", passes_luhn),
    ("card", "3400-000000-00009", passes_luhn),
    ("iban", "GB82 WEST 1234 5698 7654 32", passes_mod_97),
    ("iban", "DE89370400440532013000", passes_mod_97),
    (
        "ssn",
        "123-45-6789",
        re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    ),
    (
        "phone",
        "+1 (555) 555-0123",
        re.compile(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}").fullmatch,
    ),
    ("phone", "+44 20 7946 0958", re.compile(r"\+44 \d\d \d{4} \d{4}").fullmatch),
    ("ip", "192.0.2.17", IPv4Address),
    ("ip", "2001:db8::8a2e:370:7334", IPv6Address),
    ("date", "2016-02-29", datetime.fromisoformat),
    ("date", "31.12.1999", lambda value: datetime.strptime(value, "%d.%m.%Y")),
    ("date", "25/12/1999", lambda value: datetime.strptime(value, "%d/%m/%Y").day > 12),
    ("date", "7/4/1976", lambda value: datetime.strptime(value, "%m/%d/%Y")),
    ("date", "1 May 2017", lambda value: datetime.strptime(value, "%d %B %Y")),
    ("date", "March 15, 1984", lambda value: datetime.strptime(value, "%B %d, %Y")),
    (
        "email",
        "Jo.Doe7@mail.example.com",
        re.compile(r"[A-Z][a-z]\.[A-Z][a-z]{2}\d@mail\.example\.com").fullmatch,
    ),
    (
        "email",
        "иван@example.org",
        lambda value: value[:4].islower() and not value[:4].isascii(),
    ),
]


def format_mask(value):
    return re.sub(r"\w", "x", re.sub("|".join(calendar.month_name[1:]), "*", value))


def pseudonym(text, cipher=CIPHER):
    return rewrite_text(text, cipher)[0]


@pytest.mark.parametrize("size", [2, 3, 10, 16, 257, 1000])
def test_feistel_permutation_is_invertible_and_has_no_fixed_points(size):
    permuted = [CIPHER.permute(i, size, "tweak") for i in range(size)]
    assert sorted(permuted) == list(range(size)) and all(
        value != i for i, value in enumerate(permuted)
    )
    assert [
        FeistelCipher(KEY, undo=True).permute(value, size, "tweak")
        for value in permuted
    ] == list(range(size))


@pytest.mark.parametrize(("kind", "value", "is_valid"), PII_CASES)
def test_pseudonym_is_valid_and_preserves_format(kind, value, is_valid):
    text, spans = rewrite_text(f"Voilà:\n{value}. End", CIPHER)
    replacement = text[7:-5]
    assert (text[:7], text[-5:], spans) == (
        "Voilà:\n",
        ". End",
        [(kind, 7, 7 + len(replacement))],
    )
    assert (
        replacement != value
        and is_valid(replacement)
        and format_mask(replacement) == format_mask(value)
    )
    assert (
        pseudonym(value) == replacement != pseudonym(value, FeistelCipher(KEY + b"2"))
    )
    assert pseudonym(replacement, FeistelCipher(KEY, undo=True)) == value


def test_pseudonyms_are_consistent_across_formats():
    def pseudonym_digits(text):
        return re.sub(r"\D", "", pseudonym(text))

    assert pseudonym_digits("4111111111111111") == pseudonym_digits(
        "4111-1111-1111-1111"
    )
    assert (
        pseudonym_digits("+1 (555) 555-0123")[1:]
        == pseudonym_digits("555.555.0123")
        == pseudonym_digits("+15555550123")[1:]
    )
    assert (
        pseudonym("1999-12-31").split("-") == pseudonym("31.12.1999").split(".")[::-1]
    )
    assert (
        pseudonym("1999-12-31T23:59:00Z")
        == pseudonym("1999/12/31").replace("/", "-") + "T23:59:00Z"
    )
    assert pseudonym("2001:DB8::A1").lower() == pseudonym("2001:db8::a1")
    assert pseudonym("JO@Example.com").lower() == pseudonym("jo@example.com")


@pytest.mark.parametrize(
    "layout", ["{0:%d/%m/%Y}", "{0.day}/{0.month}/{0.year}", "{0:%B} {0.day}, {0.year}"]
)
def test_all_dates_in_a_year_round_trip_without_collisions(layout):
    dates = [
        layout.format(datetime(2016, 1, 1) + timedelta(offset)) for offset in range(366)
    ]
    pseudonymised = list(map(pseudonym, dates))
    assert all(
        old != new and format_mask(old) == format_mask(new)
        for old, new in zip(dates, pseudonymised)
    )
    assert [
        pseudonym(new, FeistelCipher(KEY, undo=True)) for new in pseudonymised
    ] == dates


def test_adjacent_values_are_replaced_independently():
    pii_values = [value for _, value, _ in PII_CASES]
    for separator in (" ", ", ", "|"):
        assert pseudonym(separator.join(pii_values)) == separator.join(
            map(pseudonym, pii_values)
        )


@pytest.mark.parametrize(
    ("frame", "listed"),
    [
        ("{}/12/25", ["4111111111111111"]),
        ("{}/24", ["10.1.2.3"]),
        ("{}-{}", ["10.1.2.3", "10.1.2.9"]),
        ("{}/{}", ["2017-03-01", "2017-03-05"]),
        ("{} 100 EUR", ["BE68 5390 0754 7034"]),
        ("2017 {}", ["4111 1111 1111 1111"]),
        ("{}, {} or {}", ["(212) 555 0187", "Mar 1, 2017", "01-03-2017"]),
    ],
)
def test_pii_is_detected_despite_adjacent_text(frame, listed):
    assert all(pseudonym(value) != value for value in listed)
    assert pseudonym(frame.format(*listed)) == frame.format(*map(pseudonym, listed))


def test_all_formats_of_a_date_map_to_the_same_date():
    formats = ["%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y", "%m-%d-%Y", "%d %B %Y"]
    for date in (
        datetime(2016, 1, 1) + timedelta(offset) for offset in range(0, 366, 11)
    ):
        unambiguous_formats = ["%d/%m/%Y"] * (date.day > 12) + [
            "%b %d, %Y",
            "%d-%b-%Y",
        ] * (date.month != 5)
        variants = [(date.strftime(fmt), fmt) for fmt in formats + unambiguous_formats]
        variants += [(re.sub(r"\b0", "", text), fmt) for text, fmt in variants]
        assert (
            len(
                {datetime.strptime(pseudonym(text), fmt) for text, fmt in variants}
                - {date}
            )
            == 1
        )


def find_valid_substrings(text):
    """Yield each word-aligned substring that passes an independent PII validator."""
    validators = {
        r"[1-9]\d{15}|[1-9]\d{3}( \d{4}){3}": passes_luhn,
        r"[A-Z]{2}\d\d[A-Z\d ]{14,23}": passes_mod_97,
        r"[\d.]+": IPv4Address,
        r"(19|20)\d\d-\d\d-\d\d": datetime.fromisoformat,
        r"123-\d\d-\d{4}|\(\d{3}\) \d{3}-\d{4}": bool,
    }
    boundaries = [match.start() for match in re.finditer(r"\b|(?=\()", text)]
    for substring in {
        text[start:end]
        for start in boundaries
        for end in boundaries
        if 0 < end - start < 30
    }:
        with suppress(ValueError):
            if any(
                re.fullmatch(pattern, substring) and is_valid(substring)
                for pattern, is_valid in validators.items()
            ):
                yield substring


def test_substring_scan_finds_no_leaked_pii():
    rng = random.Random(1)
    parts = [value for _, value, _ in PII_CASES] + ["2017", "100", "12", "EUR", "0000"]
    for _ in range(150):
        text = "".join(rng.choice(parts) + rng.choice(" -/,") for _ in range(5))
        assert not set(find_valid_substrings(text)) & set(
            find_valid_substrings(pseudonym(text))
        ), text


def test_secret_tokens_preserve_character_set():
    text = pseudonym('token = "00112233445566778899aabbccddeeff"')
    assert re.fullmatch('token = "[0-9a-f]{32}"', text) and "00112233" not in text
    assert "a1" * 10 not in pseudonym("secret: " + "a1" * 5000)


def test_pii_lookalikes_are_unchanged():
    text = (
        "4111111111111112 GB83WEST12345698765432 000-12-3456 256.1.1.1 1.2.3.4.5 01.2.3.4 2017-02-30 3.14159 "
        "version 4.0, +12 points, x4111111111111111 @home key: uncharacteristically "
        "2017:03:01 2001::1::2 13/13/1999 1.2/2000 31 June 2017"
    )
    assert rewrite_text(text, CIPHER) == (text, [])


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"0159 .-/+()@\nİé", "GB", "key=", "a.bc", *(row[1] for row in PII_CASES)]
        ),
        max_size=12,
    )
)
def test_text_outside_spans_is_unchanged(parts):
    original = "".join(parts)
    text, spans = rewrite_text(original, CIPHER)
    pattern, prev_end = "", 0
    for _, start, end in spans:
        pattern += re.escape(text[prev_end:start]) + re.sub(
            "[^*]", ".", format_mask(text[start:end])
        ).replace("*", r"\w+")
        prev_end = end
    assert re.fullmatch(pattern + re.escape(text[prev_end:]), original)


def test_pseudonymise_preserves_rows_and_columns_and_is_reversible(spark):
    rows = with_edge_case_rows(
        ["call 555-555-0123", "7" * 300_000 + " " + "a." * 300_000 + " 192.0.2.17"]
    )
    documents = with_conflicting_columns(table(spark, rows), "spans", "result")
    pseudonymised_df = pseudonymise(documents, KEY)
    assert pseudonymised_df.columns == documents.columns
    assert_same_rows(
        collect_rows(pseudonymised_df.select("doc_id", "text")),
        [(doc_id, text and pseudonym(text)) for doc_id, text in rows],
    )
    assert_same_rows(
        collect_rows(depseudonymise(pseudonymised_df, KEY)), collect_rows(documents)
    )
    span_counts = collect_rows(
        pseudonymise(documents, KEY, "spans").selectExpr("size(spans)")
    )
    assert sorted(span_counts) == [(0,)] * (len(rows) - 3) + [(1,)] * 3
    assert pseudonymise(table(spark, []), KEY).isEmpty()


def test_rejects_short_key():
    with pytest.raises(ValueError, match="16 bytes"):
        FeistelCipher(b"short")


def test_cluster_never_uses_public_demo_key(spark, monkeypatch):
    demo_key = queries.get_pseudonym_key(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert (
        queries.get_pseudonym_key(spark) == queries.get_pseudonym_key(spark) != demo_key
    )
