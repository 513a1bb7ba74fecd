"""Tests for the edit-distance join, checked against brute force, and the alias suggestions built on it."""

import random
import re
from itertools import product
from unittest import mock

import pytest

from cohortflow import schemas, session
from cohortflow.operators import similarity
from cohortflow.operators.campaigns import suggest_aliases
from cohortflow.operators.similarity import nearest, within_edits
from tests.support import (
    assert_same_rows,
    collect_rows,
    make_df,
    get_physical_plan,
    values,
)

CAMPAIGN_NAME_SCHEMA = schemas.make_struct(campaign=schemas.STRING)


def names(spark, campaigns):
    return make_df(
        spark, CAMPAIGN_NAME_SCHEMA, [{"campaign": campaign} for campaign in campaigns]
    )


def edit_distance(left, right):
    row = range(len(right) + 1)
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 3])
def test_within_edits_matches_brute_force_without_cross_join(spark, max_edits):
    rng = random.Random(max_edits)
    alphabet = "aaab_ é😀\n\x00xyz"

    def apply_random_edits(text):
        for _ in range(rng.randrange(5)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    originals = [
        "".join(rng.choices(alphabet, k=length % 25)) for length in range(100)
    ] + ["a" * 30, "ab" * 15]
    variants = [apply_random_edits(text) for text in originals * 2]
    joined_df = within_edits(
        names(spark, [*variants, None]), names(spark, originals), max_edits
    )
    all_pairs = (
        (left, right, edit_distance(left, right))
        for left, right in product(set(variants), set(originals))
    )
    assert_same_rows(
        collect_rows(joined_df), [row for row in all_pairs if row[2] <= max_edits]
    )
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin")
        if node in get_physical_plan(joined_df)
    ]


def test_nearest_skips_full_search_for_numbered_series(spark):
    series = [f"promo_{i:03}" for i in range(200)]
    near_length_limit = ["x" * length for length in range(255, 259)]
    targets = [
        *series[::2],
        *near_length_limit,
        "",
        "a",
        "b",
        "é😀",
        "winter_sale",
        None,
    ]
    fast_path_names = [*series[1::2], series[0], "", "x" * 256]
    fallback_names = ["x" * 257, "😀é", "wnter_sales", "promo_1234", "zzzzzz"]
    expected = []
    for name in fast_path_names + fallback_names:
        candidates = [
            target for target in targets[:-1] if abs(len(target) - len(name)) <= 3
        ]
        matches = sorted(
            pair
            for target in candidates
            if (pair := (edit_distance(name, target), target))[0] <= 3
        )
        expected += [
            (name, target, distance)
            for distance, target in matches
            if distance <= matches[:3][-1][0]
        ]

    with mock.patch.object(
        similarity, "within_edits", wraps=within_edits
    ) as full_search_spy:
        result = nearest(
            names(spark, [*fast_path_names, *fallback_names * 2, None]),
            names(spark, targets * 2),
            3,
            3,
        )
    assert_same_rows(collect_rows(result), expected)
    assert {name for (name,) in collect_rows(full_search_spy.call_args.args[0])} == {
        *fallback_names,
        None,
    }


def test_suggests_three_closest_canonical_names_for_unknown_campaigns(spark):
    canonical_names = ["promo_2", "Promo_3", "promo_22", "promo_1", "promo_1", "winter"]
    aliases_df = make_df(
        spark,
        schemas.CAMPAIGN_ALIASES,
        [{"raw_name": "old", "canonical_name": name} for name in canonical_names],
    )
    campaign_dfs = [
        names(spark, ["PROMO_1", "old", "winter", None]),
        names(spark, ["PROMO_1", "Unspecified", "wíntér ", "zzz"]),
    ]
    assert values(suggest_aliases(campaign_dfs, aliases_df)) == [
        ("PROMO_1", 1, "promo_1", 0),
        ("PROMO_1", 2, "Promo_3", 1),
        ("PROMO_1", 3, "promo_2", 1),
        ("wíntér ", 1, "winter", 3),
        ("zzz", 1, None, None),
    ]


def test_suggest_aliases_does_not_broadcast_names_or_join_keys(spark):
    rules_df = make_df(
        spark,
        schemas.CAMPAIGN_ALIASES,
        [{"raw_name": "old", "canonical_name": "winter_sale"}],
    )
    aliases_df, campaigns_df = (
        session.materialize(df, "given")
        for df in (rules_df, names(spark, ["wnter_sales!"]))
    )
    with mock.patch.object(session, "_written", wraps=session._written) as write_spy:
        suggestions_df = suggest_aliases([campaigns_df], aliases_df)
    plans = [
        get_physical_plan(df)
        for df in (suggestions_df, *(call.args[0] for call in write_spy.call_args_list))
    ]
    broadcast_inputs = re.findall(r"BroadcastExchange\nInput .*", "".join(plans))
    assert not [
        columns
        for columns in broadcast_inputs
        if re.search("(text|name|other|campaign)#", columns)
    ]
    assert values(suggestions_df) == [("wnter_sales!", 1, "winter_sale", 3)]


def test_within_edits_stops_early_for_names_with_enough_matches(spark):
    targets_df = names(
        spark, ["promo_1100", "promo_0011", "promo_1110", "promo_9900", "promo_9222"]
    )
    assert values(
        within_edits(
            names(spark, ["promo_0000", "promo_9999"]), targets_df, 3, enough=2
        )
    ) == [
        ("promo_0000", "promo_0011", 2),
        ("promo_0000", "promo_1100", 2),
        ("promo_0000", "promo_9900", 2),
        ("promo_9999", "promo_9222", 3),
        ("promo_9999", "promo_9900", 2),
    ]
