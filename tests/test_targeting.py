"""Tests for each rule that flattens adset targeting into columns, using synthetic adsets."""

import pytest

from cohortflow import schemas
from cohortflow.feeds.social import flatten_adset_targeting
from tests.support import make_df, values

RULE_CASES = {
    "gender": (
        "targeting.genders",
        [([1, 2], "M"), ([2], "F"), ([0], "0"), ([], "All"), (None, "All")],
    ),
    "user_os": ("targeting.user_os", [(["iOS_9", "Android"], "iOS_9"), ([], None)]),
    "placement": (
        "targeting.publisher_platforms",
        [(["feed", "stories"], "feed-stories"), (None, None)],
    ),
    "marketing_type": (
        "targeting.app_install_state",
        [
            ("installed", "Remarketing"),
            ("not_installed", "UA"),
            ("Installed", None),
            (None, None),
        ],
    ),
    "platform": (
        "promoted_object.object_store_url",
        [
            ("google.example", "Android"),
            ("itunes.example", "iOS"),
            ("itunes.example/google", "Android"),
            ("", None),
        ],
    ),
    "app": (
        "promoted_object.application_id",
        [("5001", "Tilvo"), ("5003", "Fernix"), ("5999", None)],
    ),
    "event_type": (
        "promoted_object.custom_event_type",
        [("PURCHASE", "PURCHASE"), (None, "Unspecified")],
    ),
}


@pytest.mark.parametrize("column", RULE_CASES)
def test_targeting_field_maps_to_flattened_column(spark, studio, column):
    field_path, cases = RULE_CASES[column]
    struct_name, field = field_path.split(".")
    rows = [
        {"adset_id": str(i), struct_name: {field: raw_value}}
        for i, (raw_value, _) in enumerate(cases)
    ]
    flattened = values(
        flatten_adset_targeting(make_df(spark, schemas.ADSETS, rows), studio),
        "adset_id",
        column,
    )
    assert [value for _, value in flattened] == [expected for _, expected in cases]
