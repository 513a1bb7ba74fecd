"""Test deduplication of overlapping fetches, keeping the first arrival of each record."""

import random

from cohortflow.operators.merge import get_first_arrivals, with_arrival_order
from cohortflow.schemas import LONG, STRING, make_struct
from tests.support import assert_same_rows, collect_rows, make_df, get_physical_plan

ROW_SCHEMA = make_struct(
    device=STRING, kind=STRING, fetch=LONG, log_id=LONG, status=STRING
)


def test_keeps_earliest_row_per_key_and_reduces_hot_key_before_shuffle(spark):
    rng = random.Random(1)
    devices = ["busy"] * 8 + [None, "", "a", "b"]
    kinds = ["install", None]
    rows = [
        (
            rng.choice(devices),
            rng.choice(kinds),
            rng.randrange(5),
            log_id,
            rng.choice(["ok", None]),
        )
        for log_id in range(300)
    ]
    latest_first = sorted(rows, key=lambda row: row[2:4], reverse=True)
    input_df = make_df(
        spark, ROW_SCHEMA, [dict(zip(ROW_SCHEMA.names, row)) for row in rows * 2]
    )

    first_arrivals_df = get_first_arrivals(
        with_arrival_order(input_df, "fetch", "log_id"), ["device", "kind"]
    )
    pre_shuffle_plan = (
        get_physical_plan(first_arrivals_df)
        .partition("\n\n")[0]
        .partition("Exchange")[2]
    )
    assert (
        "WindowGroupLimit" in pre_shuffle_plan
        and first_arrivals_df.columns == ROW_SCHEMA.names
    )
    assert_same_rows(
        collect_rows(first_arrivals_df), {row[:2]: row for row in latest_first}.values()
    )
