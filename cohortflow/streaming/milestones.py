"""Track the purchase at which each player's cumulative spend first reaches each milestone.

A late-arriving purchase can only move a milestone earlier, so payments after the last milestone never
affect the result and Spark's keyed state stores only those up to it. The same rule prunes payments
before the shuffle, which prevents skew from the user id shared by all untracked devices.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortflow.jobs.run import Run
from cohortflow.operators.players import is_payment
from cohortflow.operators.purchases import get_raw_purchases
from cohortflow.schemas import (
    LONG,
    INT,
    TIMESTAMP_NTZ,
    MONEY,
    STRING,
    long_fields,
    make_struct,
)
from cohortflow.session import cached, add_library_to_worker_path
from cohortflow.sources import sinks
from cohortflow.streaming.runner import StreamingJob, read_landing_stream

MILESTONES = (10, 50, 100)

_PAYER_KEY = ["app", "user_id"]
# Times and amounts are encoded as integer microseconds and microdollars.
_PAYMENT_COLUMNS = ["time", "event_id", "amount"]
_MICROS_PER_UNIT = 10**6
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_STATE_SCHEMA = "times array<bigint>, event_ids array<bigint>, amounts array<bigint>"
_CHANGES_SCHEMA = make_struct(
    app=STRING,
    user_id=LONG,
    milestone=INT,
    **long_fields("time", "event_id", "total", "time_before"),
)
_MILESTONES_SCHEMA = make_struct(
    app=STRING,
    user_id=LONG,
    milestone=INT,
    event_id=LONG,
    reached_at=TIMESTAMP_NTZ,
    total=MONEY,
)


def live_payer_milestones(
    run: Run, milestones: Sequence[int] = MILESTONES
) -> StreamingJob:
    """Build the payer milestones job. Each micro-batch updates only its payers' state and the affected day partitions."""
    table_name = "live/payer_milestones"
    table = run.warehouse.by_day(table_name, _MILESTONES_SCHEMA, "reached_at")
    purchases = get_raw_purchases(
        read_landing_stream(run, "app_events", table_name), run.stream_day, run.studio
    )
    payments = purchases.where(is_payment()).selectExpr(
        *_PAYER_KEY,
        f"bigint(CAST(event_time - {_EPOCH} AS DECIMAL(20, 6)) * {_MICROS_PER_UNIT}) AS time",
        "event_id",
        f"bigint(amount_usd * {_MICROS_PER_UNIT}) AS amount",
    )
    add_library_to_worker_path(run.spark)
    pruned_payments = payments.mapInPandas(
        partial(_prune_payments, limit=max(milestones) * _MICROS_PER_UNIT),
        payments.schema,
    )
    changes = pruned_payments.groupBy(*_PAYER_KEY).applyInPandasWithState(
        partial(_update_payer_state, milestones=sorted(milestones)),
        _CHANGES_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        def to_milestone_rows(time_column: str) -> DataFrame:
            reached_at = expr(f"{_EPOCH} + INTERVAL 1 MICROSECOND * {time_column}")
            return batch_df.withColumns(
                {"reached_at": reached_at, "total": expr("total * 0.000001")}
            ).to(_MILESTONES_SCHEMA)

        with cached(batch_df):
            sinks.move_keys(
                table,
                to_milestone_rows("time"),
                to_milestone_rows("time_before"),
                [*_PAYER_KEY, "milestone"],
            )

    return StreamingJob(changes, apply_batch, table, "update")


def _prune_payments(
    frames: Iterable[pd.DataFrame], limit: int
) -> Iterator[pd.DataFrame]:
    """Within each frame, deduplicate payments and drop those made after the payer's running total reached ``limit``."""
    for frame in frames:
        payments = frame.drop_duplicates("event_id").sort_values(_PAYMENT_COLUMNS)
        capped_amounts = payments["amount"].clip(upper=limit)
        yield payments[
            capped_amounts.groupby([payments[column] for column in _PAYER_KEY]).cumsum()
            - capped_amounts
            < limit
        ]


def _update_payer_state(
    payer: tuple,
    frames: Iterable[pd.DataFrame],
    state: GroupState,
    milestones: list[int],
) -> Iterator[pd.DataFrame]:
    payments, previous = _compute_milestones(
        zip(*state.get) if state.exists else [], milestones
    )
    current = previous
    for frame in frames:
        payments, current = _compute_milestones(
            {*payments, *zip(*(frame[column].tolist() for column in _PAYMENT_COLUMNS))},
            milestones,
        )
    state.update(tuple(map(list, zip(*payments))))
    changes = [
        (*payer, milestone, *record, previous.get(milestone, record)[0])
        for milestone, record in current.items()
        if record != previous.get(milestone)
    ]
    if changes:
        yield pd.DataFrame(changes, columns=_CHANGES_SCHEMA.names)


def _compute_milestones(
    payments: Iterable[tuple], milestones: list[int]
) -> tuple[list[tuple], dict[int, tuple]]:
    """Return the payments up to the last milestone, and the (time, event id, running total) of each milestone reached."""
    retained_payments, reached, total = [], {}, 0
    for time, event_id, amount in sorted(payments):
        if milestones[-1] in reached:
            break
        retained_payments.append((time, event_id, amount))
        total += amount
        reached = {
            milestone: (time, event_id, total)
            for milestone in milestones
            if total >= milestone * _MICROS_PER_UNIT
        } | reached
    return retained_payments, reached
