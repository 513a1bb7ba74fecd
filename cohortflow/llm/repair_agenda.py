"""Minimum-cost repair of conversation role sequences using lightest-derivation search (Knuth, 1977).

A valid sequence is either empty, or an optional system turn followed by complete user/assistant exchanges.

The hypergraph items are *steps* ("row 3 can serve as a user turn", "a turn can be inserted before it"), which are
axioms, and *prefixes* ("the first 3 rows can be repaired to end in this state"). A deduction extends a prefix with
a step. Weights are (cost, audit) tuples, compared lexicographically, where the audit is the edit script. A deduction
sums the costs and concatenates the scripts. That function is monotone and never less than either antecedent's weight,
so the minimum-weight item is final when popped from the agenda, and the search stops once the goal is popped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"
# Row status codes. A signature encodes each row as its role's initial followed by one of these.
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"

# A state is the role initial of the latest turn, or a marker for the start or end of the conversation.
START, END = "^", "$"
STATES = (START, "s", "u", "a")
_EPSILON = ""
# Maps each step output to the states from which it may be emitted.
_ALLOWED_PREDECESSORS = {
    "s": (START,),
    "u": (START, "s", "a"),
    "a": ("u",),
    END: (START, "a"),
    _EPSILON: STATES,
}

# Item types: prefixes, steps that consume a row or chunk, and steps in the gap before a row that consume nothing.
_PREFIX, _STEP, _GAP = "prefix", "step", "gap"
# Placeholder for the prefix in a step's edit script. It sorts before every edit, so a
# deduction never has a lower weight than its step.
_OPEN_MARKER = " "

Item = tuple[str, int, str]
WeightedItem = tuple[int, str, Item]
Deduction = tuple[Item, Item, Item]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a truncated row. Keeping a row otherwise costs nothing."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert <= 0:
            raise ValueError(
                "No edit may have a negative cost, and an insertion must have a positive one."
            )


class Repair(NamedTuple):
    """A repair's total ``cost``, its edit script (``audit``), and a (row index, new role initial) pair per output turn.

    Row indices are zero-based. The index is None for inserted turns, and the new role is None for unchanged turns.
    """

    cost: int
    audit: str
    turns: list[tuple[int | None, str | None]]


class SpanRepair(NamedTuple):
    """The minimum-cost repair of a span of rows between two states; ``rank`` is its edit script's sort order.

    For a span merged from several chunks, ``states`` holds the state before each chunk and after the last.
    """

    before: str
    after: str
    cost: int
    rank: int
    states: str = ""


def derive_items(
    axioms: Iterable[WeightedItem],
    get_deductions: Callable[[Item], Iterable[Deduction]],
) -> Iterator[WeightedItem]:
    """Yield each derivable item with its minimum weight, in ascending order. Deductions require both antecedents."""
    agenda, chart = list(axioms), {}
    heapify(agenda)
    while agenda:
        cost, audit, item = weighted_item = heappop(agenda)
        if item in chart:
            continue
        chart[item] = cost, audit.removeprefix(_OPEN_MARKER)
        yield weighted_item
        for prefix, step, consequent in get_deductions(item):
            if consequent not in chart and prefix in chart and step in chart:
                (prefix_cost, prefix_audit), (step_cost, step_audit) = (
                    chart[prefix],
                    chart[step],
                )
                heappush(
                    agenda,
                    (prefix_cost + step_cost, prefix_audit + step_audit, consequent),
                )


@lru_cache(maxsize=1 << 13)
def repair(
    signature: str,
    before: str = START,
    after: str = END,
    costs: EditCosts = EditCosts(),
) -> Repair:
    """Return the minimum-cost repair from state ``before`` to ``after``, breaking ties by edit script order."""
    goal = (_PREFIX, len(signature) // 2, after)
    cost, audit, _ = next(
        weighted_item
        for weighted_item in _derive_row_items(signature, before, costs)
        if weighted_item[2] == goal
    )
    turns, row_index, state = [], 0, before
    for edit in audit:
        if edit != DELETE:
            state = (
                signature[2 * row_index]
                if edit == KEEP
                else "a" if state == "u" else "u"
            )
            turns.append(
                (None if edit == INSERT else row_index, None if edit == KEEP else state)
            )
        row_index += edit != INSERT
    return Repair(cost, audit, turns)


def compute_span_repairs(
    signature: str, is_last: bool, costs: EditCosts = EditCosts()
) -> list[SpanRepair]:
    """Return the minimum-cost repair of a conversation chunk for each start state and reachable end state.

    Only the last chunk may end in an insertion. This ensures that none of a chunk's edit scripts is a prefix
    of another, so ranks can replace the scripts when comparing whole conversations.
    """
    goals = {
        (_PREFIX, len(signature) // 2, state)
        for state in ([END] if is_last else STATES)
    }
    repairs = [
        (before, item[2], cost, audit)
        for before in STATES
        for cost, audit, item in _derive_row_items(signature, before, costs)
        if item in goals and (is_last or not audit.endswith(INSERT))
    ]
    audits = sorted({audit for *_, audit in repairs})
    return [SpanRepair(*fields, audits.index(audit)) for *fields, audit in repairs]


def joined(parts: Sequence[Sequence[SpanRepair]]) -> list[SpanRepair]:
    """Merge the repairs of adjacent chunks into repairs for a single span, which can itself be merged further."""

    def get_deductions(item: Item) -> list[Deduction]:
        part_index = item[1]
        transitions = parts[part_index] if part_index < len(parts) else ()
        return [
            (
                (_PREFIX, part_index, transition[0]),
                (_STEP, part_index, transition[0] + transition[1]),
                (_PREFIX, part_index + 1, transition[1]),
            )
            for transition in transitions
        ]

    # Encode each step's audit as a letter for its rank, followed by its target state.
    steps = [
        (
            cost,
            f"{_OPEN_MARKER}{chr(ord('A') + rank)}{after}",
            (_STEP, part_index, before + after),
        )
        for part_index, transitions in enumerate(parts)
        for before, after, cost, rank, _ in transitions
    ]
    repairs = [
        (before, item[2], cost, audit)
        for before in STATES
        for cost, audit, item in derive_items(
            [(0, "", (_PREFIX, 0, before)), *steps], get_deductions
        )
        if item[:2] == (_PREFIX, len(parts))
    ]
    audits = sorted({audit for *_, audit in repairs})
    return [
        SpanRepair(before, *fields, audits.index(audit), before + audit[1::2])
        for before, *fields, audit in repairs
    ]


def _derive_row_items(
    signature: str, before: str, costs: EditCosts
) -> Iterator[WeightedItem]:
    num_rows = len(signature) // 2
    axioms = [(0, "", (_PREFIX, 0, before)), (0, "", (_GAP, num_rows, END))]
    axioms += [
        (costs.insert, _OPEN_MARKER + INSERT, (_GAP, row_index, role))
        for row_index in range(num_rows + 1)
        for role in "ua"
    ]
    for row_index, (original_role, status) in enumerate(
        zip(signature[::2], signature[1::2])
    ):
        axioms.append(
            (costs.delete, _OPEN_MARKER + DELETE, (_STEP, row_index, _EPSILON))
        )
        if status in (SOUND, TRUNCATED):
            penalty = costs.truncated * (status == TRUNCATED)
            axioms += [
                (
                    penalty + costs.rerole,
                    _OPEN_MARKER + REROLE,
                    (_STEP, row_index, role),
                )
                for role in "ua"
                if role != original_role
            ]
            if original_role in "sua":
                axioms.append(
                    (penalty, _OPEN_MARKER + KEEP, (_STEP, row_index, original_role))
                )
    return derive_items(axioms, _get_row_deductions)


@lru_cache(maxsize=1 << 13)
def _get_row_deductions(item: Item) -> list[Deduction]:
    """Return the deductions with ``item`` as an antecedent. All conversations share these; only the axioms differ."""
    _, row_index, _ = item
    deductions = [
        (
            (_PREFIX, row_index, state),
            (step_type, row_index, output),
            (_PREFIX, row_index + (step_type == _STEP), output or state),
        )
        for output, states in _ALLOWED_PREDECESSORS.items()
        for state in states
        for step_type in (_STEP, _GAP)
    ]
    return [deduction for deduction in deductions if item in deduction[:2]]
