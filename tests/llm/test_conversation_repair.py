"""Test conversation repair against a brute-force search over edit sequences. All chat turns are synthetic."""

import random
import re
from itertools import groupby, pairwise, product

import pytest

from cohortflow.llm import repair_agenda
from cohortflow.llm.conversation_repair import repair_conversations, get_repair_reports
from cohortflow.llm.repair_agenda import EditCosts
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, values

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def detect_faults(rows):
    for pos, (role, text) in enumerate(rows):
        content = text.rstrip(" \t\n\v\f\r")
        yield (
            "b"
            if not content
            else (
                "d"
                if (role, text) in rows[:pos]
                else "-" if content[-1] in ".!?" else "t"
            )
        )


def brute_force_min_cost_repair(rows, faults, costs=EditCosts()):
    """Return the minimum (cost, audit, turns) over all edit sequences, pruning only invalid or costlier branches."""
    best = (costs.delete * len(rows), "D" * len(rows), [])
    stack = [(0, 0, "", [])]
    while stack:
        pos, cost, audit, turns = stack.pop()
        role_initials = "".join(role[:1] or " " for role, _ in turns)
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        stack += [
            (pos, cost + costs.insert, audit + "I", [*turns, (role, "")])
            for role in ("user", "assistant")
        ]
        if pos == len(rows):
            best = (
                min(best, (cost, audit, turns))
                if re.fullmatch("(s?(ua)+)?", role_initials)
                else best
            )
            continue
        stack.append((pos + 1, cost + costs.delete, audit + "D", turns))
        if faults[pos] in "-t":
            cost += costs.truncated * (faults[pos] == "t")
            for role in ("user", "assistant"):
                stack.append(
                    (
                        pos + 1,
                        cost + costs.rerole,
                        audit + "R",
                        [*turns, (role, rows[pos][1])],
                    )
                )
            stack.append((pos + 1, cost, audit + "K", [*turns, rows[pos]]))
    return best


def reference_repair(conversation):
    """Return the expected fault counts, cost, audit and turns for one conversation's (turn, role, text) rows."""
    sorted_rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in conversation
    )
    rows = [row[2:] for row in sorted_rows]
    turn_numbers = {turn for has_turn, turn, *_ in sorted_rows if has_turn}
    faults = list(detect_faults(rows))
    missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        role[:1] + next_role[:1] not in ("su", "ua", "au")
        for (role, _), (next_role, _) in pairwise(rows)
    )
    return (
        missing_turns,
        *map(faults.count, "bdt"),
        invalid_transitions,
        *brute_force_min_cost_repair(rows, faults),
    )


def random_conversation(seed, length):
    rng = random.Random(seed)
    roles = [
        "user",
        "user",
        "user",
        "assistant",
        "assistant",
        "assistant",
        "system",
        "tool",
        "",
        None,
        "agent",
        "😀",
    ]
    texts = [
        "Hello.",
        "Why?",
        "Fine! \n",
        "Sure.",
        "and then",
        "é",
        "",
        " \t",
        None,
        *(f"Line {n}." for n in range(9)),
    ]
    return [
        (rng.choice([None, *range(2 * length)]), rng.choice(roles), rng.choice(texts))
        for _ in range(length)
    ]


def collect_repair_results(repaired):
    parts = sorted(
        collect_rows(repaired.select("conv_id", "part", "turns")),
        key=lambda row: (row[0] or 0, row[1]),
    )
    turns_by_conv_id = {
        conv_id: str(
            [tuple(turn.values()) for *_, part_turns in group for turn in part_turns]
        )
        for conv_id, group in groupby(parts, lambda row: row[0])
    }
    return [
        (*report, turns_by_conv_id[report[0]])
        for report in collect_rows(get_repair_reports(repaired))
    ]


@pytest.mark.parametrize(
    "costs",
    [
        EditCosts(),
        EditCosts(rerole=1, delete=1, insert=1, truncated=0),
        EditCosts(0, 9, 2, 5),
    ],
)
def test_repair_minimises_cost_and_breaks_ties_by_audit(costs):
    for length in range(4):
        for turn_codes in product(product("suax", "-tb"), repeat=length):
            rows = [(role_initial, "") for role_initial, _ in turn_codes]
            faults = [fault for _, fault in turn_codes]
            actual = repair_agenda.repair(
                "".join(map("".join, turn_codes)), costs=costs
            )
            assert actual[:2] == brute_force_min_cost_repair(rows, faults, costs)[:2]


def test_repairs_example_conversation(spark):
    conversation = [
        (0, "system", "Be brief."),
        (1, "user", "Hi?"),
        (1, "user", "Hi?"),
        (4, "user", "Hello."),
        (5, "user", "Bye."),
    ]
    repaired = repair_conversations(
        spark.createDataFrame([(7, *row) for row in conversation], SCHEMA)
    )
    assert values(get_repair_reports(repaired)) == [(7, 2, 0, 1, 0, 3, 10, "KKDIKR")]
    expected_turns = [
        ("system", "Be brief."),
        ("user", "Hi?"),
        ("assistant", ""),
        ("user", "Hello."),
        ("assistant", "Bye."),
    ]
    assert values(repaired, "is_whole", "turns") == [(True, expected_turns)]


@pytest.mark.parametrize("part_rows", [512, 2])
def test_edge_case_repairs_match_brute_force(spark, part_rows):
    conversations = {
        seed: random_conversation(seed, 1 + seed % 7) for seed in range(1, 150)
    }
    conversations |= {
        None: random_conversation(0, 5),
        200: [(0, "user", "word " * 200_000)] * 3,
    }
    turns = spark.createDataFrame(
        [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows],
        SCHEMA,
    )
    repaired = repair_conversations(
        with_conflicting_columns(turns, "rows", "part", "count"), part_rows=part_rows
    )
    expected = [
        (conv_id, *result[:-1], str(result[-1]))
        for conv_id, rows in conversations.items()
        for result in [reference_repair(rows)]
    ]
    assert_same_rows(collect_repair_results(repaired), expected)


def test_splitting_skewed_conversation_preserves_results(spark):
    long_conversation = [
        (turn, role, text and f"{pos % 900} {text}")
        for pos, (turn, role, text) in enumerate(random_conversation(1, 1500))
    ]
    rows = [(1, *row) for row in long_conversation + [(5, "user", "Again.")] * 300] + [
        (2, *row) for row in random_conversation(2, 6)
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    repaired_parts = repair_conversations(turns, part_rows=64)
    assert repaired_parts.where("NOT is_whole").count() > 25
    unsplit_results = collect_repair_results(
        repair_conversations(turns, part_rows=2000)
    )
    assert_same_rows(collect_repair_results(repaired_parts), unsplit_results)
    assert_same_rows(
        collect_repair_results(repair_conversations(turns, part_rows=64, fan_in=4)),
        unsplit_results,
    )


@pytest.mark.parametrize(
    "costs",
    [
        EditCosts(),
        EditCosts(rerole=1, delete=1, insert=1, truncated=0),
        EditCosts(0, 9, 2, 5),
    ],
)
def test_any_merge_tree_matches_unsplit_audit(costs):
    rng = random.Random(5)

    def repair_recursively(signature, is_last):
        """Return the span repairs of a random merge tree, and a function mapping (start, end) states to the audit."""
        num_rows = len(signature) // 2
        if num_rows <= rng.randint(1, 3):
            repairs = repair_agenda.compute_span_repairs(signature, is_last, costs)
            return (
                repairs,
                lambda *endpoints: repair_agenda.repair(
                    signature, *endpoints, costs
                ).audit,
            )
        spans = pairwise(sorted({0, *rng.choices(range(1, num_rows), k=2), num_rows}))
        child_repairs, audit_fns = zip(
            *(
                repair_recursively(
                    signature[2 * start : 2 * end], is_last and end == num_rows
                )
                for start, end in spans
            )
        )
        repairs = repair_agenda.joined(child_repairs)
        states = {repair[:2]: repair.states for repair in repairs}
        return repairs, lambda *endpoints: "".join(
            audit_fn(*state_pair)
            for audit_fn, state_pair in zip(audit_fns, pairwise(states[endpoints]))
        )

    for _ in range(150):
        signature = "".join(
            rng.choice("uuaasx") + rng.choice("---tb")
            for _ in range(rng.randint(4, 30))
        )
        audit = repair_recursively(signature, True)[1](
            repair_agenda.START, repair_agenda.END
        )
        assert audit == repair_agenda.repair(signature, costs=costs).audit


def test_empty_input_returns_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).isEmpty()
