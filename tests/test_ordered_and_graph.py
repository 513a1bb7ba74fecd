"""Tests for the skew-resistant ordered and graph operators against plain Python reference implementations."""

import random
from collections import Counter

from pyspark.sql.functions import col

from cohortflow.operators.graph import connected_components, resolve_chains
from cohortflow.operators.ordered import with_running_max, with_running_totals
from cohortflow.schemas import LONG, STRING, make_struct
from tests.support import make_df, values

ENTRY_SCHEMA = make_struct(slot=LONG, owner=STRING, amount=LONG)
LINK_SCHEMA = make_struct(name=STRING, target=STRING)


def make_skewed_entries():
    """Build rows where about half share a hot key and many have a null key, so several groups span blocks."""
    rng = random.Random(1)
    owners = ["hot"] * 10 + [None] * 4 + list("abcxyz")
    amounts = [None, *range(-50, 500)]
    return [
        {"slot": slot, "owner": rng.choice(owners), "amount": rng.choice(amounts)}
        for slot in range(600)
    ]


def make_links_df(spark, edges):
    return make_df(
        spark, LINK_SCHEMA, [dict(zip(LINK_SCHEMA.names, edge)) for edge in edges]
    )


def test_running_totals_continue_across_blocks(spark):
    entries = make_skewed_entries()
    totals = Counter()
    running_totals = []
    for entry in entries:
        totals[entry["owner"]] += entry["amount"] or 0
        running_totals.append(totals[entry["owner"]])
    result = with_running_totals(
        make_df(spark, ENTRY_SCHEMA, entries),
        ["owner"],
        ["slot"],
        {"sum": col("amount")},
    )
    expected = [
        (entry["slot"], running, totals[entry["owner"]])
        for entry, running in zip(entries, running_totals)
    ]
    assert values(result, "slot", "sum", "sum_in_all") == expected


def test_running_max_continues_across_blocks(spark):
    entries = make_skewed_entries()

    def get_expected_max(slot):
        window_rows = (
            entry
            for entry in entries[: slot + 1]
            if entry["owner"] == entries[slot]["owner"]
        )
        return max(
            (entry["amount"] for entry in window_rows if entry["amount"] is not None),
            default=None,
        )

    result = with_running_max(
        make_df(spark, ENTRY_SCHEMA, entries), ["owner"], ["slot"], "amount"
    )
    assert values(result, "slot", "amount") == [
        (slot, get_expected_max(slot)) for slot in range(len(entries))
    ]


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    ids = [f"{i:04}" for i in range(700)]
    random.Random(2).shuffle(ids)
    chain = ids[:300]
    star = ids[300:650]
    cycle = ids[650:699]
    isolated_node = ids[699]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (isolated_node, isolated_node),
    ]
    expected = sorted(
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    )
    assert (
        values(connected_components(make_links_df(spark, edges + edges[:50])))
        == expected
    )


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    links = {f"n{i}": f"n{i + 1}" for i in range(37)}
    links |= {
        "self": "self",
        "to self": "self",
        "a": "b",
        "b": "a",
        "into loop": "a",
        "x": "y",
        "y": "z",
        "z": "x",
    }

    def follow_chain(name):
        path = [name]
        while links.get(path[-1], path[-1]) != path[-1]:
            if links[path[-1]] in path:
                return None
            path.append(links[path[-1]])
        return path[-1], len(path) - 1

    chains = resolve_chains(make_links_df(spark, links.items())).collect()
    actual = {
        row.name: (row.target, row.hops) if row.settled else None for row in chains
    }
    assert actual == {name: follow_chain(name) for name in links}


def test_graph_operators_handle_empty_input(spark):
    assert connected_components(make_links_df(spark, [])).isEmpty()
    assert resolve_chains(make_links_df(spark, [])).isEmpty()
