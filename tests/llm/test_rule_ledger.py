"""Tests for quality metrics against a Python reference, and for policies and ablations on a synthetic ledger."""

import random
import re
from collections import Counter
from unicodedata import category

from cohortflow.llm import rule_ledger
from cohortflow.llm.rule_ledger import BASE_POLICY, CURRENT_POLICY, RULES, get_rule_mask
from tests.llm.corpus import (
    random_text,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_rows, get_physical_plan, values

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\nx\n \n \nx \nx",
        "#1 <b> & $",
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            random_text(1, 3000, vocabulary=20),
            random_text(2, 150_000, vocabulary=300),
        ]
    )
    ledger = rule_ledger.build_ledger(
        with_conflicting_columns(
            table(spark, rows), "n_words", "failure_bits", "x", "bound"
        )
    )
    assert_same_rows(
        collect_rows(ledger.select("doc_id", *BASE_METRICS)),
        [(doc_id, *reference_metrics(text or "")) for doc_id, text in rows],
    )


def test_counts_letters_capitals_and_lines_in_mixed_unicode_text(spark):
    def compute_expected_metrics(text):
        categories = list(map(category, text))
        n_lines = sum(bool(line.strip(" \t\x0b\x0c\r")) for line in text.split("\n"))
        return (
            *reference_metrics(text),
            sum(code[0] in "LM" for code in categories),
            categories.count("Lu"),
            n_lines,
        )

    rng, characters = (
        random.Random(0),
        "aaaab    \n\n\t\x0b\x0c\r\x1c\x85\xa0ZÉß\u0301漢7#.😀",
    )
    rows = with_edge_case_rows(
        "".join(rng.choices(characters, k=length)) for length in range(300)
    )
    documents = with_conflicting_columns(
        table(spark, rows),
        "carried",
        "pieces",
        "words",
        "rest",
        "lines",
        "windows",
        "measured",
    )
    ledger = rule_ledger.build_ledger(documents).select(
        "doc_id", *BASE_METRICS, "n_letters", "n_capitals", "n_lines"
    )
    assert_same_rows(
        collect_rows(ledger),
        [(doc_id, *compute_expected_metrics(text or "")) for doc_id, text in rows],
    )
    assert_same_rows(
        collect_rows(
            rule_ledger.filter_by_policy(
                documents, rule_ledger.QualityPolicy(0, fatal=0)
            )
        ),
        collect_rows(documents),
    )


def test_rules_set_failure_bits_and_policy_applies_weights(spark):
    lines = [random_text(seed, 12) for seed in range(10)]
    cases = [
        (random_text(1, 50), [], True),
        (random_text(1, 49), ["too_short"], False),
        (None, ["too_short"], False),
        (f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}", [], True),
        (
            f"{random_text(1, 25)} {random_text(2, 49)} {random_text(1, 25)}",
            ["repeated_phrases"],
            False,
        ),
        (random_text(1, 60) + "#" * 7, ["many_symbols"], False),
        (random_text(1, 60).replace(" ", "longer "), ["odd_word_length"], False),
        (
            " ".join(f"no{number}" for number in range(1000, 1060)),
            ["few_letters"],
            False,
        ),
        (random_text(1, 60).upper(), ["shouting"], False),
        ("\nmenu\n".join(lines), ["repeated_lines"], True),
        ("\n".join(f"• {line}" for line in lines), ["bullet_lines"], True),
        ("… \n".join(lines), ["teaser_lines"], True),
        (
            "\n".join(f"- {line}..." for line in lines),
            ["bullet_lines", "teaser_lines"],
            False,
        ),
    ]
    documents = with_conflicting_columns(
        table(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]), "kept"
    )
    ledger = rule_ledger.apply_policy(rule_ledger.build_ledger(documents))
    expected = [
        (doc_id, get_rule_mask(*rules), is_kept)
        for doc_id, (_, rules, is_kept) in enumerate(cases)
    ]
    assert values(ledger, "doc_id", "failure_bits", "kept") == expected

    filtered_df = rule_ledger.filter_by_policy(documents)
    assert filtered_df.schema == documents.schema
    assert values(filtered_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id, _, is_kept in expected if is_kept
    ]


def test_ablations_and_policy_comparison_use_failure_bits_without_text(spark):
    failures = [
        [],
        ["shouting"],
        ["shouting"],
        ["shouting", "too_short"],
        ["bullet_lines"],
    ]
    failures.append(["bullet_lines", "teaser_lines"])
    ledger = spark.createDataFrame(
        [(get_rule_mask(*rules), 10) for rules in failures],
        "failure_bits bigint, n_words bigint",
    )
    ablations = {
        row[0]: row[1:]
        for row in collect_rows(rule_ledger.compute_rule_ablations(ledger))
    }
    assert ablations.keys() == RULES.keys()
    assert ablations["shouting"] == (3, 2, 20, 0, 0)
    assert ablations["too_short"] == (1, 0, 0, 0, get_rule_mask("shouting"))
    assert ablations["bullet_lines"] == (2, 1, 10, 1, 0)
    assert ablations["very_long"] == (0, 0, 0, 0, None)

    changes = rule_ledger.compare_policies(ledger, BASE_POLICY, CURRENT_POLICY)
    expected = [(False, False, 1), (True, False, 3), (True, True, 2)]
    assert values(changes, "kept_before", "kept_after", "documents") == expected


def test_filtered_ledger_computes_metrics_once_without_python_udfs_or_shuffles(
    spark, sample_dir
):
    ledger = rule_ledger.build_ledger(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    plan = get_physical_plan(
        rule_ledger.apply_policy(ledger).where("kept AND n_repeat_words = 0")
    )
    # Trigrams are hashed once, and sorted once by hash and once by text.
    assert [
        plan.count(func_name)
        for func_name in ("regexp_replace", "array_remove", "xxhash64", "sort_array")
    ] == [1, 1, 1, 2]
    assert not re.search("Python|Arrow|Exchange", plan)


def test_empty_input_returns_no_ablations(spark):
    assert rule_ledger.compute_rule_ablations(
        rule_ledger.build_ledger(table(spark, []))
    ).isEmpty()
