"""Tests for Order MinHash against a reference implementation, and for its similarity estimates under edits."""

import random
from collections import Counter
from itertools import combinations
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from cohortflow.llm.order_minhash import CHARACTER_PATTERN, OrderMinHash
from tests.llm.corpus import (
    random_text,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_rows, get_physical_plan, values


def chained_hash(*parts):
    state = 42
    for part in parts:
        state = xxh64_intdigest(part, state)
    return state


def int32_bytes(number):
    return number.to_bytes(4, "little", signed=True)


def int64_bytes(number):
    return number.to_bytes(8, "little", signed=True)


def high_int32(hash_value):
    return (hash_value >> 32) - (hash_value >> 63 << 32)


def numbered(kmers):
    seen = Counter()
    for kmer in kmers:
        yield kmer, seen[kmer]
        seen[kmer] += 1


def reference_fingerprint(sketch, units):
    """Compute the fingerprint by re-sorting all (k-mer, occurrence) pairs for each component."""
    units = [unit.encode() for unit in units] or [b""]
    kmers = [
        int64_bytes(
            high_int32(chained_hash(int32_bytes(sketch.seed), *units[i : i + sketch.k]))
        )
        for i in range(len(units))
    ]
    ranks = [
        high_int32(chained_hash(kmer, int32_bytes(occurrence)))
        for kmer, occurrence in numbered(kmers)
    ]
    fingerprint = ""
    for component in range(sketch.components):
        start = (component << 32) // sketch.components - (1 << 31)
        order = sorted(range(len(ranks)), key=lambda i: (ranks[i] - start) % (1 << 32))
        selected = sorted((order * sketch.tuple_size)[: sketch.tuple_size])
        fingerprint += f"{chained_hash(int32_bytes(component), *(kmers[i] for i in selected)) & 0xFFFF:04x}"
    return fingerprint


def estimate_similarities(spark, sketch, pairs):
    pairs_df = table(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id",
        "one",
        "other",
    )
    fingerprints_df = sketch.with_fingerprint(
        sketch.with_fingerprint(pairs_df, "one", "mine"), "other", "theirs"
    )
    return [
        similarity
        for _, similarity in values(
            fingerprints_df.select(
                "doc_id", sketch.likeness(col("mine"), col("theirs"))
            )
        )
    ]


def test_character_fingerprints_match_reference(spark):
    sketch = OrderMinHash(
        k=4, tuple_size=3, components=10, unit=CHARACTER_PATTERN, seed=7
    )
    rows = with_edge_case_rows(
        ["ab" * 300, "abc", *(random_text(seed, 40, 5) for seed in range(20))]
    )
    documents = with_conflicting_columns(
        table(spark, rows), "draft0", "array1", "___________array0"
    )
    result = sketch.with_fingerprint(documents)
    assert result.columns == [*documents.columns, "fingerprint"]
    expected = [
        (doc_id, text, reference_fingerprint(sketch, text or ""))
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_rows(result.select("doc_id", "text", "fingerprint")), expected
    )


def test_word_fingerprints_match_reference(spark):
    sketch = OrderMinHash()
    long_text = random_text(1, 30_000, 20)
    cases = {
        long_text: long_text.split(),
        " \n": [],
        "漢字だ x😀é\tend": [*"漢字だx😀é", "end"],
        "z" * 40: ["z" * 32, "z" * 8],
    }
    result = sketch.with_fingerprint(
        table(spark, enumerate(cases)).withColumn("fingerprint", lit(0))
    )
    expected = [
        (text, reference_fingerprint(sketch, units)) for text, units in cases.items()
    ]
    assert_same_rows(collect_rows(result.select("text", "fingerprint")), expected)


def test_similarity_estimates_tuple_collision_probability(spark):
    # Without repeated words, this is the fraction of the union's word pairs that occur in both texts in the same order.
    def collision_probability(left, right):
        return len(set(combinations(left, 2)) & set(combinations(right, 2))) / len(
            list(combinations({*left, *right}, 2))
        )

    pairs = []
    for seed in range(40):
        words = [f"w{seed}x{i}" for i in range(400)]
        pairs.append((words[:350], words[200:] + words[30:200]))
    similarities = estimate_similarities(
        spark, OrderMinHash(k=1), [map(" ".join, pair) for pair in pairs]
    )
    assert mean(similarities) == pytest.approx(
        collision_probability(*pairs[0]), abs=0.03
    )


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    words = random_text(1, 2000).split()

    def replace_words(edit_rate):
        rng = random.Random(0)
        return [
            f"new{i}" if rng.random() < edit_rate else word
            for i, word in enumerate(words)
        ]

    variants = [
        words,
        replace_words(0.01),
        replace_words(0.05),
        replace_words(0.15),
        random_text(2, 2000).split(),
    ]
    variants += [words[1000:] + words[:1000], words * 2]
    pairs = [(" ".join(words), " ".join(variant)) for variant in variants]
    *edit_scores, swapped_score, doubled_score = estimate_similarities(
        spark, OrderMinHash(components=256), pairs
    )
    assert (
        edit_scores == sorted(set(edit_scores), reverse=True)
        and edit_scores[0] == 1
        and edit_scores[-1] == 0
    )
    assert swapped_score == pytest.approx(
        0.5, abs=0.1
    ) and doubled_score == pytest.approx(0.25, abs=0.1)


def test_fingerprinting_handles_empty_input_and_avoids_python_udfs_and_shuffles(spark):
    assert OrderMinHash().with_fingerprint(table(spark, [])).isEmpty()
    plan = get_physical_plan(
        OrderMinHash().with_fingerprint(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert not [node for node in ("Python", "Arrow", "Exchange") if node in plan]
