"""Test BagMinHash estimates, and check duplicate clusters against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cohortflow.llm import near_duplicates
from cohortflow.llm.bag_minhash import ShingleBags, compute_signatures
from cohortflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from cohortflow.llm.texts import WORD_PATTERN
from tests.llm.corpus import (
    random_text,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_rows, values


def count_shingles(text):
    words = re.findall(WORD_PATTERN, (text or "").lower())
    return Counter(
        tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, bool(words)))
    )


def brute_force_clusters(rows):
    bags, labels = [count_shingles(text) for _, text in rows], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        smaller, larger = sorted((bags[i], bags[j]), key=len)
        is_similar = (
            smaller
            and (overlap := (smaller & larger).total())
            and 5 * overlap >= 4 * (smaller | larger).total()
        )
        if is_similar or (rows[i][1] or "") == (rows[j][1] or ""):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    members = [
        [
            doc_id
            for (doc_id, _), other_label in zip(rows, labels)
            if other_label == label
        ]
        for label in labels
    ]
    return [
        (doc_id, min(set(ids) - {None}, default=None), len(ids))
        for (doc_id, _), ids in zip(rows, members)
    ]


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{pos}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1] * 60, [0] * 20 + [1] * 40),
        ([3, 1, 7], [5, 2, 6]),
        ([1000, 1], [700, 1]),
        ([1], [3]),
        ([90_000], [70_000]),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(one, other):
    num_trials, weights = 60, np.array([one, other])
    shingles = (
        np.random.default_rng(0)
        .integers(0, 2**64, (num_trials, 1, len(one)), np.uint64)
        .repeat(2, axis=1)
    )
    counts = np.broadcast_to(weights, shingles.shape)
    offsets = np.append(0, (counts > 0).sum(axis=2).cumsum())
    signatures = compute_signatures(
        ShingleBags(shingles[counts > 0], counts[counts > 0], offsets), 192
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)

    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    expected_std = (similarity * (1 - similarity) / 192) ** 0.5
    assert abs(estimates.mean() - similarity) < 4 * expected_std / num_trials**0.5
    assert estimates.std() < 1.4 * expected_std


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [random_text(1, 300), "two words", "", "la " * 500, random_text(2, 5)]
    batch_signatures = compute_signatures(ShingleBags.of(pa.array(texts), 5), 64)
    assert batch_signatures.tolist() == [
        compute_signatures(ShingleBags.of(pa.array([text]), 5), 64)[0].tolist()
        for text in texts
    ]


def test_clusters_match_brute_force(spark):
    base_text = random_text(1, 120)
    chain_words = random_text(2, 400).split()
    long_text = random_text(3, 30_000)
    texts = [
        base_text,
        base_text,
        base_text.upper().replace(" ", ", "),
        long_text,
        apply_random_edits(long_text, 0, 100),
        long_text[:50_000],
    ]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 100, 20)]
    # Similarities exactly at the threshold (0.80) and just below it (0.79).
    texts += [
        random_text(4, 104),
        random_text(4, 84),
        random_text(5, 104),
        random_text(5, 83),
    ]
    # The same shingles with different frequencies.
    texts += [f"{random_text(6, 20)} " * repeats for repeats in (2, 9, 10)]
    texts += [
        f"{random_text(7, 100)} {random_text(seed, 30)}" for seed in range(100, 115)
    ]
    rows = with_edge_case_rows(texts)
    clusters = find_duplicate_clusters(
        with_conflicting_columns(
            table(spark, rows), "node", "digest", "class_id", "bucket"
        )
    )
    assert_same_rows(collect_rows(clusters), brute_force_clusters(rows))


@pytest.fixture
def useless_pivots(monkeypatch):
    def fake_shared_buckets(nodes, scratch):
        return nodes.selectExpr("node", "explode(buckets) AS bucket", "-1L AS pivot")

    monkeypatch.setattr(near_duplicates, "_shared_buckets", fake_shared_buckets)


@pytest.fixture
def tiled_nodes(monkeypatch):
    """Record the number of nodes that each search assigns to tiles."""
    counts = []
    original_tiles = near_duplicates._tiles

    def spy_on_tiles(*args):
        assignments = original_tiles(*args)
        counts.append(assignments.count())
        return assignments

    monkeypatch.setattr(near_duplicates, "_tiles", spy_on_tiles)
    return counts


def test_tiles_find_all_edges_missed_by_pivots(spark, useless_pivots):
    variants = [apply_random_edits(random_text(1, 200), seed, 4) for seed in range(30)]
    rows = list(
        enumerate(
            variants + [apply_random_edits(text, 99, 1) for text in variants[:15]]
        )
    )
    expected = brute_force_clusters(rows)
    assert 5 < len({row[1] for row in expected}) <= 30
    assert_same_rows(
        collect_rows(
            find_duplicate_clusters(
                table(spark, rows), SimilarityConfig(block_shingles=1500)
            )
        ),
        expected,
    )


def test_tiles_cluster_outliers_with_similar_texts(spark, useless_pivots):
    # No two of the longer texts are similar, but most are similar to the shortest.
    texts = [
        f"{random_text(1, 104)} {random_text(100 + suffix_length, suffix_length)}"
        for suffix_length in (1, *range(13, 30))
    ]
    texts += [
        apply_random_edits(random_text(2, 200), seed, seed % 7) for seed in range(40)
    ]
    rows = list(enumerate(texts))
    clusters = find_duplicate_clusters(
        table(spark, rows), SimilarityConfig(block_shingles=700)
    )
    assert_same_rows(collect_rows(clusters), brute_force_clusters(rows))


def test_variants_and_templated_texts_skip_tiling(spark, tiled_nodes):
    original = random_text(1, 200)
    variants = [apply_random_edits(original, seed, 4) for seed in range(300)]
    templated = [
        f"{random_text(2, 174)} {random_text(seed, 30)}" for seed in range(100, 400)
    ]
    clusters = find_duplicate_clusters(
        table(spark, enumerate([*variants, original, *templated]))
    )
    expected = [(doc_id, 0, 301) for doc_id in range(301)] + [
        (doc_id, doc_id, 1) for doc_id in range(301, 601)
    ]
    assert values(clusters) == expected and tiled_nodes == [0]


def test_keeps_exactly_one_row_per_cluster(spark):
    text_a = random_text(1, 100)
    text_b = random_text(2, 100)
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (7, apply_random_edits(text_a, 0, 1)),
        (7, text_b),
        (8, None),
        (9, ""),
        (None, "alone"),
    ]
    documents = with_conflicting_columns(
        table(spark, rows), "digest", "leads", "count", "row"
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert values(deduplicated, "doc_id", "text") == [
        (None, "alone"),
        (5, text_a),
        (7, text_b),
        (8, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).isEmpty()
