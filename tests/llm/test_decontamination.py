"""Test phrase search and contamination detection against a brute-force scan."""

import re

import pytest

from cohortflow.llm.decontamination import measure_contamination, drop_contaminated
from cohortflow.llm.positional_index import PositionalIndex
from cohortflow.llm.texts import WORD_PATTERN
from tests.llm.corpus import (
    random_text,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_rows, values


def tokenize_words(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def find_phrase_matches(words, phrase, slop):
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        remaining = list(phrase)
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            if word == remaining[0] and not (remaining := remaining[1:]):
                yield start, end, end - start - len(phrase)
                break


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_across_segments_and_query_batches(
    spark, tmp_path, slop
):
    rows = [
        (doc_id, random_text(doc_id, doc_id % 7 * 9, vocabulary=4))
        for doc_id in range(60)
    ]
    phrases = [
        random_text(seed, 1 + seed % 6, vocabulary=5) for seed in range(100, 130)
    ]
    index = PositionalIndex.build(
        table(spark, rows), str(tmp_path / "index"), segment_bytes=6000
    )
    queries = table(spark, enumerate([*phrases, "", None]), "id", "phrase")
    actual = index.search(queries, slop, phrases_at_once=12).join(
        index.documents(), ["segment", "row"]
    )
    expected = [
        (doc_id, phrase, *match)
        for doc_id, text in rows
        for phrase in set(phrases)
        for match in find_phrase_matches(text.split(), phrase.split(), slop)
    ]
    assert {match[-1] for match in expected} == set(range(slop + 1))
    assert_same_rows(
        collect_rows(actual.select("doc_id", "phrase", "start", "end", "gap")), expected
    )


def test_hit_counts_and_item_ids_match_brute_force(spark, tmp_path):
    item_words = random_text(1, 25).split()
    items = [
        (1, " ".join(item_words)),
        (2, " ".join(item_words[5:17])),
        (2, "Émile"),
        (3, "ha " * 12),
        (4, "?!"),
        (5, None),
    ]
    items += [(None, "without an"), (10, " ".join(item_words))]
    texts = [
        f"{random_text(2, 30)} {', '.join(item_words).upper()}",
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
        " ".join([*item_words[:10], "inserted", *item_words[10:]]),
        "ha " * 5000,
        "émile",
        f"{random_text(3, 100_000)}\n{'_'.join(item_words[-10:])}",
    ]
    rows = with_edge_case_rows(texts)

    def compute_expected(text):
        words = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for item_id, terms in (
            (item_id, tokenize_words(item_text)) for item_id, item_text in items
        ):
            for offset in range(max(len(terms) - 9, bool(terms))):
                for start, end, _ in find_phrase_matches(
                    words, terms[offset : offset + 10], 0
                ):
                    hit_positions.update(range(start, end))
                    item_ids.add(item_id)
        return len(words), len(hit_positions), *sorted(item_ids - {None})

    index = PositionalIndex.build(
        with_conflicting_columns(table(spark, rows), "term", "row"),
        str(tmp_path / "index"),
    )
    actual = collect_rows(
        measure_contamination(index, table(spark, items, "item_id", "text")).drop(
            "text_hash"
        )
    )
    assert_same_rows(
        [(*row[:3], *row[3]) for row in actual],
        [(doc_id, *compute_expected(text)) for doc_id, text in rows],
    )


def test_inserted_words_break_exact_matches_but_match_within_slop(spark, tmp_path):
    item_words = random_text(1, 10).split()
    rows = [
        (
            count,
            " ".join(
                ["before", *item_words[:5], *["inserted"] * count, *item_words[5:]]
            ),
        )
        for count in range(4)
    ]
    index = PositionalIndex.build(table(spark, rows), str(tmp_path / "index"))
    actual = measure_contamination(
        index, table(spark, [(7, " ".join(item_words))], "item_id", "text"), slop=2
    )
    assert values(actual, "doc_id", "n_hit", "item_ids", "n_near", "near_item_ids") == [
        (0, 10, [7], 10, [7]),
        (1, 0, [], 11, [7]),
        (2, 0, [], 12, [7]),
        (3, 0, [], 0, []),
    ]


def test_drops_only_contaminated_rows(spark):
    leaked_text = random_text(1, 10)
    documents = with_conflicting_columns(
        table(
            spark,
            [(1, leaked_text), (1, "clean"), (None, leaked_text), (2, None), (2, None)],
        ),
        "text_hash",
    )
    decontaminated = drop_contaminated(
        documents, table(spark, [(0, leaked_text)], "item_id", "text")
    )
    assert decontaminated.columns == documents.columns
    assert values(decontaminated, "doc_id", "text") == [
        (1, "clean"),
        (2, None),
        (2, None),
    ]


def test_empty_tables_have_no_matches(spark):
    assert values(
        drop_contaminated(table(spark, [(1, "a")]), table(spark, [], "item_id", "text"))
    ) == [(1, "a")]
    assert (
        values(
            drop_contaminated(
                table(spark, []), table(spark, [(1, "a")], "item_id", "text")
            )
        )
        == []
    )
