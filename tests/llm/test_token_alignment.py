"""Tests for cross-tokenizer alignment and its pair index against full-text encoding and reference counts."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, transform
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortflow.llm import queries
from cohortflow.llm.pair_bitmaps import MAX_SEGMENT_DOCUMENTS, PairIndex
from cohortflow.llm.token_alignment import (
    align_tokens,
    parse_group_ids,
    unpack_link_ids,
)
from tests.llm.corpus import (
    piece_model_path,
    random_text,
    table,
    tokenizer_path,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_rows, values

SCORE_COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
)


@cache
def libraries():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=piece_model_path())


def reference_alignment(text):
    """Return the (A ids, B ids) alignment groups and the links, computed by mapping each byte to its token."""
    tokenizer, processor = libraries()
    if not text or "▁" in text:
        return [], []
    encoding = tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = processor.encode(text)
    a_ids = encoding.ids
    a_sizes = list(map(len, encoding.tokens))
    b_sizes = [
        (
            1
            if processor.is_byte(piece_id)
            else len(processor.id_to_piece(piece_id).replace("▁", " ").encode())
        )
        for piece_id in b_ids
    ]
    byte_to_a, byte_to_b = (
        [token_index for token_index, size in enumerate(sizes) for _ in range(size)]
        for sizes in (a_sizes, b_sizes)
    )
    boundaries = sorted({0, *accumulate(a_sizes)} & {0, *accumulate(b_sizes)})
    groups = [
        (
            a_ids[byte_to_a[start] : byte_to_a[end - 1] + 1],
            b_ids[byte_to_b[start] : byte_to_b[end - 1] + 1],
        )
        for start, end in pairwise(boundaries)
    ]
    return groups, [
        (a_ids[i], b_ids[j])
        for i, j in sorted(set(zip(byte_to_a, byte_to_b, strict=True)))
    ]


def reference_scores(rows):
    aligned = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    doc_freq = Counter(pair for *_, links in aligned for pair in set(links))
    max_doc_freq = {
        a_id: count for (a_id, _), count in reversed(doc_freq.most_common())
    }
    for doc_id, groups, links in aligned:
        token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
        n_best = sum(doc_freq[pair] == max_doc_freq[pair[0]] for pair in links)
        serialised_groups = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        yield doc_id, *token_counts, len(groups), len(links), n_best, sum(
            map(doc_freq.get, links)
        ), serialised_groups


def awkward(seed):
    parts = [
        *"ab1'.;-é漢😀\n\t\r\x00\x1c\x85\xa0 　",
        " ",
        " ",
        "  ",
        "'s",
        "the",
        "<|endoftext|>",
        "</s>",
    ]
    rng = random.Random(seed)
    return "".join(rng.choices(parts, k=rng.randrange(1, 30)))


def build_pair_index(documents, folder):
    return PairIndex.build(
        documents, str(folder / "index"), tokenizer_path(), piece_model_path()
    )


def test_groups_and_links_match_full_text_reference(spark):
    rows = with_edge_case_rows(
        [
            *map(awkward, range(400)),
            "a ▁ cannot be told from a space",
            random_text(1, 30).replace(" ", ""),
        ]
    )
    aligned = align_tokens(
        with_conflicting_columns(table(spark, rows), "links"),
        tokenizer_path(),
        piece_model_path(),
    )
    unpacked = aligned.select(
        "doc_id",
        parse_group_ids(col("groups")),
        transform("links", lambda x: array(*unpack_link_ids(x))),
    )
    actual = [
        (
            doc_id,
            str([(group["a"], group["b"]) for group in groups]),
            str(list(map(tuple, links))),
        )
        for doc_id, groups, links in collect_rows(unpacked)
    ]
    assert_same_rows(
        actual,
        [(doc_id, *map(str, reference_alignment(text))) for doc_id, text in rows],
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_pair_counts_and_scores_match_reference(spark, tmp_path, broadcast_limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    # Cover batches that end mid-byte in a bitmap, multiple segments, and links repeated thousands of times.
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 301)
    texts = [
        random_text(seed % 900, seed % 12, 300)
        for seed in range(MAX_SEGMENT_DOCUMENTS + 700)
    ]
    rows = with_edge_case_rows(
        [*texts, "again " * 4097, "one two " * 1025, random_text(1, 40_000), "▁"]
    )
    index = build_pair_index(
        with_conflicting_columns(table(session, rows), "segment", "pair").coalesce(1),
        tmp_path,
    )
    assert_same_rows(
        collect_rows(index.document_scores().select(*SCORE_COLUMNS)),
        reference_scores(rows),
    )

    links_per_doc = [reference_alignment(text)[1] for _, text in rows]
    doc_freq, occurrences = (
        Counter(pair for links in links_per_doc for pair in container(links))
        for container in (set, list)
    )
    expected = [(*pair, count, occurrences[pair]) for pair, count in doc_freq.items()]
    assert_same_rows(
        collect_rows(index.pair_counts().select("a_id", "b_id", "documents", "links")),
        expected,
    )


def test_input_without_tokens_returns_zero_scores_or_no_rows(spark, tmp_path):
    assert (
        build_pair_index(table(spark, []), tmp_path / "none")
        .document_scores()
        .isEmpty()
    )
    scores = build_pair_index(
        table(spark, [(1, None), (2, "")]), tmp_path / "empty"
    ).document_scores()
    assert values(scores, *SCORE_COLUMNS) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2)
    ]


def test_sample_scores_match_reference(spark, sample_dir):
    rows = zip(
        *pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in reference_scores(rows)
    ]
    assert_same_rows(
        collect_rows(queries.token_alignment_scores(spark, sample_dir)), expected
    )
