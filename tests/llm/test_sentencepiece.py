"""Tests for suffix-array encoding, decoding and trie token counts against SentencePiece and brute force."""

import struct
import tracemalloc
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cohortflow.llm.piece_model import PieceModel
from cohortflow.llm.suffix_encoding import (
    Codec,
    decode_documents,
    encode_documents,
    build_suffix_array,
)
from cohortflow.llm.trie_counts import (
    Trie,
    _TokenCounter,
    count_tokens,
    aggregate_token_counts,
)
from tests.llm.corpus import (
    piece_model_path,
    random_text,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_rows, values

# Synthetic unigram vocabulary whose scores sum exactly in floating point, so rounding cannot break ties.
UNIGRAM_SCORES = {
    "▁": -2,
    "a": -3,
    "b": -3,
    "c": -4,
    "ab": -4,
    "bc": -4.5,
    "▁a": -3.5,
    "abc": -9,
    "aa": -6,
    "cab": -5,
}
TEXTS_STRATEGY = st.lists(
    st.text("aabbc   thein▁\né0漢🧪\x00", max_size=40), max_size=6
)


def build_unigram_model() -> bytes:
    """Serialise UNIGRAM_SCORES as a SentencePiece model protobuf without byte fallback."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    unknown_piece = encode_field(1, encode_field(1, b"<unk>") + b"\x18\x02")
    pieces = (
        encode_field(
            1, encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        )
        for piece, score in UNIGRAM_SCORES.items()
    )
    return (
        unknown_piece
        + b"".join(pieces)
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )


@cache
def codec_and_library(kind):
    model_bytes = (
        build_unigram_model()
        if kind == "unigram"
        else Path(piece_model_path()).read_bytes()
    )
    return Codec(PieceModel(model_bytes)), SentencePieceProcessor(
        model_proto=model_bytes
    )


@settings(max_examples=50, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1, max_size=80))
def test_suffixes_are_sorted_to_the_given_depth(symbols):
    prefixes = [
        symbols[start : start + 20]
        for start in build_suffix_array(np.array(symbols, np.uint32), 20)
    ]
    assert prefixes == sorted(
        symbols[start : start + 20] for start in range(len(symbols))
    )


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(texts=TEXTS_STRATEGY)
def test_encode_and_decode_match_sentencepiece(kind, texts):
    codec, processor = codec_and_library(kind)
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [processor.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        processor.decode(row) for row in ids.to_pylist()
    ]


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_text_without_spaces_splits_into_short_pre_tokens_with_same_ids(
    kind, monkeypatch
):
    monkeypatch.setattr("cohortflow.llm.piece_model._SCANNED_BYTES", 101)
    codec, processor = codec_and_library(kind)
    mixed_text = "".join(
        np.random.default_rng(1).choice(list("漢字だけの文章です。🧪éabcab"), 9000)
    )
    texts = pa.array(
        [
            random_text(1, 900).replace(" ", "\n"),
            random_text(2, 900).replace(" ", ""),
            mixed_text,
        ]
    )
    assert (
        max(
            len(pre_token.as_py())
            for pre_token in codec._model.pre_tokens(texts).distinct
        )
        < 1000
    )
    assert codec.encode(texts).to_pylist() == processor.encode(texts.to_pylist())


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
@pytest.mark.parametrize("window", [13, 100])
def test_windowing_preserves_segmentation_of_text_without_safe_split_points(
    kind, window, monkeypatch
):
    codec, processor = codec_and_library(kind)
    letters = "".join(np.random.default_rng(2).choice(["ab", "abc", "aa", "cab"], 90))
    texts = pa.array(
        [
            "a" * 201,
            "a" * 199,
            "x " + "=" * 150 + " y",
            letters,
            "ab" * 60 + "漢" * 70 + "a" * 65,
            "",
        ]
    )
    counter = _TokenCounter(codec._model)
    pre_tokens = codec._model.pre_tokens(texts)
    expected = [metric.tolist() for metric in counter.word_amounts(pre_tokens.distinct)]

    monkeypatch.setattr("cohortflow.llm.piece_model._WINDOW_CHARACTERS", window)
    monkeypatch.setattr("cohortflow.llm.suffix_encoding._INDEX_BYTES", 50)
    monkeypatch.setattr("cohortflow.llm.trie_counts._TRIE_BYTES", 50)
    assert codec.encode(texts).to_pylist() == processor.encode(texts.to_pylist())
    assert [
        metric.tolist() for metric in counter.word_amounts(pre_tokens.distinct)
    ] == expected


def test_peak_memory_is_bounded_for_long_single_character_run(monkeypatch):
    monkeypatch.setattr("cohortflow.llm.piece_model._WINDOW_CHARACTERS", 2000)
    monkeypatch.setattr("cohortflow.llm.piece_model._SCANNED_BYTES", 2000)
    monkeypatch.setattr("cohortflow.llm.suffix_encoding._INDEX_BYTES", 2000)
    codec = codec_and_library("unigram")[0]
    text = "a" * 100_001
    codec.encode(pa.array([text[:100]]))
    tracemalloc.start()
    try:
        assert len(codec.encode(pa.array([text])).flatten()) == 50_001
        assert tracemalloc.get_traced_memory()[1] < 40 * len(text)
    finally:
        tracemalloc.stop()


def test_encodes_decodes_and_counts_tokens_in_dataframe(spark):
    processor = codec_and_library("bpe")[1]
    rows = with_edge_case_rows(
        [
            random_text(1, 80),
            random_text(2, 100_000),
            "x" * 200_000,
            "a literal ▁ is read as a space",
        ]
    )
    rows.append((99, random_text(3, 20_000).replace(" ", "\n")))
    documents = with_conflicting_columns(table(spark, rows), "ids", "n_tokens", "key")
    expected = [
        (doc_id, processor.encode(text or ""), "▁" not in (text or ""))
        for doc_id, text in rows
    ]

    encoded = encode_documents(documents, piece_model_path())
    assert sorted(map(repr, collect_rows(encoded.drop("n_tokens")))) == sorted(
        map(repr, expected)
    )
    decoded = decode_documents(encoded, piece_model_path())
    assert_same_rows(
        collect_rows(decoded),
        [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows],
    )
    counts = count_tokens(documents, piece_model_path()).select("doc_id", "n_tokens")
    assert_same_rows(
        collect_rows(counts), [(doc_id, len(ids)) for doc_id, ids, _ in expected]
    )


def test_decode_handles_null_control_and_invalid_ids(spark):
    processor = codec_and_library("bpe")[1]
    hello_ids = processor.encode("Hello")
    rows = [
        (0, None),
        (1, [1, *hello_ids, 2]),
        (2, [processor.piece_to_id("<0xFF>")]),
        (3, [None, 99_999]),
    ]
    encoded = spark.createDataFrame(rows, "doc_id int, ids array<int>").coalesce(1)
    decoded = decode_documents(encoded, piece_model_path())
    assert values(decoded) == [
        (0, ""),
        (1, "Hello"),
        (2, "�"),
        (3, processor.decode([0, 0])),
    ]


def test_trie_shares_nodes_for_common_prefixes():
    trie = Trie(pa.array(["then", "the", "they", "a"]))
    assert trie.levels.tolist() == [0, 1, 3, 4, 5, 7]
    assert trie.parent[trie.terminals[[0, 2]]].tolist() == [trie.terminals[1]] * 2


def test_viterbi_scores_match_brute_force(spark, tmp_path):
    def compute_best_score(text):
        matching_pieces = [piece for piece in UNIGRAM_SCORES if text.startswith(piece)]
        return max(
            (
                UNIGRAM_SCORES[piece] + compute_best_score(text[len(piece) :])
                for piece in matching_pieces
            ),
            default=0,
        )

    rng = np.random.default_rng(1)
    processor = codec_and_library("unigram")[1]
    texts = ["".join(rng.choice(list("aabc "), 12)) for _ in range(40)] + [
        "",
        "ab?? ?c",
    ]
    (model_path := tmp_path / "unigram.model").write_bytes(build_unigram_model())
    counts = values(count_tokens(table(spark, enumerate(texts)), str(model_path)))
    assert [row[1:3] for row in counts] == [
        (len(processor.encode(text)),) * 2 for text in texts
    ]
    assert [row[3] for row in counts[:-1]] == [
        compute_best_score(processor.normalize(text)) for text in texts[:-1]
    ]


def test_trie_and_suffix_array_counts_match_for_bpe_vocabulary_in_unigram_mode(spark):
    documents = table(spark, with_edge_case_rows([random_text(1, 500)])).coalesce(1)
    encoded = encode_documents(documents, piece_model_path(), as_unigram=True)
    counts = count_tokens(documents, piece_model_path())
    assert values(encoded, "doc_id", "n_tokens") == values(
        counts, "doc_id", "unigram_tokens"
    )


def test_null_source_is_its_own_group_and_empty_input_returns_no_rows(spark):
    documents = table(
        spark,
        [(0, "a", None), (1, "a a", "x"), (2, None, "x")],
        "doc_id",
        "text",
        "source",
    )
    assert values(aggregate_token_counts(documents, piece_model_path())) == [
        (None, 1, 1),
        ("x", 2, 2),
    ]
    assert count_tokens(table(spark, []), piece_model_path()).isEmpty()
    assert encode_documents(table(spark, []), piece_model_path()).isEmpty()
