"""Byte-level token alignment between two tokenizers.

Tokenizer A is a byte-level BPE and tokenizer B is a SentencePiece model. Both encode the text with a leading
space. Token boundaries shared by both split the text into *groups*, and every A token has a *link* to each
B token whose bytes it overlaps.

Neither tokenizer merges a word with the following whitespace, period or comma, so a text's alignment is the
concatenation of its word alignments. Each worker aligns distinct words once and keeps a bounded cache of results.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    lit,
    shiftright,
    split,
    split_part,
    struct,
    transform,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortflow.llm import texts

# A link is packed into one integer, with the B id in this many low bits and the A id above them.
ID_BITS = 21

ALIGNMENT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", "n_a", "n_b", "n_groups"], pa.int64()),
        "groups": pa.string(),
        "links": pa.list_(pa.int64()),
    }
)

_SLICE_BYTES = 3 << 20
_REMEMBERED_BYTES = 24 << 20
_WORDS_PER_CALL = 8192
_WORDS_PER_RUN = 32
# Appended to a SentencePiece model file, this sets normalizer_spec.add_dummy_prefix to false.
_NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"
_SEPARATORS, _STOPS = b" \n\t", b".,"
# Lookup table that flags the last two bytes of each non-ASCII whitespace character.
_IS_MULTIBYTE_SPACE_SUFFIX = np.isin(
    np.arange(1 << 16),
    [
        int.from_bytes(chr(code).encode()[-2:])
        for code in range(0x80, 0x3001)
        if chr(code).isspace()
    ],
)


def align_tokens(
    documents: DataFrame, tokenizer_file: str, model_file: str
) -> DataFrame:
    """Return ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups``, ``groups`` and ``links`` for each row.

    ``groups`` has the format ``a1,a2|b1;a3|b2,b3``. Read it with :func:`parse_group_ids`, and each link with
    :func:`unpack_link_ids`. Special token strings are treated as plain text. A text has no tokens if it is null,
    empty, or does not round-trip exactly through both tokenizers. Long texts are not truncated. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    models = broadcast_tokenizers(documents.sparkSession, tokenizer_file, model_file)
    return texts.map_batches(
        texts.select_id_and_text(documents),
        lambda batches: align_batches(batches, models),
        ALIGNMENT_SCHEMA,
    )


def parse_group_ids(groups: Column) -> Column:
    """Parse ``groups`` into an array of structs holding each group's ``a`` ids and ``b`` ids."""

    def parse_ids(group: Column, part_number: int) -> Column:
        return split(split_part(group, lit("|"), lit(part_number)), ",").cast(
            "array<int>"
        )

    entries = array_remove(split(groups, ";"), "")
    return transform(
        entries,
        lambda group: struct(
            parse_ids(group, 1).alias("a"), parse_ids(group, 2).alias("b")
        ),
    )


def unpack_link_ids(link: Column) -> tuple[Column, Column]:
    """Unpack a link into ``a_id`` and ``b_id`` columns."""
    a_id = shiftright(link, ID_BITS)
    b_id = link.bitwiseAND((1 << ID_BITS) - 1)
    return a_id.cast("int").alias("a_id"), b_id.cast("int").alias("b_id")


def broadcast_tokenizers(
    spark: SparkSession, tokenizer_file: str, model_file: str
) -> Broadcast:
    """Broadcast the contents of both tokenizer files so that executors do not need local copies."""
    return spark.sparkContext.broadcast(
        (Path(tokenizer_file).read_bytes(), Path(model_file).read_bytes())
    )


def align_batches(
    batches: Iterable[pa.RecordBatch], models: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Align a partition's documents a few megabytes at a time, yielding :data:`ALIGNMENT_SCHEMA` batches."""
    return map(
        _get_aligner(*models.value).align, texts.slice_batches(batches, _SLICE_BYTES)
    )


class _Aligner:
    def __init__(self, tokenizer_json: bytes, model_proto: bytes) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_buffer(tokenizer_json)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(
            model_proto=model_proto + _NO_DUMMY_PREFIX_PROTO
        )
        vocab = _get_vocab_bytes(self._a)
        pieces = _get_piece_bytes(self._b)
        if max(len(vocab), len(pieces)) > 1 << ID_BITS:
            raise ValueError(f"A vocabulary may have at most {1 << ID_BITS} ids.")
        self._spellings = pa.array(vocab, pa.binary()), pa.array(pieces, pa.binary())
        self._is_separator = _find_safe_split_bytes(pieces, rb"\S", _SEPARATORS)
        self._is_stop = _find_safe_split_bytes(pieces, b"[a-z]", _STOPS)
        self._known = self._align_words(pa.array([" "]))

    def align(self, documents: pa.RecordBatch) -> pa.RecordBatch:
        words = self._words(pc.binary_join_element_wise(" ", documents["text"], ""))
        aligned = self._look_up(words.distinct)
        is_empty = pc.binary_length(documents["text"]).to_numpy() == 0
        has_tokens = ~is_empty & (words.total(aligned["n_a"].to_numpy() == 0) == 0)
        lengths = np.diff(words.offsets)
        codes = words.codes[np.repeat(has_tokens, lengths)]
        offsets = texts.lengths_to_offsets(lengths * has_tokens)
        words = texts.TextParts(words.distinct, codes, offsets)
        counts = [
            words.total(aligned[name].to_numpy()) for name in ("n_a", "n_b", "n_groups")
        ]
        groups = pc.binary_join(
            texts.to_list_array(aligned["groups"].take(codes), offsets), ";"
        )
        return pa.record_batch(
            [documents["doc_id"], *counts, groups, words.concatenate(aligned["links"])],
            ALIGNMENT_SCHEMA,
        )

    def _words(self, prefixed_texts: pa.Array) -> texts.TextParts:
        data, offsets = texts.to_utf8(prefixed_texts)
        positions = np.flatnonzero(data <= max(_SEPARATORS + _STOPS))
        is_word_start = np.zeros(len(data), bool)
        is_word_start[positions] = self._both_cut(data, positions)
        return texts.split_texts(data, offsets, is_word_start)

    def _both_cut(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Flag safe split positions: a separator after non-whitespace, or a period or comma after a-z."""
        current, prev, prev2 = (
            data.take(positions - lag, mode="clip") for lag in range(3)
        )
        after_whitespace = (prev <= ord(" ")) | _IS_MULTIBYTE_SPACE_SUFFIX[
            prev2.astype(np.uint16) << 8 | prev
        ]
        after_letter = (prev >= ord("a")) & (prev <= ord("z"))
        return (
            self._is_separator[current] & ~after_whitespace
            | self._is_stop[current] & after_letter
        )

    def _look_up(self, words: pa.Array) -> pa.RecordBatch:
        """Look up or compute each word's alignment. The cache never evicts, since frequent words appear early."""
        indices = (
            pc.index_in(words, self._known["word"]).fill_null(-1).to_numpy().copy()
        )
        misses = words.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(misses))
        computed = (
            self._align_words(misses[i : i + _WORDS_PER_CALL])
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        alignments = pa.concat_batches([self._known, *computed])
        if alignments.nbytes <= _REMEMBERED_BYTES:
            self._known = alignments
        return alignments.take(indices)

    def _align_words(self, words: pa.Array) -> pa.RecordBatch:
        """Encode and align a batch of words. Words that do not round-trip exactly get no tokens."""
        data, offsets = texts.to_utf8(words)
        # Encode runs of consecutive words to reduce the tokenizers' per-call overhead.
        is_run_end = ~self._both_cut(data, offsets)
        is_run_end[::_WORDS_PER_RUN] = is_run_end[-1] = True
        a_ids, b_ids, is_lossless = self._encode(data, offsets, is_run_end)
        if not is_lossless.all():
            a_ids, b_ids, is_lossless = self._encode(
                data, offsets, is_run_end | np.append(~is_lossless, True)
            )

        # Byte offsets are cumulative across all words, so they are comparable between the tokenizers.
        a_offsets, b_offsets = (
            texts.lengths_to_offsets(pc.binary_length(vocab).to_numpy()[ids])
            for ids, vocab in zip((a_ids, b_ids), self._spellings)
        )
        word_offsets = texts.lengths_to_offsets(np.diff(offsets) * is_lossless)
        all_offsets, offset_counts = np.unique(
            np.concatenate([a_offsets, b_offsets]), return_counts=True
        )
        group_offsets = all_offsets[offset_counts == 2]

        # Each span between adjacent offsets is the overlap of exactly one A token and one B token.
        ends = all_offsets[1:]
        links = (
            a_ids[np.searchsorted(a_offsets, ends) - 1] << ID_BITS
            | b_ids[np.searchsorted(b_offsets, ends) - 1]
        )
        id_strings = (
            pc.binary_join(
                texts.to_list_array(
                    pa.array(ids).cast(pa.string()),
                    np.searchsorted(token_offsets, group_offsets),
                ),
                ",",
            )
            for ids, token_offsets in ((a_ids, a_offsets), (b_ids, b_offsets))
        )
        groups = texts.to_list_array(
            pc.binary_join_element_wise(*id_strings, "|"),
            np.searchsorted(group_offsets, word_offsets),
        )
        return pa.record_batch(
            {
                "word": words,
                "n_a": np.diff(np.searchsorted(a_offsets, word_offsets)).astype(
                    np.int32
                ),
                "n_b": np.diff(np.searchsorted(b_offsets, word_offsets)).astype(
                    np.int32
                ),
                "n_groups": groups.value_lengths(),
                "groups": pc.binary_join(groups, ";"),
                "links": texts.to_list_array(
                    links, np.searchsorted(all_offsets, word_offsets)
                ),
            }
        )

    def _encode(
        self, data: np.ndarray, offsets: np.ndarray, is_run_end: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return A and B ids for runs that round-trip through both tokenizers, and a mask of the words in them."""
        runs = texts.from_utf8(data, offsets[is_run_end])
        run_texts = runs.to_pylist()
        a_id_lists = [
            encoding.ids
            for encoding in self._a.encode_batch_fast(
                run_texts, add_special_tokens=False
            )
        ]
        encoded = [
            pa.array(ids, pa.list_(pa.int64()))
            for ids in (a_id_lists, self._b.encode(run_texts, num_threads=1))
        ]
        is_lossless = pc.and_(
            *(
                _decodes_to_words(ids, vocab, runs)
                for ids, vocab in zip(encoded, self._spellings)
            )
        )
        a_ids, b_ids = (ids.filter(is_lossless).flatten().to_numpy() for ids in encoded)
        return a_ids, b_ids, np.repeat(is_lossless, np.diff(np.flatnonzero(is_run_end)))


_get_aligner = lru_cache(maxsize=1)(_Aligner)


def _find_safe_split_bytes(
    pieces: list[bytes], prefix_pattern: bytes, candidates: bytes
) -> np.ndarray:
    """Build a byte lookup table of the candidates that never directly follow ``prefix_pattern`` in any piece."""
    patterns = {
        byte: re.compile(prefix_pattern + re.escape(bytes([byte])))
        for byte in candidates
    }
    return np.array(
        [
            byte in patterns and not any(map(patterns[byte].search, pieces))
            for byte in range(256)
        ]
    )


def _decodes_to_words(ids: pa.ListArray, vocab: pa.Array, words: pa.Array) -> pa.Array:
    token_bytes = pa.ListArray.from_arrays(ids.offsets, vocab.take(ids.values))
    return pc.equal(pc.binary_join(token_bytes, b""), words.cast(pa.binary()))


def _get_vocab_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return each token's raw bytes. Byte-level BPE keeps printable bytes and maps the rest to U+0100 onwards."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    byte_decoder = dict(enumerate(remapped_bytes, start=0x100))
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return [
        token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens
    ]


def _get_piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    pieces = enumerate(model.id_to_piece(list(range(len(model)))))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )
        for piece_id, piece in pieces
    ]
