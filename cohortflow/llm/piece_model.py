"""An array-based SentencePiece model with lattice decoding.

The SentencePiece library loads the model and normalises text. Piece matching and path selection are
implemented here, vectorised across words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from cohortflow.llm import texts

SPACE_MARKER = "▁"
ROOT = 0

# SentencePiece's protobuf field numbers, model types and unknown-character penalty.
_TRAINER_SPEC, _MODEL_TYPE, _USER_SYMBOLS = 2, 3, 31
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 18
_WIDE_LEVEL_THRESHOLD = 16
_SYMBOL_BITS = 21
_LONG_WORD_BYTES = 64
_SCANNED_BYTES = 1 << 20
_WINDOW_CHARACTERS = 1 << 17


class Lattice(NamedTuple):
    """A lattice over a batch of words, with pieces as edges sorted by target position.

    Position 0 is the start of every word. The others are numbered in order of depth, and
    ``levels`` holds the first position at each depth, followed by the total number of positions.
    """

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(
        cls, edges: list[tuple[np.ndarray, np.ndarray, np.ndarray]], levels: np.ndarray
    ) -> Lattice:
        """Build a lattice from (source, target, piece) arrays. Pass shorter pieces first so ties go to the longest."""
        source, target, piece = (
            np.concatenate(column, dtype=np.int32) for column in zip(*edges)
        )
        order = (
            np.sort(target.astype(np.int64) << 32 | np.arange(len(target))) & 0xFFFFFFFF
        )
        return cls(source[order], target[order], piece[order], levels)

    def beyond(self, position: int) -> Lattice:
        """Return a lattice with only the edges that end after ``position``."""
        start = np.searchsorted(self.target, position, side="right")
        return Lattice(
            self.source[start:], self.target[start:], self.piece[start:], self.levels
        )

    def wide_levels(self) -> list[slice]:
        """Return an edge slice for each level with enough words to be worth vectorising."""
        return [slice(*bounds) for bounds in pairwise(self._wide_bounds())]

    def tail(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield (index, source, target, piece) for edges past the wide levels, which only the longest words reach."""
        start = self._wide_bounds()[-1]
        return zip(
            count(start),
            *(
                memoryview(column[start:])
                for column in (self.source, self.target, self.piece)
            ),
        )

    def _wide_bounds(self) -> list[int]:
        last_wide_level = np.flatnonzero(
            np.diff(self.levels) >= _WIDE_LEVEL_THRESHOLD
        ).max(initial=0)
        return np.searchsorted(
            self.target, self.levels[1 : last_wide_level + 2]
        ).tolist()


class CharacterChains(NamedTuple):
    """Each word's characters as transitions between ``before`` and ``after`` positions, numbered in level order."""

    depth: np.ndarray
    before: np.ndarray
    after: np.ndarray
    by_position: np.ndarray
    level_ends: np.ndarray

    @classmethod
    def of(
        cls, lengths: np.ndarray, starts: np.ndarray, first_position: int
    ) -> CharacterChains:
        depth = texts.concat_ranges(np.zeros_like(lengths), lengths)
        by_position = np.sort(depth << 32 | np.arange(len(depth))) & 0xFFFFFFFF
        after = np.empty(len(depth), np.int32)
        after[by_position] = first_position + np.arange(len(depth))
        before = np.roll(after, 1)
        before[depth == 0] = starts
        return cls(
            depth,
            before,
            after,
            by_position,
            first_position + np.cumsum(np.bincount(depth)),
        )


class Segmentation(NamedTuple):
    """A word's ``pieces``, their final ``characters``, and the path ``score`` when decoded by score."""

    pieces: np.ndarray
    characters: np.ndarray
    score: float


class PieceModel:
    """A unigram or BPE model whose pieces do not cross word boundaries. ``as_unigram`` forces unigram decoding."""

    def __init__(self, content: bytes, as_unigram: bool = False) -> None:
        self.library = processor = SentencePieceProcessor(model_proto=content)
        trainer_spec = _fields(_fields(content).get(_TRAINER_SPEC, b""))
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        piece_ids = range(len(processor))
        self.names = [processor.id_to_piece(piece) for piece in piece_ids]
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        usable = [
            piece
            for piece in piece_ids
            if not any(check(piece) for check in reserved_checks)
        ]
        if model_type not in (_UNIGRAM, _BPE) or _USER_SYMBOLS in trainer_spec:
            raise ValueError(
                "Only unigram and BPE models without user-defined symbols are supported."
            )
        if any(
            SPACE_MARKER in self.names[piece].lstrip(SPACE_MARKER) for piece in usable
        ):
            raise ValueError("The model's pieces must not reach across words.")

        self.is_unigram = as_unigram or model_type == _UNIGRAM
        self.unknown = processor.unk_id()
        self.usable = np.array(sorted(usable, key=lambda piece: len(self.names[piece])))
        self.scores = np.array([processor.get_score(piece) for piece in piece_ids])
        self.scores[self.unknown] = self.scores[usable].min() - _UNKNOWN_PENALTY
        self.byte_pieces = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.has_bytes = self.unknown not in self.byte_pieces
        self._score_of = {
            self.names[piece]: processor.get_score(piece) for piece in usable
        }
        bigrams = {
            ord(left) << _SYMBOL_BITS | ord(right)
            for name in self._score_of
            for left, right in pairwise(name)
        }
        self._neighbours = pd.Index(list(bigrams), np.int64)
        self._characters = [ord(name) for name in self._score_of if len(name) == 1]
        self._lengths = [
            len(name) if name in self._score_of else 1 for name in self.names
        ]
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._merges_end_between)

    def pre_tokens(self, column: pa.Array) -> texts.TextParts:
        """Normalise texts and split before each run of spaces. Also split long words at guaranteed token boundaries."""
        normalised = pa.array(
            [self.library.normalize(text.as_py()) for text in column], pa.string()
        )
        data, offsets = texts.to_utf8(normalised)
        byte0, byte1, byte2 = SPACE_MARKER.encode()
        is_space = np.zeros(len(data) + 3, bool)
        is_space[3:-2] = (
            (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
        )
        is_part_start = is_space[3:] & ~is_space[:-3]
        lengths = np.diff(np.flatnonzero(is_part_start), prepend=0, append=len(data))
        if lengths.max() > _LONG_WORD_BYTES:
            in_long_word = np.repeat(lengths > _LONG_WORD_BYTES, lengths)
            is_part_start[in_long_word] |= self._certain_cuts(data[in_long_word])
        return texts.split_texts(data, offsets, is_part_start)

    def _certain_cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark the first byte of each character whose bigram with the previous character occurs in no piece."""
        is_boundary = np.zeros(len(data), bool)
        for offset in range(0, len(data), _SCANNED_BYTES):
            # Chunks overlap by two full characters; truncated UTF-8 sequences at either end are ignored.
            chunk = data[offset : offset + _SCANNED_BYTES + 12]
            code_points = np.frombuffer(
                chunk.tobytes().decode(errors="ignore").encode("utf-32-le"), "<u4"
            )
            can_split = (
                self._neighbours.get_indexer(
                    code_points[:-1].astype(np.int64) << _SYMBOL_BITS | code_points[1:]
                )
                < 0
            )
            if not self.has_bytes:
                # Without byte fallback, a run of unknown characters is a single token.
                in_vocab = np.isin(code_points, self._characters)
                can_split &= in_vocab[:-1] | in_vocab[1:]
            is_boundary[
                offset + np.flatnonzero(chunk & 0xC0 != 0x80)[1 : len(code_points)]
            ] = can_split
        return is_boundary

    def relax(self, lattice: Lattice) -> np.ndarray:
        """Return each position's backpointer (last edge on its path), using the model's unigram or BPE decoding."""
        return (
            self.relax_by_score(lattice)[0]
            if self.is_unigram
            else self.relax_by_merges(lattice)
        )

    def relax_by_score(
        self, lattice: Lattice, prefix_scores: Sequence[float] = (0,)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the Viterbi forward pass and return each position's backpointer and best path score.

        ``prefix_scores`` holds the scores of the leading positions, which have no incoming edges.
        """
        source, target, piece, levels = lattice
        path_scores = np.full(levels[-1], -np.inf)
        edge_scores = self.scores[piece]
        path_scores[: len(prefix_scores)] = prefix_scores
        for level in lattice.wide_levels():
            np.maximum.at(
                path_scores,
                target[level],
                path_scores[source[level]] + edge_scores[level],
            )
        for edge, start, end, _ in lattice.tail():
            path_scores[end] = max(
                path_scores.item(end), path_scores.item(start) + edge_scores.item(edge)
            )
        best_edges = np.flatnonzero(
            path_scores[source] + edge_scores == path_scores[target]
        )
        backpointers = np.zeros(levels[-1], np.int64)
        np.maximum.at(backpointers, target[best_edges], best_edges)
        return backpointers, path_scores

    def relax_by_merges(
        self, lattice: Lattice, prefix_pieces: Sequence[int] = ()
    ) -> np.ndarray:
        """Return the last edge of the BPE segmentation ending at each position.

        BPE scores are merge ranks, so summing them is meaningless. Instead, a path is the BPE segmentation if and
        only if every pair of adjacent pieces is the BPE segmentation of its own text (Berglund and van der
        Merwe, "Formalizing BPE Tokenization", 2023). Exactly one incoming edge per position satisfies this.

        ``prefix_pieces`` holds the last piece for each of the leading positions, which have no incoming edges.
        """
        source, target, piece, levels = lattice
        backpointers = np.zeros(levels[-1], np.int64)
        last_piece = np.full(levels[-1], self.unknown)
        last_piece[: len(prefix_pieces)] = prefix_pieces
        for level in lattice.wide_levels():
            codes, pair_keys = pd.factorize(
                last_piece[source[level]] * len(self.names) + piece[level]
            )
            valid_edges = (
                np.fromiter(map(self._stay_apart, pair_keys.tolist()), bool)[
                    codes
                ].nonzero()[0]
                + level.start
            )
            valid_targets = target[valid_edges]
            backpointers[valid_targets], last_piece[valid_targets] = (
                valid_edges,
                piece[valid_edges],
            )
        for edge, start, end, next_piece in lattice.tail():
            if self._stay_apart(last_piece.item(start) * len(self.names) + next_piece):
                backpointers[end], last_piece[end] = edge, next_piece
        return backpointers

    def relax_in_windows(
        self, word: str, build_lattice: Callable[[pa.Array], Lattice], by_score: bool
    ) -> Segmentation:
        """Segment a word that is too long for one lattice, such as one letter repeated millions of times.

        Windows overlap by the maximum piece length, and each resumes from the previous window's state. This gives
        the same path as decoding the full lattice, while storing only the last piece for each position.
        """
        overlap = max(self._lengths)
        path_scores = np.zeros(1)
        last_piece = np.full(len(word) + 1, self.unknown, np.int32)
        for offset in range(0, len(word), _WINDOW_CHARACTERS):
            start = max(offset - overlap, 0)
            end = offset + _WINDOW_CHARACTERS
            lattice = build_lattice(pa.array([word[start:end]])).beyond(offset - start)
            prefix_len = offset - start + 1
            if by_score:
                backpointers, path_scores = self.relax_by_score(
                    lattice, path_scores[-prefix_len:]
                )
            else:
                backpointers = self.relax_by_merges(
                    lattice, last_piece[start : offset + 1]
                )
            last_piece[offset + 1 : end + 1] = lattice.piece[backpointers[prefix_len:]]

        is_piece_end = np.zeros(len(word), bool)
        position = len(word)
        while position:
            is_piece_end[position - 1] = True
            position -= self._lengths[last_piece.item(position)]
        characters = np.frombuffer(word.encode("utf-32-le"), "<u4")[is_piece_end]
        return Segmentation(last_piece[1:][is_piece_end], characters, path_scores[-1])

    def unknown_widths(
        self, code_points: np.ndarray, after_unknown: np.ndarray
    ) -> np.ndarray:
        """Count tokens per out-of-vocabulary character: one per byte with byte fallback, otherwise one per run."""
        if self.has_bytes:
            return 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], code_points, side="right"
            )
        return np.where(after_unknown, 0, 1)

    def _merges_end_between(self, pair_key: int) -> bool:
        pieces = [
            self.names[piece]
            for piece in divmod(pair_key, len(self.names))
            if piece != self.unknown
        ]
        symbols = list("".join(pieces))
        while len(symbols) > 1:
            scores = [
                self._score_of.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -np.inf:
                break
            merge_idx = scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return symbols == pieces


@lru_cache(maxsize=1)
def load_model(content: bytes, as_unigram: bool) -> PieceModel:
    """Load the model, caching it per worker process."""
    return PieceModel(content, as_unigram)


def broadcast_model(spark: SparkSession, model_file: str) -> Broadcast:
    """Broadcast the model file's bytes for :func:`load_model`, so executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(model_file).read_bytes())


def batch_words(sizes: np.ndarray, limit: int) -> Iterator[tuple[slice, bool]]:
    """Yield word slices of total size under twice ``limit``. A word over ``limit`` gets its own slice, flagged True."""
    oversized = np.flatnonzero(sizes > limit)
    bounds = {chunk.start for chunk in texts.chunk_by_size(sizes, limit)} | {
        *oversized.tolist(),
        *(oversized + 1).tolist(),
        len(sizes),
    }
    return (
        (slice(start, end), sizes[start] > limit)
        for start, end in pairwise(sorted(bounds))
    )


def to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all words as a flat array, along with each word's offset."""
    utf32_bytes = texts.to_utf8(words)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), texts.lengths_to_offsets(
        pc.utf8_length(words).to_numpy()
    )


def _fields(message: bytes) -> dict[int, int | bytes]:
    """Parse a protobuf message into a dict keyed by field number, keeping the last value of each field."""
    fields, offset = {}, 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number] = read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number], offset = (
                message[offset : offset + size],
                offset + size,
            )
    return fields
