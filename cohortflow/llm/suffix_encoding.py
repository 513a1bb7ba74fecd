"""SentencePiece encoding by suffix-array matching, and decoding.

Each task concatenates the distinct words in a batch of documents and builds their suffix array. Two binary
searches per piece then find all of its occurrences. These form the edges of a lattice, which are sorted
by position and relaxed. The ids match those of the SentencePiece library, and no shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from cohortflow.llm import texts
from cohortflow.llm.piece_model import (
    ROOT,
    SPACE_MARKER,
    CharacterChains,
    Lattice,
    PieceModel,
    to_code_points,
    load_model,
    broadcast_model,
    batch_words,
)

_SLICE_BYTES = 8 << 20
_INDEX_BYTES = 256 << 10
_DECODE_BATCH_IDS = 1 << 20


def encode_documents(
    documents: DataFrame, model_file: str, as_unigram: bool = False
) -> DataFrame:
    """Encode each document, returning ``doc_id``, ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    Null or empty text produces no ids, and long texts are not truncated. Null and duplicate document ids are
    preserved, other columns are ignored, and empty input returns no rows. With ``as_unigram``, a BPE
    model segments text by maximising the total piece score instead of applying its merges.

    Text without spaces is also matched in bounded windows, even when pieces span every possible split point,
    as in a single repeated letter.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model_file)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slice_batches(batches, _SLICE_BYTES):
            codec = _get_codec(load_model(model_broadcast.value, as_unigram))
            ids = codec.encode(batch["text"])
            counts = ids.value_lengths().cast(pa.int64())
            lossless = pc.equal(codec.decode(ids), batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "n_tokens": counts,
                    "lossless": lossless,
                }
            )

    schema = "doc_id bigint, ids array<int>, n_tokens bigint, lossless boolean"
    return texts.map_batches(
        texts.select_id_and_text(documents), encode_batches, schema
    )


def decode_documents(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null lists are treated as empty, control ids are skipped, and invalid UTF-8 bytes become U+FFFD. Null
    and out-of-vocabulary ids are decoded as the unknown piece.
    """
    model_broadcast = broadcast_model(encoded_df.sparkSession, model_file)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = _get_codec(load_model(model_broadcast.value, False)).decode(
                batch["ids"]
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": text})

    input_df = encoded_df.select(
        col("doc_id").cast("bigint"), coalesce("ids", array()).alias("ids")
    )
    return texts.map_batches(input_df, decode_batches, "doc_id bigint, text string")


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorting on at least the first ``depth`` symbols of each suffix."""
    keys = np.cumsum(np.bincount(symbols) > 0)[symbols]
    prefix_length = 1
    while prefix_length < depth:
        if keys.max() >= 1 << 31:
            keys = np.unique(keys, return_inverse=True)[1] + 1
        combined_keys = keys * (keys.max() + 1)
        combined_keys[:-prefix_length] += keys[prefix_length:]
        keys = combined_keys
        prefix_length = 2 * prefix_length
    return np.argsort(keys)


class Codec:
    """Encodes and decodes Arrow columns with a SentencePiece model."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        names = [model.names[piece_id] for piece_id in model.usable]
        self._lengths = np.array([len(name) for name in names])
        # Suffixes starting with a piece sort between it and its lexicographic successor of the same length.
        self._bounds = np.array(
            names + [name[:-1] + chr(ord(name[-1]) + 1) for name in names]
        )
        self._adds_space = model.library.normalize("a").startswith(SPACE_MARKER)
        self._trims_spaces = model.library.normalize(" a") == model.library.normalize(
            "a"
        )
        self._surfaces = pa.array(
            [self._surface(piece_id) for piece_id in range(len(model.names))],
            pa.binary(),
        )

    def encode(self, column: pa.Array) -> pa.ListArray:
        words = self._model.pre_tokens(column)
        ids = [
            (
                self._encode_overlong(words.distinct[chunk])
                if is_overlong
                else self._encode_words(words.distinct[chunk])
            )
            for chunk, is_overlong in batch_words(
                pc.binary_length(words.distinct).to_numpy(), _INDEX_BYTES
            )
        ]
        return words.concatenate(
            pa.chunked_array(ids, pa.list_(pa.int32())).combine_chunks()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        chunks = texts.chunk_by_size(ids.value_lengths().to_numpy(), _DECODE_BATCH_IDS)
        return pa.chunked_array(
            [self._decode_lists(ids[chunk]) for chunk in chunks], pa.string()
        ).combine_chunks()

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        symbols, offsets = to_code_points(words)
        lattice, chains = self._lattice(symbols, offsets)
        backpointers = self._model.relax(lattice)
        piece_by_end = np.full(len(symbols), -1, np.int32)
        active_nodes = chains.after[offsets[1:] - 1]
        while len(active_nodes):
            edges = backpointers[active_nodes]
            piece_by_end[chains.by_position[active_nodes - 1]] = lattice.piece[edges]
            active_nodes = lattice.source[edges]
            active_nodes = active_nodes[active_nodes != ROOT]
        return self._with_fallback(piece_by_end, symbols, offsets)

    def _encode_overlong(self, word: pa.Array) -> pa.ListArray:
        def build_lattice(window: pa.Array) -> Lattice:
            return self._lattice(*to_code_points(window))[0]

        pieces, characters, _ = self._model.relax_in_windows(
            word[0].as_py(), build_lattice, self._model.is_unigram
        )
        return self._with_fallback(pieces, characters, np.array([0, len(pieces)]))

    def _lattice(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[Lattice, CharacterChains]:
        chains = CharacterChains.of(
            np.diff(offsets), np.full(len(offsets) - 1, ROOT), ROOT + 1
        )
        depth, sources, targets, _, level_ends = chains
        starts, piece_indices = self._occurrences(symbols)
        ends = starts + self._lengths[piece_indices] - 1
        in_word = depth[ends] >= ends - starts
        is_unknown = np.ones(len(symbols), bool)
        is_unknown[starts[starts == ends]] = False
        edges = [
            (
                sources[is_unknown],
                targets[is_unknown],
                np.full(is_unknown.sum(), self._model.unknown),
            ),
            (
                sources[starts[in_word]],
                targets[ends[in_word]],
                self._model.usable[piece_indices[in_word]],
            ),
        ]
        return Lattice.of(edges, np.append([ROOT, ROOT + 1], level_ends)), chains

    def _occurrences(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find all matches of the usable pieces, returning their start positions and indices into ``usable``."""
        width = int(self._lengths.max())
        order = build_suffix_array(symbols, width)
        padded = np.concatenate((symbols, np.zeros(width, symbols.dtype)))
        suffixes = np.ndarray(
            len(symbols), f"<U{width}", padded, strides=(symbols.itemsize,)
        )
        lower, upper = np.split(np.searchsorted(suffixes[order], self._bounds), 2)
        return order[texts.concat_ranges(lower, upper - lower)], np.repeat(
            np.arange(len(lower)), upper - lower
        )

    def _with_fallback(
        self, piece_by_end: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Build each word's ids from the piece ending at each character, using byte fallback if available."""
        model = self._model
        widths = (piece_by_end >= 0).astype(np.int64)
        is_unknown = piece_by_end == model.unknown
        after_unknown = np.roll(is_unknown, 1)
        after_unknown[offsets[:-1]] = False
        widths[is_unknown] = model.unknown_widths(
            symbols[is_unknown], after_unknown[is_unknown]
        )
        ids = np.repeat(piece_by_end, widths)
        if model.has_bytes:
            unknown_bytes = symbols[is_unknown].tobytes().decode("utf-32-le").encode()
            ids[ids == model.unknown] = model.byte_pieces[
                np.frombuffer(unknown_bytes, np.uint8)
            ]
        return texts.to_list_array(ids, texts.lengths_to_offsets(widths)[offsets])

    def _surface(self, piece_id: int) -> bytes:
        processor = self._model.library
        name = self._model.names[piece_id]
        if processor.is_byte(piece_id):
            return bytes([int(name[1:-1], 16)])
        if processor.is_control(piece_id) or processor.is_unknown(piece_id):
            return processor.decode([piece_id]).encode()
        return name.replace(SPACE_MARKER, " ").encode()

    def _decode_lists(self, id_lists: pa.ListArray) -> pa.Array:
        unknown_id = self._model.unknown
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, unknown_id)
        data, offsets = texts.to_utf8(self._surfaces.take(ids))
        row_bounds = pairwise(
            texts.lengths_to_offsets(id_lists.value_lengths().to_numpy())
        )
        spans = (
            data[offsets[start] + self._added_spaces(ids[start:end]) : offsets[end]]
            for start, end in row_bounds
        )
        return pa.array(
            [span.tobytes().decode(errors="replace") for span in spans], pa.string()
        )

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that normalisation added or would remove."""
        n_spaces = 0
        for name in (
            self._model.names[piece]
            for piece in ids
            if not self._model.library.is_control(int(piece))
        ):
            n_spaces += name.startswith(SPACE_MARKER) and (
                self._adds_space or self._trims_spaces
            )
            if name != SPACE_MARKER or not self._trims_spaces:
                break
        return n_spaces


@lru_cache(maxsize=1)
def _get_codec(model: PieceModel) -> Codec:
    return Codec(model)
