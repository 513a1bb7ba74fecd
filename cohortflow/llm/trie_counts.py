"""Token counting by dynamic programming over a trie, without materialising token ids.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts the
distinct pre-tokens in a batch of documents into a trie and scores each node once, regardless of how many
words share it. A document's count is the sum of the counts stored at its words' terminal nodes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cohortflow.llm import texts
from cohortflow.llm.piece_model import (
    ROOT,
    CharacterChains,
    Lattice,
    PieceModel,
    to_code_points,
    load_model,
    broadcast_model,
    batch_words,
)
from cohortflow.schemas import LONG, DOUBLE, make_struct

_SLICE_BYTES = 12 << 20
_TRIE_BYTES = 1 << 20
_SYMBOL_BITS = 21
_METRIC_TYPES = {"n_tokens": LONG, "unigram_tokens": LONG, "unigram_score": DOUBLE}


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id`` and SentencePiece token counts for each row, without a shuffle.

    ``unigram_tokens`` and ``unigram_score`` describe the segmentation with the highest total piece score.
    ``n_tokens`` matches the model's own encoder: it equals ``unigram_tokens`` for a unigram model, and for a
    BPE model it is computed from the merges on the same trie.

    Null or empty text counts as 0, and long texts are not truncated. Null and duplicate ids are preserved,
    other columns are ignored, and empty input returns no rows. Text without spaces is also counted in bounded
    windows, even when pieces span every possible split point, as in a single repeated letter.
    """
    return _count_tokens_with_key(documents, "doc_id", model_file).withColumnRenamed(
        "key", "doc_id"
    )


def aggregate_token_counts(
    documents: DataFrame, model_file: str, by: str = "source"
) -> DataFrame:
    """Group on column ``by`` and return ``key``, ``documents`` and ``n_tokens``. Nulls form their own group."""
    grouped_counts = _count_tokens_with_key(documents, by, model_file).groupBy("key")
    return grouped_counts.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("n_tokens")
    )


def _count_tokens_with_key(
    documents: DataFrame, key_column: str, model_file: str
) -> DataFrame:
    model_broadcast = broadcast_model(documents.sparkSession, model_file)

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in texts.slice_batches(batches, _SLICE_BYTES):
            model = load_model(model_broadcast.value, False)
            words = model.pre_tokens(batch["text"])
            totals = map(
                words.total, _get_token_counter(model).word_amounts(words.distinct)
            )
            yield pa.record_batch(
                {"key": batch["key"], **dict(zip(_METRIC_TYPES, totals))}
            )

    input_df = documents.select(col(key_column).alias("key"), texts.text_or_empty())
    return texts.map_batches(
        input_df,
        count_batch_tokens,
        make_struct(key=input_df.schema["key"].dataType, **_METRIC_TYPES),
    )


class Trie:
    """A trie of non-empty words, built one character position at a time so that nodes are numbered in level order."""

    def __init__(self, words: pa.Array) -> None:
        symbols, offsets = to_code_points(words)
        self.terminals = np.full(len(words), ROOT)
        links, levels = [np.array([-1])], [ROOT, ROOT + 1]
        active = np.arange(len(words))
        cursor = offsets[:-1]
        has_shared_prefix = len(words) > 1
        while has_shared_prefix and len(active):
            children, new_links = pd.factorize(
                self.terminals[active] << _SYMBOL_BITS | symbols[cursor]
            )
            self.terminals[active] = levels[-1] + children
            links.append(new_links)
            levels.append(levels[-1] + len(new_links))
            has_next = cursor + 1 < offsets[active + 1]
            active = active[has_next]
            cursor = cursor[has_next] + 1
            has_shared_prefix = len(new_links) < len(children)

        # Once no words share a prefix, insert their remaining suffixes in bulk.
        lengths = offsets[active + 1] - cursor
        suffixes = CharacterChains.of(lengths, self.terminals[active], levels[-1])
        suffix_links = (
            suffixes.before.astype(np.int64) << _SYMBOL_BITS
            | symbols[texts.concat_ranges(cursor, lengths)]
        )
        links.append(suffix_links[suffixes.by_position])
        self.terminals[active] = suffixes.after[np.cumsum(lengths) - 1]
        self.levels = np.append(levels, suffixes.level_ends)
        self._links = pd.Index(np.concatenate(links))
        self.parent, self.symbol = np.divmod(self._links.to_numpy(), 1 << _SYMBOL_BITS)

    def children(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the child node for each (node, symbol) pair, or -1 if there is none."""
        return self._links.get_indexer(nodes << _SYMBOL_BITS | symbols)


class _TokenCounter:
    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._endings = Trie(
            pa.array([model.names[piece_id][::-1] for piece_id in model.usable])
        )
        self._piece_at = np.full(self._endings.levels[-1] + 1, model.unknown, np.int32)
        self._piece_at[self._endings.terminals] = model.usable

    def word_amounts(self, words: pa.Array) -> list[np.ndarray]:
        """Compute :meth:`terminal_amounts` using tries of bounded size. Sorting groups words with a common prefix."""
        order = pc.sort_indices(words).to_numpy()
        metrics = [
            np.zeros(len(words), dtype) for dtype in (np.int64, np.int64, np.float64)
        ]
        for chunk, is_overlong in batch_words(
            pc.binary_length(words).to_numpy()[order], _TRIE_BYTES
        ):
            batch = words.take(order[chunk])
            results = (
                self._overlong_amounts(batch[0].as_py())
                if is_overlong
                else self.terminal_amounts(Trie(batch))
            )
            for metric, values in zip(metrics, results):
                metric[order[chunk]] = values
        return metrics

    def terminal_amounts(self, trie: Trie) -> list[np.ndarray]:
        """Return each word's model token count, and the token count and forward score of its best unigram path."""
        lattice = self._lattice(trie)
        backpointers, forward_scores = self._model.relax_by_score(lattice)
        model_counts = unigram_counts = self._path_lengths(trie, lattice, backpointers)
        if not self._model.is_unigram:
            model_counts = self._path_lengths(
                trie, lattice, self._model.relax_by_merges(lattice)
            )
        return [
            metric[trie.terminals]
            for metric in (model_counts, unigram_counts, forward_scores)
        ]

    def _overlong_amounts(self, word: str) -> tuple[int, int, float]:
        """Compute :meth:`terminal_amounts` for a word too long for a single trie, using one trie per window."""
        model = self._model

        def count_and_score(by_score: bool) -> tuple[int, float]:
            path = model.relax_in_windows(
                word, lambda window: self._lattice(Trie(window)), by_score
            )
            is_unknown = path.pieces == model.unknown
            widths = model.unknown_widths(
                path.characters[is_unknown],
                np.append(False, is_unknown[:-1])[is_unknown],
            )
            return np.count_nonzero(~is_unknown) + widths.sum(), path.score

        unigram_count, score = count_and_score(by_score=True)
        return (
            unigram_count if model.is_unigram else count_and_score(by_score=False)[0],
            unigram_count,
            score,
        )

    def _lattice(self, trie: Trie) -> Lattice:
        """Build the lattice of pieces ending at each node by walking up ``trie`` and down the reversed-piece trie."""
        targets = sources = np.arange(ROOT + 1, trie.levels[-1], dtype=np.int32)
        vocab_nodes = np.full(len(targets), ROOT)
        edges = []
        while len(targets) or not edges:
            vocab_nodes = self._endings.children(vocab_nodes, trie.symbol[sources])
            sources = trie.parent[sources]
            piece_ids = self._piece_at[vocab_nodes]
            # A single character always gets an edge, falling back to the unknown piece.
            is_edge = (piece_ids != self._model.unknown) | (not edges)
            edges.append(
                (
                    sources[is_edge].astype(np.int32),
                    targets[is_edge],
                    piece_ids[is_edge],
                )
            )
            can_extend = (vocab_nodes >= 0) & (sources != ROOT)
            targets = targets[can_extend]
            sources = sources[can_extend]
            vocab_nodes = vocab_nodes[can_extend]
        return Lattice.of(edges, trie.levels)

    def _path_lengths(
        self, trie: Trie, lattice: Lattice, backpointers: np.ndarray
    ) -> np.ndarray:
        predecessors = np.append(ROOT, lattice.source[backpointers[1:]])
        is_unknown = np.append(
            False, lattice.piece[backpointers[1:]] == self._model.unknown
        )
        lengths = np.append(0, np.ones(len(backpointers) - 1, np.int64))
        lengths[is_unknown] = self._model.unknown_widths(
            trie.symbol[is_unknown], is_unknown[predecessors[is_unknown]]
        )
        for start, end in pairwise(trie.levels[1:].tolist()):
            lengths[start:end] += lengths[predecessors[start:end]]
        return lengths


@lru_cache(maxsize=1)
def _get_token_counter(model: PieceModel) -> _TokenCounter:
    return _TokenCounter(model)
