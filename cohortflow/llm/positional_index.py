"""A positional inverted index with phrase and proximity search.

The index is partitioned by document: every few megabytes of text form a segment with its own posting
lists. Building it requires no shuffle, and the segment size bounds the posting list of even the most common word.
A phrase is searched only in segments that contain its rarest term. A search shuffles each required posting list
once and streams the phrases against it, regardless of how many phrases there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    isnotnull,
    lit,
    octet_length,
    regexp_extract_all,
    split,
    struct,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortflow.llm import texts
from cohortflow.operators.joins import broadcast_if_small, match
from cohortflow.session import ScratchDir, materialize

# Words are never empty, so the empty term is a safe sentinel for a segment's document start positions.
_DOCUMENT_STARTS_TERM = ""
_POSITION_BITS = 32
_CANDIDATE_BATCH_SIZE = 1 << 20

# A row is either a document or a posting list, with positions delta-encoded as little-endian 32-bit integers.
_POSTING_FIELDS = {"term": pa.string(), "occurrences": pa.int64(), "gaps": pa.binary()}
_DOCUMENT_FIELDS = dict.fromkeys(("row", "doc_id", "text_hash", "n_words"), pa.int64())
_INDEX_SCHEMA = pa.schema({"segment": pa.int64()} | _POSTING_FIELDS | _DOCUMENT_FIELDS)
_MATCHES_SCHEMA = pa.schema(
    {"phrase": pa.string()}
    | dict.fromkeys(("segment", "row", "start", "end", "gap"), pa.int64())
)


def extract_terms(text: Column) -> Column:
    """Split text into index terms, lowercasing ASCII letters only."""
    lowercased = translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return regexp_extract_all(lowercased, lit(texts.WORD_PATTERN), 0)


class PositionalIndex:
    """A positional index stored as Parquet under ``path``, built once and reused across searches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._stored = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(path)

    @classmethod
    def build(
        cls, documents: DataFrame, path: str, segment_bytes: int = 8 << 20
    ) -> PositionalIndex:
        """Index every word in the ``text`` column and write the index to a new directory.

        Each row is a separate document, even if its ``doc_id`` is null or duplicated. A null text has no
        words, a text longer than a segment is not split, and other columns are ignored. Empty input produces an
        empty index.
        """
        hashed_docs = texts.select_id_and_text(documents).withColumn(
            "text_hash", xxhash64("text")
        )
        index_df = texts.map_batches(
            hashed_docs,
            partial(_build_inverted_index, segment_bytes=segment_bytes),
            _INDEX_SCHEMA,
        )
        write_options = {
            "parquet.block.size": str(16 << 20),
            "parquet.enable.dictionary": "false",
        }
        index_df.write.options(**write_options).parquet(path, compression="zstd")
        return cls(documents.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and ``n_words`` for each document, keyed by ``segment`` and ``row``."""
        return self._stored.where(isnotnull("row")).select("segment", *_DOCUMENT_FIELDS)

    def postings(self) -> DataFrame:
        return self._stored.where(isnotnull("term")).select("segment", *_POSTING_FIELDS)

    def search(
        self, phrases: DataFrame, slop: int = 0, phrases_at_once: int = 10_000
    ) -> DataFrame:
        """Return all matches of each distinct ``phrase``, given as one or more terms separated by single spaces.

        A match starts at an occurrence of the first term, with the remaining terms following in order in the
        same document and at most ``slop`` intervening words in total. It spans word positions ``start``
        to ``end`` (exclusive), and ``gap`` counts the intervening words, so 0 is an exact match. Null
        and empty phrases match nothing.
        """
        with ScratchDir(phrases.sparkSession, "search") as scratch:
            phrases = scratch.table(
                phrases.select("phrase").where("phrase != ''").distinct()
            )
            phrase_terms = phrases.select(
                "phrase", explode(split("phrase", " ")).alias("term")
            )
            sentinel = phrases.sparkSession.range(0, 1, 1, 1).select(
                lit(_DOCUMENT_STARTS_TERM)
            )
            query_terms = broadcast_if_small(
                phrase_terms.select("term").union(sentinel).distinct(),
                octet_length("term") + 32,
            )
            postings = self.postings().join(query_terms, "term", "left_semi")
            term_stats = scratch.table(postings.drop("gaps"))

            probes = match(
                term_stats.drop("occurrences"),
                _find_rarest_terms(phrase_terms, term_stats),
                ["term"],
                "inner",
            ).drop("term")
            combined = postings.unionByName(
                probes, allowMissingColumns=True
            ).repartition("segment")
            postings_first = combined.sortWithinPartitions(
                "segment", isnotnull("phrase")
            )
            search_partition = partial(
                _search_segments, slop=slop, phrases_at_once=phrases_at_once
            )
            return materialize(
                texts.map_batches(postings_first, search_partition, _MATCHES_SCHEMA),
                "matches",
            )


def _search_segments(
    batches: Iterable[pa.RecordBatch], slop: int, phrases_at_once: int
) -> Iterator[pa.RecordBatch]:
    """Load one segment's posting lists at a time and stream the phrase rows that follow against them."""

    def split_runs(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
        group_keys = batch["segment"].to_numpy() * 2 + batch[
            "phrase"
        ].is_valid().to_numpy(zero_copy_only=False)
        bounds = np.flatnonzero(np.diff(group_keys, prepend=-1, append=-1))
        return (
            (group_keys[start], batch[start:end])
            for start, end in pairwise(bounds.tolist())
        )

    postings = None
    for group_key, group in groupby(
        (run for batch in batches for run in split_runs(batch)), itemgetter(0)
    ):
        if group_key % 2 == 0:
            postings = pa.Table.from_batches(rows for _, rows in group)
            continue
        segment = _Segment(postings)
        for _, rows in group:
            for offset in range(0, len(rows), phrases_at_once):
                yield from segment.search(
                    rows["phrase"][offset : offset + phrases_at_once], slop
                ).to_batches()


def _find_rarest_terms(phrase_terms: DataFrame, term_stats: DataFrame) -> DataFrame:
    """Return each phrase's least frequent term. If that term is not in the corpus, the phrase probes no segments."""
    term_counts = match(
        phrase_terms,
        term_stats.groupBy("term").agg(F.sum("occurrences").alias("occurrences")),
        ["term"],
    )
    sort_key = struct(coalesce("occurrences", lit(0)), "term")
    return term_counts.groupBy("phrase").agg(F.min(sort_key)["term"].alias("term"))


def _build_inverted_index(
    batches: Iterable[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch_idx, batch in enumerate(texts.slice_batches(batches, segment_bytes)):
        segment = TaskContext.get().partitionId() << 32 | batch_idx
        terms, term_ids, doc_starts = texts.split_words(batch["text"])
        sorted_keys = np.sort(
            term_ids.astype(np.int64) << _POSITION_BITS | np.arange(len(term_ids))
        )
        positions = np.concatenate((sorted_keys, doc_starts)).astype("<u4")
        occurrences = np.append(np.bincount(term_ids), len(doc_starts))
        offsets = texts.lengths_to_offsets(occurrences)
        gaps = np.diff(positions, prepend=positions[:1])
        gaps[offsets[:-1]] = positions[offsets[:-1]]
        yield _build_index_batch(
            segment,
            term=pa.concat_arrays([terms, pa.array([_DOCUMENT_STARTS_TERM])]),
            occurrences=occurrences,
            gaps=texts.from_utf8(gaps, offsets * gaps.itemsize, pa.binary()),
        )
        id_columns = {name: batch[name] for name in ("doc_id", "text_hash")}
        yield _build_index_batch(
            segment,
            row=np.arange(len(batch)),
            n_words=np.diff(doc_starts),
            **id_columns,
        )


def _build_index_batch(
    segment: int, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    columns["segment"] = np.full(num_rows, segment)
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in _INDEX_SCHEMA
        ],
        _INDEX_SCHEMA,
    )


class _Segment:
    """A subset of one segment's posting lists, stored as a sorted array of packed (term id, position) keys."""

    def __init__(self, postings: pa.Table) -> None:
        self._id = postings["segment"][0].as_py()
        self._terms = postings["term"].combine_chunks()
        self._counts = postings["occurrences"].to_numpy()
        self._offsets = texts.lengths_to_offsets(self._counts)
        prefix_sums = texts.lengths_to_offsets(
            texts.to_utf8(postings["gaps"].combine_chunks())[0].view("<u4")
        )
        base_keys = (np.arange(len(self._counts)) << _POSITION_BITS) - prefix_sums[
            self._offsets[:-1]
        ]
        self._keys = np.append(
            prefix_sums[1:] + np.repeat(base_keys, self._counts),
            len(self._counts) << _POSITION_BITS,
        )
        self._document_starts = self._positions(
            np.array([self._terms.index(_DOCUMENT_STARTS_TERM).as_py()])
        )

    def search(self, phrases: pa.Array, slop: int) -> pa.Table:
        words = pc.split_pattern(phrases, " ")
        flat_term_ids = (
            pc.index_in(words.values, self._terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        offsets = words.offsets.to_numpy()
        match_batches = []
        for length in np.unique(np.diff(offsets)):
            phrase_rows = np.flatnonzero(np.diff(offsets) == length)
            term_ids = flat_term_ids[offsets[phrase_rows, None] + np.arange(length)]
            has_all_terms = (term_ids >= 0).all(axis=1)
            phrase_rows = phrase_rows[has_all_terms]
            term_ids = term_ids[has_all_terms]
            for chunk in texts.chunk_by_size(
                self._counts[term_ids].min(axis=1) * (slop + 1), _CANDIDATE_BATCH_SIZE
            ):
                phrase_idx, start = self._intersect(term_ids[chunk], slop)
                match_batches.append(
                    self._follow(
                        phrases.take(phrase_rows[chunk]),
                        term_ids[chunk],
                        phrase_idx,
                        start,
                        slop,
                    )
                )
        return pa.Table.from_batches(match_batches, _MATCHES_SCHEMA)

    def _positions(self, term_ids: np.ndarray) -> np.ndarray:
        return (
            self._keys[
                texts.concat_ranges(self._offsets[term_ids], self._counts[term_ids])
            ]
            & (1 << _POSITION_BITS) - 1
        )

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value past all positions if none exists."""
        base_keys = term_ids << _POSITION_BITS
        return (
            self._keys[np.searchsorted(self._keys[:-1], base_keys + positions)]
            - base_keys
        )

    def _intersect(
        self, term_ids: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate phrase indices and starts by intersecting offset-aligned posting lists, shortest first."""
        frequency_order = np.argsort(self._counts[term_ids], axis=1)
        rarest_terms = term_ids[np.arange(len(term_ids)), frequency_order[:, 0]]
        phrase_idx = np.repeat(np.arange(len(term_ids)), self._counts[rarest_terms])
        starts = (self._positions(rarest_terms) - frequency_order[phrase_idx, 0])[
            :, None
        ] - np.arange(slop + 1)
        candidates = (phrase_idx[:, None] << _POSITION_BITS | starts)[starts >= 0]
        phrase_idx, start = np.divmod(
            np.unique(candidates) if slop else candidates, 1 << _POSITION_BITS
        )
        for term_offsets in np.roll(frequency_order, -1, axis=1).T:
            expected_pos = start + term_offsets[phrase_idx]
            within_slop = self._next(
                term_ids[phrase_idx, term_offsets[phrase_idx]], expected_pos
            ) <= expected_pos + slop * (expected_pos > start)
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        return phrase_idx, start

    def _follow(
        self,
        phrases: pa.Array,
        term_ids: np.ndarray,
        phrase_idx: np.ndarray,
        start: np.ndarray,
        slop: int,
    ) -> pa.RecordBatch:
        """Return the candidates whose terms occur in order, within ``slop`` and inside a single document."""
        end = start
        for term in term_ids.T:
            end = self._next(term[phrase_idx], end) + 1
        gap = end - start - term_ids.shape[1]
        row = np.searchsorted(self._document_starts, start, side="right") - 1
        doc_start = self._document_starts[row]
        matches = [
            phrases.take(phrase_idx),
            np.full(len(row), self._id),
            row,
            start - doc_start,
            end - doc_start,
            gap,
        ]
        return pa.record_batch(matches, _MATCHES_SCHEMA).filter(
            (gap <= slop) & (end <= self._document_starts[row + 1])
        )
