"""An inverted index from aligned token id pairs to the documents that contain them, stored as compressed bitmaps.

Documents are numbered within segments of at most 2,048. A segment has one *posting* per pair: a bitmap of the
documents that contain the pair, plus bit planes for the repeat counts. Plane k stores bit k of each document's
link count minus one. Bitmaps are sparse and store only their non-zero bytes and those bytes' offsets.

Each task ORs the bitmaps of its batches into segments. Spark then popcounts the postings for corpus-wide counts,
which are joined back to the postings to score documents. Texts and individual links are never shuffled,
and even a pair that occurs in every document has at most one posting per segment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitmap_count,
    col,
    isnotnull,
    lit,
    reverse,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortflow.llm import texts
from cohortflow.llm.token_alignment import (
    ALIGNMENT_SCHEMA,
    align_batches,
    unpack_link_ids,
    broadcast_tokenizers,
)
from cohortflow.operators.joins import broadcast_if_small
from cohortflow.session import materialize

# A cell encodes one byte of one bitmap. From high to low bits it packs the pair, the layer (0 for the document
# bitmap, 1 + k for plane k), the byte offset and the byte value, so sorting cells groups them by bitmap.
_PLACE_SHIFT = 8
_LAYER_SHIFT = 16
_PAIR_SHIFT = 21
_MEMBER_BITS = 11
MAX_SEGMENT_DOCUMENTS = 1 << _MEMBER_BITS
_SEGMENT_CELLS = 4 << 20
_SCORED_CELLS = 1 << 18

_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")
_METADATA_COLUMNS = [name for name in ALIGNMENT_SCHEMA.names if name != "links"]
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "member": pa.int64(),
        **{name: ALIGNMENT_SCHEMA.field(name).type for name in _METADATA_COLUMNS},
        "pair": pa.int64(),
        "places": pa.list_(pa.binary()),
        "bits": pa.list_(pa.binary()),
    }
)
_PARTIAL_SCORES_SCHEMA = pa.schema(
    dict.fromkeys(["segment", "member", *_SCORE_COLUMNS], pa.int64())
)


class PairIndex:
    """A Parquet-backed index. One task writes a segment's documents and postings, so retries keep them consistent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        index_df = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(path)
        self._members = index_df.where(isnotnull("member")).select(
            "segment", "member", *_METADATA_COLUMNS
        )
        self._postings = index_df.where(isnotnull("pair")).select(
            "segment", "pair", "places", "bits"
        )

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str,
        byte_tokenizer: str,
        piece_model: str,
        condense_groups: Callable[[pa.Array], pa.Array] | None = None,
    ) -> PairIndex:
        """Align every row as :func:`~cohortflow.llm.token_alignment.align_tokens` does, and index its links.

        Each row is a separate document, even if its id is null or duplicated. ``groups`` is about four times
        the size of the text; pass ``condense_groups`` to store a shorter string instead.
        """
        tokenizers = broadcast_tokenizers(
            documents.sparkSession, byte_tokenizer, piece_model
        )

        def index_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _build_segments(
                align_batches(batches, tokenizers),
                TaskContext.get().partitionId() << 32,
                condense_groups,
            )

        texts.map_batches(
            texts.select_id_and_text(documents), index_partition, _INDEX_SCHEMA
        ).write.parquet(path)
        return cls(documents.sparkSession, path)

    def pair_counts(self) -> DataFrame:
        """Return ``documents`` and ``links`` counts and an ``is_best`` flag per linked ``pair`` (``a_id``, ``b_id``).

        A pair is best if it has the highest document frequency for its A id, including ties.
        """

        def add_plane(acc: Column, plane: Column) -> Column:
            return 2 * acc + bitmap_count(plane)

        doc_count = bitmap_count(col("bits")[0])
        planes = F.slice("bits", 2, size("bits"))
        repeat_count = aggregate(reverse(planes), lit(0).cast("bigint"), add_plane)
        aggregates = F.sum(doc_count).alias("documents"), F.sum(
            doc_count + repeat_count
        ).alias("links")
        pairs = (
            self._postings.groupBy("pair")
            .agg(*aggregates)
            .select("*", *unpack_link_ids(col("pair")))
        )
        # Window partitions are bounded: an A id has at most one pair per id in B's vocabulary.
        return pairs.withColumn(
            "is_best",
            col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
        )

    def document_scores(self) -> DataFrame:
        """Return ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` and link frequency scores per document.

        ``n_links`` counts all links, ``n_best`` counts those whose pair is best, and ``count_sum`` sums the document
        frequency of each link's pair. A document without tokens scores zero, and an empty index returns no rows.
        """
        counts = materialize(
            self.pair_counts().select("pair", "documents", "is_best"), "pair-counts"
        )
        lookup = broadcast_if_small(counts, 32)
        postings = self._postings.join(lookup, "pair")
        if lookup is counts:
            # A shuffle join scatters each segment's postings. Co-locate them for efficient partial aggregation.
            postings = postings.repartition("segment").sortWithinPartitions("segment")
        partial_scores = texts.map_batches(
            postings, _score_postings, _PARTIAL_SCORES_SCHEMA
        )
        scores = partial_scores.groupBy("segment", "member").agg(
            *(F.sum(name).alias(name) for name in _SCORE_COLUMNS)
        )
        scored = self._members.join(scores, ["segment", "member"], "left")
        return scored.select(*_METADATA_COLUMNS, *_SCORE_COLUMNS).fillna(
            0, _SCORE_COLUMNS
        )


def _build_segments(
    aligned_batches: Iterable[pa.RecordBatch],
    segment: int,
    condense_groups: Callable[[pa.Array], pa.Array] | None,
) -> Iterator[pa.RecordBatch]:
    """Yield index rows for aligned documents, with segment ids starting at ``segment``."""
    bitmaps, doc_count = [], 0
    for remaining in aligned_batches:
        while len(remaining):
            chunk, remaining = (
                remaining[: MAX_SEGMENT_DOCUMENTS - doc_count],
                remaining[MAX_SEGMENT_DOCUMENTS - doc_count :],
            )
            metadata = {name: chunk[name] for name in _METADATA_COLUMNS}
            if condense_groups:
                metadata["groups"] = condense_groups(chunk["groups"])
            member_ids = doc_count + np.arange(len(chunk))
            yield _build_index_batch(segment, member=member_ids, **metadata)
            bitmaps.append(_build_bitmap_cells(chunk["links"], member_ids))
            doc_count += len(chunk)
            if (
                doc_count == MAX_SEGMENT_DOCUMENTS
                or sum(map(len, bitmaps)) >= _SEGMENT_CELLS
            ):
                yield _postings(segment, bitmaps)
                segment, bitmaps, doc_count = segment + 1, [], 0
    if bitmaps:
        yield _postings(segment, bitmaps)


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


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _merge_bitmap_cells(cells: np.ndarray) -> np.ndarray:
    """OR together cells that share a bitmap and byte offset. The input must be sorted."""
    return np.bitwise_or.reduceat(cells, _find_run_starts(cells >> _PLACE_SHIFT))


def _build_bitmap_cells(links: pa.ListArray, member_ids: np.ndarray) -> np.ndarray:
    """Encode the documents' links as cells of document bitmaps and repeat-count bit planes."""
    keys = np.sort(
        links.flatten().to_numpy() << _MEMBER_BITS
        | np.repeat(member_ids, links.value_lengths())
    )
    run_starts = _find_run_starts(keys)
    repeat_counts = np.diff(run_starts, append=len(keys)) - 1
    pair = keys[run_starts] >> _MEMBER_BITS
    member = keys[run_starts] & MAX_SEGMENT_DOCUMENTS - 1
    cells = pair << _PAIR_SHIFT | member >> 3 << _PLACE_SHIFT | 1 << (member & 7)
    layers = [_merge_bitmap_cells(cells)]
    while len(nonzero := np.flatnonzero(repeat_counts)):
        cells = cells[nonzero]
        repeat_counts = repeat_counts[nonzero]
        layers.append(
            _merge_bitmap_cells(cells[repeat_counts & 1 == 1])
            | len(layers) << _LAYER_SHIFT
        )
        repeat_counts >>= 1
    return np.concatenate(layers)


def _postings(segment: int, bitmaps: list[np.ndarray]) -> pa.RecordBatch:
    """Build one posting per pair, with ``places`` and ``bits`` for every layer up to its highest non-empty one."""
    cells = _merge_bitmap_cells(np.sort(np.concatenate(bitmaps)))
    pair_starts = _find_run_starts(cells >> _PAIR_SHIFT)
    min_keys = cells[pair_starts] >> _LAYER_SHIFT
    max_keys = cells[np.roll(pair_starts, -1) - 1] >> _LAYER_SHIFT
    layer_counts = max_keys - min_keys + 1
    offsets = np.append(
        np.searchsorted(
            cells, texts.concat_ranges(min_keys, layer_counts) << _LAYER_SHIFT
        ),
        len(cells),
    )
    places, bits = (
        texts.to_list_array(
            texts.from_utf8(values.astype(np.uint8), offsets, pa.binary()),
            texts.lengths_to_offsets(layer_counts),
        )
        for values in (cells >> _PLACE_SHIFT, cells)
    )
    return _build_index_batch(
        segment, pair=cells[pair_starts] >> _PAIR_SHIFT, places=places, bits=bits
    )


def _score_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(pc.binary_join(batch["bits"], b"")).to_numpy()
        # Each additional segment in a chunk needs its own accumulators, so count them towards the chunk size.
        sizes = sizes + MAX_SEGMENT_DOCUMENTS * (
            np.diff(batch["segment"].to_numpy(), prepend=-1) != 0
        )
        for chunk in texts.chunk_by_size(sizes, _SCORED_CELLS):
            yield _compute_partial_scores(batch[chunk])


def _compute_partial_scores(postings: pa.RecordBatch) -> pa.RecordBatch:
    """Aggregate a batch of postings into partial scores for the documents they reference."""
    layer_counts = postings["bits"].value_lengths().to_numpy()
    (places, offsets), (bits, _) = (
        texts.to_utf8(postings[name].flatten()) for name in ("places", "bits")
    )
    posting_idx = np.repeat(np.arange(len(postings)), layer_counts)
    layer_weights = 1 << np.maximum(
        texts.concat_ranges(np.zeros_like(layer_counts), layer_counts) - 1, 0
    )
    segments, segment_idx = np.unique(
        postings["segment"].to_numpy(), return_inverse=True
    )

    set_bits = np.flatnonzero(np.unpackbits(bits, bitorder="little").view(bool))
    bitmap_idx = np.repeat(np.arange(len(posting_idx)), np.diff(offsets))
    doc_idx = (
        segment_idx[posting_idx][bitmap_idx] << _MEMBER_BITS
        | places.astype(np.int64) << 3
    )[set_bits >> 3] | set_bits & 7
    source_bitmaps = bitmap_idx[set_bits >> 3]
    totals = np.zeros((len(_SCORE_COLUMNS), len(segments) << _MEMBER_BITS), np.int64)
    link_scores = (
        1,
        postings["is_best"].to_numpy(zero_copy_only=False)[posting_idx],
        postings["documents"].to_numpy()[posting_idx],
    )
    for total, link_score in zip(totals, link_scores):
        np.add.at(total, doc_idx, (layer_weights * link_score)[source_bitmaps])
    scored_docs = np.flatnonzero(totals[0])
    keys = (
        segments[scored_docs >> _MEMBER_BITS],
        scored_docs & MAX_SEGMENT_DOCUMENTS - 1,
    )
    return pa.record_batch(
        [*keys, *(total[scored_docs] for total in totals)], _PARTIAL_SCORES_SCHEMA
    )
