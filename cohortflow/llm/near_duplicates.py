"""Cluster near-duplicate documents by weighted Jaccard similarity.

1. Compute a BagMinHash signature for each text and collapse exact duplicates into one node.
2. Group nodes that match in a signature band into an LSH bucket. Compare each node with the bucket's
   pivot (its most central node) by exact shingle overlap, and cluster the edges by connected components.
   This takes one comparison per variant of a text, even if the variants are not similar to each other.
3. Exhaustively search buckets that still contain multiple clusters, in tiles of bounded size. Skip pairs
   within the largest cluster and pairs of outliers: nodes with too many unique shingles to be similar
   to each other, such as different texts inside one long template.

Every edge is therefore verified exactly, and no connection within a bucket is missed. Shingle bags are
built and shuffled only for documents that share a bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    isnull,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)

from cohortflow.llm import texts
from cohortflow.llm.bag_minhash import (
    ShingleBags,
    compute_band_keys,
    compute_signatures,
)
from cohortflow.operators.graph import connected_components
from cohortflow.operators.joins import broadcast_if_small, match
from cohortflow.session import ScratchDir, materialize

_SLICE_BYTES = 1 << 20
_MEMBER_OVERHEAD = 128
# A member's kind is a bitmask of these flags. Pairs that share a flag do not need to be compared.
_IN_LARGEST, _OUTLIER, _KINDS = 1, 2, 4
# Floating-point tolerance, so that pairs exactly at the threshold still match.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings. By default, a pair at the threshold shares a bucket with probability 0.99994."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    block_shingles: int = 1 << 17


def find_duplicate_clusters(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the lowest id in its cluster) and ``class_size`` for each input row.

    A cluster is a connected component of similar pairs. Null text is treated as empty, and texts without
    words match only if they are equal. Long texts are not truncated. Rows with null or duplicate ids are
    clustered by their own text, other columns are ignored, and empty input returns no rows.
    """
    return _cluster_documents(documents, similarity).select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the lowest id, with all columns unchanged.

    Ties on id and text are broken by a hash of the whole row.
    """
    counts_df = (
        _cluster_documents(documents, similarity)
        .groupBy("doc_id", "digest", "leads")
        .count()
    )
    duplicate_keys_df = materialize(
        counts_df.where("NOT leads OR count > 1"), "surplus"
    )

    def join_documents(keys_df: DataFrame, how: str) -> DataFrame:
        join_condition = documents["doc_id"].eqNullSafe(keys_df["doc_id"]) & (
            _text_digest() == keys_df["digest"]
        )
        return documents.join(
            broadcast_if_small(keys_df, row_bytes=64), join_condition, how
        )

    unique_df = join_documents(duplicate_keys_df, "left_anti")
    tied_keys_df = duplicate_keys_df.where("leads")
    if tied_keys_df.isEmpty():
        return unique_df
    row_struct = struct("*")
    deduplicated_df = (
        join_documents(tied_keys_df, "left_semi")
        .groupBy(_text_digest())
        .agg(min_by(row_struct, md5(to_json(row_struct))))
    )
    return unique_df.union(deduplicated_df.toDF("digest", "row").select("row.*"))


def _text_digest() -> Column:
    return unhex(substring(sha2(texts.text_or_empty(), 256), 1, 32))


def _cluster_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts_df = texts.select_id_and_text(documents).withColumn("digest", _text_digest())
    with ScratchDir(documents.sparkSession, "near-duplicates") as scratch:
        compute_minhash = partial(_compute_minhash_batches, similarity=similarity)
        hashed_df = scratch.table(
            texts.map_batches(
                texts_df,
                compute_minhash,
                "doc_id bigint, digest binary, buckets array<bigint>",
            )
        )
        distinct_texts_df = hashed_df.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
        nodes = scratch.table(
            distinct_texts_df.withColumn("node", monotonically_increasing_id())
        )

        members = scratch.table(_shared_buckets(nodes, scratch))
        bags = scratch.table(
            _build_candidate_bags(members, nodes, texts_df, similarity, scratch)
        )
        roots = connected_components(_find_pivot_edges(members, bags, similarity))
        cross_edges_df = scratch.table(
            _find_cross_cluster_edges(members, bags, roots, similarity, scratch)
        )
        labelled_df = _add_cluster_labels(nodes.drop("buckets"), roots)
        if not cross_edges_df.isEmpty():
            labelled_df = _add_cluster_labels(
                labelled_df.withColumn("node", col("label")),
                connected_components(cross_edges_df),
            )

        clusters_df = labelled_df.groupBy("label").agg(
            F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("leader"),
            F.sum("copies").alias("class_size"),
        )
        digest_clusters_df = match(
            labelled_df.select("digest", "label"), clusters_df, ["label"]
        )
        is_representative = expr(
            "doc_id <=> leader.doc_id AND digest = leader.digest"
        ).alias("leads")
        clustered_df = match(hashed_df.drop("buckets"), digest_clusters_df, ["digest"])
        return materialize(
            clustered_df.select(
                "doc_id",
                "digest",
                col("leader.doc_id").alias("class_id"),
                "class_size",
                is_representative,
            ),
            "classes",
        )


def _compute_minhash_batches(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in texts.slice_batches(batches, _SLICE_BYTES):
        signatures = compute_signatures(
            ShingleBags.of(batch["text"], similarity.shingle_words),
            similarity.bands * similarity.band_rows,
        )
        yield batch.drop_columns("text").append_column(
            "buckets", compute_band_keys(signatures, similarity.bands)
        )


def _shared_buckets(nodes: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return ``bucket``, ``node`` and ``pivot`` for each non-pivot member of a bucket.

    The pivot is the member with the most collisions across all its buckets, typically the original among its variants.
    """
    members = nodes.select("node", explode("buckets").alias("bucket"))
    collision_counts_df = (
        members.groupBy("bucket")
        .agg((count("*") - 1).alias("others"))
        .where("others > 0")
    )
    candidates_df = scratch.table(
        match(members, collision_counts_df, ["bucket"], "inner")
    )
    scored_df = match(
        candidates_df,
        candidates_df.groupBy("node").agg(F.sum("others").alias("met")),
        ["node"],
        "inner",
    )
    pivots_df = scored_df.groupBy("bucket").agg(
        F.max(struct("met", "node"))["node"].alias("pivot")
    )
    return match(candidates_df.drop("others"), pivots_df, ["bucket"], "inner").where(
        "node != pivot"
    )


def _build_candidate_bags(
    members: DataFrame,
    nodes: DataFrame,
    rows: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Return ``node`` and ``bag`` for nodes that share a bucket, using a second pass over their texts."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slice_batches(batches, _SLICE_BYTES):
            bags = ShingleBags.of(batch["text"], similarity.shingle_words)
            yield pa.record_batch({"node": batch["node"], "bag": bags.as_sets()})

    candidate_nodes_df = members.select(
        explode(array("node", "pivot")).alias("node")
    ).distinct()
    candidate_keys_df = scratch.table(
        nodes.join(candidate_nodes_df, "node").select("doc_id", "digest", "node")
    )
    candidate_texts_df = match(
        rows,
        broadcast_if_small(candidate_keys_df, row_bytes=64),
        ["doc_id", "digest"],
        "inner",
    )
    bags = texts.map_batches(
        candidate_texts_df.select("node", "text"),
        shingle_batches,
        "node bigint, bag array<bigint>",
    )
    return bags.dropDuplicates(["node"])


def _meets_threshold(
    overlap: Column | np.ndarray, total_size: Column | np.ndarray, threshold: float
) -> Column | np.ndarray:
    """Return whether two bags meet the Jaccard threshold, given their overlap and the sum of their sizes."""
    return overlap >= (threshold - _EPSILON) * (total_size - overlap)


def _find_pivot_edges(
    members: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs_df = match(
        members.select("node", "pivot").distinct(), bags, ["node"], "inner"
    )
    pairs_df = match(pairs_df, bags.toDF("pivot", "other"), ["pivot"], "inner")
    overlap = explode(array(size(array_intersect("bag", "other"))))
    overlaps_df = pairs_df.select(
        "node",
        "pivot",
        (size("bag") + size("other")).alias("sizes"),
        overlap.alias("overlap"),
    )
    return overlaps_df.where(
        _meets_threshold(col("overlap"), col("sizes"), similarity.threshold)
    ).select("node", "pivot")


def _add_cluster_labels(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        match(rows, roots, ["node"])
        .withColumn("label", coalesce("root", "node"))
        .drop("root")
    )


def _filter_multi_cluster_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs with more than one cluster ``label``."""
    multi_cluster_keys_df = (
        rows.groupBy(key)
        .agg((F.min("label") != F.max("label")).alias("mixed"))
        .where("mixed")
    )
    return match(rows, multi_cluster_keys_df.select(key), [key], "left_semi")


def _find_cross_cluster_edges(
    members: DataFrame,
    bags: DataFrame,
    roots: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Return label pairs that connect all clusters with similar members in the same bucket."""
    unresolved_df = scratch.table(
        _filter_multi_cluster_keys(
            _add_cluster_labels(members.drop("pivot"), roots), "bucket"
        )
    )
    unresolved_bags_df = bags.join(
        unresolved_df.select("node", "label").distinct(), "node"
    )
    shingles_df = unresolved_bags_df.select(
        "node", "label", size("bag").alias("size"), explode("bag").alias("shingle")
    )
    # A bag's overlap with any other cluster is bounded by the number of its shingles that occur in multiple clusters.
    shared_counts_df = (
        _filter_multi_cluster_keys(shingles_df, "shingle")
        .groupBy("node", "label", "size")
        .count()
    )
    candidates_df = scratch.table(
        shared_counts_df.where(
            col("count") >= (similarity.threshold - _EPSILON) * col("size")
        )
    )

    # The overlap of two bags is bounded by the mean of their shared shingle counts, so two outliers can never match.
    is_outlier = ~_meets_threshold(col("count"), 2 * col("size"), similarity.threshold)
    candidate_members_df = match(
        unresolved_df,
        candidates_df.select("node", "size", is_outlier.alias("outlier")),
        ["node"],
        "inner",
    )
    tiles_df = _tiles(scratch.table(candidate_members_df), similarity.block_shingles)
    tile_bags_df = match(
        tiles_df,
        bags.join(candidates_df.select("node", "label"), "node"),
        ["node"],
        "inner",
    )
    grouped_tiles_df = tile_bags_df.groupBy("tile").agg(
        collect_list(struct("label", "bag")).alias("members")
    )
    return texts.map_batches(
        grouped_tiles_df,
        partial(_search_tiles, threshold=similarity.threshold),
        "one bigint, other bigint",
    )


def _tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return ``tile`` and ``node`` such that any two nodes in a bucket that could connect two clusters share a tile.

    A bucket's members are split into blocks by kind, and each tile pairs two blocks whose kinds share
    no flag. Tiles with the same nodes, produced by different bands, are deduplicated.
    """
    weight = col("size") + _MEMBER_OVERHEAD
    kind = col("kind")
    block_counts = col("blocks")
    cluster_weights_df = members.groupBy("bucket", "label").agg(
        F.sum(weight).alias("load")
    )
    largest_clusters_df = cluster_weights_df.groupBy("bucket").agg(
        F.max(struct("load", "label"))["label"].alias("largest")
    )
    flags = _IN_LARGEST * (col("label") == col("largest")).cast("int") + _OUTLIER * col(
        "outlier"
    ).cast("int")
    members = match(members, largest_clusters_df, ["bucket"], "inner").withColumn(
        "kind", flags
    )

    kind_weights = (
        F.sum(when(kind == kind_id, weight).otherwise(0)) for kind_id in range(_KINDS)
    )
    block_counts_df = members.groupBy("bucket").agg(
        array(*(ceil(total / block_shingles) for total in kind_weights)).alias("blocks")
    )
    block_id = (kind + _KINDS * pmod(xxhash64("node"), block_counts[kind])).alias(
        "block"
    )
    paired_block_ids = sequence(
        "their_kind", _KINDS * col("their_blocks") - 1, lit(_KINDS)
    )
    block_pairs_df = (
        match(members, block_counts_df, ["bucket"], "inner")
        .select(
            "bucket",
            "node",
            "kind",
            block_id,
            posexplode(block_counts).alias("their_kind", "their_blocks"),
        )
        .where("their_blocks > 0 AND (kind & their_kind) = 0")
        .withColumn("partner", explode(paired_block_ids))
    )
    tile_groups = block_pairs_df.where("block != partner").groupBy(
        "bucket", sort_array(array("block", "partner"))
    )
    distinct_tiles_df = (
        tile_groups.agg(sort_array(collect_list("node")).alias("nodes"))
        .select("nodes")
        .distinct()
    )
    return distinct_tiles_df.select(
        md5(col("nodes").cast("string")).alias("tile"), explode("nodes").alias("node")
    )


def _search_tiles(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = {
            edge
            for tile in batch["members"]
            for edge in _find_spanning_edges(*tile.values.flatten(), threshold)
        }
        yield pa.record_batch(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["one", "other"]
        )


def _find_spanning_edges(
    labels: pa.Array, bags: pa.ListArray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield one edge per cluster merge within a tile, so the edge count never exceeds the member count."""
    labels = labels.to_numpy().copy()
    sizes = bags.value_lengths().to_numpy()
    codes = pd.factorize(bags.flatten().to_numpy())[0]
    offsets = texts.lengths_to_offsets(sizes)
    _, first_indices, counts = np.unique(labels, return_index=True, return_counts=True)
    for member in np.flatnonzero(labels != labels[first_indices[counts.argmax()]]):
        if (labels == labels[0]).all():
            return
        in_bag = np.zeros(len(codes), bool)
        in_bag[codes[offsets[member] : offsets[member + 1]]] = True
        overlaps = np.add.reduceat(in_bag[codes], offsets[:-1], dtype=np.int64)
        is_match = _meets_threshold(overlaps, sizes + sizes[member], threshold) & (
            labels != labels[member]
        )
        for other_label in set(labels[is_match].tolist()):
            yield int(labels[member]), other_label
            labels[labels == other_label] = labels[member]
