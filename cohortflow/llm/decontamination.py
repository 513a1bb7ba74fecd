"""Benchmark decontamination: search a corpus's positional index for the benchmark's word n-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from cohortflow.llm.positional_index import PositionalIndex, extract_terms
from cohortflow.llm.texts import text_or_empty
from cohortflow.operators.joins import broadcast_if_small, match
from cohortflow.session import ScratchDir, materialize

_DOCUMENT_KEY = ["segment", "row"]


def build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return ``item_id`` and ``phrase`` for each distinct word n-gram of each benchmark item.

    An item with fewer than ``ngram_size`` words produces one phrase, and an item with no words produces none.
    """
    items = benchmark.select(
        "item_id", extract_terms(text_or_empty()).alias("terms")
    ).where("size(terms) > 0")
    starts = sequence(lit(0), greatest(size("terms") - ngram_size, lit(0)))
    phrases = transform(
        starts,
        lambda start: concat_ws(
            " ", *(get("terms", start + k) for k in range(ngram_size))
        ),
    )
    return items.select("item_id", explode(array_distinct(phrases)).alias("phrase"))


def measure_contamination(
    index: PositionalIndex, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Return each indexed document's ``n_words``, ``n_hit`` (words covered by a match) and sorted ``item_ids``.

    A nonzero ``slop`` adds ``n_near`` and ``near_item_ids``, which also count matches with up to that many words
    inserted into the n-gram. Benchmark rows sharing an ``item_id`` are treated as one item. Items with a null id
    count towards matched words but are not listed. With an empty benchmark every document is clean, and an empty
    index produces no rows.
    """
    ngrams = build_benchmark_ngrams(benchmark, ngram_size)
    matches = index.search(ngrams, slop)
    max_gaps = {("n_hit", "item_ids"): 0} | (
        {("n_near", "near_item_ids"): slop} if slop else {}
    )
    preceding_window = (
        Window.partitionBy(*_DOCUMENT_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    coverage_exprs = {}
    item_id_aggs = []
    output_columns = []
    for (count_col, ids_col), max_gap in max_gaps.items():
        is_within_gap = col("gap") <= max_gap
        end = when(is_within_gap, col("end"))
        coverage_exprs[count_col] = greatest(
            end - greatest("start", F.max(end).over(preceding_window)), lit(0)
        )
        item_id_aggs.append(
            sort_array(collect_set(when(is_within_gap, col("item_id")))).alias(ids_col)
        )
        output_columns += [
            coalesce(count_col, lit(0)).alias(count_col),
            coalesce(ids_col, array()).alias(ids_col),
        ]

    hit_counts = (
        matches.withColumns(coverage_exprs)
        .groupBy(*_DOCUMENT_KEY)
        .agg(*(F.sum(name).alias(name) for name in coverage_exprs))
    )
    matched_items = match(
        matches.select(*_DOCUMENT_KEY, "phrase", "gap").distinct(),
        ngrams,
        ["phrase"],
        "inner",
    )
    metrics = hit_counts.join(
        matched_items.groupBy(*_DOCUMENT_KEY).agg(*item_id_aggs), _DOCUMENT_KEY
    )
    return (
        index.documents()
        .join(metrics, _DOCUMENT_KEY, "left")
        .select("doc_id", "text_hash", "n_words", *output_columns)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Return the documents that contain no benchmark n-gram, with all columns unchanged.

    Rows are identified by id and text hash, so a clean row is kept even if it shares an id with a contaminated one.
    """
    spark = documents.sparkSession
    with ScratchDir(spark, "index") as scratch:
        index = PositionalIndex.build(documents, scratch.new_path())
        matched_keys = (
            index.search(build_benchmark_ngrams(benchmark, ngram_size), slop)
            .select(*_DOCUMENT_KEY)
            .distinct()
        )
        matched_docs = index.documents().join(matched_keys, _DOCUMENT_KEY, "left_semi")
        contaminated = materialize(
            matched_docs.select("doc_id", "text_hash").distinct(), "leaks"
        )
    join_condition = documents["doc_id"].eqNullSafe(contaminated["doc_id"]) & (
        xxhash64(text_or_empty()) == contaminated["text_hash"]
    )
    return documents.join(
        broadcast_if_small(contaminated, row_bytes=48), join_condition, "left_anti"
    )
