"""Tests for each pipeline stage on edge-case rows normally filtered upstream, and for the pipeline on empty input."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import (
    piece_model_path,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

STAGES = dict(corpus_pipeline.STAGES)
COLUMNS = ("doc_id", "text", "lang")
BENCHMARK_PASSAGE = random_text(1, 10)

CLEAN_ROW = (1, random_text(2, 80), None)
CONTAMINATED_ROW = (1, f"{random_text(3, 80)} {BENCHMARK_PASSAGE}", "en")
NULL_ROW = (2, None, "en")
EMPTY_ROW = (3, "", None)
LONG_ROW = (None, random_text(4, 40_000), "en")
ROWS = [CLEAN_ROW, CLEAN_ROW, CONTAMINATED_ROW, NULL_ROW, EMPTY_ROW, LONG_ROW]


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [None, 1, 2], "text": [BENCHMARK_PASSAGE, None, ""]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


@pytest.fixture
def documents(spark):
    return with_conflicting_columns(
        table(spark, ROWS, *COLUMNS),
        "failure_bits",
        "digest",
        "text_hash",
        "row",
        "spans",
        "ids",
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_rules", [CLEAN_ROW, CLEAN_ROW, CONTAMINATED_ROW, LONG_ROW]),
        ("near_duplicates", [CLEAN_ROW, CONTAMINATED_ROW, NULL_ROW, LONG_ROW]),
        ("decontamination", [CLEAN_ROW, CLEAN_ROW, NULL_ROW, EMPTY_ROW, LONG_ROW]),
        ("personal_data", ROWS),
    ],
)
def test_stage_keeps_expected_rows_and_preserves_schema(
    spark, documents, folder, stage, kept
):
    result = STAGES[stage](spark, documents, folder)
    assert result.dtypes == documents.dtypes
    assert_same_rows(collect_rows(result.select(*COLUMNS)), kept)


def test_n_chars_is_updated_when_month_names_change(spark, folder):
    dates_df = table(
        spark,
        [(day, f"born {day} May 1980") for day in range(1, 9)]
        + [(9, None), (10, "no date")],
    )
    result = STAGES["personal_data"](
        spark, dates_df.selectExpr("*", "bigint(length(text)) AS n_chars"), folder
    )
    rows = collect_rows(result)
    assert (
        all(length == (text and len(text)) for _, text, length in rows)
        and len({row[2] for row in rows}) > 3
    )


def test_sentencepiece_stage_encodes_every_row(spark, documents, folder):
    processor = SentencePieceProcessor(model_file=piece_model_path())
    counts = STAGES["sentencepiece"](spark, documents, folder).select(
        "doc_id", "n_tokens"
    )
    assert_same_rows(
        collect_rows(counts),
        [(doc_id, len(processor.encode(text or ""))) for doc_id, text, _ in ROWS],
    )


def test_empty_corpus_returns_no_rows(spark, folder):
    table(spark, [], *COLUMNS).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
