"""End-to-end tests for the corpus queries and pipeline on dataset directories."""

import html
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from cohortflow.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    passes_luhn,
    piece_model_path,
    random_text,
    tokenizer_path,
)
from tests.support import assert_same_rows, collect_rows, values


@pytest.fixture(scope="module")
def texts(sample_dir):
    rows = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.archived_pages, queries.ARCHIVED_PAGES_SQL, id="archive"),
        pytest.param(
            queries.benchmark_contamination,
            queries.BENCHMARK_CONTAMINATION_SQL,
            id="contamination",
        ),
        pytest.param(
            queries.quality_verdicts, queries.QUALITY_VERDICTS_SQL, id="quality"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    conn = duckdb.connect()
    for name in ("documents", "pages", "benchmark"):
        conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    result = query(spark, sample_dir)
    expected = conn.sql(statement)
    assert result.columns == expected.columns
    assert_same_rows(collect_rows(result), expected.fetchall())


def test_page_main_text_extracts_article(spark, sample_dir):
    def extract_article_text(page_html):
        article_html = "".join(
            re.findall("<article>(.*)</article>", page_html or "", re.DOTALL)
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    extracted = queries.page_main_text(spark, sample_dir).select("page_id", "text")
    assert_same_rows(
        collect_rows(extracted),
        [(page["page_id"], extract_article_text(page["html"])) for page in pages],
    )


def test_sample_shards_are_balanced(spark, sample_dir, texts):
    shards_pdf = (
        queries.balanced_shards(spark, sample_dir).toPandas().sort_values("doc_id")
    )
    assert list(shards_pdf["size"]) == [
        len(text.encode()) + 1 for text in texts.values()
    ]
    assert list(shards_pdf.text_crc32) == [
        zlib.crc32(text.encode()) for text in texts.values()
    ]
    sizes = shards_pdf.groupby("shard")["size"].sum()
    assert (
        list(sizes.index) == list(range(8))
        and sizes.max() - sizes.min() <= shards_pdf["size"].mean()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in shards_pdf.groupby("shard").slot
    )


def test_sample_tokens_match_reference_tokenizers(spark, sample_dir, texts):
    piece_ids = SentencePieceProcessor(model_file=piece_model_path()).encode(
        list(texts.values())
    )
    assert values(
        queries.sentencepiece_ids(spark, sample_dir), "doc_id", "ids"
    ) == list(zip(texts, piece_ids))
    assert values(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens"
    ) == list(zip(texts, map(len, piece_ids)))

    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for text in texts.values()
    ]
    expected = zip(
        texts, np.cumsum([0, *map(len, ids)]), map(len, ids), map(zlib.crc32, ids)
    )
    assert values(queries.stored_token_ids(spark, sample_dir)) == list(expected)


def test_sample_pii_is_replaced_and_other_text_is_unchanged(spark, sample_dir, texts):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|\d{16}|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|[0-9a-f]{40}"
    )
    for doc_id, text in values(
        queries.pseudonymised_documents(spark, sample_dir), "doc_id", "text"
    ):
        matches = set(pii_pattern.findall(texts[doc_id]))
        false_positives = {
            value
            for value in matches
            if value.isdigit() and (value[0] == "0" or not passes_luhn(value))
        }
        assert matches & set(pii_pattern.findall(text or "")) == false_positives
        assert pii_pattern.sub("", texts[doc_id]) == pii_pattern.sub("", text or "")


def test_identical_sample_texts_share_a_duplicate_class(spark, sample_dir, texts):
    classes = dict(
        values(queries.near_duplicate_classes(spark, sample_dir), "doc_id", "class_id")
    )
    assert classes.keys() == texts.keys() and all(
        classes[canonical_id] == canonical_id for canonical_id in classes.values()
    )
    labelled_texts = {(text, classes[doc_id]) for doc_id, text in texts.items()}
    assert len(set(classes.values())) < len(labelled_texts) == len(set(texts.values()))


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The card number is synthetic.
    clean_text = random_text(1, 200)
    card = "4111111111111111"
    benchmark_text = random_text(2, 12)
    input_texts = [
        clean_text,
        f"{clean_text} and more",
        random_text(3, 80).upper(),
        f"{random_text(4, 80)} {benchmark_text}",
        f"{random_text(5, 80)} {card}",
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "lang": None, "ids": 1}
        for doc_id, text in enumerate(input_texts + EDGE_CASE_TEXTS)
    ]
    rows += [rows[0], {"doc_id": None, "text": random_text(6, 60_000), "lang": "en"}]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    processor = SentencePieceProcessor(model_file=piece_model_path())
    encoded = values(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids")
    decoded = [(doc_id, processor.decode(ids)) for doc_id, ids in encoded]
    assert decoded[:2] == [(None, random_text(6, 60_000)), (0, clean_text)]
    ((doc_id, pseudonymised),) = decoded[2:]
    assert (
        doc_id == 4
        and re.fullmatch(rf"{random_text(5, 80)} 4\d{{15}}", pseudonymised)
        and card not in pseudonymised
    )
