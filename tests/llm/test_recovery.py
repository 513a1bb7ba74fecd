"""Tests that operators return the same results with task retries and automatic broadcast joins disabled."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from cohortflow.llm import queries
from tests.llm.corpus import random_text
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    """Write a skewed synthetic corpus where one text and its near-duplicates make up a third of the rows."""
    data_dir = tmp_path_factory.mktemp("corpus")
    ids = list(range(90))
    texts = [
        random_text(doc_id, 60) if doc_id % 3 else f"{random_text(0, 200)} {doc_id % 4}"
        for doc_id in ids
    ]
    pages = {
        "url": ["http://example.org/"] * len(ids),
        "html": [f"<div><p>{text}</div>Imprint" for text in texts],
    }
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), data_dir / "documents.parquet"
    )
    pq.write_table(pa.table({"page_id": ids, **pages}), data_dir / "pages.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [random_text(0, 20)]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.page_main_text,
        queries.archived_pages,
        queries.stored_token_ids,
        queries.near_duplicate_classes,
        queries.benchmark_contamination,
        queries.token_alignment_scores,
    ],
)
def test_task_retries_are_idempotent(spark, corpus_dir, monkeypatch, query):
    baseline_df = query(spark, corpus_dir)
    map_in_arrow = type(baseline_df).mapInArrow

    def flaky_map_in_arrow(df, transform, schema):
        def fail_first_attempt(batches):
            yield from transform(batches)
            if not TaskContext.get().attemptNumber():
                raise ConnectionError("made-up loss of an executor")

        return map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(type(baseline_df), "mapInArrow", flaky_map_in_arrow)
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(
        collect_rows(query(no_broadcast_session, corpus_dir)), collect_rows(baseline_df)
    )
