"""Test token ids stored in ORC against the reference tokenizer, and check the ORC file indexes."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from cohortflow.llm import orc_tokens
from tests.llm.corpus import (
    random_text,
    table,
    tokenizer_path,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import collect_rows


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizer_and_are_contiguous_in_doc_id_order(
    spark, tmp_path, name
):
    rows = with_edge_case_rows(
        [
            random_text(1, 50),
            "a   b\n\n c é \n'sup  's",
            random_text(2, 30_000),
            "x" * 50_000,
        ]
    )
    documents = with_conflicting_columns(
        table(spark, rows), "ids", "start", "part", "offset"
    )
    orc_tokens.write_tokens(documents, str(tmp_path), tokenizer_path(name), end_id=7)

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = []
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        expected.append((doc_id, offset, len(token_ids), token_ids))
        offset += len(token_ids)
    assert (
        collect_rows(orc_tokens.read_tokens(spark, str(tmp_path)).orderBy("start"))
        == expected
    )


@pytest.fixture
def several_files(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def test_rows_with_same_id_are_split_across_files_in_text_order(
    several_files, tmp_path
):
    texts = sorted(random_text(seed, 30) for seed in range(90))
    orc_tokens.write_tokens(
        table(several_files, [(None, text) for text in texts]),
        str(tmp_path),
        tokenizer_path(),
    )
    assert (
        collect_rows(
            orc_tokens.read_manifest(several_files, str(tmp_path)).select("documents")
        )
        == [(30,)] * 3
    )
    stored = (
        orc_tokens.read_tokens(several_files, str(tmp_path)).orderBy("start").collect()
    )
    assert (
        Tokenizer.from_file(tokenizer_path()).decode_batch(
            [row.ids[:-1] for row in stored]
        )
        == texts
    )


def test_files_have_stripes_run_length_encoding_and_data_skipping_indexes(
    spark, several_files, tmp_path
):
    documents = several_files.range(0, 60_000, 2, 4).select(
        col("id").alias("doc_id"), expr("md5(string(id)) text")
    )
    small_stripe_layout = orc_tokens.OrcLayout(stripe_bytes=65_536)
    orc_tokens.write_tokens(
        documents, str(tmp_path), tokenizer_path(), layout=small_stripe_layout
    )

    stored = (
        orc_tokens.read_tokens(several_files, str(tmp_path))
        .drop("ids")
        .toPandas()
        .sort_values("doc_id")
    )
    assert list(stored.start) == list(stored.n_tokens.cumsum() - stored.n_tokens)

    files = sorted(tmp_path.glob("tokens/*.orc"))
    orc = spark._jvm.org.apache.orc.OrcFile
    first_file = spark._jvm.org.apache.hadoop.fs.Path(str(files[0]))
    reader = orc.createReader(
        first_file, orc.readerOptions(spark._jsc.hadoopConfiguration())
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    token_id_column = reader.getSchema().findSubtype("ids").getChildren()[0].getId()
    assert len(files) == 3 and len(reader.getStripes()) > 1
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert footer.getColumns(token_id_column).getKind().name() == "DIRECT_V2"

    def count_matched_and_scanned_rows(doc_id):
        lookup = orc_tokens.read_tokens(several_files, str(tmp_path)).where(
            col("doc_id") == doc_id
        )
        num_matched = len(lookup.collect())
        scan = lookup._jdf.queryExecution().executedPlan().collectLeaves().head()
        return num_matched, scan.metrics().apply("numOutputRows").value()

    # The absent odd id is within a row group's min/max range, so only the Bloom filter can skip that group.
    assert [count_matched_and_scanned_rows(doc_id) for doc_id in (30_000, 30_001)] == [
        (1, 1000),
        (0, 0),
    ]


def test_read_tokens_accepts_empty_table_but_rejects_incomplete_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        orc_tokens.read_tokens(spark, str(tmp_path))
    orc_tokens.write_tokens(table(spark, []), str(tmp_path), tokenizer_path())
    assert orc_tokens.read_tokens(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("remembered_bytes", [0, 5000, 1 << 20])
def test_word_caching_and_eviction_preserve_token_ids(monkeypatch, remembered_bytes):
    monkeypatch.setattr(orc_tokens, "_REMEMBERED_BYTES", remembered_bytes)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoder = orc_tokens._CachingEncoder(tokenizer.to_str())
    for text in [*(random_text(seed, 80, vocabulary=300) for seed in range(8)), ""]:
        assert encoder.encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text).ids
        ]


def test_word_splitting_preserves_token_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoder = orc_tokens._CachingEncoder(tokenizer.to_str())
    fragments = st.sampled_from(
        [*"  \n\n\t\r\x1f\x85\xa0\u3000as'1.,é÷漢", "<|endoftext|>"]
    )

    @settings(max_examples=500, deadline=None, derandomize=True, database=None)
    @given(st.lists(st.lists(fragments, max_size=16).map("".join), max_size=4))
    def assert_matches_tokenizer(texts):
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
            tokenizer.encode(t).ids for t in texts
        ]

    assert_matches_tokenizer()
