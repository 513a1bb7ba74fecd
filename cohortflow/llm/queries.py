"""Queries that run each corpus operator over full input tables with production settings.

The data directory contains the Parquet tables ``documents`` (doc_id, text, ...), ``pages`` (page_id, url, html)
and ``benchmark`` (item_id, text). Queries write files to a new path under the session's shared scratch directory.
"""

from __future__ import annotations

import hashlib
import logging
import os
import secrets
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from cohortflow.llm import decontamination, orc_tokens, rule_ledger, warc
from cohortflow.llm.near_duplicates import find_duplicate_clusters
from cohortflow.llm.pair_bitmaps import PairIndex
from cohortflow.llm.positional_index import PositionalIndex
from cohortflow.llm.pseudonyms import pseudonymise
from cohortflow.llm.suffix_encoding import encode_documents
from cohortflow.llm.trie_counts import count_tokens
from cohortflow.llm.virtual_slots import SLOT_COLUMN, SlotMap
from cohortflow.llm.wrapper_induction import extract_main_text, induce_wrappers
from cohortflow.session import is_local, materialize, new_scratch_path

TOKENIZER_DIR = "spark.cohortflow.tokenizerDir"
PSEUDONYM_SECRET = "spark.cohortflow.pseudonymSecret"

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
NUM_SHARDS = 8
# Maximum number of words that can be inserted into a benchmark passage for it to count as a near match.
PASSAGE_SLOP = 2

_LOCAL_DEV_SECRET = "a public key, for trial runs only"
_PROCESS_SECRET = secrets.token_hex(32)
_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(spark: SparkSession, name: str) -> str:
    """Resolve a tokenizer file from the session config, falling back to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(
        spark.conf.get(TOKENIZER_DIR, None) or os.environ["TOKENIZER_DIR"], name
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the pseudonymisation key from the session config.

    If unset, local sessions use a publicly known key, so anyone can reverse their pseudonyms. Clusters instead use
    a random key that is never persisted, so pseudonyms are consistent only within the application and are irreversible.
    """
    if secret := spark.conf.get(PSEUDONYM_SECRET, None):
        return secret.encode()
    consequence = (
        "protect nothing" if is_local(spark) else "match those of no other run"
    )
    _log.warning(
        "%s is not set, so these pseudonyms %s.", PSEUDONYM_SECRET, consequence
    )
    return (_LOCAL_DEV_SECRET if is_local(spark) else _PROCESS_SECRET).encode()


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, induce_wrappers(pages))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards balanced by byte size; ``slot`` is its position in the shard."""
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    metadata_columns = (length(text_bytes).cast("bigint") + 1).alias("size"), crc32(
        text_bytes
    ).alias("text_crc32")
    records = materialize(
        read_table(spark, data_dir, "documents").select("doc_id", *metadata_columns),
        "sizes",
    )
    slot_map = SlotMap(
        spark, new_scratch_path(spark, "slot-map"), key=("doc_id", "text_crc32")
    )
    version = slot_map.rebalance(records, col("size"), NUM_SHARDS)
    return slot_map.numbered(records, version).select(
        *records.columns,
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        SLOT_COLUMN,
        lit(version).alias("map_version"),
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs and check whether they round-trip to the original text."""
    return encode_documents(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(spark, SENTENCEPIECE_MODEL_FILE),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), originals AS (
    SELECT *, if(payload_bytes >= 1000, nullif(max(page_id) OVER same_payload, page_id), NULL) AS original
    FROM payloads WINDOW same_payload AS (PARTITION BY payload_digest)
)
SELECT page_id, payload_bytes, payload_digest,
       if(original IS NULL, 'response', 'revisit') AS record_type, original AS refers_to
FROM originals
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read back each page's record."""
    path = new_scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    return warc.read_records(spark, path).drop("url", "file")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token IDs to ORC files and read back each document's position, length and checksum."""

    @arrow_udf("bigint")
    def compute_crc32(token_id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in token_id_lists],
            pa.int64(),
        )

    path = new_scratch_path(spark, "tokens")
    orc_tokens.write_tokens(
        read_table(spark, data_dir, "documents"),
        path,
        get_tokenizer_path(spark, BYTE_TOKENIZER_FILE),
    )
    return (
        orc_tokens.read_tokens(spark, path)
        .withColumn("ids_crc32", compute_crc32("ids"))
        .drop("ids")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, and the count and score of its best unigram segmentation."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(spark, SENTENCEPIECE_MODEL_FILE),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_duplicate_clusters(read_table(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymised, along with the replacement spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(documents, get_pseudonym_key(spark), "spans").withColumn(
        "n_replaced", size("spans")
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id::VARCHAR AS item, unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS terms
    FROM worded WHERE is_item AND len(words) > 0
), beginnings AS (
    SELECT DISTINCT unnest([array_to_string(terms[:n], ' ') FOR n IN range(1, len(terms) + 1)]) AS phrase FROM windows
), placed AS (
    SELECT id, unnest(range(len(words))) AS place, unnest(words) AS word FROM worded WHERE NOT is_item
), reached AS (
    SELECT id, place AS low, place AS high, 1 AS n, word AS phrase FROM placed WHERE word IN (FROM beginnings)
    UNION ALL
    SELECT id, low, min(place), n + 1, phrase || ' ' || word AS longer
    FROM (SELECT *, unnest(range(high + 1, low + n + 3)) AS place FROM reached) JOIN placed USING (id, place)
    WHERE longer IN (FROM beginnings) GROUP BY ALL
), hits AS (
    SELECT id, count(DISTINCT word) FILTER (is_exact) AS n_hit, count(DISTINCT word) AS n_near,
           list_sort(list(DISTINCT item) FILTER (is_exact)) AS items, count(DISTINCT item) AS n_near_items
    FROM (SELECT id, item, high - low + 1 = n AS is_exact, unnest(range(low, high + 1)) AS word
          FROM reached JOIN windows ON phrase = array_to_string(terms, ' '))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, coalesce(n_hit, 0) > 0 AS contaminated,
       coalesce(n_near, 0) AS n_near, coalesce(n_near_items, 0) AS n_near_items
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by a benchmark 10-gram and the benchmark items matched.

    ``n_near`` and ``n_near_items`` also include matches with up to two inserted words.
    """
    index = PositionalIndex.build(
        read_table(spark, data_dir, "documents"), new_scratch_path(spark, "index")
    )
    contamination = decontamination.measure_contamination(
        index, read_table(spark, data_dir, "benchmark"), slop=PASSAGE_SLOP
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "n_near",
        size("near_item_ids").cast("bigint").alias("n_near_items"),
    )


QUALITY_VERDICTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM split
), repeats AS (
    SELECT doc_id, len(list_distinct(flatten(list([place, place + 1, place + 2])))) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1) GROUP BY doc_id
), measured AS (
    SELECT *, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words, len(regexp_extract_all(body, '[\p{L}\p{M}]')) AS letters
    FROM split LEFT JOIN repeats USING (doc_id)
), judged AS (
    SELECT *, (n_words < 50)::BIGINT
        + 2 * (n_repeat_words * 2 > n_words)::INT
        + 4 * (n_symbols * 10 > n_words)::INT
        + 8 * (word_chars NOT BETWEEN 3 * n_words AND 10 * n_words)::INT
        + 16 * (letters * 10 < word_chars * 6)::INT
        + 32 * (len(regexp_extract_all(body, '\p{Lu}')) * 2 > letters)::INT
        + 64 * (n_dup_lines * 10 > len(lines) * 3)::INT
        + 128 * (len([1 FOR line IN lines IF regexp_matches(line, '^ *[-*•]')]) * 10 > len(lines) * 9)::INT
        + 256 * (len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) * 10 > len(lines) * 3)::INT
        + 512 * (n_words > 100000)::INT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failure_bits % 4 > 0 AS base_failed,
       failure_bits % 64 = 0 AND bit_count(failure_bits) <= 1 AS kept, failure_bits, 2 AS policy_version
FROM judged
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, its failed rules and whether it passes the current policy."""
    ledger = materialize(
        rule_ledger.build_ledger(read_table(spark, data_dir, "documents")), "ledger"
    )
    base_failed = ~rule_ledger.BASE_POLICY.keeps(col("failure_bits"))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    policy_columns = (
        base_failed.alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )
    return rule_ledger.apply_policy(ledger).select(
        "doc_id", *metric_columns, *policy_columns
    )


def token_alignment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""

    def hash_groups(groups: pa.Array) -> pa.Array:
        buffers = (text.as_buffer() for text in groups)
        return pa.array(
            [
                hashlib.sha256(buffer).hexdigest() if buffer else ""
                for buffer in buffers
            ],
            pa.string(),
        )

    tokenizer_paths = get_tokenizer_path(
        spark, BYTE_TOKENIZER_FILE
    ), get_tokenizer_path(spark, SENTENCEPIECE_MODEL_FILE)
    index = PairIndex.build(
        read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "pairs"),
        *tokenizer_paths,
        hash_groups,
    )
    count_columns = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return index.document_scores().select(
        "doc_id", *count_columns, col("groups").alias("groups_sha256")
    )
