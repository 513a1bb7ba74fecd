"""Read and write token ids as ORC, in document order.

ORC stores the ids as run-length encoded integers in stripes that Spark reads in parallel. Each row
group has a row index entry and a Bloom filter on ``doc_id``, so predicates on that column can skip
files, stripes and row groups using metadata alone.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, substring
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortflow.llm import texts
from cohortflow.operators.joins import broadcast_if_small
from cohortflow.sources.files import Folder

_SLICE_BYTES = 24 << 20
_CALL_BYTES = 2 << 10
_CUT_CHARACTERS = 64
_REMEMBERED_BYTES = 64 << 20
_PUNCTUATION = ".,"
_ENCODED_SCHEMA = "doc_id bigint, offset bigint, n_tokens bigint, ids array<int>"
_MANIFEST_SCHEMA = "part int, first_doc_id bigint, last_doc_id bigint, documents bigint, tokens bigint, first_token bigint"


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. ``stripe_bytes`` controls read parallelism and ``index_rows`` data skipping granularity."""

    stripe_bytes: int = 16 << 20
    index_rows: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, str]:
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(min(self.index_rows, 10_000)),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.index_rows),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to a new directory in ascending ``doc_id`` order.

    No other special tokens are added; any that appear in the text are encoded as the tokenizer file specifies.
    Null or empty text produces only ``end_id``, and long texts are never truncated. Null ids sort first, and
    duplicate ids are ordered by text. Other columns are ignored, and empty input produces a readable empty
    dataset. The manifest is written last as a commit marker; reads fail without it.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    # Adding a text prefix to the partition key preserves the sort order and spreads a skewed id across several files.
    partitioned_df = texts.select_id_and_text(documents).repartitionByRange(
        "doc_id", substring("text", 1, _CUT_CHARACTERS)
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    encoded_df = texts.map_batches(
        sorted_df,
        partial(_encode_partition, definition=definition, end_id=end_id),
        _ENCODED_SCHEMA,
    )
    encoded_df.withColumn("part", spark_partition_id()).write.options(
        **layout.options()
    ).orc(f"{path}/tokens")

    partition_stats_df = (
        _stored(spark, path)
        .groupBy("part")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("documents"),
            F.sum("n_tokens").alias("tokens"),
        )
    )
    first_token = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
    partition_stats_df.withColumn("first_token", first_token).write.orc(
        f"{path}/manifest"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file with its ``doc_id`` range, document and token counts, and global token offset."""
    if not Folder(spark, path).has("manifest/_SUCCESS"):
        raise FileNotFoundError(f"{path} holds no complete token files")
    return spark.read.schema(_MANIFEST_SCHEMA).orc(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for each document.

    Filters on ``doc_id`` are pushed down to the ORC indexes, and ``ids`` is read only if selected.
    """
    partition_offsets_df = read_manifest(spark, path).select("part", "first_token")
    joined_df = _stored(spark, path).join(
        broadcast_if_small(partition_offsets_df, row_bytes=32), "part"
    )
    return joined_df.select(
        "doc_id", (col("first_token") + col("offset")).alias("start"), "n_tokens", "ids"
    )


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_ENCODED_SCHEMA}, part int").orc(f"{path}/tokens")


def _encode_partition(
    batches: Iterable[pa.RecordBatch], definition: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in texts.slice_batches(batches, _SLICE_BYTES):
        encoded = _get_encoder(definition.value).encode(batch["text"])
        bounds = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), bounds[1:], end_id)
        offsets = bounds + np.arange(len(bounds))
        columns = {
            "offset": tokens_written + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": texts.to_list_array(ids, offsets),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **columns})
        tokens_written += len(ids)


class _CachingEncoder:
    """Tokenizer wrapper that deduplicates words and caches recent results when this cannot change the token ids."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_word_splitting_safe(json.loads(definition))
        self._token_bytes = _token_bytes(self._tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, column: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return pa.array(
                [self._ids_of([text.as_py()]) for text in column], pa.list_(pa.int32())
            )
        data, offsets = texts.to_utf8(column)
        segments = texts.split_texts(data, offsets, _find_word_boundaries(data))
        return segments.concatenate(self._recall(segments.distinct))

    def _recall(self, words: pa.Array) -> pa.ListArray:
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )

        cached_words = pa.concat_arrays([self._words, cache_misses])
        cached_ids = pa.concat_arrays([self._ids, self._tokenize(cache_misses)])
        ids = cached_ids.take(cache_indices)
        is_cache_full = cached_words.nbytes + cached_ids.nbytes > _REMEMBERED_BYTES
        self._words, self._ids = (
            (words, ids) if is_cache_full else (cached_words, cached_ids)
        )
        return ids

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        """Encode adjacent words as one string where no token can span them, then split the ids by token byte length."""
        data, offsets = texts.to_utf8(words)
        chunks = list(texts.chunk_by_size(np.diff(offsets), _CALL_BYTES))
        needs_split = np.append(~_find_word_boundaries(data)[offsets[:-1]], True)
        needs_split[[chunk.start for chunk in chunks]] = True
        strings = texts.from_utf8(data, offsets[needs_split]).to_numpy(
            zero_copy_only=False
        )
        string_indices = np.cumsum(needs_split) - 1
        encoded = (
            self._ids_of(
                strings[
                    string_indices[chunk.start] : string_indices[chunk.stop]
                ].tolist()
            )
            for chunk in chunks
        )
        ids = np.concatenate([np.zeros(0, np.int32), *encoded])
        return texts.to_list_array(
            ids,
            np.searchsorted(texts.lengths_to_offsets(self._token_bytes[ids]), offsets),
        )

    def _ids_of(self, strings: list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [strings], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)


def _is_word_splitting_safe(definition: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer with full byte coverage and no tokens spanning word boundaries."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer["add_prefix_space"]
    ):
        return False
    modifies_text = (
        definition.get("normalizer")
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
    )
    spans_words = any(
        token["lstrip"]
        or token["rstrip"]
        or any(char.isspace() or char in _PUNCTUATION for char in token["content"])
        for token in definition["added_tokens"]
    )
    return (
        not modifies_text
        and not spans_words
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token of a byte-level tokenizer, indexed by token id."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which a plain byte-level tokenizer always splits.

    These are periods and commas after a letter (a-z or U+00E0 to U+00F6), and spaces and line feeds
    after a non-whitespace character (U+0021 to U+007E or U+00C0 to U+07FF).
    """
    after_word, after_letter = np.zeros((2, len(data)), bool)
    after_word[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    after_word[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter[1:] = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    after_letter[2:] |= (
        (data[:-2] == 0xC3) & (data[1:-1] >= 0xA0) & (data[1:-1] <= 0xB6)
    )
    period, comma = _PUNCTUATION.encode()
    return after_word & ((data == 0x20) | (data == 0x0A)) | after_letter & (
        (data == period) | (data == comma)
    )
