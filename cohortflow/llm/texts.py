"""Helpers that represent text columns as flat arrays for vectorised batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cohortflow.session import add_library_to_worker_path

# Matches a sequence of ASCII letters, digits and non-ASCII characters. A-Z must be lower-cased first.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_WORD_BYTE_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_ROW_OVERHEAD_BYTES = 1024


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid name collisions with an operator's own columns."""
    return documents.select(col("doc_id").cast("bigint"), text_or_empty())


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema | StructType | str,
) -> DataFrame:
    """Apply ``transform`` to each partition's Arrow batches, making this package importable on the workers."""
    add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(
        transform,
        from_arrow_schema(schema) if isinstance(schema, pa.Schema) else schema,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Group consecutive items into slices that exceed ``limit`` by at most the size of their last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``limit`` bytes to bound task memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for chunk in chunk_by_size(np.maximum(sizes, _ROW_OVERHEAD_BYTES), limit):
            yield batch[chunk]


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array without nulls."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets without copying the bytes. Inverse of :func:`to_utf8`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class TextParts(NamedTuple):
    """Dictionary-encoded text parts. Text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the parts of each text, given one value per distinct part."""
        sums = np.add.reduceat(np.append(values[self.codes], 0), self.offsets[:-1])
        return np.where(np.diff(self.offsets) > 0, sums, 0)

    def concatenate(self, items: pa.ListArray) -> pa.ListArray:
        """Concatenate ``items`` over the parts of each text, given one list per distinct part."""
        part_items = items.take(self.codes)
        return to_list_array(
            part_items.values, part_items.offsets.to_numpy()[self.offsets]
        )


def split_texts(
    data: np.ndarray, offsets: np.ndarray, is_part_start: np.ndarray
) -> TextParts:
    """Split at text boundaries and before each byte flagged in ``is_part_start``, preserving all bytes."""
    is_part_start = np.append(is_part_start, True)
    is_part_start[offsets] = True
    bounds = np.flatnonzero(is_part_start)
    return _dictionary_encode_parts(
        from_utf8(data, bounds), np.searchsorted(bounds, offsets)
    )


def split_words(texts: pa.Array) -> TextParts:
    """Lower-case A-Z and extract the matches of :data:`WORD_PATTERN` from each text."""
    data, offsets = to_utf8(texts)
    data = np.frombuffer(data.tobytes().translate(_WORD_BYTE_TABLE), np.uint8)
    in_word = np.concatenate(([False], data != 0, [False]))
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word)
    return _dictionary_encode_parts(
        from_utf8(data[in_word[1:-1]], lengths_to_offsets(ends - starts)),
        np.searchsorted(starts, offsets),
    )


def _dictionary_encode_parts(parts: pa.Array, offsets: np.ndarray) -> TextParts:
    encoded = parts.dictionary_encode()
    return TextParts(encoded.dictionary, encoded.indices.to_numpy(), offsets)
