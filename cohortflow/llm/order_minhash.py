"""Order MinHash fingerprints, whose likeness follows the edit distance of two texts, in built-in functions only.

A text is a sequence of k-mers, each numbered by how often it has occurred before. Under a random order of all
numbered k-mers, a component of the fingerprint takes the text's few smallest, puts them back in text order and
hashes that tuple (Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance",
2019). Two texts agree in a component only if they share those k-mers and have them in the same order, so unlike
plain MinHash the likeness also falls when passages are moved or repeated.

Numbered k-mers are hashed once, onto a circle. Each component's order runs round the circle from a starting
point of its own, so two sorts of a text serve all components. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    explode_outer,
    flatten,
    get,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

# Scripts that are written without spaces: Thai and Lao, Burmese, Khmer, Chinese and Japanese, and emoji.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{9FFF}\x{1F000}-\x{3FFFF}"

# What a k-mer is made of. A word is at most 32 characters between white space, or one of an unspaced script.
WORD_PATTERN = rf"(?:[!-\x{{0DFF}}]|[^\s{_UNSPACED_SCRIPT_RANGES}]){{1,32}}+|\S"
CHARACTER_PATTERN = r"(?s)."

_DIGITS = 4
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprints of ``components`` tuples, each of ``tuple_size`` k-mers that are ``k`` matches of ``unit`` long."""

    k: int = 3
    tuple_size: int = 2
    components: int = 64
    unit: str = WORD_PATTERN
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.components) < 1:
            raise ValueError("k, tuple_size and components must be positive.")

    def with_fingerprint(
        self, documents: DataFrame, text: str = "text", name: str = "fingerprint"
    ) -> DataFrame:
        """Every row with all its columns, and the fingerprint of its whole ``text`` as hex digits in ``name``.

        The fingerprint depends on the text alone, so equal texts and repeated rows get equal ones. A k-mer starts
        at every unit and is cut short at the end of the text, and a text with too few for a tuple repeats them.
        Null and empty texts, and others without units, share one fingerprint. An empty table stays empty.
        """
        work = _TempColumns(documents)
        content = coalesce(col(f"`{text}`").cast("string"), lit(""))
        found = work.add(regexp_extract_all(content, lit(self.unit), 0))
        units = work.add(
            when(size(found) > 0, found).otherwise(array(lit(""))), done_with=[found]
        )
        in_text_order = work.add(self._kmers(units), done_with=[units])
        by_kmer = work.add(sort_array(in_text_order))
        firsts = work.add(
            _find_indices(
                by_kmer,
                lambda at: ~_unpack_key(by_kmer[at]).eqNullSafe(
                    _unpack_key(get(by_kmer, at - 1))
                ),
            )
        )
        circle = work.add(
            sort_array(_rekey_by_occurrence(by_kmer, firsts)),
            done_with=[by_kmer, firsts],
        )
        with_starts = work.add(sort_array(concat(circle, self._starting_points())))
        starts = work.add(
            _find_indices(
                with_starts, lambda at: _unpack_position(with_starts[at]) == 0
            ),
            done_with=[with_starts],
        )

        def component(place: Column, earlier_starts: Column) -> Column:
            first = place - earlier_starts
            smallest = [
                _unpack_position(circle[(first + step) % size(circle)])
                for step in range(self.tuple_size)
            ]
            kmers = transform(
                sort_array(array(*smallest)),
                lambda at: _unpack_key(in_text_order[at.cast("int") - 1]),
            )
            return lpad(
                F.hex(xxhash64(earlier_starts, kmers).bitwiseAND(16**_DIGITS - 1)),
                _DIGITS,
                "0",
            )

        return work.finish(name, lower(array_join(transform(starts, component), "")))

    def likeness(self, one: Column, other: Column) -> Column:
        """The share of equal components of two fingerprints, from 0 to 1; null if either is null."""
        mine = one.cast("binary")
        theirs = other.cast("binary")
        offsets = sequence(lit(1), lit(self.components * _DIGITS), lit(_DIGITS))
        equal = F.filter(
            offsets,
            lambda at: substring(mine, at, _DIGITS) == substring(theirs, at, _DIGITS),
        )
        return when(one.isNotNull() & other.isNotNull(), size(equal) / self.components)

    def _kmers(self, units: Column) -> Column:
        def kmer(first: Column, at: Column) -> Column:
            following = (get(units, at + step) for step in range(1, self.k))
            return _pack_entry(xxhash64(lit(self.seed), first, *following), at + 1)

        return transform(units, kmer)

    def _starting_points(self) -> Column:
        """Evenly spaced entries of the circle, which are told from k-mers by their position 0."""
        keys = (
            (number << 32) // self.components - (1 << 31)
            for number in range(self.components)
        )
        return array(*(lit(key << _POSITION_BITS).cast("bigint") for key in keys))


def _pack_entry(hashed: Column, position: Column) -> Column:
    """A key and a position from 1 on in one number, because plain numbers sort many times faster than structs."""
    return hashed.bitwiseAND(~_POSITION_MASK).bitwiseOR(position.cast("bigint"))


def _unpack_key(entry: Column) -> Column:
    return shiftright(entry, _POSITION_BITS)


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND(_POSITION_MASK)


def _find_indices(entries: Column, is_wanted: Callable[[Column], Column]) -> Column:
    return F.filter(sequence(lit(0), size(entries) - 1), is_wanted)


def _rekey_by_occurrence(by_kmer: Column, firsts: Column) -> Column:
    """Each entry under the hash of its k-mer and occurrence number, given where each k-mer's entries start."""

    def run(first: Column, number: Column) -> Column:
        return array_repeat(
            first, coalesce(get(firsts, number + 1), size(by_kmer)) - first
        )

    def entry(first: Column, at: Column) -> Column:
        # An array that cannot hold nulls is sorted as plain numbers.
        return coalesce(
            _pack_entry(
                xxhash64(_unpack_key(by_kmer[at]), at - first),
                _unpack_position(by_kmer[at]),
            ),
            lit(0),
        )

    return transform(flatten(transform(firsts, run)), entry)


class _TempColumns:
    """Intermediate arrays as columns whose names cannot clash, each computed once per row."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows
        self._prefix = "_" * max(map(len, rows.columns))
        self._names: list[str] = []

    def add(self, value: Column, done_with: list[Column] | None = None) -> Column:
        draft, name = (
            f"{self._prefix}{kind}{len(self._names)}" for kind in ("draft", "array")
        )
        self._names.append(name)
        # Without a generator in between, the optimiser may move an array into a lambda that runs per element.
        drafted = self._rows.withColumn(draft, value).withColumn(
            name, explode_outer(array(draft))
        )
        self._rows = drafted.drop(draft, *(done_with or ()))
        return col(name)

    def finish(self, name: str, value: Column) -> DataFrame:
        result = self.add(value)
        return self._rows.withColumn(name, result).drop(*self._names)
