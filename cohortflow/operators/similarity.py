"""Exact edit-distance similarity join on names, with candidate filtering to avoid comparing all pairs.

One edit changes at most q of a name's q-grams. With q-grams sorted by ascending frequency, two names within k edits
therefore share one of their first ``q * k + 1``, at nearly the same position (Xiao, Wang and Lin, "Ed-Join", 2008).
Joining on this prefix keeps common substrings, such as an app name, out of the join. Candidates are then verified.

Two matching names can have no q-gram in common only if both are short. These are joined on their deletion
neighbourhoods (the variants with up to k characters deleted) instead.

Numbered series such as ``promo_001`` to ``promo_999`` are all within three edits of each other. Nearest-neighbour
search therefore starts at one edit and increments the threshold only for names with too few matches.

Spark's size estimates ignore the fan-out of keys per name, so it would collect them on the driver for a
broadcast join. Every join on names or their keys therefore uses a sort-merge join hint.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    col,
    concat,
    explode,
    left,
    length,
    levenshtein,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from cohortflow.operators.joins import match, tiled_join
from cohortflow.session import materialize

_NGRAM_SIZE = 3
_PADDING = "\x00" * (_NGRAM_SIZE - 1)
# Hashing a gap key at every position takes quadratic time, so longer names fall back to the full search.
_MAX_GAP_KEY_LENGTH = 256
# The 64-bit words of a name's bitmap sketch, in which each character bigram sets one bit.
_SKETCH_COLUMNS = tuple(f"sketch{i}" for i in range(4))


def nearest(
    names: DataFrame, others: DataFrame, max_edits: int, top_k: int
) -> DataFrame:
    """Return the ``top_k`` nearest matches per name from :func:`within_edits`, including ties."""
    one_edit_pairs_df = materialize(
        _find_pairs_within_one_edit(names, others).where(col("distance") <= max_edits),
        "adjacent-names",
    )
    resolved_df = _names_with_enough_matches(one_edit_pairs_df, top_k)
    fallback_pairs_df = within_edits(
        names.toDF("name").join(resolved_df, "name", "left_anti"),
        others,
        max_edits,
        enough=top_k,
    )
    rank = F.rank().over(Window.partitionBy("name").orderBy("distance"))
    ranked_df = (
        one_edit_pairs_df.join(resolved_df, "name", "left_semi")
        .union(fallback_pairs_df)
        .withColumn("rank", rank)
    )
    return ranked_df.where(col("rank") <= top_k).drop("rank")


def within_edits(
    names: DataFrame, others: DataFrame, max_edits: int, enough: int | None = None
) -> DataFrame:
    """Join two single-column DataFrames into (``name``, ``other``) pairs whose ``distance`` is at most ``max_edits``.

    Uses Levenshtein distance over code points. Nulls are dropped and the inputs are deduplicated.
    If ``enough`` is set, the threshold increases from two edits, stopping early for names with that many matches.
    """
    tagged_dfs = [
        df.toDF("text").withColumn("is_other", lit(is_other))
        for df, is_other in ((names, False), (others, True))
    ]
    texts = materialize(tagged_dfs[0].union(tagged_dfs[1]).dropna().distinct(), "names")
    keys_df = materialize(
        _rare_ngram_keys(texts, max_edits).unionByName(
            _deletion_keys(texts, max_edits)
        ),
        "name-keys",
    )
    probe_df = (
        keys_df.where("NOT is_other").drop("is_other").withColumnRenamed("text", "name")
    )
    index_df = (
        keys_df.where("is_other").drop("is_other").withColumnRenamed("text", "other")
    )
    match_dfs = []
    for threshold in range(2, max_edits) if enough else ():
        pairs_df = materialize(
            _find_matches(probe_df, index_df, threshold), "close-names"
        )
        resolved_df = _names_with_enough_matches(pairs_df, enough)
        match_dfs.append(pairs_df.join(resolved_df, "name", "left_semi"))
        probe_df = materialize(
            probe_df.join(resolved_df, "name", "left_anti"), "name-keys"
        )
    return reduce(
        DataFrame.union, match_dfs, _find_matches(probe_df, index_df, max_edits)
    )


def _names_with_enough_matches(pairs_df: DataFrame, enough: int) -> DataFrame:
    return (
        pairs_df.groupBy("name")
        .count()
        .where(col("count") >= enough)
        .select("name")
        .hint("merge")
    )


def _find_matches(
    probe_df: DataFrame, index_df: DataFrame, max_edits: int
) -> DataFrame:
    """Return the pairs within ``max_edits``, joining only on keys whose ``needed_from`` is at most that threshold."""
    probe_df, index_df = (
        keys_df.where(col("needed_from") <= max_edits).drop("needed_from")
        for keys_df in (probe_df, index_df)
    )
    # Adding length to the join key excludes pairs of very different lengths and reduces skew from frequent n-grams.
    probe_df = probe_df.withColumn(
        "length",
        explode(sequence(length("name") - max_edits, length("name") + max_edits)),
    )
    sketch_renames = {column: f"other_{column}" for column in _SKETCH_COLUMNS}
    index_df = index_df.withColumn("length", length("other")).withColumnsRenamed(
        {"at": "to", **sketch_renames}
    )
    # An edit changes at most two bigrams. This bound prunes most candidates far faster than computing the distance.
    removed_bits = sum(
        bit_count(col(probe_col).bitwiseAND(bitwise_not(index_col)))
        for probe_col, index_col in sketch_renames.items()
    )
    added_bits = sum(
        bit_count(col(index_col).bitwiseAND(bitwise_not(probe_col)))
        for probe_col, index_col in sketch_renames.items()
    )
    is_candidate = (
        (removed_bits <= 2 * max_edits)
        & (added_bits <= 2 * max_edits)
        & (F.abs(col("at") - col("to")) <= max_edits)
    )
    return _verify_candidates(
        tiled_join(probe_df, index_df, ["key", "length"]).where(is_candidate), max_edits
    )


def _verify_candidates(candidates_df: DataFrame, max_edits: int) -> DataFrame:
    distances_df = candidates_df.select(
        "name", "other", levenshtein("name", "other", max_edits).alias("distance")
    )
    return distances_df.where("distance >= 0").distinct()


def _find_pairs_within_one_edit(names: DataFrame, others: DataFrame) -> DataFrame:
    """Return all pairs within one edit for names of up to ``_MAX_GAP_KEY_LENGTH`` characters.

    Only these pairs share both the prefix and the suffix around a gap of zero or one character.
    """

    def build_gap_keys(df: DataFrame, column: str, max_length: int) -> DataFrame:
        text, pos = col(column), col("at")
        short_texts_df = df.toDF(column).where(length(text) <= max_length).distinct()
        gap_hashes = (
            xxhash64(left(text, pos), pos, substr(text, pos + 1 + width))
            for width in (0, 1)
        )
        positions_df = short_texts_df.withColumn(
            "at", explode(sequence(lit(0), length(text)))
        )
        return positions_df.select(
            text, explode(array_distinct(array(*gap_hashes))).alias("gap")
        )

    probe_df = build_gap_keys(names, "name", _MAX_GAP_KEY_LENGTH)
    index_df = build_gap_keys(others, "other", _MAX_GAP_KEY_LENGTH + 1)
    return _verify_candidates(probe_df.join(index_df.hint("merge"), "gap"), 1)


def _rare_ngram_keys(texts: DataFrame, max_edits: int) -> DataFrame:
    padded = concat(lit(_PADDING), "text", lit(_PADDING))
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{_NGRAM_SIZE}}}))."), 1)
    ngrams_df = texts.select("*", posexplode(ngrams).alias("at", "key"))
    frequencies_df = materialize(
        ngrams_df.groupBy("key").agg(F.count("*").alias("frequency")), "gram-counts"
    )
    frequency_window = Window.partitionBy(*texts.columns).orderBy(
        "frequency", "key", "at"
    )
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bit_index = pmod(F.hash(substring("key", 1, 2)), 64 * len(_SKETCH_COLUMNS))
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    sketch_words = (
        bit_or(when(shiftright(bit_index, 6) == i, bit_mask).otherwise(0))
        for i in range(len(_SKETCH_COLUMNS))
    )
    sketch_cols = (
        word.over(unbounded_window).alias(name)
        for word, name in zip(sketch_words, _SKETCH_COLUMNS)
    )
    min_edits = ceil((row_number().over(frequency_window) - 1) / _NGRAM_SIZE).alias(
        "needed_from"
    )
    # In this left join only the frequency table can be broadcast, and its size is known.
    ranked_df = match(ngrams_df, frequencies_df, ["key"]).select(
        *ngrams_df.columns, min_edits, *sketch_cols
    )
    return ranked_df.where(col("needed_from") <= max_edits)


def _deletion_keys(texts: DataFrame, max_edits: int) -> DataFrame:
    max_length = max(_NGRAM_SIZE * max_edits - len(_PADDING), 0)
    deletions = (
        positions
        for count in range(max_edits + 1)
        for positions in combinations(range(max_length), count)
    )
    masks = lit([sum(1 << pos for pos in positions) for positions in deletions])

    def apply_deletion_mask(mask: Column) -> Column:
        characters = regexp_extract_all("text", lit("(?s)."), 0)
        return array_join(
            F.filter(characters, lambda _, pos: bit_get(mask, pos) == 0), ""
        )

    # The sentinel is more than max_edits from any n-gram position, so deletion keys never match n-gram keys.
    sentinel_pos = lit(-max_edits - 1)
    short_texts_df = texts.where(length("text") <= max_length)
    keys_df = short_texts_df.select(
        "*",
        sentinel_pos.alias("at"),
        explode(array_distinct(transform(masks, apply_deletion_mask))).alias("key"),
    )
    return keys_df.withColumns(
        {
            "needed_from": length("text") - length("key"),
            **dict.fromkeys(_SKETCH_COLUMNS, lit(0)),
        }
    )
