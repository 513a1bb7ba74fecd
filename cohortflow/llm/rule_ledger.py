"""Text quality rules: compute metrics once, store rule failures as a bitmask, and apply policies later.

Policies and ablations use only the bitmask, so they can be evaluated on a stored ledger without rescanning
the text. All logic uses built-in Spark expressions, and building the ledger requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    concat_ws,
    count,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from cohortflow.llm.texts import text_or_empty

_WHITE_SPACE = " \t\n\v\f\r"
_PASSTHROUGH_COLUMN = "carried"
_NGRAM_SIZE = 3
_POSITION_BITS = 32

# Failure predicate for each rule, given a text's metrics. A rule's index is its bit position in stored ledgers,
# so append new rules at the end and add a new rule to change a threshold. Most follow Rae et al., "Scaling
# Language Models" (2021), appendix A.1.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "many_symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "odd_word_length": lambda m: ~m.word_chars.between(3 * m.n_words, 10 * m.n_words),
    "few_letters": lambda m: 100 * m.n_letters < 60 * m.word_chars,
    "shouting": lambda m: 100 * m.n_capitals > 50 * m.n_letters,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "bullet_lines": lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines,
    "teaser_lines": lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines,
    "very_long": lambda m: m.n_words > 100_000,
}


def get_rule_mask(*rules: str) -> int:
    """Return the bitmask for the named rules. Raise ``ValueError`` for an unknown name."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """A policy that accepts texts with no ``fatal`` rule failures and at most ``tolerated`` ``warning`` failures."""

    version: int
    fatal: int
    warning: int = 0
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        return (failure_bits.bitwiseAND(self.fatal) == 0) & (
            bit_count(failure_bits.bitwiseAND(self.warning)) <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, fatal=get_rule_mask("too_short", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=BASE_POLICY.fatal
    | get_rule_mask("many_symbols", "odd_word_length", "few_letters", "shouting"),
    warning=get_rule_mask(
        "repeated_lines", "bullet_lines", "teaser_lines", "very_long"
    ),
    tolerated=1,
)


def build_ledger(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, the text metrics and ``failure_bits`` for each input row.

    Null and empty texts have all-zero metrics and fail only ``too_short``. Long texts are never
    truncated. Null and duplicate IDs pass through, other columns are ignored, and empty input
    produces an empty ledger.
    """
    return _compute_text_metrics(documents, col("doc_id")).withColumnRenamed(
        _PASSTHROUGH_COLUMN, "doc_id"
    )


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``kept`` and ``policy_version`` to the ledger, overwriting any values from an earlier policy."""
    return ledger.withColumns(
        {
            "kept": policy.keeps(col("failure_bits")),
            "policy_version": lit(policy.version),
        }
    )


def filter_by_policy(
    documents: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, with all columns unchanged."""
    metrics_df = _compute_text_metrics(documents, struct("*"))
    return metrics_df.where(policy.keeps(col("failure_bits"))).select(
        f"{_PASSTHROUGH_COLUMN}.*"
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Compute the impact of each rule under a policy. An empty ledger produces no rows.

    ``failed`` counts documents that fail the rule, ``rescued`` those that would be kept without it (totalling
    ``rescued_words`` words), and ``lost_if_fatal`` those kept despite failing it. ``implied_bits`` is the
    bitmask of other rules that every failing document also fails, which exposes redundant rules.
    """
    rule_masks = array(
        *(
            struct(lit(rule).alias("rule"), lit(get_rule_mask(rule)).alias("mask"))
            for rule in RULES
        )
    )
    failure_bits = col("failure_bits")
    fails_rule = failure_bits.bitwiseAND(col("mask")) != 0
    passes_only_without_rule = ~policy.keeps(failure_bits) & policy.keeps(
        failure_bits.bitwiseAND(bitwise_not("mask"))
    )

    def sum_if(column_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column_name)).otherwise(0))

    return (
        _aggregate_by_failure_bits(ledger)
        .select("*", inline(rule_masks))
        .groupBy("rule")
        .agg(
            sum_if("documents", fails_rule).alias("failed"),
            sum_if("documents", passes_only_without_rule).alias("rescued"),
            sum_if("words", passes_only_without_rule).alias("rescued_words"),
            sum_if("documents", fails_rule & policy.keeps(failure_bits)).alias(
                "lost_if_fatal"
            ),
            bit_and(when(fails_rule, failure_bits.bitwiseXOR(col("mask")))).alias(
                "implied_bits"
            ),
        )
    )


def compare_policies(
    ledger: DataFrame, old_policy: QualityPolicy, new_policy: QualityPolicy
) -> DataFrame:
    """Count documents and words by their outcome under both policies, with the union of each group's failed rules."""
    failure_bits = col("failure_bits")
    return (
        _aggregate_by_failure_bits(ledger)
        .groupBy(
            old_policy.keeps(failure_bits).alias("kept_before"),
            new_policy.keeps(failure_bits).alias("kept_after"),
        )
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("words").alias("words"),
            bit_or(failure_bits).alias("any_bits"),
        )
    )


def _aggregate_by_failure_bits(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _with_materialised_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, in generated code.

    Spark would inline a plain column's expression into each lambda or filter that uses it. The
    generator acts as an optimisation barrier.
    """
    return df.withColumns(columns).select(*df.columns, inline(array(struct(*columns))))


def _compute_failure_bits(metrics: Column) -> Column:
    rule_bits = (
        shiftleft(predicate(metrics).cast("bigint"), bit_index)
        for bit_index, predicate in enumerate(RULES.values())
    )
    return reduce(Column.bitwiseOR, rule_bits)


def _compute_text_metrics(documents: DataFrame, passthrough: Column) -> DataFrame:
    """Return the passthrough column, the text metrics and ``failure_bits`` for each document."""
    normalised_text = reduce(
        lambda text, char: replace(text, lit(char), lit(" ")),
        _WHITE_SPACE[1:],
        col("text"),
    )
    df = _with_materialised_columns(
        documents.select(passthrough.alias(_PASSTHROUGH_COLUMN), text_or_empty()),
        pieces=split(normalised_text, " "),
    )
    df = _with_materialised_columns(
        df,
        words=array_remove("pieces", ""),
        word_chars=length("text") - (size("pieces") - 1),
        # Text is mostly lowercase letters and whitespace, so strip those to shrink the input to later regexes.
        rest=regexp_replace("text", f"[{ascii_lowercase}{_WHITE_SPACE}]++", ""),
    )
    df = _with_materialised_columns(
        df,
        lines=F.filter(
            split("text", "\n"), lambda line: ltrim(line, lit(_WHITE_SPACE)) != ""
        ),
        windows=_sorted_ngram_hashes(col("words")),
    )
    df = _with_materialised_columns(
        df, suspects=_sorted_duplicate_candidates(col("windows"), col("words"))
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": col("word_chars"),
        "n_symbols": regexp_count("rest", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_ngram_words(col("suspects")),
        "n_letters": col("word_chars") - regexp_count("rest", lit(r"[^\p{L}\p{M}]")),
        "n_capitals": regexp_count("rest", lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_bullet_lines": size(
            F.filter("lines", lambda line: substring(ltrim(line), 1, 1).isin(*"-*•"))
        ),
        "n_ellipsis_lines": size(F.filter("lines", _ends_with_ellipsis)),
    }
    df = _with_materialised_columns(
        df,
        measured=struct(
            *(metric.cast("bigint").alias(name) for name, metric in metrics.items())
        ),
    )
    return df.select(
        _PASSTHROUGH_COLUMN,
        "measured.*",
        _compute_failure_bits(col("measured")).alias("failure_bits"),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _get_ngram(words: Column, start: Column) -> list[Column]:
    return [
        get(words, start + offset if offset else start) for offset in range(_NGRAM_SIZE)
    ]


def _sorted_ngram_hashes(words: Column) -> Column:
    """Pack each n-gram's hash (high bits) and position (low bits) into a bigint, and sort to group equal hashes."""
    first_words = F.slice(words, 1, greatest(size(words) - (_NGRAM_SIZE - 1), lit(0)))

    def pack_ngram(word: Column, start: Column) -> Column:
        return shiftleft(
            xxhash64(word, *_get_ngram(words, start)[1:]), _POSITION_BITS
        ).bitwiseOR(start)

    return sort_array(transform(first_words, pack_ngram))


def _sorted_duplicate_candidates(ngram_hashes: Column, words: Column) -> Column:
    """Return sorted (text, start) structs for n-grams with a repeated hash. Hashes can collide, so compare by text."""

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *_get_ngram(words, start)).alias("window"),
            start.alias("start"),
        )

    return sort_array(
        transform(
            _filter_duplicate_keys(
                ngram_hashes, lambda packed: shiftright(packed, _POSITION_BITS)
            ),
            unpack_ngram,
        )
    )


def _count_repeated_ngram_words(candidates: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""
    starts = _filter_duplicate_keys(candidates, lambda candidate: candidate["window"])[
        "start"
    ]
    return size(
        array_distinct(
            flatten(
                transform(
                    starts, lambda start: sequence(start, start + _NGRAM_SIZE - 1)
                )
            )
        )
    )


def _filter_duplicate_keys(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that share a key with an adjacent element."""
    return F.filter(
        sorted_array,
        lambda item, i: (key(item) == key(get(sorted_array, i - 1)))
        | (key(item) == key(get(sorted_array, i + 1))),
    )
