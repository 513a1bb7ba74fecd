"""Defect detection and minimum-cost structural repair for chat transcripts.

Spark sorts each conversation's rows and classifies their defects. Only the resulting *signature*, two characters
per row, is passed to the search in :mod:`~cohortflow.llm.repair_agenda`; Spark then applies the returned edits.

Long conversations are split into parts distributed across the cluster. Each part is first solved for all pairs of
boundary states. Further searches merge these small summaries up a tree, and the chosen boundary states are then
propagated back down. The result matches a search of the whole conversation, but group sizes stay bounded.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    exists,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    rpad,
    rtrim,
    sha2,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    to_json,
    transform,
    try_add,
    try_subtract,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from cohortflow.llm import repair_agenda
from cohortflow.llm.repair_agenda import (
    BLANK,
    DUPLICATE,
    END,
    SOUND,
    START,
    TRUNCATED,
    EditCosts,
)
from cohortflow.llm.texts import text_or_empty
from cohortflow.operators.joins import broadcast_if_small, match
from cohortflow.session import add_library_to_worker_path, materialize

REPAIR_METRICS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_PART_KEY = ("conv_id", "part")
_PLANNED_TURN_TYPE = pa.struct({"row": pa.int32(), "initial": pa.string()})
_REPAIR_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "turns": pa.list_(_PLANNED_TURN_TYPE)}
)
_BOUNDARY_STATE_FIELDS = {"before": pa.string(), "after": pa.string()}
_TRANSITIONS_TYPE = pa.list_(
    pa.struct(
        {
            **_BOUNDARY_STATE_FIELDS,
            "cost": pa.int64(),
            "rank": pa.int32(),
            "states": pa.string(),
        }
    )
)
# monotonically_increasing_id() stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    part_rows: int = 512,
    fan_in: int = 256,
) -> DataFrame:
    """Return the repaired ``turns`` (role, text) of each ``conv_id``, with its :data:`REPAIR_METRICS` and ``audit``.

    Rows are ordered by ``turn`` (nulls first), then role and text. Only a row's first matching defect is counted:
    ``blank``, ``duplicate`` (same role and text as an earlier row) or ``truncated`` (ends mid-sentence). ``gaps``
    counts missing turn numbers and ``illegal`` counts invalid role transitions between adjacent rows. Roles are
    identified by their first letter. Blank and duplicate rows are deleted. ``audit`` has one letter per edit:
    Keep, Rerole, Delete or Insert.

    A conversation of up to ``part_rows`` rows produces one row with ``is_whole`` set. A longer one produces a row
    per ``part``, numbered in ascending order, which :func:`get_repair_reports` aggregates. Lower ``part_rows`` if
    that many texts do not fit in one row. Parts are merged ``fan_in`` at a time. Neither setting affects the repair.

    Null roles and texts are treated as empty, rows with a null id form one conversation, and repeated rows count
    as duplicates. Long texts are never truncated, other columns are ignored, and empty input produces no rows.
    """
    if part_rows < 1 or fan_in < 2:
        raise ValueError(
            "A part needs at least one row, and at least two parts must be joined at a time."
        )
    add_library_to_worker_path(turns.sparkSession)
    rows = turns.select(
        "conv_id", col("turn").cast("bigint"), text_or_empty("role"), text_or_empty()
    )
    long_ids = materialize(
        rows.groupBy("conv_id").count().where(col("count") > part_rows).drop("count"),
        "long",
    )
    if long_ids.isEmpty():
        return _repair_parts(_to_single_parts(rows), costs)
    long_ids = broadcast_if_small(long_ids, 32)
    short_convs, long_convs = (
        match(rows, long_ids, ["conv_id"], how) for how in ("left_anti", "left_semi")
    )
    return _repair_parts(_to_single_parts(short_convs), costs).union(
        _repair_parts(_split_into_parts(long_convs, costs, part_rows, fan_in), costs)
    )


def get_repair_reports(repaired: DataFrame) -> DataFrame:
    """Return one row per conversation with its :data:`REPAIR_METRICS` and ``audit``, without the texts."""
    audits = sort_array(collect_list(struct("part", "audit")))["audit"]
    totals = (F.sum(name).alias(name) for name in REPAIR_METRICS)
    return repaired.groupBy("conv_id").agg(
        *totals, array_join(audits, "").alias("audit")
    )


def _collect_sorted_rows(is_duplicate: Column) -> Column:
    return sort_array(
        collect_list(struct("turn", "role", "text", is_duplicate.alias("is_copy")))
    ).alias("rows")


def _role_initial(role: Column) -> Column:
    return rpad(role, 1, " ")


def _build_signature(is_duplicate: Callable[[Column, Column], Column]) -> Column:
    def encode_row(row: Column, index: Column) -> Column:
        content = rtrim(row["text"], lit(_WHITESPACE))
        last_byte = substring(content.cast("binary"), -1, 1).cast("string")
        defect = when(content == "", BLANK).when(is_duplicate(row, index), DUPLICATE)
        return concat(
            _role_initial(row["role"]),
            defect.when(last_byte.isin(*_SENTENCE_TERMINATORS), SOUND).otherwise(
                TRUNCATED
            ),
        )

    # The explode stops Spark from inlining this into the search UDF's argument, which must not contain a lambda.
    return explode_outer(array(array_join(transform("rows", encode_row), ""))).alias(
        "signature"
    )


def _to_single_parts(rows: DataFrame) -> DataFrame:
    """Group each conversation's rows into a single part."""

    def is_duplicate(row: Column, index: Column) -> Column:
        preceding_rows = F.slice("rows", 1, index)
        return exists(
            preceding_rows,
            lambda other: (other["text"] == row["text"])
            & (other["role"] == row["role"]),
        )

    # Repartition first, because collect_list gains nothing from map-side aggregation.
    grouped = (
        rows.repartition("conv_id")
        .groupBy("conv_id")
        .agg(_collect_sorted_rows(lit(False)))
    )
    constants = {
        "part": 0,
        "is_whole": True,
        "before": START,
        "after": END,
        "last_turn": None,
        "last_initial": None,
    }
    with_signature = grouped.select("*", _build_signature(is_duplicate))
    return with_signature.withColumns(
        {name: lit(value) for name, value in constants.items()}
    )


def _split_into_parts(
    rows: DataFrame, costs: EditCosts, part_rows: int, fan_in: int
) -> DataFrame:
    """Split long conversations into parts, each with its boundary states and the preceding turn and role initial."""
    # Identical rows are interchangeable, so any salt can distribute them. Materializing keeps the row ids stable.
    sort_columns = [*rows.columns, "salt"]
    salted = rows.withColumn("salt", spark_partition_id())
    ordered = (
        salted.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .drop("salt")
    )
    content_hash = unhex(sha2(to_json(array("role", "text")), 256))
    indexed = materialize(
        ordered.withColumns(
            {"place": monotonically_increasing_id(), "saying": content_hash}
        ),
        "placed",
    )
    occurrences = indexed.groupBy("conv_id", "saying").agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    with_occurrences = match(
        indexed, occurrences.where("copies > 1"), ["conv_id", "saying"]
    )
    # Nearly contiguous part numbers keep the merge tree shallow.
    local_part_index = expr(f"place % {1 << _ROW_BITS} div {part_rows}")
    stride = indexed.agg(F.max(local_part_index)).first()[0] + 1
    numbered = with_occurrences.withColumn(
        "part", shiftright("place", _ROW_BITS) * stride + local_part_index
    ).repartition(*_PART_KEY)
    grouped = numbered.groupBy(*_PART_KEY).agg(
        _collect_sorted_rows(col("place") > coalesce("first", "place"))
    )
    parts = materialize(
        grouped.select("*", _build_signature(lambda row, _: row["is_copy"])), "parts"
    )
    boundary_states = _propagate_boundary_states(
        _build_merge_tree(_solve_parts(parts, costs), fan_in)
    )
    return match(parts, boundary_states, _PART_KEY).withColumn("is_whole", lit(False))


def _solve_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each part's state transitions (``ways``) and its last turn and role initial (``ending``)."""

    @arrow_udf(from_arrow_type(_TRANSITIONS_TYPE))
    def compute_transitions(signatures: pa.Array, is_last_flags: pa.Array) -> pa.Array:
        part_args = zip(signatures.to_pylist(), is_last_flags.to_pylist())
        return pa.array(
            [repair_agenda.compute_span_repairs(*part, costs) for part in part_args],
            _TRANSITIONS_TYPE,
        )

    last_parts = parts.groupBy("conv_id").agg(
        F.max("part").alias("part"), lit(True).alias("is_last")
    )
    turn = element_at(col("rows.turn"), -1)
    initial = substring("signature", -2, 1)
    ending = struct(turn.alias("last_turn"), initial.alias("last_initial")).alias(
        "ending"
    )
    summaries = match(
        parts.select(*_PART_KEY, "signature", ending), last_parts, _PART_KEY
    ).repartition(*_PART_KEY)
    return summaries.select(
        *_PART_KEY,
        "ending",
        compute_transitions("signature", isnotnull("is_last")).alias("ways"),
    )


def _build_merge_tree(nodes: DataFrame, fan_in: int) -> list[DataFrame]:
    """Merge solved nodes into longer spans and return the materialized levels, root (whole conversations) first."""

    @arrow_udf(from_arrow_type(_TRANSITIONS_TYPE))
    def merge_transitions(spans: pa.Array) -> pa.Array:
        child_transitions = (
            [
                [tuple(transition.values()) for transition in child]
                for child in children.as_py()
            ]
            for children in spans
        )
        return pa.array(map(repair_agenda.joined, child_transitions), _TRANSITIONS_TYPE)

    is_root = nodes.groupBy("conv_id").count().where(col("count") > fan_in).isEmpty()
    parent_id = lit(0).cast("bigint") if is_root else expr(f"part div {fan_in}")
    children = sort_array(collect_list(struct("part", "ending", "ways"))).alias(
        "members"
    )
    spans = nodes.groupBy("conv_id", parent_id.alias("stretch")).agg(children)
    parents = spans.select(
        "conv_id",
        col("stretch").alias("part"),
        element_at(col("members.ending"), -1).alias("ending"),
        merge_transitions("members.ways").alias("ways"),
        col("members.part").alias("member_parts"),
        col("members.ending").alias("member_endings"),
    )
    level = materialize(parents, "stretches")
    return [level] if is_root else [*_build_merge_tree(level, fan_in), level]


def _propagate_boundary_states(levels: list[DataFrame]) -> DataFrame:
    """Traverse the tree top-down to get each part's ``before`` and ``after`` states and the previous part's ending."""

    def with_states(part: Column, index: Column) -> Column:
        before, after = (substring("states", index + offset, 1) for offset in (1, 2))
        previous = coalesce(get("member_endings", index - 1), "previous")
        return struct(
            part.alias("part"),
            before.alias("before"),
            after.alias("after"),
            previous.alias("previous"),
        )

    root_states = {"before": lit(START), "after": lit(END), "previous": lit(None)}
    boundary_states = levels[0].select(*_PART_KEY).withColumns(root_states)
    selected = F.filter(
        "ways",
        lambda transition: (transition["before"] == col("before"))
        & (transition["after"] == col("after")),
    )
    for level in levels:
        spans = match(level, boundary_states, _PART_KEY).withColumn(
            "states", explode(selected["states"])
        )
        boundary_states = spans.select(
            "conv_id", inline(transform("member_parts", with_states))
        )
    return boundary_states.select(*_PART_KEY, "before", "after", "previous.*")


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    @arrow_udf(from_arrow_type(_REPAIR_TYPE))
    def find_min_cost_repairs(search_inputs: pa.Array) -> pa.Array:
        encoded = search_inputs.dictionary_encode()
        repairs = (
            repair_agenda.repair(text[2:], text[0], text[1], costs)
            for text in encoded.dictionary.to_pylist()
        )
        return pa.array(repairs, _REPAIR_TYPE).take(encoded.indices)

    def count_missing_turns(turn: Column, index: Column) -> Column:
        previous = when(index == 0, col("last_turn").cast("bigint")).otherwise(
            get("rows", index - 1)["turn"]
        )
        return greatest(try_subtract(turn, previous) - 1, lit(0))

    def is_invalid_transition(role: Column, index: Column) -> Column:
        previous = when(index == 0, col("last_initial")).otherwise(
            _role_initial(get("rows", index - 1)["role"])
        )
        return ~concat(previous, _role_initial(role)).isin(*_VALID_ROLE_TRANSITIONS)

    def count_rows_with(defect: str) -> Column:
        defects = regexp_replace("signature", "(?s).(.)", "$1")
        return (size("rows") - length(replace(defects, lit(defect)))).cast("bigint")

    def build_repaired_turn(planned_turn: Column) -> Column:
        row = get("rows", planned_turn["row"])
        role = when(planned_turn["initial"] == "u", "user").when(
            planned_turn["initial"] == "a", "assistant"
        )
        return struct(
            role.otherwise(row["role"]).alias("role"),
            coalesce(row["text"], lit("")).alias("text"),
        )

    return parts.withColumn(
        "repair", find_min_cost_repairs(concat("before", "after", "signature"))
    ).select(
        "conv_id",
        col("part").cast("bigint"),
        "is_whole",
        aggregate(
            transform("rows.turn", count_missing_turns), lit(0).cast("bigint"), try_add
        ).alias("gaps"),
        count_rows_with(BLANK).alias("blank"),
        count_rows_with(DUPLICATE).alias("duplicate"),
        count_rows_with(TRUNCATED).alias("truncated"),
        size(F.filter("rows.role", is_invalid_transition))
        .cast("bigint")
        .alias("illegal"),
        "repair.cost",
        "repair.audit",
        transform("repair.turns", build_repaired_turn).alias("turns"),
    )
