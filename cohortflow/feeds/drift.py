"""Detect schema drift: added, dropped or retyped fields that a declared schema would silently turn into nulls.

Bodies are parsed as VARIANT to expose every key with its JSON type. Only aggregated counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    isnotnull,
    isnull,
    last,
    levenshtein,
    lit,
    lower,
    min_by,
    posexplode,
    schema_of_variant,
    struct,
    substring,
    try_parse_json,
    try_variant_get,
    when,
)

from cohortflow.feeds.payloads import (
    ENTRY_FIELD,
    Feed,
    dispatch_by_row_field,
    add_audit_columns,
)
from cohortflow.functions.numbers import total
from cohortflow.functions.text import recode
from cohortflow.schemas import DATE, STRING, long_fields, make_struct, string_fields
from cohortflow.session import create_literal_df, materialize, setting

FIELD_TYPES_SCHEMA = make_struct(
    feed=STRING,
    run_date=DATE,
    **string_fields("level", "field", "type"),
    **long_fields("values", "objects"),
)

_LEVEL_KEY = ("feed", "run_date", "level")
# Maps prefixes of Spark's variant type names to JSON types. All other types are numbers.
_JSON_TYPES = {
    "ARRA": "array",
    "BOOL": "boolean",
    "OBJE": "object",
    "STRI": "string",
    "VOID": "null",
}


def detect_schema_drift(payloads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Report each declared or observed ``field`` per feed, run date and ``level`` (``row`` or ``nested``).

    ``objects`` counts the objects at that level and ``filled`` those where the field is non-null. ``main_type`` is
    its most frequent type and ``off_type`` counts values of other types. ``status`` is the first match among
    ``undeclared``, ``absent``, ``retyped`` (since the last run that populated it) and ``ok``. Invalid payloads and
    non-object elements are skipped.
    """
    return detect_drift_from_types(profile_field_types(payloads, feeds), feeds)


def profile_field_types(payloads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Materialize field type counts (:data:`FIELD_TYPES_SCHEMA`). Profiles of different run dates can be unioned."""
    # Keep the last value of a duplicate key, as the loads do. Spark reads this setting at execution time.
    with setting(payloads.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        return materialize(
            _count_field_types(_extract_json_objects(payloads, feeds)), "field-types"
        )


def detect_drift_from_types(profile_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Build the :func:`detect_schema_drift` report from the output of :func:`profile_field_types`."""
    spark = profile_df.sparkSession
    object_counts_df = profile_df.groupBy(*_LEVEL_KEY).agg(
        F.sum("objects").alias("objects")
    )
    declared_fields = [
        (feed.name, level, name)
        for feed in feeds
        for level, names in _get_declared_fields_by_level(feed).items()
        for name in names
    ]
    declared_df = object_counts_df.join(
        create_literal_df(
            spark,
            make_struct(**string_fields("feed", "level", "field")),
            declared_fields,
        ),
        ["feed", "level"],
    )
    all_fields_df = profile_df.where(isnotnull("field")).unionByName(
        declared_df.withColumn("is_declared", lit(True)), True
    )

    non_null_count = when(col("type") != "null", col("values"))
    most_frequent = F.min(when(non_null_count > 0, struct(-non_null_count, "type")))
    field_stats_df = all_fields_df.groupBy(*_LEVEL_KEY, "field").agg(
        total(non_null_count).alias("filled"),
        most_frequent["type"].alias("main_type"),
        coalesce(F.sum(non_null_count) - F.max(non_null_count), lit(0)).alias(
            "off_type"
        ),
        F.max("is_declared").alias("is_declared"),
    )
    field_window = Window.partitionBy("feed", "level", "field").orderBy("run_date")
    prior_runs_window = field_window.rowsBetween(Window.unboundedPreceding, -1)
    status = (
        when(isnull("is_declared"), "undeclared")
        .when(isnull("main_type"), "absent")
        .when(
            col("main_type")
            != last("main_type", ignorenulls=True).over(prior_runs_window),
            "retyped",
        )
        .otherwise("ok")
    )
    stat_columns = "objects", "filled", "main_type", "off_type"
    return field_stats_df.join(object_counts_df, list(_LEVEL_KEY)).select(
        *_LEVEL_KEY, "field", *stat_columns, status.alias("status")
    )


def find_lost_fields(drift_df: DataFrame, run_date: date) -> DataFrame:
    """Return declared fields that were populated in an earlier run but would load as null on ``run_date``.

    Such a field is absent, or has changed between scalar, array and object; quoting a number loses no data.
    ``successor`` is the undeclared field on that date with the most similar name, if any.
    """
    field_key = ("feed", "level", "field")
    is_current_run = col("run_date") == run_date
    type_category = when(col("main_type").isin("number", "string"), "plain").otherwise(
        col("main_type")
    )
    populated_date = when(
        (col("run_date") < run_date) & (col("filled") > 0), col("run_date")
    )
    declared_df = (
        drift_df.where(col("status") != "undeclared")
        .groupBy(*field_key)
        .agg(
            F.max(populated_date).alias("last_filled"),
            min_by(type_category, populated_date).alias("usual"),
            F.max(when(is_current_run, coalesce(type_category, lit("absent")))).alias(
                "found"
            ),
        )
    )
    undeclared_df = drift_df.where(
        is_current_run & (col("status") == "undeclared")
    ).select(*field_key[:2], col("field").alias("other"))
    closest_name = F.min(struct(levenshtein(lower("field"), lower("other")), "other"))[
        "other"
    ]
    candidates_df = declared_df.where("found != usual").join(
        undeclared_df, list(field_key[:2]), "left"
    )
    return candidates_df.groupBy(*field_key, "last_filled", "found").agg(
        closest_name.alias("successor")
    )


def _get_declared_fields_by_level(feed: Feed) -> dict[str, list[str]]:
    return {"row": feed.row.names, "nested": feed.entry.names if feed.entry else []}


def _elements(value: Column, field: str | None) -> Column:
    return try_variant_get(value, f"$.{field}" if field else "$", "array<variant>")


def _infer_json_type(value: Column) -> Column:
    return coalesce(
        recode(substring(schema_of_variant(value), 1, 4), _JSON_TYPES), lit("number")
    )


def _extract_json_objects(payloads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Extract row objects and their nested objects from valid payloads in a single pass."""
    run_date = col("fetched_at").cast("date").alias("run_date")
    body = try_parse_json("body")
    row_array = when(
        col("row_count") > 0,
        dispatch_by_row_field(lambda field: _elements(body, field)),
    )
    rows_df = add_audit_columns(payloads).select(
        "feed", run_date, explode_outer(row_array).alias("row")
    )
    has_entries = col("feed").isin([feed.name for feed in feeds if feed.entry])
    nested_entries = when(has_entries, _elements(col("row"), ENTRY_FIELD))
    row_and_entries = concat(array("row"), coalesce(nested_entries, array()))
    exploded_df = rows_df.select(
        "feed", "run_date", posexplode(row_and_entries).alias("member", "object")
    )
    level = when(col("member") == 0, "row").otherwise("nested")
    return exploded_df.withColumn("level", level).where(
        _infer_json_type(col("object")) == "object"
    )


def _count_field_types(objects_df: DataFrame) -> DataFrame:
    """Count ``values`` per field and ``type``. ``objects`` counts each object once, under its first field."""
    key_values_df = objects_df.lateralJoin(
        objects_df.sparkSession.tvf.variant_explode_outer(col("object").outer())
    )
    grouped = key_values_df.groupBy(
        *_LEVEL_KEY,
        col("key").alias("field"),
        _infer_json_type(col("value")).alias("type"),
    )
    return grouped.agg(
        count("*").alias("values"),
        count_if(coalesce("pos", lit(0)) == 0).alias("objects"),
    )
