"""Normalise campaign names with manually maintained alias rules, and parse campaign attributes from names."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    lower,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
)

from cohortflow.config import UNSPECIFIED, Studio
from cohortflow.functions.marketing import (
    ORGANIC,
    parse_campaign_app,
    parse_campaign_country,
    parse_campaign_platform,
    source_class,
)
from cohortflow.functions.text import coalesce_unspecified
from cohortflow.operators.graph import resolve_chains
from cohortflow.operators.joins import match
from cohortflow.operators.similarity import nearest
from cohortflow.session import materialize


def rename_campaigns(
    df: DataFrame,
    aliases: DataFrame,
    platform: Column | None = None,
    network: Column | None = None,
) -> DataFrame:
    """Rename each row's ``campaign`` once, using the most specific rule that matches its platform and network.

    Platform rules take precedence over network rules, followed by general rules; ties go to the latest
    rule. A name has at most one rule per platform and network, so its rules are collected into a small
    array and only one join is needed.
    """
    # In descending order nulls come last, which puts specific rules before general ones.
    by_precedence = sort_array(
        collect_list(struct("platform", "network", "canonical_name")), asc=False
    )
    rules = (
        _get_latest_rules(aliases)
        .groupBy(col("raw_name").alias("campaign"))
        .agg(by_precedence.alias("_rules"))
    )
    matching_rules = F.filter(
        "_rules",
        lambda rule: _matches_constraint(rule["platform"], platform)
        & _matches_constraint(rule["network"], network),
    )
    current_name = coalesce(get(matching_rules, 0)["canonical_name"], "campaign")
    return (
        match(df, rules, ["campaign"])
        .withColumn("campaign", current_name)
        .drop("_rules")
    )


def _get_latest_rules(aliases: DataFrame) -> DataFrame:
    latest_name = max_by("canonical_name", "alias_id").alias("canonical_name")
    return aliases.groupBy("raw_name", "platform", "network").agg(latest_name)


def _matches_constraint(expected: Column, actual: Column | None) -> Column:
    return (
        expected.isNull()
        if actual is None
        else expected.isNull() | (expected == actual)
    )


def classify_source(df: DataFrame, aliases: DataFrame, studio: Studio) -> DataFrame:
    """Derive the warehouse segment columns from raw ``channel``, ``country``, ``campaign`` and ``adset`` values.

    Adds ``acquire_source`` and ``source``, applies campaign aliases and fills missing values with
    a placeholder, so that every segment column can serve as a key.
    """
    channel = col("channel")
    renamed = rename_campaigns(df, aliases, platform=col("platform"), network=channel)
    return renamed.withColumns(
        {
            "acquire_source": coalesce(channel, lit(ORGANIC)),
            "source": source_class(channel, studio),
            **{
                name: coalesce_unspecified(name)
                for name in ("country", "campaign", "adset")
            },
        }
    )


def build_campaign_dim(
    events: DataFrame, aliases: DataFrame, studio: Studio
) -> DataFrame:
    """Return each distinct campaign, platform and network in events, with its current name and parsed attributes."""
    campaigns = (
        events.where(col("campaign").isNotNull())
        .select("campaign", "platform", "channel")
        .distinct()
    )
    renamed = rename_campaigns(
        campaigns.withColumn("raw_name", col("campaign")),
        aliases,
        col("platform"),
        col("channel"),
    )
    campaign = col("campaign")
    return renamed.select(
        "raw_name",
        "platform",
        col("channel").alias("network"),
        "campaign",
        parse_campaign_app(campaign, studio).alias("name_app"),
        parse_campaign_platform(campaign).alias("name_platform"),
        parse_campaign_country(campaign).alias("name_country"),
    )


def suggest_aliases(
    tables: Sequence[DataFrame],
    aliases: DataFrame,
    max_edits: int = 3,
    max_suggestions: int = 3,
) -> DataFrame:
    """Suggest the closest canonical names for each ``campaign`` in ``tables`` that appears in no alias rule.

    ``position`` ranks suggestions by case-insensitive edit ``distance``, with ties broken by name. A campaign
    with no close match gets one row with a null ``suggestion``.
    """
    campaigns = reduce(DataFrame.union, (df.select("campaign") for df in tables)).where(
        col("campaign") != UNSPECIFIED
    )
    rule_names = aliases.select(
        explode(array("raw_name", "canonical_name")).alias("campaign")
    )
    all_names = campaigns.withColumn("has_rule", lit(False)).union(
        rule_names.withColumn("has_rule", lit(True))
    )
    unmatched = (
        all_names.groupBy("campaign")
        .agg(bool_or("has_rule").alias("has_rule"))
        .where("NOT has_rule")
    )
    unmatched = materialize(unmatched.select("campaign"), "campaigns").withColumn(
        "name", lower("campaign")
    )
    canonical = aliases.select(
        col("canonical_name").alias("suggestion"),
        lower("canonical_name").alias("other"),
    )

    candidates = nearest(
        unmatched.select("name"), canonical.select("other"), max_edits, max_suggestions
    )
    position = row_number().over(
        Window.partitionBy("name").orderBy("distance", "suggestion")
    )
    ranked = match(
        candidates, canonical.distinct().hint("merge"), ["other"], "inner"
    ).withColumn("position", position)
    suggestions = unmatched.join(
        ranked.where(col("position") <= max_suggestions).hint("merge"), "name", "left"
    )
    return suggestions.select(
        "campaign",
        coalesce("position", lit(1)).alias("position"),
        "suggestion",
        "distance",
    )


def resolve_rename_chains(aliases: DataFrame) -> DataFrame:
    """Follow general alias rules transitively to each final name, flagging chains that end in a cycle."""
    general_rules = _get_latest_rules(
        aliases.where(col("platform").isNull() & col("network").isNull())
    )
    chains = resolve_chains(
        general_rules.select(
            col("raw_name").alias("name"), col("canonical_name").alias("target")
        )
    )
    is_resolved = col("settled")
    return chains.select(
        col("name").alias("raw_name"),
        when(is_resolved, col("target")).alias("final_name"),
        when(is_resolved, col("hops")).cast("int").alias("hops"),
        (~is_resolved).alias("in_loop"),
    )


def with_final_names(df: DataFrame, chains: DataFrame) -> DataFrame:
    """Replace each ``campaign`` with its final name from :func:`resolve_rename_chains`, unless its chain cycles."""
    final_names = chains.select(col("raw_name").alias("campaign"), "final_name")
    renamed = match(df, final_names, ["campaign"]).withColumn(
        "campaign", coalesce("final_name", "campaign")
    )
    return renamed.drop("final_name")


def merge_duplicate_rows(df: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    """Sum ``sum_columns`` grouped by all other columns, recording each group's row count in ``merged_rows``."""
    sums = (
        F.sum(name).cast(df.schema[name].dataType).alias(name) for name in sum_columns
    )
    return df.groupBy(*df.drop(*sum_columns).columns).agg(
        *sums, count("*").alias("merged_rows")
    )
