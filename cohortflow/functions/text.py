"""Small text helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    create_map,
    initcap,
    lit,
    regexp_extract_all,
    transform,
    try_element_at,
)

from cohortflow.config import UNSPECIFIED


def recode(value: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a string in a small mapping; unmapped values become null."""
    if not mapping:
        return lit(None).cast("string")
    return try_element_at(
        create_map(*(lit(text) for pair in mapping.items() for text in pair)), value
    )


def coalesce_unspecified(value: Column | str) -> Column:
    return coalesce(value, lit(UNSPECIFIED))


def title_case(value: Column) -> Column:
    """Capitalise each sequence of letters (``GO2REACH`` becomes ``Go2Reach``); ``initcap`` only splits on spaces."""
    tokens = regexp_extract_all(value, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, initcap), "")
