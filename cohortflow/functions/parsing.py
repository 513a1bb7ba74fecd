"""Strict parsers for vendor-supplied strings. Invalid values become null.

Spark's casts are too permissive (padding, exponents, partial dates), so each parser validates the
format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring, translate, when

from cohortflow.schemas import MONEY

_INTEGER_PATTERN = "-?[0-9]+"
_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]+)?"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_UTC_OFFSET_PATTERN = "(?:Z|[+-][0-9]{2}:[0-9]{2})?"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def read_count(text: Column) -> Column:
    """Parse an integer."""
    return _null_unless_matches(text, _INTEGER_PATTERN).try_cast("bigint")


def read_double(text: Column) -> Column:
    """Parse a number with an optional fractional part."""
    return _null_unless_matches(text, _NUMBER_PATTERN).try_cast("double")


def read_money(text: Column) -> Column:
    """Parse a monetary amount as an exact decimal."""
    return _null_unless_matches(text, _NUMBER_PATTERN).try_cast(MONEY)


def read_price(text: Column) -> Column:
    """Parse a device-formatted price, accepting a comma as the decimal separator."""
    return read_money(translate(text, ",", "."))


def read_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return _null_unless_matches(text, _DATE_PATTERN).try_cast("date")


def read_wall_clock(text: Column) -> Column:
    """Parse an ISO timestamp as local time, discarding its UTC offset without applying it."""
    return substring(
        _null_unless_matches(
            text, f"{_DATE_PATTERN}T{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}"
        ),
        1,
        19,
    ).try_cast("timestamp_ntz")
