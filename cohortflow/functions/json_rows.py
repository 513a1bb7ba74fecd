"""Extract the row array from a vendor's JSON response."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    transform,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from cohortflow.schemas import STRING, make_struct

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = uuid.uuid4().hex

# Matches the end of a field name followed by an unquoted number with a fraction or an exponent.
_UNQUOTED_DECIMAL_PATTERN = (
    r'("(?<=[\w)]")\s*:\s*)(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d+)?(?:[eE][+-]?\d+)?)'
)


def quote_decimals(body: Column) -> Column:
    """Quote decimal literals so that they reach the numeric parsers unchanged.

    Spark would otherwise pass them through a double and turn 0.00001 into ``1.0E-5``.
    """
    return regexp_replace(body, _UNQUOTED_DECIMAL_PATTERN, '$1"$2"')


def parse_row_array(body: Column, field: str | None, row_schema: StructType) -> Column:
    """Parse the row array under ``field``, or at the top level of the body if ``field`` is None.

    The result is null unless the body is exactly one complete JSON value with an array at that
    location. Non-object elements keep their position, with null fields; only pages that contain
    one incur the second, per-element parse.
    """
    per_element = transform(
        _parse_json_array(STRING, body, field),
        lambda element: from_json(element, row_schema),
    )
    return coalesce(_parse_json_array(row_schema, body, field), per_element)


def _parse_json_array(
    element_type: DataType, body: Column, field: str | None
) -> Column:
    # The parser stops after the first value and ignores trailing text. To detect that, wrap the body
    # in an array followed by a page containing a random sentinel. The sentinel page is parsed as the
    # array's second and last entry only if the body is exactly one JSON value.
    sentinel_field = (
        element_type.names[0] if isinstance(element_type, StructType) else None
    )
    sentinel_rows = [{sentinel_field: _SENTINEL} if sentinel_field else _SENTINEL]
    sentinel_page = json.dumps({field: sentinel_rows} if field else sentinel_rows)
    envelope = from_json(
        concat(lit('{"pages":['), body, lit(f",{sentinel_page}]}}")),
        make_struct(
            pages=ArrayType(
                make_struct(**{field: ArrayType(element_type)})
                if field
                else ArrayType(element_type)
            ),
            malformed=STRING,
        ),
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "malformed"},
    )

    def get_page_rows(parsed: Column, page_index: int) -> Column:
        return (
            get(parsed["pages"], page_index)[field]
            if field
            else get(parsed["pages"], page_index)
        )

    def is_valid(parsed: Column) -> Column:
        sentinel = get(get_page_rows(parsed, 1), 0)
        return parsed["malformed"].isNull() & (
            (sentinel[sentinel_field] if sentinel_field else sentinel) == _SENTINEL
        )

    return get_page_rows(get(F.filter(array(envelope), is_valid), 0), 0)
