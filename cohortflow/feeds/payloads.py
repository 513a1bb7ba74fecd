"""Parse landed JSON responses into rows and validate each page."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    col,
    exists,
    explode_outer,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from cohortflow.functions.json_rows import quote_decimals, parse_row_array
from cohortflow.functions.parsing import read_date
from cohortflow.schemas import LONG, DATE, INT, STRING, VENDOR_PAYLOADS, make_struct

# The response field that holds each feed's row array. None means that the body itself is the array.
ROW_FIELDS = {"installs": "results", "revenue": "results", "ad_revenue": None}
DEFAULT_ROW_FIELD = "data"
# The row field that holds nested entries, for feeds that have them.
ENTRY_FIELD = "data"

# A page with this many rows has probably been truncated at the vendor's limit.
TRUNCATION_ROW_LIMIT = 49_999

# Columns that identify a row's source and define its arrival order.
LINEAGE_COLUMNS = ("payload_id", "row_pos", "fetched_at")
ARRIVAL_ORDER = ("fetched_at", "payload_id", "row_pos")

# Columns added by add_page_status.
PAGE_STATUS_SCHEMA = make_struct(row_count=LONG, status=STRING)

_REQUEST_COLUMNS = ("payload_id", "feed", "fetched_at", "app", "platform", "channel")
_REQUEST_TYPES = {name: VENDOR_PAYLOADS[name].dataType for name in _REQUEST_COLUMNS}


@dataclass(frozen=True)
class Feed:
    """Schema and parser for a vendor feed. Fields are strings because vendors quote numbers inconsistently.

    The first of the ``date_fields`` is the date that a row restates. If ``tracks_retries`` is set, each page
    includes a hash of its body. ``entry`` is the schema of the objects nested in each row.
    """

    name: str
    row: StructType
    date_fields: tuple[str, ...] = ()
    has_amounts: bool = True
    tracks_retries: bool = False
    entry: StructType | None = None

    @property
    def page_schema(self) -> StructType:
        """The output schema of :meth:`pages`."""
        digest_fields = {"body_digest": STRING} if self.tracks_retries else {}
        return make_struct(**_REQUEST_TYPES, **digest_fields, rows=ArrayType(self.row))

    @property
    def row_schema(self) -> StructType:
        """The output schema of :meth:`dated_rows`, for a feed with date fields."""
        return make_struct(**_REQUEST_TYPES, row_pos=INT, row=self.row, row_date=DATE)

    def pages(self, payloads: DataFrame) -> DataFrame:
        """Select this feed's payloads and parse each body into ``rows``, which is null for an invalid payload."""
        field = ROW_FIELDS.get(self.name, DEFAULT_ROW_FIELD)
        body = quote_decimals(col("body")) if self.has_amounts else col("body")
        rows = parse_row_array(body, field, self.row)
        # The generator blocks predicate pushdown, which would make downstream filters parse the body again.
        parsed_rows = explode_outer(array(rows)).alias("rows")
        digest_columns = (
            [sha2("body", 256).alias("body_digest")] if self.tracks_retries else []
        )
        return payloads.where(col("feed") == self.name).select(
            *_REQUEST_COLUMNS, *digest_columns, parsed_rows
        )

    def unread(self) -> Feed:
        """Return a copy with a placeholder row schema, for faster parsing when only page status is needed."""
        return replace(
            self, row=make_struct(unread=STRING), date_fields=(), has_amounts=False
        )

    def rows(self, payloads: DataFrame) -> DataFrame:
        return self.dated_rows(self.pages(payloads))

    def dated_rows(self, pages_df: DataFrame, keep_rejects: bool = False) -> DataFrame:
        """Return one ``row`` per array element with valid dates, plus ``row_pos``, ``row_date`` and request columns.

        ``keep_rejects`` adds each page's ``status`` and ``row_count``, and keeps rejects with a null ``row_date``:
        elements with invalid dates, and one marker row per page whose status is not ``ok``. Use
        :func:`split_rejects` to separate the two.
        """
        row = col("row")
        if keep_rejects:
            # A flagged page may contain only valid rows, so append a null element as a marker for the page itself.
            row_array = when(col("status") == "ok", col("rows")).otherwise(
                array_append("rows", lit(None))
            )
            explode_expr = posexplode_outer(row_array).alias("row_pos", "row")
            exploded_df = add_page_status(pages_df).select(
                *_REQUEST_COLUMNS, explode_expr, *PAGE_STATUS_SCHEMA.names
            )
            return exploded_df.withColumn(
                "row_date",
                when(self._is_dated(row), read_date(row[self.date_fields[0]])),
            )
        valid_df = _elements(pages_df).where(self._is_dated(row))
        return (
            valid_df.withColumn("row_date", read_date(row[self.date_fields[0]]))
            if self.date_fields
            else valid_df
        )

    def undated_rows(self, df: DataFrame) -> DataFrame:
        """Return rows with invalid dates in :func:`to_quarantine_rows` format. Accepts pages or exploded rows."""
        exploded_df = _elements(df) if "rows" in df.columns else df
        return to_quarantine_rows(
            exploded_df.where(~self._is_dated(col("row"))), "payload_id"
        )

    def has_undated_rows(self) -> Column:
        return exists("rows", lambda row: ~self._is_dated(row))

    def _is_dated(self, row: Column) -> Column:
        date_checks = (read_date(row[field]).isNotNull() for field in self.date_fields)
        return reduce(and_, date_checks, lit(True))


def _elements(pages_df: DataFrame) -> DataFrame:
    return pages_df.select(
        *_REQUEST_COLUMNS, posexplode("rows").alias("row_pos", "row")
    )


def split_rejects(rejects_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rejects from :meth:`Feed.dated_rows` into flagged pages (with status) and rows with invalid dates."""
    is_data_row = coalesce(col("row_pos") < col("row_count"), lit(False))
    return rejects_df.where(~is_data_row), rejects_df.where(is_data_row).select(
        *_REQUEST_COLUMNS, "row_pos", "row"
    )


def to_quarantine_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Serialize rejected rows as JSON, with their source id and fetch time, for manual inspection."""
    return df.select(
        col(id_column).alias("source_id"),
        "fetched_at",
        to_json(struct("*")).alias("record"),
    )


def add_page_status(pages_df: DataFrame) -> DataFrame:
    """Add each page's ``row_count`` and ``status``: ``misnamed``, ``error``, ``empty``, ``truncated`` or ``ok``."""
    row_count = col("row_count")
    status = (
        when(isnull("payload_id"), "misnamed")
        .when(row_count.isNull(), "error")
        .when(row_count == 0, "empty")
        .when(row_count >= TRUNCATION_ROW_LIMIT, "truncated")
        .otherwise("ok")
    )
    return pages_df.withColumn(
        "row_count", array_size("rows").cast("bigint")
    ).withColumn("status", status)


def dispatch_by_row_field(extract_rows: Callable[[str | None], Column]) -> Column:
    """Build an expression that applies ``extract_rows`` to the row array field of each payload's feed."""
    rows = extract_rows(DEFAULT_ROW_FIELD)
    for feed, field in ROW_FIELDS.items():
        rows = when(col("feed") == feed, extract_rows(field)).otherwise(rows)
    return rows


def add_audit_columns(payloads: DataFrame) -> DataFrame:
    """Add ``row_count`` and ``status`` to the payloads of every feed, including unknown feeds, in one pass."""
    rows = dispatch_by_row_field(
        lambda field: parse_row_array(col("body"), field, make_struct(unread=STRING))
    )
    return add_page_status(payloads.withColumn("rows", rows)).drop("rows")


def audit_payloads(payloads: DataFrame) -> DataFrame:
    """Return the status and row count of every payload."""
    return add_audit_columns(payloads).select(
        "payload_id", "feed", "status", "row_count"
    )
