"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from cohortflow.schemas import INPUT_TABLES
from cohortflow.sources.files import Folder

TODAY = date(2017, 3, 1)


def days_ago(days: int) -> date:
    return TODAY - timedelta(days)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dicts. Omitted columns are null, and decimal columns accept plain numbers."""
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    typed_rows = []
    for row in rows:
        assert set(row) <= set(
            schema.names
        ), f"unknown columns {set(row) - set(schema.names)}"
        typed_rows.append(
            {
                **row,
                **{
                    name: Decimal(str(row[name]))
                    for name in decimal_columns
                    if row.get(name) is not None
                },
            }
        )
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_input_file(
    folder: Path, name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append a Parquet file to an input table."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(INPUT_TABLES[name], rows)
    )
    pq.write_table(table, table_dir / f"{len(list(table_dir.iterdir())):04}.parquet")


def make_payload(payload_id: int, feed: str, body: object, **request: object) -> dict:
    """Build a raw vendor payload row, serializing the body as JSON unless it is a string or None."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "payload_id": payload_id,
        "feed": feed,
        "fetched_at": at(f"{TODAY} 05:00"),
        "body": body_text,
        **request,
    }


class Stopped(Exception):
    """Raised to simulate a killed job."""


def fail_before_commit(table_name: str) -> AbstractContextManager:
    """Return a context manager that fails writes to the named table after the data is written but before commit."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if Path(folder.path).match(table_name):
            raise Stopped
        original_publish(folder, name, text)

    return mock.patch.object(Folder, "publish_text", publish_or_fail)


@contextmanager
def unreadable(*tables: DataFrame) -> Iterator[None]:
    """Deliberately corrupt the tables' data files so that any read fails, then restore them on exit."""
    files = [
        Path(unquote(urlparse(uri).path)) for df in tables for uri in df.inputFiles()
    ]
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "counted")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_scanned_partitions(df: DataFrame) -> set[str]:
    return {Path(file).parent.name.removeprefix("part=") for file in df.inputFiles()}


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table found in ``folder``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with decimals as floats for easy comparison."""
    selected_df = df.select(*columns) if columns else df
    rows = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in selected_df.collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared within ``tolerance``."""

    def sort_key(row: tuple) -> tuple[int, list[float]]:
        non_float_values = tuple(value for value in row if not isinstance(value, float))
        return hash(non_float_values), [
            value for value in row if isinstance(value, float)
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual, expected = Counter(map(tuple, actual)), Counter(map(tuple, expected))
    extra, missing = (
        sorted(diff.elements(), key=sort_key)
        for diff in (actual - expected, expected - actual)
    )
    assert len(extra) == len(missing), f"surplus {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row}\n!= {expected_row}"
