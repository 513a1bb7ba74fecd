"""Spark session setup and shared scratch storage for jobs running on a cluster."""

from __future__ import annotations

import json
import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One campaign or device can account for a third of all rows, so split skewed join partitions
    # even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single load or streaming micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    name: str = "cohortflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the library's defaults; the master comes from ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.range(0).where("false").to(schema.toNullable())


def with_cloned_session(rows: DataFrame) -> DataFrame:
    """Rebind ``rows`` to a clone of its session. This relies on a union inheriting the session of its left side."""
    spark = rows.sparkSession
    return create_empty_df(
        SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession()),
        rows.schema,
    ).union(rows)


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame of strings, numbers and dates as a plan literal, so no Python worker is needed."""
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows], default=str)
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library's location to the Python workers' ``PYTHONPATH`` in local mode.

    On a cluster the library is installed or submitted with ``--py-files``.
    """
    if is_local(spark):
        library_root = str(Path(__file__).resolve().parents[1])
        worker_env = spark.sparkContext.environment
        paths = filter(
            None, [*worker_env.get("PYTHONPATH", "").split(os.pathsep), library_root]
        )
        worker_env["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session without the setting gets a temporary folder. On a cluster that would lose
    data, so the setting is required there.
    """
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortflow-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving its partitioning."""
    shared_dir = get_shared_dir(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read it back.

    Unlike a checkpoint, this also resets the size estimate, so each loop iteration is planned from actual sizes.
    """
    return _written(rows, new_scratch_path(rows.sparkSession, label))


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchDir:
    """Temporary subdirectory of the shared directory for a job's intermediate tables, deleted on exit.

    Use :func:`materialize` for results that must outlive the ``with`` block.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._path = new_scratch_path(spark, label)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def new_path(self) -> str:
        return f"{self._path}/{uuid.uuid4().hex}"

    def table(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to this directory as Parquet and read it back."""
        return _written(rows, self.new_path())

    def release(self) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


class IterationCheckpointer:
    """Checkpoints loop state after each iteration and deletes the previous checkpoint."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._latest: ScratchDir | None = None

    def advance(self, state: DataFrame) -> DataFrame:
        previous_dir, self._latest = self._latest, ScratchDir(
            state.sparkSession, self._label
        )
        materialized_df = self._latest.table(state)
        if previous_dir:
            previous_dir.release()
        return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist it on exit. Lineage is preserved, so executor loss only causes recomputation."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently, wait for all of them and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
