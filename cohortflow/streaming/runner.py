"""Run streaming queries, either once over the available data or continuously."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortflow.jobs.run import Run
from cohortflow.session import create_empty_df, is_local
from cohortflow.sources import sinks
from cohortflow.sources.deliveries import prune_source_glob
from cohortflow.sources.files import Folder
from cohortflow.sources.table import Table

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = threading.Lock()
_CHECKPOINT_DIR = "checkpoint"
_SECONDS_PER_DAY = 86_400


def read_landing_stream(run: Run, name: str, live_table: str) -> DataFrame:
    """Read a landing table as a file stream, skipping directories that ``live_table`` has fully processed."""
    checkpoint_dir = Folder(
        run.spark, f"{run.warehouse.path}/{live_table}/{_CHECKPOINT_DIR}"
    )
    source_glob = prune_source_glob(
        run.spark, run.landing.table_files(name).folder, checkpoint_dir, run.as_of
    )
    return run.landing.stream(name, None if run.sweeps else source_glob)


@contextmanager
def _temporary_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so that a query inherits them at startup."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 would overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_stream(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], object],
    checkpoint_path: str,
    output_mode: str = "append",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch`` on each micro-batch, at ``trigger_interval`` or until caught up."""
    spark = stream_df.sparkSession

    def apply_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Adaptive query execution (AQE) is disabled in a stateful query's session. A union rebinds the batch
        # to the session of its left side, where the sinks' joins and writes can split skewed partitions.
        apply_batch(create_empty_df(spark, batch_df.schema).union(batch_df), batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        apply_batch_with_aqe
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _START_LOCK, _temporary_state_settings(spark):
        return writer.start(checkpointLocation=checkpoint_path)


@dataclass(frozen=True)
class StreamingJob:
    """A streaming DataFrame, its ``foreachBatch`` handler and the target table."""

    rows: DataFrame
    apply_batch: Callable[[DataFrame, int], object]
    table: Table
    output_mode: str = "append"

    @classmethod
    def of_totals(
        cls, totals: DataFrame, table: Table, key_columns: Sequence[str]
    ) -> StreamingJob:
        """Create a job that upserts the updated groups of a streaming aggregation into ``table``."""
        return cls(
            totals,
            lambda batch_df, _: sinks.replace_keys(table, batch_df, key_columns),
            table,
            "update",
        )

    @classmethod
    def polling(cls, poll: Callable[[], object], table: Table) -> StreamingJob:
        """Create a job that calls ``poll`` on each trigger. ``poll`` discovers its input and tracks its own progress."""
        rate_stream = table.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        return cls(rate_stream, lambda *_: poll(), table)

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``; without one, it stops once caught up.

        The checkpoint is stored in the table's directory, so the two can only be moved or reset together.
        """
        return start_stream(
            self.rows,
            self.apply_batch,
            f"{self.table.path}/{_CHECKPOINT_DIR}",
            self.output_mode,
            trigger_interval,
        )

    def catch_up(self) -> DataFrame:
        """Process all files that have landed since the last run, then return the table."""
        self.start().awaitTermination()
        return self.table.read()


def run_continuously(
    build_job: Callable[[Run], StreamingJob], run: Run, trigger_interval: str
) -> None:
    """Run a stream until it is stopped or fails. If ``run.sweeps`` is set, scan all source directories once first.

    A running query cannot change its source path, so it is restarted daily to prune old directories.
    """
    if run.sweeps:
        build_job(run).catch_up()
        run = replace(run, sweeps=False)
    while not (query := build_job(run).start(trigger_interval)).awaitTermination(
        _SECONDS_PER_DAY
    ):
        query.stop()
        if run.follows_calendar:
            run = replace(run, as_of=date.today())
