"""Sharding based on a fixed number of virtual slots.

Each record key hashes to one of a few thousand slots, and that assignment never changes. A small, versioned
map assigns each slot to a shard. Rebalancing by size and adding or removing shards only update that map, so
only records in reassigned slots move. All operations are Spark built-ins, and every unpartitioned
window runs over at most one row per slot and one per shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    isnotnull,
    last,
    least,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from cohortflow.session import ScratchDir
from cohortflow.sources.table import Table

SLOT_COLUMN = "virtual_slot"

_SCHEMA = StructType(
    [
        *(
            StructField(name, IntegerType())
            for name in ("version", SLOT_COLUMN, "shard")
        ),
        StructField("bytes", LongType()),
    ]
)


class SlotMap:
    """A versioned slot-to-shard map stored under ``path``.

    ``key`` names the columns that identify a record. Rows with equal keys (null-safe) hash to the same
    slot. If many rows share an id or have a null id, add a checksum as a second key column to avoid skew.
    Records are never split, so a record larger than the target shard size produces an oversized shard.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str | Sequence[str] = "doc_id",
        slots: int = 4096,
    ) -> None:
        self.key = [key] if isinstance(key, str) else list(key)
        self.slots = slots
        self._table = Table(spark, path, _SCHEMA, col("version").cast("string"))
        if self.version and self.read().count() != slots:
            raise ValueError(
                f"The map in {path} was made with another number of slots than {slots}."
            )

    @property
    def version(self) -> int:
        """The latest version; 0 before the first :meth:`rebalance`."""
        return self._table.version

    def read(self, version: int | None = None) -> DataFrame:
        """Return each slot's shard and size in bytes as of ``version`` (the latest by default)."""
        partition = str(self.version if version is None else version)
        if partition not in self._table.partitions:
            raise KeyError(f"{self._table.path} has no version {partition}")
        return self._table.read([partition])

    def rebalance(self, df: DataFrame, size_col: Column, num_shards: int) -> int:
        """Write a new version that roughly balances ``size_col`` across ``num_shards`` shards, and return its number.

        Slots only move from oversized or removed shards to undersized ones. Null sizes
        count as 0. Every slot is mapped, even if ``df`` is empty.
        """
        if not 0 < num_shards <= self.slots:
            raise ValueError(f"shards must be between 1 and {self.slots}")
        spark = df.sparkSession
        all_slots_df = spark.range(0, self.slots, 1, 1).select(
            col("id").cast("int").alias(SLOT_COLUMN), lit(0)
        )
        sizes_df = df.select(
            self._slot(), size_col.cast("bigint").alias("bytes")
        ).union(all_slots_df)
        slot_sizes_df = sizes_df.groupBy(SLOT_COLUMN).agg(F.sum("bytes").alias("bytes"))
        assignments_df = (
            slot_sizes_df.join(self._lookup(), SLOT_COLUMN)
            if self.version
            else _assign_initial_shards(slot_sizes_df, num_shards)
        )
        with ScratchDir(spark, "slots") as scratch:
            rebalanced_df = _rebalance_shards(scratch.table(assignments_df), num_shards)
            self._table.append(
                rebalanced_df.withColumn("version", lit(self.version + 1))
            )
        return self.version

    def assign(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Add or replace the ``virtual_slot`` and ``shard`` columns without a shuffle."""
        return (
            df.drop("shard")
            .withColumn(SLOT_COLUMN, self._slot())
            .join(self._lookup(version), SLOT_COLUMN)
        )

    def moves(self, old_version: int, new_version: int) -> DataFrame:
        """Return the slots whose shard differs between two versions, with the number of bytes to move."""
        old_df = self._lookup(old_version).withColumnRenamed("shard", "from_shard")
        new_df = self.read(new_version).select(
            SLOT_COLUMN, col("shard").alias("to_shard"), "bytes"
        )
        return old_df.join(new_df, SLOT_COLUMN).where("from_shard != to_shard")

    def numbered(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Like :meth:`assign`, but also add a gapless ``position`` within each shard, ordered by slot and key.

        Row numbers are computed per slot, so no task sorts a whole shard. Duplicate keys get consecutive positions.
        """
        assigned_df = self.assign(df.drop("position"), version)
        slot_offset = _exclusive_running_sum(
            "count", Window.partitionBy("shard").orderBy(SLOT_COLUMN)
        )
        offsets_df = (
            assigned_df.groupBy("shard", SLOT_COLUMN)
            .count()
            .select(SLOT_COLUMN, slot_offset.alias("position"))
        )
        position_in_slot = (
            row_number().over(Window.partitionBy(SLOT_COLUMN).orderBy(*self.key)) - 1
        )
        return assigned_df.join(broadcast(offsets_df), SLOT_COLUMN).withColumn(
            "position", col("position") + position_in_slot
        )

    def write_shards(
        self, df: DataFrame, path: str, version: int | None = None
    ) -> None:
        """Write a new Parquet dataset partitioned by shard and sorted by slot, so a move reads only affected slots."""
        partitioned_df = self.assign(df, version).repartitionByRange(
            "shard", SLOT_COLUMN, *self.key
        )
        partitioned_df.sortWithinPartitions(
            "shard", SLOT_COLUMN, *self.key
        ).write.partitionBy("shard").parquet(path)

    def _slot(self) -> Column:
        # Cast to string so that an id hashes to the same slot if its column type changes.
        key_hash = xxhash64(*(col(name).cast("string") for name in self.key))
        return pmod(key_hash, lit(self.slots)).cast("int").alias(SLOT_COLUMN)

    def _lookup(self, version: int | None = None) -> DataFrame:
        return broadcast(self.read(version).select(SLOT_COLUMN, "shard"))


def _exclusive_running_sum(col_name: str, window: WindowSpec) -> Column:
    return F.sum(col_name).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(col_name)


def _assign_initial_shards(slot_sizes_df: DataFrame, num_shards: int) -> DataFrame:
    """Build the initial map by assigning slots, largest first, to shards in serpentine round-robin order."""
    cycle_index = (
        row_number().over(Window.orderBy(desc("bytes"), SLOT_COLUMN)) - 1
    ) % (2 * num_shards)
    return slot_sizes_df.withColumn(
        "shard", least(cycle_index, 2 * num_shards - 1 - cycle_index)
    )


def _rebalance_shards(assignments_df: DataFrame, num_shards: int) -> DataFrame:
    """Retain each shard's largest slots up to the target size, and reassign the rest to undersized shards.

    The cumulative sizes of the slots to reassign and the cumulative spare capacity of the shards are each
    normalised to [0, 1]. Each slot is assigned to the shard whose interval contains the slot's midpoint.
    """
    target_bytes = assignments_df.agg(F.sum("bytes")).first()[0] / num_shards
    slot_bytes = col("bytes")
    shard = col("shard")
    global_window = Window.partitionBy()
    preceding_bytes = _exclusive_running_sum(
        "bytes", Window.partitionBy("shard").orderBy(desc("bytes"), SLOT_COLUMN)
    )
    fits_in_shard = (shard < num_shards) & (
        (preceding_bytes == 0) | (preceding_bytes + slot_bytes / 2 <= target_bytes)
    )
    assignments_df = assignments_df.withColumn(
        "stays", fits_in_shard | (slot_bytes == 0)
    )

    all_shards_df = assignments_df.sparkSession.range(0, num_shards, 1, 1).select(
        col("id").cast("int"), lit(0)
    )
    sizes_by_shard = (
        assignments_df.where(shard < num_shards)
        .select("shard", "bytes")
        .union(all_shards_df)
        .groupBy("shard")
    )
    undersized_df = sizes_by_shard.agg(
        (target_bytes - F.sum("bytes")).alias("room")
    ).where("room > 0")
    interval_start = _exclusive_running_sum(
        "room", global_window.orderBy("shard")
    ) / F.sum("room").over(global_window)
    slot_midpoint = (
        _exclusive_running_sum(
            "bytes", global_window.orderBy(desc("bytes"), SLOT_COLUMN)
        )
        + slot_bytes / 2
    ) / F.sum("bytes").over(global_window)
    positions_df = undersized_df.select(
        "shard", interval_start.alias("at")
    ).unionByName(
        assignments_df.where("NOT stays").select(
            SLOT_COLUMN, "bytes", slot_midpoint.alias("at")
        ),
        allowMissingColumns=True,
    )
    target_shard = last("shard", ignorenulls=True).over(
        global_window.orderBy("at", SLOT_COLUMN)
    )
    reassigned_df = positions_df.select(
        SLOT_COLUMN, target_shard.alias("shard"), "bytes"
    ).where(isnotnull(SLOT_COLUMN))
    active_shard = when(shard < num_shards, shard).otherwise(
        col(SLOT_COLUMN) % num_shards
    )
    return (
        assignments_df.where("stays")
        .select(SLOT_COLUMN, active_shard.alias("shard"), "bytes")
        .union(reassigned_df)
    )
