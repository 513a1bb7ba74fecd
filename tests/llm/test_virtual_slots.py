"""Tests for slot maps: shard balance, stable assignments across versions and contiguous positions."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit
from xxhash import xxh64_intdigest

from cohortflow.llm.virtual_slots import SlotMap
from tests.llm.corpus import table, with_conflicting_columns, with_edge_case_rows
from tests.support import assert_same_rows, collect_rows, get_physical_plan, values


def test_resharding_minimises_data_movement(spark, tmp_path):
    records = spark.range(0, 20_000, 1, 3).selectExpr(
        "id AS doc_id", "if(id % 1000 = 0, 5000, id % 200) AS size"
    )
    slot_map = SlotMap(spark, str(tmp_path), slots=1024)
    versions = [
        slot_map.rebalance(records, col("size"), n_shards) for n_shards in (8, 9, 7)
    ]
    assert versions == [1, 2, 3]

    reopened = SlotMap(spark, str(tmp_path), slots=1024)
    initial, scaled_up, scaled_down = (
        reopened.assign(records, version).toPandas().set_index("doc_id").sort_index()
        for version in versions
    )
    for assignments, n_shards in (initial, 8), (scaled_up, 9), (scaled_down, 7):
        sizes = assignments.groupby("shard")["size"].sum()
        assert (
            list(sizes.index) == list(range(n_shards))
            and sizes.max() < 1.03 * sizes.min()
        )
        assert assignments.virtual_slot.equals(initial.virtual_slot)
    assert set(scaled_up.shard[scaled_up.shard != initial.shard]) == {8}
    assert set(scaled_up.shard[scaled_up.shard != scaled_down.shard]) == {7, 8}
    assert (
        reopened.moves(1, 2).toPandas()["bytes"].sum()
        == scaled_up["size"][scaled_up.shard == 8].sum()
    )
    assert not re.search(
        "Python|Arrow|RDD|hashpartitioning", get_physical_plan(reopened.assign(records))
    )

    with pytest.raises(ValueError, match="slots"):
        SlotMap(spark, str(tmp_path), slots=2048)
    with pytest.raises(KeyError):
        reopened.read(4)


def test_slots_loads_and_positions_match_reference(spark, tmp_path):
    sizes = {doc_id: 1 + doc_id * doc_id % 97 for doc_id in range(500)}
    records = spark.createDataFrame(list(sizes.items()), "doc_id bigint, size bigint")
    slot_map = SlotMap(spark, str(tmp_path), slots=64)
    slot_map.rebalance(records, col("size"), 3)

    slot_by_doc = {
        doc_id: xxh64_intdigest(str(doc_id).encode(), 42) % 64 for doc_id in sizes
    }
    loads = Counter()
    for doc_id, size in sizes.items():
        loads[slot_by_doc[doc_id]] += size
    slots_by_load = sorted(range(64), key=lambda slot: (-loads[slot], slot))
    shard_by_slot = {
        slot: (0, 1, 2, 2, 1, 0)[rank % 6] for rank, slot in enumerate(slots_by_load)
    }
    assert values(slot_map.read(), "virtual_slot", "shard", "bytes") == [
        (slot, shard_by_slot[slot], loads[slot]) for slot in range(64)
    ]
    shards = [
        sorted(
            (slot, doc_id)
            for doc_id, slot in slot_by_doc.items()
            if shard_by_slot[slot] == shard
        )
        for shard in range(3)
    ]
    expected = [
        (doc_id, shard, position)
        for shard, members in enumerate(shards)
        for position, (_, doc_id) in enumerate(members)
    ]
    assert_same_rows(
        collect_rows(slot_map.numbered(records).select("doc_id", "shard", "position")),
        expected,
    )


def test_edge_case_rows_are_assigned_positions_and_written(spark, tmp_path):
    rows = with_edge_case_rows(["text"] * 30 + ["long" * 250_000])
    documents = with_conflicting_columns(
        table(spark, rows), "shard", "virtual_slot", "position", "bytes", "count"
    )
    slot_map = SlotMap(spark, str(tmp_path / "map"), slots=16)
    slot_map.rebalance(documents, length("text"), 3)

    numbered_pdf = slot_map.numbered(documents).toPandas()
    assert len(numbered_pdf) == len(rows) and set(numbered_pdf["count"]) == {"extra"}
    for _, positions in numbered_pdf.groupby("shard").position:
        assert sorted(positions) == list(range(len(positions)))
    slot_map.write_shards(documents, str(tmp_path / "shards"))
    assert_same_rows(
        collect_rows(
            spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text")
        ),
        rows,
    )


def test_composite_key_avoids_skew_from_duplicate_and_null_ids(spark, tmp_path):
    records = spark.range(0, 9000, 1, 3).selectExpr(
        "array(id, 7, NULL)[id % 3] AS doc_id", "crc32(string(id)) AS crc"
    )
    slot_map = SlotMap(spark, str(tmp_path), key=("doc_id", "crc"))
    slot_map.rebalance(records, lit(1), 8)
    positions = slot_map.numbered(records).toPandas().groupby("shard").position
    assert (
        len(positions) == 8 and positions.size().max() < 1.01 * positions.size().min()
    )
    assert (
        positions.nunique().equals(positions.max() + 1)
        and positions.nunique().sum() == 9000
    )


def test_rebalance_on_empty_input_distributes_slots_evenly(spark, tmp_path):
    slot_map = SlotMap(spark, str(tmp_path), slots=64)
    slot_map.rebalance(table(spark, []), length("text"), 4)
    assert values(slot_map.read().groupBy("shard").count()) == [
        (shard, 16) for shard in range(4)
    ]
    assert slot_map.numbered(table(spark, [])).isEmpty()
