import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, lit, when

from orderloom.llm import queries
from orderloom.llm.sharding import (
    SlotMap,
    assign_shards,
    find_moved_records,
    plan_shards,
    rebalance,
    write_shards,
)
from tests.llm.support import assert_no_python_udfs, to_sorted_tuples, sample_rows
from tests.support import sample_dir


@pytest.fixture
def records(spark):
    """Return records in groups of three, plus one skewed group with a third of all rows."""
    group = when(col("id") >= 3000, floor(col("id") / 3)).otherwise(-1)
    return spark.range(9000).withColumns({"size": 20 + col("id") % 97, "group": group})


def get_shard_sizes(rows):
    """Return the total size of each shard, asserting that its positions are contiguous."""
    positions_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        positions_by_shard[row.shard].append(row.position)
        shard_sizes[row.shard] += row.size or 0
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    return shard_sizes


def test_shards_are_balanced_and_only_oversized_group_is_split(records):
    sharded_df = assign_shards(records, plan_shards(records, 10, "id", "size", "group"))
    rows = sharded_df.collect()
    shard_sizes = get_shard_sizes(rows)
    assert set(shard_sizes) == set(range(10)) and max(
        shard_sizes.values()
    ) < 1.005 * min(shard_sizes.values())
    shards_per_group = Counter(
        group for group, _ in {(row.group, row.shard) for row in rows}
    )
    assert shards_per_group.pop(-1) == 10 and set(shards_per_group.values()) == {1}
    assert_no_python_udfs(sharded_df)


@pytest.mark.parametrize("n_shards", [9, 10, 11])
def test_rebalance_minimizes_data_movement(records, n_shards):
    old_map = plan_shards(records, 10, "id", "size")
    new_map = rebalance(records, old_map, n_shards)
    moves = {
        move
        for move in zip(old_map.shard_of_slot, new_map.shard_of_slot)
        if move[0] != move[1]
    }
    assert new_map.version == 2 and all(
        old >= n_shards or new >= 10 for old, new in moves
    )
    shard_sizes = get_shard_sizes(assign_shards(records, new_map).collect())
    assert len(shard_sizes) == n_shards and max(shard_sizes.values()) < 1.03 * min(
        shard_sizes.values()
    )


def test_finds_moved_records_between_slot_map_versions(records):
    old_map = plan_shards(records, 10, "id", "size", "group")
    new_map = rebalance(records, old_map, 11)
    before, after = (
        dict(assign_shards(records, m).select("id", "shard").collect())
        for m in (old_map, new_map)
    )
    moved_df = find_moved_records(
        records.withColumn("shard", lit("mine")), old_map, new_map
    )
    expected = [(n, before[n], after[n]) for n in range(9000) if before[n] != after[n]]
    assert sorted(moved_df.select("id", "old_shard", "shard").collect()) == expected
    assert 0 < len(expected) < 9000 / 10
    assert find_moved_records(records.limit(0), old_map, new_map).isEmpty()
    with pytest.raises(ValueError):
        find_moved_records(records, old_map, plan_shards(records, 11, "id", "size"))


def test_saves_slot_map_versions_and_writes_shards(spark, records, tmp_path):
    maps_dir = str(tmp_path / "maps")
    output_dir = str(tmp_path / "shards")
    old_map = plan_shards(records, 3, "id", "size", "group")
    new_map = rebalance(records, old_map, 4)
    old_map.save(spark, maps_dir)
    new_map.save(spark, maps_dir)
    assert (SlotMap.load(spark, maps_dir, 1), SlotMap.load(spark, maps_dir)) == (
        old_map,
        new_map,
    )
    with pytest.raises(FileExistsError):
        old_map.save(spark, maps_dir)
    write_shards(records, new_map, output_dir)
    written_rows = spark.read.parquet(output_dir).collect()
    assert (
        sorted(row.id for row in written_rows) == list(range(9000))
        and len(get_shard_sizes(written_rows)) == 4
    )


EDGE_CASE_ROWS = [
    (None, None, None),
    (None, 5, None),
    (1, 0, ""),
    (2, 7, "a"),
    (2, 7, "a"),
    (3, 10**12, "b"),
]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_handles_edge_case_rows(spark, rows):
    conflicting_columns = {
        name: lit("mine") for name in ("slot", "lane", "row", "count", "shard")
    }
    records = spark.createDataFrame(
        rows, "id long, size long, text string"
    ).withColumns(conflicting_columns)
    actual = assign_shards(
        records, plan_shards(records, 4, "id", "size", "text")
    ).collect()
    assert set(get_shard_sizes(actual)) <= set(range(4))
    expected = [(*row, *["mine"] * 4) for row in rows]
    assert to_sorted_tuples(row[:7] for row in actual) == to_sorted_tuples(expected)


def test_query_shards_sample_documents_evenly(spark):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in sample_rows("documents", "sf0.01")
    }
    sharded_df = queries.document_shards(spark, sample_dir("sf0.01"))
    rows = sharded_df.withColumnRenamed("slot", "position").collect()
    assert sorted(row[:3] for row in rows) == [
        (doc_id, len(text) + 16, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    shard_sizes = get_shard_sizes(rows)
    assert len(shard_sizes) == 40 and max(shard_sizes.values()) < 1.02 * min(
        shard_sizes.values()
    )


def test_rebalance_splits_newly_oversized_group(spark):
    records = spark.range(9000).selectExpr(
        "id", "10 AS size", "least(id, 6000) AS text"
    )
    old_map = plan_shards(records.filter("id < 6010"), 10, "id", "size", "text", 1024)
    new_map = rebalance(records, old_map)
    assert (len(old_map.spread_groups), len(new_map.spread_groups)) == (0, 1)
    before, after = (
        dict(assign_shards(records, slot_map).select("id", "shard").collect())
        for slot_map in (old_map, new_map)
    )
    assert max(Counter(before.values()).values()) > 3000
    assert Counter(after.values()) == pytest.approx(
        dict.fromkeys(range(10), 900), rel=0.03
    )
    moved_df = find_moved_records(records, old_map, new_map).select(
        "id", "old_shard", "shard"
    )
    expected = [(n, before[n], after[n]) for n in range(9000) if before[n] != after[n]]
    assert sorted(moved_df.collect()) == expected
