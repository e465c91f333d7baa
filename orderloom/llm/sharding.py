"""Sharding with fixed virtual slots and a versioned slot-to-shard map.

A record keeps its slot unless its group outgrows a shard. Rebalancing updates the map and so moves
whole slots, and the diff between two versions identifies exactly which records to rewrite.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    row_number,
    when,
    xxhash64,
)

from orderloom.llm.frames import nest_columns, hash_partition_id, unnest_columns
from orderloom.sources import storage

# Salt buckets (lanes) per slot, numbered independently so that a large group does not skew a task.
LANES = 32


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map, with the columns and rule used to assign slots.

    Records with the same ``group`` value share a slot, unless that value is null or its hash is in
    ``spread_groups``. In those cases, or if there is no group column, records are hashed by ``key``.
    """

    version: int
    n_shards: int
    shard_of_slot: list[int]
    key: str
    size: str
    group: str | None
    spread_groups: list[int]

    def slot(self) -> Column:
        n_slots = len(self.shard_of_slot)
        if self.group is None:
            return hash_partition_id(n_slots, self.key)
        use_key = col(self.group).isNull() | xxhash64(self.group).isin(
            self.spread_groups
        )
        return when(use_key, hash_partition_id(n_slots, self.key)).otherwise(
            hash_partition_id(n_slots, self.group)
        )

    def shard(self, slot: Column) -> Column:
        # Parsing one JSON literal puts a single constant in the query plan instead of thousands.
        return from_json(lit(json.dumps(self.shard_of_slot)), "array<int>")[slot]

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write this version to the directory. An existing version is never overwritten."""
        path = storage.join(directory, f"version-{self.version:06d}.json")
        storage.write_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(
        cls, spark: SparkSession, directory: str, version: int | None = None
    ) -> SlotMap:
        """Load the given version, defaulting to the latest."""
        version_glob = "*" if version is None else f"{version:06d}"
        filenames = storage.find(spark, directory, f"version-{version_glob}.json")
        if not filenames:
            raise FileNotFoundError(f"No such slot map in {directory}")
        return cls(
            **json.loads(
                storage.read_text(spark, storage.join(directory, filenames[-1]))
            )
        )


def plan_shards(
    df: DataFrame,
    n_shards: int,
    key_col: str,
    size_col: str,
    group_col: str | None = None,
    n_slots: int = 8192,
) -> SlotMap:
    """Build the initial slot map, balancing shards by the sum of ``size_col``.

    A group stays in one shard unless it exceeds the target shard size, which fewer than
    ``n_shards`` groups can do. A null size counts as 0. Empty slots, including all slots of an
    empty table, are assigned round-robin.
    """
    if not 0 < n_shards <= n_slots:
        raise ValueError(
            "There must be between one shard and as many as there are slots"
        )
    oversized_groups = sorted(_find_oversized_groups(df, group_col, size_col, n_shards))
    round_robin = [slot % n_shards for slot in range(n_slots)]
    draft = SlotMap(
        1, n_shards, round_robin, key_col, size_col, group_col, oversized_groups
    )
    sizes = compute_slot_sizes(df, draft)
    used_slots = [slot for slot in range(n_slots) if sizes[slot]]
    return replace(
        draft,
        shard_of_slot=_assign_slots_greedily(round_robin, used_slots, sizes, n_shards),
    )


def rebalance(
    df: DataFrame,
    current: SlotMap,
    n_shards: int | None = None,
    tolerance: float = 0.02,
) -> SlotMap:
    """Return the next map version, rebalanced for ``df`` and, optionally, a new shard count.

    A slot moves only if its shard was removed, or to reduce a gap of more than ``tolerance`` times
    the mean shard size between its shard and the least-loaded one. A group that has outgrown a
    shard is distributed across slots from this version on.
    """
    n_shards = current.n_shards if n_shards is None else n_shards
    if not 0 < n_shards <= len(current.shard_of_slot):
        raise ValueError(
            "There must be between one shard and as many as there are slots"
        )
    oversized_groups = _find_oversized_groups(df, current.group, current.size, n_shards)
    current = replace(
        current, spread_groups=sorted(oversized_groups.union(current.spread_groups))
    )
    sizes = compute_slot_sizes(df, current)
    orphaned_slots = [
        slot for slot, shard in enumerate(current.shard_of_slot) if shard >= n_shards
    ]
    assignments = _assign_slots_greedily(
        current.shard_of_slot, orphaned_slots, sizes, n_shards
    )
    balanced = _rebalance_slots(
        assignments, sizes, n_shards, tolerance * sum(sizes) / n_shards
    )
    return replace(
        current, version=current.version + 1, n_shards=n_shards, shard_of_slot=balanced
    )


def compute_slot_sizes(df: DataFrame, slot_map: SlotMap) -> list[int]:
    """Return the total size of the records in each slot."""
    totals = dict(df.groupBy(slot_map.slot()).agg(F.sum(slot_map.size)).collect())
    return [totals.get(slot) or 0 for slot in range(len(slot_map.shard_of_slot))]


def assign_shards(df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and a contiguous, zero-based ``position`` within the shard.

    Existing columns with those names are replaced. Duplicate rows and rows with a null key each
    get a distinct position.
    """
    salted_df = nest_columns(
        df,
        slot=slot_map.slot(),
        lane=hash_partition_id(LANES, lit("lane"), slot_map.key),
    )
    shard_window = Window.partitionBy("shard").orderBy("slot", "lane")
    lane_offsets_df = (
        salted_df.groupBy("slot", "lane")
        .count()
        .withColumn("shard", slot_map.shard(col("slot")))
        .withColumn("first", F.sum("count").over(shard_window) - col("count"))
    )
    lane_window = Window.partitionBy("slot", "lane").orderBy(col("row")[slot_map.key])
    numbered_df = salted_df.withColumn("place", row_number().over(lane_window) - 1)
    # Safe to broadcast: there are at most LANES rows per slot, regardless of the record count.
    return unnest_columns(
        numbered_df.join(broadcast(lane_offsets_df), ["slot", "lane"]),
        virtual_slot=col("slot"),
        shard=col("shard"),
        position=col("first") + col("place"),
    )


def find_moved_records(df: DataFrame, old_map: SlotMap, new_map: SlotMap) -> DataFrame:
    """Return the records that change shards between two versions, with ``old_shard`` and ``shard``.

    This only filters on the slot, so it needs no shuffle. Existing columns with those names are
    replaced. Duplicate rows and rows with a null key move with their slot like any other row.
    """
    slot_specs = [(len(m.shard_of_slot), m.key, m.group) for m in (old_map, new_map)]
    if slot_specs[0] != slot_specs[1]:
        raise ValueError(
            "These are not versions of one map: they put records into different slots"
        )
    assigned_df = nest_columns(
        df, old=old_map.shard(old_map.slot()), new=new_map.shard(new_map.slot())
    )
    moved_df = assigned_df.filter(col("old") != col("new"))
    return unnest_columns(moved_df, old_shard=col("old"), shard=col("new"))


def write_shards(df: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write Parquet to a new path, partitioned by ``shard``, with contiguous positions per file."""
    sort_cols = ["shard", "position"]
    assign_shards(df, slot_map).orderBy(*sort_cols).write.partitionBy("shard").parquet(
        path
    )


def _find_oversized_groups(
    df: DataFrame, group_col: str | None, size_col: str, n_shards: int
) -> set[int]:
    """Return the hashes of groups above the mean shard size (always fewer than ``n_shards``)."""
    if group_col is None:
        return set()
    total = df.agg(F.sum(size_col)).first()[0] or 0
    groups_df = df.groupBy(xxhash64(group_col).alias("hash")).agg(
        F.sum(size_col).alias("bytes")
    )
    return {
        row.hash for row in groups_df.filter(col("bytes") > total / n_shards).collect()
    }


def _assign_slots_greedily(
    shard_of_slot: Sequence[int],
    slots: Sequence[int],
    sizes: Sequence[int],
    n_shards: int,
) -> list[int]:
    """Assign each of ``slots``, largest first, to the currently least-loaded shard."""
    assignments = list(shard_of_slot)
    loads = [0] * n_shards
    for slot in set(range(len(sizes))).difference(slots):
        loads[assignments[slot]] += sizes[slot]
    load_heap = sorted(zip(loads, range(n_shards)))
    for slot in sorted(slots, key=lambda slot: -sizes[slot]):
        load, shard = load_heap[0]
        assignments[slot] = shard if sizes[slot] else slot % n_shards
        heapq.heapreplace(load_heap, (load + sizes[slot], shard))
    return assignments


def _rebalance_slots(
    shard_of_slot: Sequence[int],
    sizes: Sequence[int],
    n_shards: int,
    allowed_gap: float,
) -> list[int]:
    """Move slots from the most-loaded shards to the least-loaded one while that reduces skew."""
    assignments = list(shard_of_slot)
    loads = [0] * n_shards
    for shard, size in zip(assignments, sizes):
        loads[shard] += size
    while True:
        target = loads.index(min(loads))
        moves = [
            (gap, size, slot)
            for slot, size in enumerate(sizes)
            if (gap := loads[assignments[slot]] - loads[target]) > allowed_gap
            and 0 < 2 * size <= gap
        ]
        if not moves:
            return assignments
        _, size, slot = max(moves)
        loads[assignments[slot]] -= size
        loads[target] += size
        assignments[slot] = target
