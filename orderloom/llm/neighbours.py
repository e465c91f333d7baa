"""Approximate nearest neighbour search by inner product, calibrated to a target recall."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm import arrays
from orderloom.llm.frames import hash_partition_id, choose_partition_count, materialize
from orderloom.llm.kmeans_tree import KMeansTree
from orderloom.llm.vectors import Vectors, as_matrix
from orderloom.session import setting
from orderloom.sources import storage

# Each task searches one cell (a group of adjacent leaves) for one block of queries.
CELL_NUMBERS = 1 << 20
QUERIES_PER_BLOCK = 2048
VISITS_PER_TASK = 1_000_000
ROWS_PER_PRODUCT = 512
MOST_CANDIDATES = 1 << 19
MIN_SAMPLE_PER_LEAF = 8
# For rank filters up to this threshold, Spark applies a per-group limit before the shuffle.
EARLY_CUT = "spark.sql.optimizer.windowGroupLimitThreshold"

FOUND = pa.schema(
    {"query_id": "int64", "vec_id": "int64", "score": "double", "leaf": "int32"}
)


class Calibration(NamedTuple):
    """The number of leaves to probe per query and the recall measured at that setting."""

    visits: int
    recall: float


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    sample_size: int = 20_000,
    calibration_queries: int = 256,
) -> DataFrame:
    """Find each query's approximate top ``k`` neighbours by inner product, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A k-means tree is
    fitted on at most ``sample_size`` rows and used to index all embeddings. Brute-force search on
    at most ``calibration_queries`` queries provides the ground truth, and every query then probes
    as many leaves as that sample needed to reach ``recall``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact double-precision ``score``.
    Ties are broken by the smaller id. If there are fewer than ``k`` candidates, all are returned.
    Rows filtered out by :meth:`Vectors.usable` are ignored, duplicate rows count once, and empty
    input produces an empty result.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and the recall above 0 and at most 1")
    spark = embeddings.sparkSession
    with storage.temporary_folder(spark, "neighbours") as scratch:
        vectors = Vectors.usable(embeddings, scratch)
        query_vectors = Vectors.usable(queries, scratch, vectors.dimension)
        candidates = spark.createDataFrame([], from_arrow_schema(FOUND))
        if vectors.count and query_vectors.count:
            index = TreeIndex.build(vectors, sample_size, scratch=scratch).contenders(
                k, scratch
            )
            n_probes = index.calibrate(
                query_vectors, k, recall, calibration_queries
            ).visits
            candidates = index.search(query_vectors, k, n_probes, scratch)
        return materialize(
            _rank_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")
        )


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree, the vectors with their assigned ``leaf``, and leaf row counts by node id."""

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: Vectors,
        sample_size: int,
        branching: int = 32,
        scratch: str | None = None,
    ) -> TreeIndex:
        _, sample = vectors.sample(sample_size)
        leaf_size = max(
            MIN_SAMPLE_PER_LEAF, len(sample) / (2 * math.sqrt(vectors.count))
        )
        tree = KMeansTree.fit(sample, leaf_size, branching, seed=0)

        def assign_leaves(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = tree.leaf_of(as_matrix(batch["embedding"]))
                yield batch.append_column("leaf", pa.array(leaves))

        schema = vectors.rows.withColumn("leaf", lit(None).cast("int")).schema
        return cls.of(
            tree, materialize(vectors.rows.mapInArrow(assign_leaves, schema), scratch)
        )

    @classmethod
    def of(cls, tree: KMeansTree, rows: DataFrame) -> TreeIndex:
        sizes = dict(rows.groupBy("leaf").count().collect())
        return cls(
            tree,
            rows,
            np.array([sizes.get(node, 0) for node in range(len(tree.centres))]),
        )

    def contenders(self, k: int, scratch: str | None = None) -> TreeIndex:
        """Return an index without the duplicate vectors that cannot be in any query's top ``k``.

        Identical vectors tie and ties are broken by the smaller id, so only the first ``k + 1``
        are needed, even if one of them is the query. This bounds the cost of heavy duplication.
        """
        rank = row_number().over(
            Window.partitionBy("leaf", "embedding").orderBy("vec_id")
        )
        pruned = (
            self.rows.withColumn("place", rank)
            .filter(col("place") <= k + 1)
            .drop("place")
        )
        with setting(self.rows.sparkSession, EARLY_CUT, str(k + 1)):
            return self.of(self.tree, materialize(pruned, scratch))

    def calibrate(
        self, queries: Vectors, k: int, recall: float, max_queries: int
    ) -> Calibration:
        """Increase the number of probed leaves until a sample of queries reaches ``recall``."""
        ids, matrix = queries.sample(max_queries)

        def search_exact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                top_k = _TopKAccumulator(ids, matrix, pa.table(batch), k)
                top_k.offer(np.arange(len(ids)), 0, len(top_k.leaves))
                yield top_k.result()

        ground_truth = _rank_top_k(
            self.rows.mapInArrow(search_exact, from_arrow_schema(FOUND)), k
        ).toArrow()
        required_probes = []
        for query_id, query in zip(ids, matrix):
            leaf_ranks = {
                leaf: rank for rank, leaf in enumerate(self.tree.best_bins(query), 1)
            }
            leaves = ground_truth["leaf"].filter(
                pc.equal(ground_truth["query_id"], query_id)
            )
            required_probes += [leaf_ranks[leaf] for leaf in leaves.to_pylist()]
        required_probes = np.array(required_probes or [1])
        n_probes = 1
        while (measured_recall := np.mean(required_probes <= n_probes)) < recall:
            n_probes = math.ceil(1.05 * n_probes)
        return Calibration(n_probes, float(measured_recall))

    def search(
        self, queries: Vectors, k: int, n_probes: int, scratch: str
    ) -> DataFrame:
        """Return the top ``k`` candidates per cell from each query's first ``n_probes`` leaves.

        A query probes additional leaves until it covers more than ``k`` rows. A leaf larger than
        a cell, such as a cluster of near-duplicates, is split across several cells.
        """
        spark = self.rows.sparkSession
        tree = self.tree
        sizes = self.leaf_sizes
        n_cells = choose_partition_count(
            spark, sizes.sum() * tree.centres.shape[1], CELL_NUMBERS
        )
        rows_per_cell = math.ceil(sizes.sum() / n_cells)
        first_cell = arrays.lengths_to_offsets(sizes) // rows_per_cell
        cell_count = -(-sizes // rows_per_cell)

        def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = batch["leaf"].to_numpy()
                ids = batch["vec_id"].to_numpy()
                salt = (
                    arrays.mix_hash64(ids.view(np.uint64)).view(np.int64)
                    % cell_count[leaves]
                )
                yield batch.append_column("cell", pa.array(first_cell[leaves] + salt))

        def select_leaves(query: np.ndarray) -> np.ndarray:
            leaves, n_rows = [], 0
            for leaf in tree.best_bins(query):
                leaves.append(leaf)
                n_rows += sizes[leaf]
                if len(leaves) >= n_probes and n_rows > k:
                    break
            return np.array(leaves, np.int32)

        def build_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx, query in enumerate(as_matrix(batch["embedding"])):
                    leaves = select_leaves(query)
                    cells = arrays.concat_ranges(first_cell[leaves], cell_count[leaves])
                    order = np.argsort(cells)
                    cells = cells[order]
                    leaves = np.repeat(leaves, cell_count[leaves])[order]
                    offsets = arrays.run_starts(cells)
                    leaf_lists = pa.ListArray.from_arrays(
                        np.append(offsets, len(cells)), leaves
                    )
                    probes = batch.take(np.full(len(offsets), row_idx)).append_column(
                        "leaves", leaf_lists
                    )
                    yield probes.append_column("cell", pa.array(cells[offsets]))

        def search_cell(rows: pa.Table, probes: pa.Table) -> pa.Table:
            if not len(rows) or not len(probes):
                return FOUND.empty_table()
            top_k = _TopKAccumulator(
                probes["vec_id"].to_numpy(), as_matrix(probes["embedding"]), rows, k
            )
            leaf_lists = probes["leaves"].combine_chunks()
            leaves = leaf_lists.flatten().to_numpy()
            query_indices = leaf_lists.value_parent_indices().to_numpy()
            order = np.argsort(leaves)
            for leaf, run in arrays.iter_runs(leaves[order]):
                top_k.offer(
                    query_indices[order[run]],
                    *np.searchsorted(top_k.leaves, [leaf, leaf + 1]),
                )
            return pa.table(top_k.result())

        rows = self.rows.mapInArrow(
            assign_cells, f"{self.rows.schema.toDDL()}, cell long"
        )
        probe_schema = f"{queries.rows.schema.toDDL()}, leaves array<int>, cell long"
        n_tasks = choose_partition_count(
            spark, queries.count * n_probes, VISITS_PER_TASK
        )
        probes = queries.rows.repartition(n_tasks, "vec_id").mapInArrow(
            build_probes, probe_schema
        )
        rows, probes = assign_query_blocks(rows, materialize(probes, scratch), scratch)
        cogrouped = rows.groupBy("cell", "block").cogroup(
            probes.groupBy("cell", "block")
        )
        return cogrouped.applyInArrow(search_cell, from_arrow_schema(FOUND))


def assign_query_blocks(
    rows: DataFrame, probes: DataFrame, scratch: str
) -> tuple[DataFrame, DataFrame]:
    """Hash the queries of each ``cell`` into blocks and replicate its rows to every ``block``.

    Replication scales with each cell's query count. Cells with no queries are dropped.
    """
    block_count_agg = ceil(count("*") / QUERIES_PER_BLOCK).cast("int").alias("blocks")
    # Materialize so Spark knows the size: it broadcasts a small table, or else splits skewed cells.
    blocks_per_cell = materialize(probes.groupBy("cell").agg(block_count_agg), scratch)
    n_blocks = col("blocks")
    block_ids = explode(sequence(lit(0), n_blocks - 1))
    return (
        rows.join(blocks_per_cell, "cell")
        .withColumn("block", block_ids)
        .drop("blocks"),
        probes.join(blocks_per_cell, "cell")
        .withColumn("block", hash_partition_id(n_blocks, "vec_id"))
        .drop("blocks"),
    )


class _TopKAccumulator:
    """Accumulates the top-k rows for each query in a block.

    Rounding in a matrix product varies by position, so products are only used to shortlist
    candidates within a tolerance. The shortlist is rescored with left-to-right summation, which
    gives identical vectors exactly equal scores.
    """

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, rows: pa.Table, k: int
    ) -> None:
        rows = rows.sort_by([("leaf", "ascending"), ("vec_id", "ascending")])
        vectors = as_matrix(rows["embedding"])
        self.leaves = rows["leaf"].to_numpy()
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = vectors
        self._query_ids = query_ids
        self._queries = queries
        self._margin = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
        self._k = k
        self._top = np.full((len(queries), k), -np.inf)
        self._shortlist = [np.empty((2, 0), np.int64)]
        self._listed = 0

    def offer(self, query_indices: np.ndarray, start: int, stop: int) -> None:
        for chunk_start in range(start, stop, ROWS_PER_PRODUCT):
            chunk = slice(chunk_start, min(chunk_start + ROWS_PER_PRODUCT, stop))
            scores = self._queries[query_indices] @ self._vectors[chunk].T
            scores[self._query_ids[query_indices, None] == self._ids[chunk]] = -np.inf
            top_scores = np.partition(
                np.hstack([self._top[query_indices], scores]), -self._k
            )[:, -self._k :]
            self._top[query_indices] = top_scores
            query_pos, row_pos = np.nonzero(
                scores > (top_scores[:, 0] - self._margin[query_indices])[:, None]
            )
            self._shortlist.append(
                np.array([query_indices[query_pos], chunk_start + row_pos])
            )
            self._listed += len(row_pos)
            if self._listed > MOST_CANDIDATES:
                self._decide()

    def result(self) -> pa.RecordBatch:
        query_indices, row_indices, scores = self._decide()
        columns = [
            self._query_ids[query_indices],
            self._ids[row_indices],
            scores,
            self.leaves[row_indices],
        ]
        return pa.record_batch(columns, schema=FOUND)

    def _decide(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_indices, row_indices = np.hstack(self._shortlist)
        scores = np.zeros(len(row_indices))
        for query_coords, vector_coords in zip(self._queries.T, self._vectors.T):
            scores += (
                query_coords.copy()[query_indices] * vector_coords.copy()[row_indices]
            )
        order = np.lexsort((self._ids[row_indices], -scores, query_indices))
        counts = np.bincount(query_indices)
        top_k = order[arrays.concat_ranges(np.zeros_like(counts), counts) < self._k]
        self._shortlist, self._listed = [
            np.array([query_indices[top_k], row_indices[top_k]])
        ], 0
        return query_indices[top_k], row_indices[top_k], scores[top_k]


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
