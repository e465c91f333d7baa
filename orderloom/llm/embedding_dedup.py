"""Embedding deduplication: find candidates by binary code, then verify by cosine similarity."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    from_json,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    xxhash64,
    zip_with,
)

from orderloom.llm import arrays
from orderloom.llm.binary_codes import HammingTables, Quantiser, make_borderline_pairs
from orderloom.llm.components import connected_components, with_component_id
from orderloom.llm.frames import hash_partition_id, aggregate_for_skew_join, materialize
from orderloom.llm.vectors import Vectors, as_matrix, normalize_rows
from orderloom.sources import storage

# Buckets with more rows are split into tiles, and each pair of tiles is compared in its own cell.
TILE_ROWS = 1024
CELL = ["table", "key", "low_tile", "high_tile"]


def cluster_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    sample_size: int = 10_000,
) -> DataFrame:
    """Return each ``vec_id`` with its direct ``n_links``, ``component_id`` and ``kept`` flag.

    Two ``embedding`` vectors are linked if they are a candidate pair and their double-precision
    cosine similarity is at least ``threshold``. The smallest id of each component is kept. The
    quantiser is fitted on at most ``sample_size`` rows, and hash tables are added until they reach
    ``recall`` for pairs exactly at the threshold; recall is higher for closer pairs. Links are
    counted per cell rather than materialized. Large near-duplicate groups are compared in tiles.

    Identical vectors are always linked. Vectors excluded by :meth:`Vectors.usable` have no links.
    Duplicate rows count once, and rows with a null id are dropped. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1 or not 0 < recall <= 1:
        raise ValueError("The threshold and the recall must be above 0 and at most 1")
    with storage.temporary_folder(
        embeddings.sparkSession, "embedding-dedup"
    ) as scratch:
        vectors = Vectors.usable(embeddings, scratch)
        deduplicated = vectors.rows.groupBy("embedding").agg(
            F.min("vec_id").alias("vec_id"), count("*").alias("copies")
        )
        distinct = materialize(deduplicated, scratch)
        distinct_vectors = Vectors(distinct, distinct.count(), vectors.dimension)
        links = materialize(
            _find_similarity_links(
                distinct_vectors, threshold, recall, sample_size, scratch
            ),
            scratch,
        )
        components = connected_components(
            links.select("vec_id", "anchor").toDF("a", "b"), scratch
        )
        counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
        n_links = coalesce("links", lit(0)) + col("copies") - 1
        by_vector = with_component_id(
            distinct.join(counts, "vec_id", "left"), "vec_id", components
        )
        by_id = vectors.rows.join(
            by_vector.select("embedding", n_links.alias("n_links"), "component_id"),
            "embedding",
        )
        ids = (
            embeddings.select(col("vec_id").cast("long").alias("vec_id"))
            .dropna()
            .distinct()
        )
        component = coalesce("component_id", "vec_id")
        return materialize(
            ids.join(by_id, "vec_id", "left").select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component.alias("component_id"),
                (component == col("vec_id")).alias("kept"),
            )
        )


def link_recall(
    embeddings: DataFrame,
    clusters: DataFrame,
    threshold: float = 0.95,
    sample_size: int = 1000,
) -> float:
    """Estimate the link recall of ``clusters`` against a brute-force search for sampled vectors."""
    with storage.temporary_folder(embeddings.sparkSession, "link-recall") as scratch:
        vectors = Vectors.usable(embeddings, scratch)
        if not vectors.count:
            return 1.0
        ids, sample = vectors.sample(sample_size)

        def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cosines = (
                    normalize_rows(sample)
                    @ normalize_rows(as_matrix(batch["embedding"])).T
                )
                is_link = (cosines >= threshold) & (
                    ids[:, None] != batch["vec_id"].to_numpy()
                )
                yield pa.record_batch({"links": [is_link.sum()]})

        n_expected = (
            vectors.rows.mapInArrow(count_links, "links long")
            .agg(F.sum("links"))
            .first()[0]
        )
    n_found = (
        clusters.filter(col("vec_id").isin(ids.tolist()))
        .agg(F.sum("n_links"))
        .first()[0]
    )
    return n_found / n_expected if n_expected else 1.0


def _find_similarity_links(
    vectors: Vectors, threshold: float, recall: float, sample_size: int, scratch: str
) -> DataFrame:
    """Return each linked vector's ``links`` count and component root (``anchor``) per cell."""
    schema = "vec_id long, links long, anchor long"
    if not vectors.count:
        return vectors.rows.sparkSession.createDataFrame([], schema)
    rng, (_, sample) = np.random.default_rng(0), vectors.sample(sample_size)
    quantiser = Quantiser.fit(sample, rng)
    sample_codes, rotated_codes = map(
        quantiser.encode, make_borderline_pairs(sample, threshold, rng)
    )
    tables = HammingTables.plan(
        sample_codes ^ rotated_codes, vectors.count, recall, rng
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = quantiser.encode(as_matrix(batch["embedding"])).view(np.int64)
            yield pa.record_batch({"vec_id": batch["vec_id"], "code": codes.tolist()})

    codes = materialize(
        vectors.rows.mapInArrow(encode, "vec_id long, code array<long>"), scratch
    )
    entries = _assign_cells(codes, tables)
    # Shuffle only codes to find candidates. Join a full vector only to cells where it has one.
    candidates = _partition_by_cell(entries).mapInArrow(
        partial(_shortlist, tables=tables), entries.schema
    )
    rerank = partial(_rerank, tables=tables, threshold=threshold)
    return _partition_by_cell(candidates.join(vectors.rows, "vec_id")).mapInArrow(
        rerank, schema
    )


def _assign_cells(codes: DataFrame, tables: HammingTables) -> DataFrame:
    masks = from_json(
        lit(str(tables.masks.view(np.int64).tolist())), "array<array<long>>"
    )
    masked_code = zip_with("code", "mask", lambda word, mask: word.bitwiseAND(mask))
    entries = codes.select("*", posexplode(masks).alias("table", "mask"))
    entries = entries.withColumn("key", xxhash64(masked_code)).drop("mask")
    buckets = aggregate_for_skew_join(
        entries, ["table", "key"], count("*").alias("count")
    ).filter("count > 1")
    n_tiles = ceil(col("count") / TILE_ROWS).cast("int")
    return (
        entries.join(buckets, ["table", "key"])
        .withColumn("tile", hash_partition_id(n_tiles, "vec_id"))
        .withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
        .withColumn("low_tile", least("tile", "other"))
        .withColumn("high_tile", greatest("tile", "other"))
        .select(*CELL, "tile", "vec_id", "code")
    )


def _partition_by_cell(entries: DataFrame) -> DataFrame:
    return entries.repartition(*CELL).sortWithinPartitions(*CELL, "tile", "vec_id")


def _candidate_pairs(cell: pa.RecordBatch, tables: HammingTables) -> np.ndarray:
    """Return candidate pairs as row indices. Each pair is a candidate in at most one cell."""
    codes = cell["code"].flatten().to_numpy().view(np.uint64).reshape(len(cell), -1)
    table, _, low_tile, high_tile = (cell[name][0].as_py() for name in CELL)
    tiles = cell["tile"].to_numpy()
    left = np.flatnonzero(tiles == low_tile)
    right = np.flatnonzero(tiles == high_tile)
    a, b = tables.candidates(table, codes[left], codes[right])
    return np.array([left[a], right[b]])[:, left[a] < right[b]]


def _shortlist(
    batches: Iterable[pa.RecordBatch], tables: HammingTables
) -> Iterator[pa.RecordBatch]:
    for cell in arrays.iter_sorted_groups(batches, *CELL):
        if (pairs := _candidate_pairs(cell, tables)).size:
            yield cell.filter(np.bincount(pairs.ravel(), minlength=len(cell)) > 0)


def _rerank(
    batches: Iterable[pa.RecordBatch], tables: HammingTables, threshold: float
) -> Iterator[pa.RecordBatch]:
    for cell in arrays.iter_sorted_groups(batches, *CELL):
        pairs = _candidate_pairs(cell, tables)
        unit_vectors = normalize_rows(as_matrix(cell["embedding"]))
        a, b = pairs[:, (unit_vectors @ unit_vectors.T)[*pairs] >= threshold]
        ids = cell["vec_id"].to_numpy()
        copies = cell["copies"].to_numpy()
        n_links = np.bincount(a, copies[b], len(cell)) + np.bincount(
            b, copies[a], len(cell)
        )
        columns = {
            "vec_id": ids,
            "links": n_links.astype(np.int64),
            "anchor": _component_roots(ids, a, b),
        }
        yield pa.record_batch(columns).filter(n_links > 0)


def _component_roots(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest id in each row's component, given links between rows ``a`` and ``b``."""
    roots = ids.copy()
    while (roots[a] != roots[b]).any():
        np.minimum.at(roots, a, roots[b])
        np.minimum.at(roots, b, roots[a])
    return roots
