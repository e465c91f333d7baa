"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

1. Count every shingle across the corpus. Similar documents must share one of their rarest shingles
   (prefix filtering), so the documents that own those shingles serve as blocking keys.
2. Search each block with a signature tree. A block too large for one task is split into tiles in
   two independent ways, which connects a large group of near-duplicates in linear time.
3. Compare any documents still outside a large block's main component against all of its tiles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm import arrays
from orderloom.llm.components import connected_components, with_component_id
from orderloom.llm.frames import (
    nest_columns,
    hash_partition_id,
    materialize,
    unnest_columns,
)
from orderloom.llm.signature_tree import Member, merge_similar_groups
from orderloom.llm.tally import ChunkedCorpus, KeyCounts
from orderloom.operators.ranking import first_per_key
from orderloom.sources import storage

# Powers of two, so that fractional tile loads sum exactly in floating point, in any order.
TILE_SHINGLES = 1 << 18
TILE_DOCUMENTS = 512

PROFILES = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        # The fields below are null if a document has too many unique shingles to match any other.
        # A duplicate of an earlier document in the same chunk sets only copy_of.
        "copy_of": pa.int64(),
        "shared": pa.binary(),
        "n_shared": pa.int64(),
        "blocks": pa.list_(pa.int64()),
    }
)
LINKS = pa.schema({"a": pa.int64(), "b": pa.int64()})
CELL = ["block", "layer", "row", "column"]


class Shingles(NamedTuple):
    """The distinct 64-bit shingle hashes of a batch of texts, sorted by row and hash."""

    hashes: np.ndarray
    rows: np.ndarray

    @property
    def places(self) -> np.ndarray:
        return self.rows


def cluster_by_jaccard(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) per row.

    Each document is a set of shingles of ``words`` consecutive words, after splitting on ASCII
    whitespace and lowercasing A-Z; a shorter document is a single shingle. Shingles are compared
    by 64-bit hash. Documents are linked if their Jaccard similarity is at least ``threshold``,
    using exact arithmetic and with no false negatives.

    A null or blank text has no shingles and no links. A row with a null id has no links and a null
    component. Rows that share an id are treated as one node. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    min_similarity = Fraction(str(threshold))
    with storage.temporary_folder(docs.sparkSession, "jaccard") as scratch:
        shingle_fn = partial(_hash_shingles, words=words)
        profile_fn = partial(_build_profiles, threshold=min_similarity)
        profiles = materialize(
            ChunkedCorpus.of(docs).with_tally(shingle_fn, profile_fn, PROFILES), scratch
        )
        members = _block_members(profiles)
        n_tiles = ceil(F.sum("load")).cast("int").alias("tiles")
        large_blocks = members.groupBy("block").agg(n_tiles).filter("tiles > 1")
        members = members.join(materialize(large_blocks, scratch), "block", "left")
        links = profiles.select("doc_id", "copy_of").dropna().toDF("a", "b")
        components = connected_components(
            links.union(_find_similarity_links(_assign_tiles(members), min_similarity)),
            scratch,
        )

        members = with_component_id(
            members.dropna(subset=["tiles"]), "doc_id", components
        )
        members = members.withColumnRenamed("component_id", "label")
        if not (
            unresolved := materialize(_unresolved_blocks(members), scratch)
        ).isEmpty():
            links = _find_similarity_links(
                _residual_cells(members.join(unresolved, "block")), min_similarity
            )
            components = connected_components(links.union(components), scratch)
        return materialize(
            with_component_id(
                profiles.select("doc_id", "n_shingles"), "doc_id", components
            )
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the smallest ``doc_id`` of each near-duplicate cluster, preserving all columns.

    Rows with the same id and text (null-safe) are deduplicated, keeping the first in JSON order.
    """
    clusters = cluster_by_jaccard(docs, words, threshold)
    near_duplicates = clusters.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    nested = nest_columns(docs, doc_id=col("doc_id"))
    canonical = clusters.filter(col("doc_id").eqNullSafe(col("component_id")))
    duplicate_ids = materialize(
        canonical.groupBy(col("doc_id").alias("id")).count().filter("count > 1")
    )
    # Shuffle and compare texts only for ids that occur more than once.
    same_id = col("doc_id").eqNullSafe(col("id"))
    candidates = nested.join(duplicate_ids, same_id, "left_semi")
    deduplicated = first_per_key(candidates, ["doc_id", "row.text"], [to_json("row")])
    unique_docs = nested.join(duplicate_ids, same_id, "left_anti").join(
        near_duplicates, "doc_id", "left_anti"
    )
    return unnest_columns(unique_docs.unionByName(deduplicated))


def _hash_shingles(chunk: pa.RecordBatch, words: int) -> Shingles:
    tokens = arrays.split_words(pc.ascii_lower(chunk["text"]))
    vocabulary = tokens.distinct.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so shingles never span documents and short texts still fill one shingle.
    lengths = np.diff(tokens.offsets)
    offsets = arrays.lengths_to_offsets(lengths + words)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], lengths)] = word_hashes[tokens.codes]
    window_hashes = padded[: len(padded) - words].copy()
    for shift in range(1, words):
        window_hashes = arrays.mix_hash64(window_hashes)
        window_hashes += padded[shift : shift + len(window_hashes)]
    counts = np.maximum(lengths - words + 1, lengths > 0)
    hashes = window_hashes[arrays.concat_ranges(offsets[:-1], counts)]
    for start, stop in pairwise(arrays.lengths_to_offsets(counts).tolist()):
        hashes[start:stop].sort()
    rows = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    run_starts = arrays.run_starts(rows, hashes)
    return Shingles(hashes[run_starts], rows[run_starts])


def _build_profiles(
    chunk: pa.RecordBatch, keys: Shingles, tally: KeyCounts, threshold: Fraction
) -> pa.Table:
    offsets = np.searchsorted(keys.rows, np.arange(len(chunk) + 1)).tolist()
    profiles, doc_id_by_shingles = [], {}
    for doc_id, (start, stop) in zip(chunk["doc_id"].to_pylist(), pairwise(offsets)):
        profiles.append(profile := {"doc_id": doc_id, "n_shingles": stop - start})
        shared = start + np.flatnonzero(tally.counts[start:stop] > 1)
        min_overlap = -(-(stop - start) * threshold.numerator // threshold.denominator)
        if doc_id is None or not 0 < min_overlap <= len(shared):
            continue
        if (shingle_bytes := keys.hashes[start:stop].tobytes()) in doc_id_by_shingles:
            profile["copy_of"] = doc_id_by_shingles[shingle_bytes]
            continue
        doc_id_by_shingles[shingle_bytes] = doc_id
        by_frequency = shared[np.argsort(tally.counts[shared], kind="stable")]
        blocks = np.unique(tally.owners[by_frequency[: len(shared) - min_overlap + 1]])
        profile |= {"shared": keys.hashes[shared].tobytes(), "n_shared": len(shared)}
        profile["blocks"] = blocks.tolist()
    return pa.Table.from_pylist(profiles, PROFILES)


def _block_members(profiles: DataFrame) -> DataFrame:
    """Return one row per document and ``block``, with ``load`` as a fraction of tile capacity."""
    load = greatest(col("n_shared") / TILE_SHINGLES, lit(1 / TILE_DOCUMENTS))
    load = least(load, lit(0.25)).alias("load")
    block = explode("blocks").alias("block")
    return profiles.select("doc_id", "n_shingles", "shared", load, block)


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign small blocks to one cell and large blocks to two independent layers of tiles."""
    members = members.fillna(1, "tiles")
    layers = sequence(lit(0), (col("tiles") > 1).cast("int"))
    return members.withColumn("layer", explode(layers)).withColumns(
        {
            "row": hash_partition_id(col("tiles"), "block", "layer", "doc_id"),
            "column": lit(0),
            "label": col("doc_id"),
            "is_other": lit(False),
        }
    )


def _unresolved_blocks(members: DataFrame) -> DataFrame:
    """Return the blocks that still contain multiple components.

    ``main`` is the largest component by load, and ``height`` is the number of tiles the rest need.
    """
    component_loads = members.groupBy("block", "label").agg(F.sum("load").alias("load"))
    largest = F.max(struct("load", "label"))
    height = greatest(ceil(F.sum("load") - largest["load"]).cast("int"), lit(1))
    blocks = component_loads.groupBy("block").agg(
        largest["label"].alias("main"), when(count("*") > 1, height).alias("height")
    )
    return blocks.dropna()


def _residual_cells(members: DataFrame) -> DataFrame:
    """Build a grid per block pairing each member outside its main component with every member once."""

    def replicate(
        df: DataFrame, hash_axis: tuple[str, str], explode_axis: tuple[str, str]
    ) -> DataFrame:
        tiled = df.withColumn(
            hash_axis[0], hash_partition_id(col(hash_axis[1]), "doc_id")
        )
        return tiled.withColumn(
            explode_axis[0], explode(sequence(lit(0), col(explode_axis[1]) - 1))
        )

    row_axis = ("row", "height")
    column_axis = ("column", "tiles")
    residual = replicate(
        members.filter(col("label") != col("main")), row_axis, column_axis
    )
    all_members = replicate(members, column_axis, row_axis).withColumn(
        "is_other", lit(True)
    )
    cells = residual.withColumn("is_other", lit(False)).unionByName(all_members)
    return cells.withColumn("layer", lit(0))


def _find_similarity_links(cells: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a spanning forest of each cell's similar documents, with fewer links than members."""

    @arrays.releasing
    def search_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in arrays.iter_sorted_groups(batches, *CELL):
            sides = [], []
            for entry in cell.select(
                ["is_other", "label", "n_shingles", "shared"]
            ).to_pylist():
                shared = np.frombuffer(entry["shared"], np.uint64)
                sides[entry["is_other"]].append(
                    Member(entry["label"], entry["n_shingles"], shared)
                )
            if sides[0] and (
                links := merge_similar_groups(sides[0], sides[1] or None, threshold)
            ):
                yield pa.record_batch(list(zip(*links)), schema=LINKS)

    return (
        cells.select(*CELL, "is_other", "label", "n_shingles", "shared")
        .repartition(*CELL)
        .sortWithinPartitions(*CELL)
        .mapInArrow(search_cells, from_arrow_schema(LINKS))
    )
