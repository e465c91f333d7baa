"""Validation and sampling of embedding tables."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    exists,
    isnull,
    lit,
    mode,
    shiftrightunsigned,
    size,
    xxhash64,
)

from orderloom.llm.frames import materialize


@dataclass(frozen=True)
class Vectors:
    """A materialized table of ``vec_id`` and ``embedding``, with one valid vector per id."""

    rows: DataFrame
    count: int
    dimension: int

    @classmethod
    def usable(
        cls, df: DataFrame, scratch_dir: str | None, dimension: int | None = None
    ) -> Vectors:
        """Drop null ids and vectors that are null, all zero, or contain null or non-finite values.

        Also drops vectors whose length differs from ``dimension``, which defaults to the most common
        length. Deduplicates by id, keeping the lexicographically greatest valid vector.
        """
        vector = col("embedding")
        min_val = array_min(vector)
        max_val = array_max(vector)
        infinity = float("inf")
        is_finite = (
            (min_val > -infinity) & (max_val < infinity) & ~exists(vector, isnull)
        )
        valid_df = df.filter(
            col("vec_id").isNotNull() & is_finite & ((min_val != 0) | (max_val != 0))
        )
        if dimension is None:
            dimension = (
                valid_df.agg(mode(size(vector), deterministic=True)).first()[0] or 1
            )
        deduped_df = materialize(
            valid_df.filter(size(vector) == dimension)
            .groupBy(col("vec_id").cast("long").alias("vec_id"))
            .agg(F.max(vector).alias("embedding")),
            scratch_dir,
        )
        return cls(deduped_df, deduped_df.count(), dimension)

    def sample(self, max_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and vectors of up to ``max_rows`` rows, sampled by a hash of the id."""
        sample_key = shiftrightunsigned(xxhash64("vec_id", lit("sample")), 11) / 2.0**53
        candidates_df = self.rows.filter(sample_key * self.count < 1.2 * max_rows + 50)
        sampled = candidates_df.orderBy(sample_key).limit(max_rows).toArrow()
        return sampled["vec_id"].to_numpy(), as_matrix(sampled["embedding"])


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one vector per row."""
    return np.asarray(pc.list_flatten(column), np.float64).reshape(len(column), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
