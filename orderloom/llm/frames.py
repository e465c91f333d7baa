"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from orderloom.session import setting
from orderloom.sources import storage

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Each thread serving a vectored read retains an off-heap buffer the size of a column chunk.
VECTORED_READS_SETTING = "parquet.hadoop.vectored.io.enabled"


def nest_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so ``temp_columns`` cannot collide with them."""
    return df.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in temp_columns.items())
    )


def unnest_columns(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, replacing same-named columns."""
    columns = {
        n.lower(): col("row")[n].alias(n) for n in df.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): column.alias(name) for name, column in result_columns.items()
    }
    return df.select(*columns.values())


def materialize(df: DataFrame, scratch: str | None = None, **options: str) -> DataFrame:
    """Compute ``df`` once, write it to shared storage and clean up its shuffle files.

    The table lives as long as ``scratch`` if given, otherwise until the application ends.
    ``options`` are passed to the Parquet writer.
    """
    with setting(df.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        return storage.stage(df, uuid.uuid4().hex, scratch, **options)


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` so that the result can be joined back to skewed data.

    Spark splits a skewed partition only if both join sides come directly from a shuffle. Also
    grouping by the key's hash prevents it from reusing the aggregate's partitioning instead.
    """
    return (
        df.groupBy(*keys, xxhash64(*keys).alias("hash")).agg(*aggregates).drop("hash")
    )


def choose_partition_count(
    spark: SparkSession, total_size: float, max_size: float
) -> int:
    """Choose enough partitions to keep each within ``max_size``, using more cores if worthwhile."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(16 * total_size / max_size)
    )
    return max(1, parallelism, math.ceil(total_size / max_size))


def hash_partition_id(n_partitions: Column | int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic partition id in ``[0, n_partitions)``."""
    return pmod(xxhash64(*keys), lit(n_partitions)).cast("int")
