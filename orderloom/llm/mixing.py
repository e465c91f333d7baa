"""Mix sources to target weights using Poisson resampling."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    octet_length,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    when,
    xxhash64,
)

from orderloom.llm.frames import (
    nest_columns,
    choose_partition_count,
    materialize,
    unnest_columns,
)

BYTES_PER_PART = 128 << 20


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    numbered: bool = True,
) -> DataFrame:
    """Upsample or downsample documents so that each ``source`` gets its target share of the text.

    A document's copy count is the Poisson quantile of a hash of its ``doc_id`` and ``text``, with
    its source's sampling rate as the mean; see :func:`compute_sampling_rates`. Target shares are
    therefore met in expectation, and sampling is independent of partitioning and retries.

    Returns all copies in a global random order. If ``numbered``, adds a zero-based ``copy`` index
    and the ``shuffle_key`` used for sorting, replacing any input columns with those names. Null or
    empty texts and null ids are sampled like any other value. Rows share a random draw only if both
    id and text match. Empty input produces empty output.
    """
    rates = compute_sampling_rates(docs, weights, temperature, epochs)
    # Materialize so Spark knows the size and can broadcast if small, or else split skewed sources.
    cdfs = materialize(build_poisson_cdfs(rates))
    nested_docs = nest_columns(docs, draw=xxhash64(lit(seed), "doc_id", "text"))
    n_copies = col("least") + F.size(
        F.filter("cdf", lambda p: p < _hash_to_uniform("draw"))
    )
    copies = nested_docs.join(cdfs, col("row.source").eqNullSafe(col("source"))).select(
        "row",
        "draw",
        explode(when(n_copies > 0, sequence(lit(0), n_copies - 1))).alias("copy"),
    )
    n_bytes = rates.agg(F.sum(col("size") * col("rate"))).first()[0] or 0
    mixed = _sort_by_hash(
        copies.withColumn("key", xxhash64("draw", "copy")), "key", n_bytes
    )
    extra_cols = {"copy": col("copy"), "shuffle_key": col("key")} if numbered else {}
    return unnest_columns(mixed, **extra_cols)


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size``, target ``share`` and sampling ``rate`` for each ``source``.

    A document's size is its UTF-8 byte length plus one for an end marker. The target output size is
    ``epochs`` times the input size. Shares are ``weights`` normalized over the sources present, and
    unlisted sources get zero. Without weights, shares are proportional to
    ``size ** (1 / temperature)``. Null is treated as its own source.
    """
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "The temperature must be positive; epochs and weights finite, at least 0"
        )
    size = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _configured_weight(weights)
    )
    sources = materialize(
        docs.groupBy("source")
        .agg(F.sum(size).alias("size"))
        .withColumn("weight", weight)
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * epochs * (total_size or 0) / col("size")
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build a Poisson CDF per ``source`` with a positive ``rate``: ``cdf[i] = P(X <= least + i)``.

    The table spans nine standard deviations on each side of the mean, enough for any 52-bit draw.
    It is computed in log space, since ``exp(-rate)`` underflows for a small source with a large
    share.
    """
    rate, count = col("rate"), col("count")
    half_width = 9 * sqrt(rate) + 12
    counts = sequence(
        greatest(floor(rate - half_width), lit(0)), ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("count").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        rates.filter(rate > 0)
        .select("source", "rate", explode(counts).alias("count"))
        .withColumn(
            "log_mass",
            F.sum(log(rate / greatest(count, lit(1)))).over(cumulative_window),
        )
        .withColumn(
            "mass", exp(col("log_mass") - F.max("log_mass").over(source_window))
        )
        .withColumn(
            "share",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source")
        .agg(
            F.min(count).alias("least"), sort_array(collect_list("share")).alias("cdf")
        )
    )


def _hash_to_uniform(hash_col: str) -> Column:
    """Map a 64-bit hash to the open interval (0, 1), preserving order."""
    return (shiftright(hash_col, 12) + 0.5) / 2.0**52 + 0.5


def _sort_by_hash(rows: DataFrame, hash_col: str, n_bytes: float) -> DataFrame:
    """Sort globally by hash. Hashes are uniform, so range partitioning needs no sampling pass."""
    n_partitions = choose_partition_count(rows.sparkSession, n_bytes, BYTES_PER_PART)
    partition_id = (_hash_to_uniform(hash_col) * n_partitions).cast("int")
    return rows.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        hash_col
    )


def _configured_weight(weights: Mapping[str | None, float]) -> Column:
    weight = when(col("source").isNull(), float(weights.get(None, 0)))
    for source, value in weights.items():
        weight = weight.when(col("source") == source, float(value))
    return weight.otherwise(0.0)
