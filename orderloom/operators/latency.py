"""Latency metrics for orders between landing and the silver layer.

:func:`latency_stats` pairs every recently processed silver row with every bronze row of the same
order. The join is many-to-many, so a placeholder order id can produce a huge number of pairs. Rows
are therefore pre-aggregated to one count per order and timestamp (a "tick"); all rows in a
micro-batch share a timestamp. The counts are joined and aggregated directly into a weighted
histogram of whole seconds, and skewed orders are salted across as many tasks as needed.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderloom.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    Clock,
    elapsed_units,
    seconds_between,
    utc_date,
)
from orderloom.operators.figures import materialize_small_result, union_by_name
from orderloom.operators.ingestion import filter_recent_rows
from orderloom.sources.storage import stage, temporary_folder

TICK_PAIRS_PER_SPLIT = 5_000_000

# Start and end timestamp columns for each pipeline stage up to silver.
STAGES = {
    "pickup": ("file_modified_time", "ingestion_time"),
    "processing": ("ingestion_time", "processed_time"),
    "end_to_end": ("order_timestamp", "processed_time"),
}


def row_latency(
    silver: DataFrame, as_of: Clock = None, lookback: timedelta = HOUR
) -> DataFrame:
    """Average the ingestion-to-processing latency, in whole seconds, of recently processed rows."""
    latency = elapsed_units("ingestion_time", "processed_time", SECOND)
    recent_df = filter_recent_rows(silver, "processed_time", lookback, as_of)
    return recent_df.agg(avg(latency).alias("avg_latency_seconds"))


def daily_latency_percentiles(silver: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate daily p50 and p95 latency per stage, with rank error at most ``1 / accuracy``."""
    stage_stats = []
    for name, (start_col, end_col) in STAGES.items():
        latency = seconds_between(start_col, end_col)
        percentiles = percentile_approx(latency, [0.5, 0.95], accuracy)
        stage_stats.append(
            struct(
                lit(name).alias("stage"),
                count(latency).alias("row_count"),
                percentiles[0].alias("p50_seconds"),
                percentiles[1].alias("p95_seconds"),
            )
        )
    return (
        silver.groupBy(utc_date("processed_time").alias("processing_date"))
        .agg(array(*stage_stats).alias("stages"))
        .select("processing_date", inline("stages"))
        .filter(col("row_count") > 0)
    )


def processing_latency(
    silver: DataFrame,
    bronze: DataFrame,
    as_of: Clock = None,
    lookback: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Average the whole seconds from every ingestion of an order to its recent processing."""
    return latency_stats(silver, bronze, as_of, lookback).select("avg_latency_seconds")


def latency_stats(
    silver: DataFrame,
    bronze: DataFrame,
    as_of: Clock = None,
    lookback: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Return the mean, min, max and exact p95 latency over :func:`processing_latency`'s pairs."""
    recent_df = filter_recent_rows(silver, "processed_time", lookback, as_of)
    with temporary_folder(silver.sparkSession, "latency") as staging_dir:
        # Staging gives Spark the size of the recent counts, so it can broadcast them when safe.
        processed_df = stage(
            _count_by_order_and_time(recent_df, "processed_time", "processed"),
            "processed",
            staging_dir,
        )
        matched_df = bronze.join(processed_df, "order_id", "left_semi")
        ingested_df = stage(
            _count_by_order_and_time(matched_df, "ingestion_time", "ingested"),
            "ingested",
            staging_dir,
        )
        skewed_df = stage(
            _find_skewed_orders(processed_df, ingested_df), "frequent", staging_dir
        )
        return materialize_small_result(
            _statistics(_latency_histogram(processed_df, ingested_df, skewed_df))
        )


def _count_by_order_and_time(rows: DataFrame, clock: str, name: str) -> DataFrame:
    return rows.groupBy("order_id", clock).agg(count("*").alias(name)).dropna()


def _find_skewed_orders(processed_df: DataFrame, ingested_df: DataFrame) -> DataFrame:
    """Return orders with too many join pairs for one task, and the ``splits`` each needs."""
    pair_count = count("processed") * count("ingested")
    by_order = union_by_name([processed_df, ingested_df]).groupBy("order_id")
    return by_order.agg(ceil(pair_count / TICK_PAIRS_PER_SPLIT).alias("splits")).filter(
        "splits > 1"
    )


def _latency_histogram(
    processed_df: DataFrame, ingested_df: DataFrame, skewed_df: DataFrame
) -> DataFrame:
    """Count ``pairs`` per ``latency`` with a salted join. Row count products can exceed 64 bits."""
    num_splits = coalesce("splits", lit(1))
    salted_df = ingested_df.join(skewed_df, "order_id", "left").withColumn(
        "split", pmod(xxhash64("ingestion_time"), num_splits)
    )
    replicated_df = processed_df.join(skewed_df, "order_id", "left").withColumn(
        "split", explode(sequence(lit(0), num_splits - 1))
    )
    return (
        salted_df.join(replicated_df, ["order_id", "split"])
        .groupBy(
            elapsed_units("ingestion_time", "processed_time", SECOND).alias("latency")
        )
        .agg(
            F.sum(col("processed").cast("decimal(19,0)") * col("ingested")).alias(
                "pairs"
            )
        )
    )


def _statistics(histogram_df: DataFrame) -> DataFrame:
    """Summarize the histogram. At most one row per second keeps its global window bounded."""
    latency = col("latency")
    pair_count = col("pairs")
    # Position of the 95th percentile among the sorted pairs, scaled by 100.
    p95_position = (F.sum(pair_count).over(Window.partitionBy()) - 1) * 95
    cumulative_df = histogram_df.withColumns(
        {
            "reached": F.sum(pair_count).over(Window.orderBy(latency)) * 100,
            "position": p95_position,
        }
    )

    def get_latency_at(position: Column) -> Column:
        return F.min(when(col("reached") > position, latency))

    lower = get_latency_at(col("position"))
    upper = get_latency_at(col("position") + 99)
    fraction = (F.max("position") % 100).cast("double") / 100
    mean = F.sum(latency * pair_count).cast("double") / F.sum(pair_count).cast("double")
    return cumulative_df.agg(
        mean.alias("avg_latency_seconds"),
        F.min(latency).alias("min_latency_seconds"),
        F.max(latency).alias("max_latency_seconds"),
        (lower + (upper - lower) * fraction).alias("p95_latency_seconds"),
    )
