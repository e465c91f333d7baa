"""Deduplicate orders and measure the impact of duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc_nulls_last,
    isnull,
    when,
)

from orderloom.functions.clock import utc_date
from orderloom.functions.money import exact_sum
from orderloom.operators.figures import union_with_labels
from orderloom.operators.lateness import flag_late_file
from orderloom.operators.ranking import SortOrder, first_per_key


def latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence_by: str, tiebreak: SortOrder = ()
) -> DataFrame:
    """Return the latest row per key by sequence (nulls last), breaking ties with ``tiebreak``."""
    return first_per_key(df, keys, [desc_nulls_last(sequence_by), *tiebreak])


def amount_desc_tiebreak() -> SortOrder:
    """Return a value-based tiebreak order, highest amount first, so reruns are deterministic."""
    value_columns = ("user_id", "product_id", "status", "order_timestamp", "created_at")
    lineage_columns = ("source_file", "ingestion_time", "file_modified_time")
    return [isnull("amount"), -col("amount"), *value_columns, *lineage_columns]


def silver_orders_deduped(
    silver: DataFrame, tiebreak: SortOrder | None = None
) -> DataFrame:
    """Return the last processed version of each order, flagged if its file was picked up late.

    Rows in a micro-batch share a ``processed_time``, so ties are expected. By default, the row
    with the highest amount is kept.
    """
    tiebreak = amount_desc_tiebreak() if tiebreak is None else tiebreak
    return flag_late_file(
        latest_per_key(silver, ["order_id"], "processed_time", tiebreak)
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``dup_count``."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("dup_count"))
        .filter(col("dup_count") > 1)
    )


def dedup_effect(silver: DataFrame, deduped: DataFrame) -> DataFrame:
    """Count records, unique orders and duplicates before and after deduplication."""
    aggregates = (
        count("*").alias("total_records"),
        count_distinct("order_id").alias("unique_orders"),
    )
    stages = {
        "Before CDC (silver_orders)": silver.agg(*aggregates),
        "After CDC (silver_orders_deduped)": deduped.agg(*aggregates),
    }
    duplicate_count = col("total_records") - col("unique_orders")
    return union_with_labels("stage", stages).withColumn("duplicates", duplicate_count)


def duplicate_revenue_inflation(silver: DataFrame, deduped: DataFrame) -> DataFrame:
    """Return daily order counts and revenue with and without duplicates, and the excess revenue."""

    def aggregate_by_date(orders: DataFrame) -> DataFrame:
        return orders.groupBy(utc_date("order_timestamp").alias("order_date")).agg(
            count("*").alias("orders"), exact_sum("amount").alias("revenue")
        )

    totals = union_with_labels(
        "layer",
        {"silver": aggregate_by_date(silver), "deduped": aggregate_by_date(deduped)},
    )
    is_silver = col("layer") == "silver"
    order_count = col("orders")
    revenue = col("revenue")
    return totals.groupBy("order_date").agg(
        F.sum(when(is_silver, order_count).otherwise(0)).alias("silver_orders"),
        F.sum(when(is_silver, revenue).otherwise(0.0)).alias("silver_revenue"),
        F.sum(when(~is_silver, order_count).otherwise(0)).alias("deduped_orders"),
        F.sum(when(~is_silver, revenue).otherwise(0.0)).alias("deduped_revenue"),
        exact_sum(when(is_silver, revenue).otherwise(-revenue)).alias(
            "inflated_revenue"
        ),
    )
