"""Cross-layer metrics: throughput, rejection rates and row count history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping

from orderloom.functions.clock import MINUTE, Clock, utc_date
from orderloom.functions.money import percentage
from orderloom.operators.figures import (
    union_with_labels,
    combine_single_rows,
    union_by_name,
)
from orderloom.operators.ingestion import filter_recent_rows


def _count_rows(df: DataFrame, output_col: str) -> DataFrame:
    return df.agg(count("*").alias(output_col))


def throughput_counter(
    bronze: DataFrame,
    silver: DataFrame,
    as_of: Clock = None,
    lookback: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Count the rows added to bronze and silver within ``lookback``."""
    recent_by_layer = {
        "Bronze": filter_recent_rows(bronze, "ingestion_time", lookback, as_of),
        "Silver": filter_recent_rows(silver, "processed_time", lookback, as_of),
    }
    return union_with_labels(
        "layer",
        {
            layer: _count_rows(df, "rows_processed")
            for layer, df in recent_by_layer.items()
        },
    )


def rejection_rate(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the percentage of bronze rows missing from silver, or null if bronze is empty."""
    counts_df = combine_single_rows(
        _count_rows(bronze, "raw"), _count_rows(silver, "valid")
    )
    rejected_count = col("raw") - col("valid")
    return counts_df.select(
        percentage(rejected_count, "raw").alias("rejection_rate_pct")
    )


def quarantine_rate(bronze: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return the percentage of bronze rows in quarantine, or null if bronze is empty."""
    counts_df = combine_single_rows(
        _count_rows(bronze, "raw"), _count_rows(quarantine, "quarantined")
    )
    return counts_df.select(
        percentage("quarantined", "raw").alias("rejection_rate_pct")
    )


def dashboard_history(
    bronze: DataFrame,
    quarantine: DataFrame,
    silver: DataFrame,
    bronze_time: str = "ingestion_time",
) -> DataFrame:
    """Return end-of-day dashboard counts for every day on which rows were processed.

    Each order, user and product is counted on its first-seen date. Running totals over one row per
    day then give exact distinct counts for all past days at once.
    """
    count_cols = ["silver_rows", "deduped_rows", "gold_users", "gold_products"]
    keys = ["day", "order_id", "user_id", "product_id"]
    # Group by each key in one scan of silver. A day contributes its row count, any other key 1.
    first_seen_df = (
        silver.withColumn("day", utc_date("processed_time"))
        .groupingSets([[key] for key in keys], *keys)
        .agg(
            utc_date(F.min("processed_time")).alias("snapshot_date"),
            ((1 - grouping("day")) * count("*")).alias(count_cols[0]),
            *(
                (1 - grouping(key)).alias(name)
                for key, name in zip(keys[1:], count_cols[1:])
            ),
        )
    )
    daily_counts_df = union_by_name(
        [
            _rows_per_day(bronze, bronze_time, "bronze_rows"),
            _rows_per_day(quarantine, "quarantine_time", "quarantine_rows"),
            first_seen_df.drop(*keys),
        ]
    )
    date_window = Window.orderBy("snapshot_date")
    return (
        daily_counts_df.fillna(0)
        .groupBy("snapshot_date")
        .agg(
            *(
                F.sum(F.sum(name)).over(date_window).alias(name)
                for name in daily_counts_df.columns[1:]
            )
        )
        .withColumn("rejection_rate_pct", percentage("quarantine_rows", "bronze_rows"))
    )


def _rows_per_day(df: DataFrame, timestamp_col: str, output_col: str) -> DataFrame:
    return df.groupBy(utc_date(timestamp_col).alias("snapshot_date")).agg(
        count("*").alias(output_col)
    )
