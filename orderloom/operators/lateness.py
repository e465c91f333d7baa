"""Late data analysis: late file ingestion, late-arriving orders and rows dropped by a watermark."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from orderloom.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    Clock,
    elapsed_units,
    floor_to,
    to_timestamp_column,
    shift_timestamp,
    utc_date,
)
from orderloom.functions.money import exact_sum
from orderloom.operators.figures import category_distribution
from orderloom.operators.running import RunningWindow

WINDOW_SIZE = 5 * MINUTE
WATERMARK_DELAY = 10 * MINUTE


def flag_late_file(df: DataFrame, threshold: timedelta = HOUR) -> DataFrame:
    """Add ``is_late_data``, true if ingestion was over ``threshold`` after the file landed."""
    is_late = col("ingestion_time") > shift_timestamp("file_modified_time", threshold)
    return df.withColumn("is_late_data", coalesce(is_late, lit(False)))


def flag_late_event(
    df: DataFrame, as_of: Clock = None, max_age_hours: int = 24
) -> DataFrame:
    """Add ``age_hours`` in whole hours, and ``is_late_data``, true above ``max_age_hours``."""
    with_age_df = df.withColumn(
        "age_hours", elapsed_units("order_timestamp", to_timestamp_column(as_of), HOUR)
    )
    return with_age_df.withColumn(
        "is_late_data", coalesce(col("age_hours") > max_age_hours, lit(False))
    )


def late_breakdown(flagged_df: DataFrame) -> DataFrame:
    """Return the count and percentage of on-time and late rows."""
    return category_distribution(
        flagged_df, "is_late_data", "record_count", "percentage"
    ).orderBy("is_late_data")


def late_arrival_impact(
    orders: DataFrame, report_time: timedelta = 8 * HOUR
) -> DataFrame:
    """Return the sales included in and missed by the next morning's report, per order date."""
    reported_at = shift_timestamp(floor_to("order_timestamp", DAY), DAY + report_time)
    is_missed = col("processed_time") > reported_at
    return (
        orders.select(
            utc_date("order_timestamp").alias("order_date"),
            is_missed.alias("missed"),
            "*",
        )
        .filter(col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            count_if(~col("missed")).alias("reported_orders"),
            exact_sum(when(~col("missed"), col("amount"))).alias("reported_revenue"),
            count_if("missed").alias("missed_orders"),
            exact_sum(when(col("missed"), col("amount"))).alias("missed_revenue"),
            F.max("processed_time").alias("last_arrival"),
        )
        .fillna(0.0, ["reported_revenue", "missed_revenue"])
    )


def watermark_loss_audit(
    silver: DataFrame,
    window_size: timedelta = WINDOW_SIZE,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Return the orders and revenue that arrived after their window closed, per processing day.

    Rows with the same ``processed_time`` form one batch and do not close each other's windows.
    Sorting their windows in ascending order guarantees this, since no order closes a later window.
    """
    window_end = shift_timestamp(floor_to("order_timestamp", window_size), window_size)
    arrivals_df = (
        silver.filter(col("order_timestamp").isNotNull())
        .groupBy("processed_time", window_end.alias("window_end"))
        .agg(
            count("*").alias("rows"),
            exact_sum("amount").alias("revenue"),
            F.max("order_timestamp").alias("newest"),
        )
    )
    running_window = RunningWindow.of(
        arrivals_df, keys=[], order=["processed_time", "window_end"]
    )
    is_dropped = col("window_end") <= shift_timestamp("newest_seen", -delay)
    return (
        running_window.with_max("newest_seen", col("newest"))
        .rows.groupBy(utc_date("processed_time").alias("processing_date"))
        .agg(
            F.sum("rows").alias("timed_rows"),
            F.sum(when(is_dropped, col("rows")).otherwise(0)).alias("dropped_rows"),
            exact_sum(when(is_dropped, col("revenue")).otherwise(0.0)).alias(
                "dropped_revenue"
            ),
        )
    )
