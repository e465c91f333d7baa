"""Real-time sales metrics over tumbling event-time windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from orderloom.functions.clock import MICROSECOND
from orderloom.functions.money import exact_sum
from orderloom.operators.lateness import WATERMARK_DELAY, WINDOW_SIZE, flag_late_file

# Order columns required by the window aggregations.
WINDOW_INPUTS = (
    "order_timestamp",
    "user_id",
    "product_id",
    "amount",
    "ingestion_time",
    "file_modified_time",
)


def gold_realtime_metrics(
    silver: DataFrame,
    size: timedelta = WINDOW_SIZE,
    delay: timedelta = WATERMARK_DELAY,
    exact: bool = False,
) -> DataFrame:
    """Compute order count, revenue, and distinct user and product counts for each window.

    Distinct counts are approximate unless ``exact`` is set. On a stream, a window is emitted and
    its state evicted once the watermark (the latest order time minus ``delay``) passes its end.
    Orders that arrive for it afterwards are dropped. ``late_data_count`` does not count those: it
    counts accepted orders whose file was ingested more than ``delay`` after landing.
    """
    timestamped_df = silver.select(*WINDOW_INPUTS).filter(
        col("order_timestamp").isNotNull()
    )
    orders_df = flag_late_file(timestamped_df, delay).withWatermark(
        "order_timestamp", _format_interval(delay)
    )
    window = F.window("order_timestamp", _format_interval(size))
    metrics_df = (
        _aggregate_with_exact_distinct(orders_df, window)
        if exact
        else _aggregate_with_approx_distinct(orders_df, window)
    )
    return metrics_df.select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        col("orders").alias("orders_in_window"),
        col("revenue").alias("revenue_in_window"),
        (col("revenue") / col("orders")).alias("avg_order_value"),
        "active_users",
        "products_sold",
        "late_data_count",
    )


def _window_aggregates() -> list[Column]:
    return [
        count("*").alias("orders"),
        exact_sum("amount").alias("revenue"),
        count_if("is_late_data").alias("late_data_count"),
    ]


def _aggregate_with_approx_distinct(orders_df: DataFrame, window: Column) -> DataFrame:
    """Aggregate by window, estimating distinct counts with HyperLogLog sketches.

    The sketches use at most a few kB per window and have a standard error below 2%.
    """

    def estimate_distinct(col_name: str) -> Column:
        # Hash first because the sketch ignores empty strings, which are valid IDs here.
        hashed_id = when(col(col_name).isNotNull(), xxhash64(col_name))
        return hll_sketch_estimate(hll_sketch_agg(hashed_id))

    return orders_df.groupBy(window).agg(
        *_window_aggregates(),
        estimate_distinct("user_id").alias("active_users"),
        estimate_distinct("product_id").alias("products_sold"),
    )


def _aggregate_with_exact_distinct(orders_df: DataFrame, window: Column) -> DataFrame:
    """Aggregate by window with exact distinct counts.

    Two chained aggregations distribute a large window's state across all tasks. The first keeps
    one small row per user and per product in each window, instead of two sets in a single row.
    The second counts those rows when the window closes.
    """
    entities = array(
        struct(lit(True).alias("is_user"), col("user_id").alias("member")),
        struct(lit(False).alias("is_user"), col("product_id").alias("member")),
    )
    is_user = col("is_user")
    entity_id = col("member")
    return (
        orders_df.select("order_timestamp", "amount", "is_late_data", inline(entities))
        .groupBy(window, is_user, entity_id)
        .agg(*_window_aggregates())
        .groupBy("window")
        .agg(
            F.sum(when(is_user, col("orders"))).alias("orders"),
            exact_sum(when(is_user, col("revenue"))).alias("revenue"),
            F.sum(when(is_user, col("late_data_count"))).alias("late_data_count"),
            count(when(is_user, entity_id)).alias("active_users"),
            count(when(~is_user, entity_id)).alias("products_sold"),
        )
    )


def _format_interval(duration: timedelta) -> str:
    return f"{duration // MICROSECOND} microseconds"
