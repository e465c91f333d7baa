"""Queries that deduplicate resent orders and measure the impact of duplicates on metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import dedup
from orderloom.plans.layouts import DEDUPED
from orderloom.queries import feed
from orderloom.queries.sql import LAYERS_SQL


def silver_orders_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each order's last processed version, flagged if its file was ingested late."""
    return feed.materialize_view(
        feed.deduped(spark, data_dir).drop("record_id"), DEDUPED
    )


SILVER_ORDERS_DEDUPED_SQL = f"""{LAYERS_SQL}
SELECT order_id, user_id, product_id, amount, status, order_time AS order_timestamp, created_at,
       ingestion_time, source_file, file_modified_time, operation_type, processed_time, is_late_data
FROM deduped"""


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order by event time rather than arrival time."""
    return feed.newest(spark, data_dir).select(
        "order_id",
        "record_id",
        "user_id",
        "product_id",
        "amount",
        "status",
        "order_timestamp",
        "processed_time",
    )


LATEST_PER_KEY_SQL = f"""{LAYERS_SQL}
SELECT order_id, record_id, user_id, product_id, amount, status, order_time AS order_timestamp,
       processed_time
FROM newest"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order IDs that occur more than once in silver."""
    return dedup.find_duplicate_keys(feed.silver(spark, data_dir), ["order_id"])


DUPLICATE_KEYS_SQL = f"""{LAYERS_SQL}
SELECT order_id, count(*) AS dup_count FROM silver GROUP BY 1 HAVING dup_count > 1"""


def dedup_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare record counts before and after deduplication."""
    return dedup.dedup_effect(
        feed.silver(spark, data_dir), feed.deduped(spark, data_dir)
    )


DEDUP_EFFECT_SQL = f"""{LAYERS_SQL}, counts AS (
    SELECT count(*) AS records, count(DISTINCT order_id) AS ids FROM silver
)
SELECT 'Before CDC (silver_orders)' AS stage, records AS total_records, ids AS unique_orders,
       records - ids AS duplicates
FROM counts
UNION ALL SELECT 'After CDC (silver_orders_deduped)', ids, ids, 0 FROM counts"""


def duplicate_revenue_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate how much duplicate orders overstate daily revenue in silver."""
    return dedup.duplicate_revenue_inflation(
        feed.silver(spark, data_dir), feed.deduped(spark, data_dir)
    )


DUPLICATE_REVENUE_INFLATION_SQL = f"""{LAYERS_SQL}, marked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id ORDER BY processed_time DESC, record_id DESC) = 1 AS kept
    FROM silver
)
SELECT order_date, count(*) AS silver_orders, sum(amount) AS silver_revenue,
       count(*) FILTER (kept) AS deduped_orders, sum(if(kept, amount, 0)) AS deduped_revenue,
       sum(if(kept, 0, amount)) AS inflated_revenue
FROM marked GROUP BY 1"""
