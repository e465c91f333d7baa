"""Late-arriving data and latency queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.operators import latency, lateness
from orderloom.queries import feed
from orderloom.queries.feed import AS_OF
from orderloom.queries.sql import LAYERS_SQL, NOW_SQL, percentage_sql


def flag_late_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validated orders, flagging those whose file ingestion lag exceeds one hour."""
    return lateness.flag_late_file(feed.silver(spark, data_dir)).select(
        "record_id", "order_id", "file_modified_time", "ingestion_time", "is_late_data"
    )


FLAG_LATE_FILE_SQL = f"""{LAYERS_SQL}
SELECT record_id, order_id, file_modified_time, ingestion_time, is_late_data FROM silver"""


def flag_late_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validated orders, flagging those more than 24 whole hours old when processed."""
    flagged_df = lateness.flag_late_event(
        feed.silver(spark, data_dir), col("processed_time")
    )
    return flagged_df.select(
        "record_id",
        "order_id",
        "order_timestamp",
        "processed_time",
        "age_hours",
        "is_late_data",
    )


FLAG_LATE_EVENT_SQL = f"""{LAYERS_SQL}
SELECT record_id, order_id, order_time AS order_timestamp, processed_time,
       date_sub('hour', order_time, processed_time) AS age_hours,
       coalesce(age_hours > 24, false) AS is_late_data
FROM silver"""


def late_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of deduplicated orders ingested late and on time."""
    return lateness.late_breakdown(feed.deduped(spark, data_dir))


LATE_BREAKDOWN_SQL = f"""{LAYERS_SQL}
SELECT is_late_data, count(*) AS record_count,
       {percentage_sql("count(*)", "sum(count(*)) OVER ()")} AS percentage
FROM deduped GROUP BY 1"""


def late_arrival_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily sales that missed the next morning's 08:00 reporting cutoff."""
    return lateness.late_arrival_impact(feed.silver(spark, data_dir))


LATE_ARRIVAL_IMPACT_SQL = f"""{LAYERS_SQL}
SELECT order_date, count(*) FILTER (NOT missed) AS reported_orders,
       sum(if(missed, 0, amount)) AS reported_revenue, count(*) FILTER (missed) AS missed_orders,
       sum(if(missed, amount, 0)) AS missed_revenue, max(processed_time) AS last_arrival
FROM (SELECT *, processed_time > order_date + INTERVAL 32 HOUR AS missed FROM silver)
WHERE order_date IS NOT NULL GROUP BY 1"""


def watermark_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily orders and revenue a ten-minute watermark drops from streaming windows."""
    return lateness.watermark_loss_audit(feed.silver(spark, data_dir))


WATERMARK_LOSS_AUDIT_SQL = f"""{LAYERS_SQL}, judged AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, order_time) + INTERVAL 15 MINUTE
              <= max(order_time) OVER (
                  ORDER BY processed_time
                  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS dropped
    FROM silver WHERE order_time IS NOT NULL
)
SELECT processed_time::DATE AS processing_date, count(*) AS timed_rows,
       count(*) FILTER (dropped) AS dropped_rows, sum(if(dropped, amount, 0)) AS dropped_revenue
FROM judged GROUP BY 1"""


_PAIRS_SQL = f"""{LAYERS_SQL}, pairs AS (
    SELECT date_sub('second', bronze.ingestion_time, silver.processed_time) AS latency
    FROM silver JOIN bronze USING (order_id)
    WHERE silver.processed_time >= {NOW_SQL} - INTERVAL 10 MINUTE
)"""


def processing_latency(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the mean bronze-to-silver latency of orders processed in the last ten minutes."""
    silver_df = feed.silver(spark, data_dir)
    bronze_df = feed.bronze(spark, data_dir)
    return latency.processing_latency(silver_df, bronze_df, as_of)


PROCESSING_LATENCY_SQL = (
    f"{_PAIRS_SQL} SELECT avg(latency) AS avg_latency_seconds FROM pairs"
)


def latency_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the mean, min, max and p95 latency of orders processed in the last ten minutes."""
    return latency.latency_stats(
        feed.silver(spark, data_dir), feed.bronze(spark, data_dir), as_of
    )


LATENCY_STATS_SQL = f"""{_PAIRS_SQL}
SELECT avg(latency) AS avg_latency_seconds, min(latency) AS min_latency_seconds,
       max(latency) AS max_latency_seconds, quantile_cont(latency, 0.95) AS p95_latency_seconds
FROM pairs"""


def row_latency(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the mean per-row ingestion-to-processing latency in silver for the last hour."""
    return latency.row_latency(feed.silver(spark, data_dir), as_of)


ROW_LATENCY_SQL = f"""{LAYERS_SQL}
SELECT avg(date_sub('second', ingestion_time, processed_time)) AS avg_latency_seconds
FROM silver WHERE processed_time >= {NOW_SQL} - INTERVAL 1 HOUR"""


def daily_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily percentiles of ingestion, processing and end-to-end latency."""
    return latency.daily_latency_percentiles(feed.silver(spark, data_dir))
