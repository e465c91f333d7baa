"""Audit trail queries for orders and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import audit, snapshots
from orderloom.plans.layouts import AUDIT, AUDIT_SUMMARY
from orderloom.queries import feed
from orderloom.queries.sql import (
    CHANGES_SQL,
    LAYERS_SQL,
    PICOS_SQL,
    rounded_sql,
    utc_sql,
)
from orderloom.sources.exports import read_export


def _audited_orders(
    spark: SparkSession, data_dir: str, stream: bool = False
) -> DataFrame:
    return audit.cdc_audit_log(feed.silver(spark, data_dir, stream))


def _audited_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.cdc_audit_log(read_export(spark, data_dir, "order_changes"))


_PERIOD_SQL = """
    processed_time::DATE AS processing_date, hour(processed_time)::INT AS processing_hour"""


def cdc_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one audit record for every validated order into an audit table."""
    return feed.materialize_stream(_audited_orders(spark, data_dir, stream=True), AUDIT)


CDC_AUDIT_LOG_SQL = f"""{LAYERS_SQL}
SELECT order_id, user_id, product_id, amount, status, operation_type, ingestion_time,
       processed_time, source_file, {_PERIOD_SQL}
FROM silver"""


def audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audit event with its date, hour and rounded amount for compliance reporting."""
    return audit.audit_events(_audited_orders(spark, data_dir))


AUDIT_EVENTS_SQL = f"""{LAYERS_SQL}
SELECT order_id, user_id, operation_type, {_PERIOD_SQL}, {rounded_sql("picos")} AS amount
FROM silver"""


def cdc_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize operation counts, affected users and total amounts by day and operation type."""
    summary_df = audit.cdc_metrics_summary(_audited_orders(spark, data_dir))
    return feed.materialize_view(summary_df, AUDIT_SUMMARY)


CDC_METRICS_SUMMARY_SQL = f"""{LAYERS_SQL}
SELECT processed_time::DATE AS processing_date, operation_type, count(*) AS operation_count,
       count(DISTINCT user_id) AS affected_users, sum(amount) AS total_amount
FROM silver GROUP BY 1, 2"""


def cdc_operations_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize hourly metrics for inserts, updates and deletes in the change feed."""
    summary_df = audit.cdc_metrics_summary(
        _audited_changes(spark, data_dir), by_hour=True
    )
    return feed.materialize_view(summary_df, "cdc_operations_hourly")


CDC_OPERATIONS_HOURLY_SQL = f"""
SELECT {_PERIOD_SQL}, operation_type, count(*) AS operation_count,
       count(DISTINCT user_id) AS affected_users, sum(amount) AS total_amount
FROM (SELECT * REPLACE ({utc_sql("processed_time")}) FROM order_changes) GROUP BY 1, 2, 3"""


def operation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count change feed events by operation type."""
    return audit.operation_counts(_audited_changes(spark, data_dir))


OPERATION_COUNTS_SQL = """
SELECT operation_type, count(*) AS event_count FROM order_changes GROUP BY 1"""


def order_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's first and last source files and their processing times."""
    return audit.order_delivery_lineage(
        feed.silver(spark, data_dir), tiebreak=["record_id"]
    )


ORDER_LINEAGE_SQL = f"""{LAYERS_SQL}
SELECT order_id, count(*) AS deliveries, count(DISTINCT source_file) AS file_count,
       first(source_file ORDER BY processed_time, record_id) AS first_file,
       min(processed_time) AS first_processed,
       last(source_file ORDER BY processed_time, record_id) AS last_file,
       max(processed_time) AS last_processed
FROM silver GROUP BY 1"""


def order_book_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day order counts and total amounts by status."""
    return snapshots.order_book_history(read_export(spark, data_dir, "order_changes"))


ORDER_BOOK_HISTORY_SQL = f"""{CHANGES_SQL}, days AS (
    SELECT unnest(generate_series(min(order_timestamp)::DATE, max(order_timestamp)::DATE,
                                  INTERVAL 1 DAY))::DATE AS as_of_date
    FROM versions
)
SELECT as_of_date, status, count(*) AS order_count,
       coalesce(sum({PICOS_SQL}), 0) / 1e12 AS total_amount
FROM days JOIN versions
    ON order_timestamp::DATE <= as_of_date AND as_of_date < coalesce(end_at::DATE, 'infinity')
WHERE operation_type IS DISTINCT FROM 'DELETE' GROUP BY 1, 2"""
