"""The audit log of processed orders and the reports derived from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, struct

from orderloom.functions.clock import utc_date, utc_hour
from orderloom.functions.money import round_to_cents, exact_sum
from orderloom.operators.validation import ORDER_COLUMNS


def cdc_audit_log(orders: DataFrame) -> DataFrame:
    """Return one audit record per input row, with its UTC processing date and hour."""
    return orders.select(
        *ORDER_COLUMNS,
        "operation_type",
        "ingestion_time",
        "processed_time",
        "source_file",
        utc_date("processed_time").alias("processing_date"),
        utc_hour("processed_time").alias("processing_hour"),
    )


def cdc_metrics_summary(audit: DataFrame, by_hour: bool = False) -> DataFrame:
    """Aggregate operation counts, affected users and amounts by operation type and day or hour."""
    period_columns = (
        ["processing_date", "processing_hour"] if by_hour else ["processing_date"]
    )
    return audit.groupBy(*period_columns, "operation_type").agg(
        count("*").alias("operation_count"),
        count_distinct("user_id").alias("affected_users"),
        exact_sum("amount").alias("total_amount"),
    )


def operation_counts(audit: DataFrame) -> DataFrame:
    """Count events per operation type, most frequent first."""
    counts = audit.groupBy("operation_type").agg(count("*").alias("event_count"))
    return counts.orderBy(desc("event_count"), "operation_type")


def audit_events(audit: DataFrame) -> DataFrame:
    """Return each event's order, user, operation, date and hour, and amount rounded to cents."""
    return audit.select(
        "order_id",
        "user_id",
        "operation_type",
        "processing_date",
        "processing_hour",
        round_to_cents("amount").alias("amount"),
    )


def order_delivery_lineage(
    orders: DataFrame, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Return how often each order was received, with its first and last source file and time."""
    delivery = struct("processed_time", *tiebreak, "source_file")
    first, last = F.min(delivery), F.max(delivery)
    return orders.groupBy("order_id").agg(
        count("*").alias("deliveries"),
        count_distinct("source_file").alias("file_count"),
        first["source_file"].alias("first_file"),
        first["processed_time"].alias("first_processed"),
        last["source_file"].alias("last_file"),
        last["processed_time"].alias("last_processed"),
    )
