"""Analysis report covering every layer: previews, statistics, breakdowns, rankings and trends."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from orderloom.operators import (
    audit,
    customers,
    dedup,
    ingestion,
    lateness,
    quarantine,
    sales,
)
from orderloom.operators.figures import union_with_labels
from orderloom.operators.ranking import preview
from orderloom.operators.validation import ORDER_COLUMNS
from orderloom.plans import layouts
from orderloom.plans.warehouse import Tables


def build_analysis_sections(tables: Tables) -> dict[str, DataFrame]:
    """Build the report sections in display order, each a DataFrame with its own schema."""
    read_table = tables.table
    bronze = read_table(layouts.BRONZE)
    quarantined = read_table(layouts.QUARANTINE)
    deduped = read_table(layouts.DEDUPED)
    users = read_table(layouts.USERS)
    products = read_table(layouts.PRODUCTS)
    daily_sales = read_table(layouts.DAILY_SALES)
    audit_log = read_table(layouts.AUDIT)
    events = audit.audit_events(audit_log)
    order_columns = [*ORDER_COLUMNS, "order_timestamp"]
    return {
        "bronze_preview": preview(
            bronze,
            [*order_columns, "source_file", "operation_type", "ingestion_time"],
            10,
        ),
        "bronze_stats": ingestion.bronze_stats(bronze),
        "quarantine_breakdown": quarantine.quarantine_breakdown(quarantined),
        "quarantine_preview": preview(
            quarantined,
            [*ORDER_COLUMNS, "quarantine_reason", "quarantine_time", "source_file"],
            5,
        ),
        "deduped_preview": preview(
            deduped, [*order_columns, "is_late_data", "processed_time"], 10
        ),
        "dedup_effect": dedup.dedup_effect(read_table(layouts.SILVER), deduped),
        "late_breakdown": lateness.late_breakdown(deduped),
        "tier_stats": customers.tier_stats(users, tables.layout.tiers),
        "top_customers": customers.top_customers(users),
        "status_stats": customers.status_stats(users),
        "top_products_by_revenue": sales.top_products_by_revenue(products),
        "top_products_by_orders": sales.top_products_by_orders(products),
        "hourly_report": sales.hourly_report(read_table(layouts.HOURLY)),
        "top_user_days": sales.top_user_days(daily_sales),
        "daily_sales_trend": sales.daily_sales_trend(daily_sales),
        "audit_preview": preview(events, events.columns, 10),
        "operation_counts": audit.operation_counts(audit_log),
        "ingestion_report": ingestion.ingestion_report(
            read_table(layouts.INGESTION_SUMMARY)
        ),
        "quarantine_report": quarantine.quarantine_report(
            read_table(layouts.QUARANTINE_SUMMARY)
        ),
    }


def union_sections(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Union all sections for export, with each row as JSON and labeled by its ``section``."""
    record_json = to_json(struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"})
    return union_with_labels(
        "section",
        {name: df.select(record_json.alias("record")) for name, df in sections.items()},
    )
