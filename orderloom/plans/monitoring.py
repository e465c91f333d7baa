"""On-call health checks for stored tables. Unreadable tables are reported instead of raising."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    lit,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from orderloom.functions.clock import (
    MINUTE,
    elapsed_units,
    to_timestamp_column,
    resolve_as_of,
)
from orderloom.functions.money import exact_sum, percentage
from orderloom.operators.figures import (
    union_with_labels,
    literal_table,
    combine_single_rows,
)
from orderloom.operators.lateness import flag_late_file
from orderloom.plans import layouts
from orderloom.plans.warehouse import Tables
from orderloom.session import run_in_parallel

log = logging.getLogger(__name__)

MAX_LAG_MINUTES = 30

# Tables in the on-call report, mapped to the timestamp column used to measure freshness.
MONITORED_TABLES = {
    layouts.BRONZE: "ingestion_time",
    layouts.SILVER: "processed_time",
    layouts.DAILY_SALES: "last_updated",
    layouts.PRODUCTS: None,
}

# The column that holds each table's raw or aggregated order amounts.
AMOUNT_COLUMNS = {
    layouts.BRONZE: "amount",
    layouts.QUARANTINE: "amount",
    layouts.SILVER: "amount",
    layouts.DEDUPED: "amount",
    layouts.AUDIT: "amount",
    layouts.DAILY_SALES: "total_sales",
    layouts.PRODUCTS: "total_revenue",
    layouts.HOURLY: "total_revenue",
    layouts.USERS: "lifetime_value",
    layouts.WINDOWS: "revenue_in_window",
    layouts.AUDIT_SUMMARY: "total_amount",
}

# The column that holds each view's count of source rows.
ORDER_COUNT_COLUMNS = {
    layouts.DAILY_SALES: "total_orders",
    layouts.PRODUCTS: "total_orders",
    layouts.HOURLY: "orders_count",
    layouts.USERS: "lifetime_orders",
    layouts.QUARANTINE_SUMMARY: "quarantine_count",
    layouts.INGESTION_SUMMARY: "total_records_ingested",
    layouts.AUDIT_SUMMARY: "operation_count",
}


def data_freshness(
    spark: SparkSession,
    read: Callable[[str], DataFrame],
    time_columns: Mapping[str, str | None],
    as_of: datetime | None = None,
    max_lag_minutes: int = MAX_LAG_MINUTES,
) -> DataFrame:
    """Return the row count, lag and alert message for each table; ``read`` loads a table by name.

    An empty table has zero lag and counts as fresh; an unreadable table is never fresh. Tables
    without a time column only get a row count. Each table is measured in a separate Spark job, so
    a corrupt file affects only that table's row in the report.
    """

    def collect_table_stats(name: str) -> tuple:
        time_column = time_columns[name]
        latest_micros = unix_micros(F.max(time_column)) if time_column else lit(None)
        try:
            return (
                name,
                bool(time_column),
                *read(name).agg(count("*"), latest_micros).first(),
                None,
            )
        except Exception as error:
            log.warning("Cannot read %s: %s", name, error)
            return name, bool(time_column), None, None, str(error).partition("\n")[0]

    stats_df = literal_table(
        spark,
        run_in_parallel(spark, collect_table_stats, time_columns),
        "table_name string, timed boolean, total_records bigint, latest bigint, error string",
    )
    latest_time = timestamp_micros("latest")
    is_unreadable = col("error").isNotNull()
    age_minutes = coalesce(
        elapsed_units(latest_time, to_timestamp_column(resolve_as_of(as_of)), MINUTE),
        lit(0),
    )
    lag = when(col("timed") & ~is_unreadable, age_minutes)
    alert = (
        when(is_unreadable, concat(lit("Table is unreadable: "), "error"))
        .when(
            lag > max_lag_minutes, format_string("Data is lagging by %d minutes", lag)
        )
        .when(lag.isNotNull(), "Data is fresh")
    )
    return stats_df.select(
        "table_name",
        "total_records",
        latest_time.alias("latest_data_time"),
        lag.alias("lag_minutes"),
        (~is_unreadable & (lag <= max_lag_minutes)).alias("is_fresh"),
        alert.alias("alert"),
    )


def monitoring_report(
    tables: Tables,
    as_of: datetime | None = None,
    max_lag_minutes: int = MAX_LAG_MINUTES,
) -> DataFrame:
    """Return row counts and freshness for the main tables, with the rejection rate on every row."""

    def get_row_count(name: str) -> Column:
        row_count = when(col("table_name") == name, col("total_records"))
        return F.max(row_count).over(Window.partitionBy())

    raw_count = get_row_count(layouts.BRONZE)
    valid_count = get_row_count(layouts.SILVER)
    rejection_rate = when(raw_count == 0, 0.0).otherwise(
        percentage(raw_count - valid_count, raw_count)
    )
    report_df = data_freshness(
        tables.spark, tables.table, MONITORED_TABLES, as_of, max_lag_minutes
    )
    return report_df.withColumn("rejection_rate_pct", rejection_rate)


def view_lag(tables: Tables) -> DataFrame:
    """Return each view's source row count and how many of those rows it does not yet reflect."""

    def get_row_counts(view: layouts.View) -> DataFrame:
        covered_rows = zeroifnull(F.sum(ORDER_COUNT_COLUMNS[view.name]))
        return combine_single_rows(
            tables.table(view.source).agg(count("*").alias("source_rows")),
            tables.table(view.name).agg(covered_rows.alias("covered_rows")),
        )

    counts_df = union_with_labels(
        "view", {view.name: get_row_counts(view) for view in tables.layout.views}
    )
    return counts_df.withColumn("rows_behind", col("source_rows") - col("covered_rows"))


def control_totals(tables: Tables) -> DataFrame:
    """Return each table's row count and total order amount for load reconciliation."""

    def compute_totals(name: str) -> DataFrame:
        amount = (
            exact_sum(AMOUNT_COLUMNS[name]) if name in AMOUNT_COLUMNS else lit(None)
        )
        return tables.table(name).agg(
            count("*").alias("row_count"), amount.cast("double").alias("amount_total")
        )

    return union_with_labels(
        "table_name", {name: compute_totals(name) for name in tables.layout.names}
    )


def file_totals(tables: Tables) -> DataFrame:
    """Return the latest ingestion time and streaming table row counts per source file name."""
    silver_df = tables.table(layouts.SILVER)
    dfs_by_metric = {
        "bronze_rows": tables.table(layouts.BRONZE),
        "silver_rows": silver_df,
        "audit_rows": tables.table(layouts.AUDIT),
        "quarantine_rows": tables.table(layouts.QUARANTINE),
        "late_rows": flag_late_file(silver_df).filter("is_late_data"),
    }
    lineage_columns = (
        substring_index("source_file", "/", -1).alias("source_file"),
        "ingestion_time",
    )
    labeled_df = union_with_labels(
        "counted_as",
        {name: df.select(*lineage_columns) for name, df in dfs_by_metric.items()},
    )
    return labeled_df.groupBy("source_file").agg(
        F.max("ingestion_time").alias("ingestion_time"),
        *(count_if(col("counted_as") == name).alias(name) for name in dfs_by_metric),
    )
