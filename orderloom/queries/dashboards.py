"""Queries for dashboards, individual panels and cross-layer reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import layers
from orderloom.operators.figures import union_with_labels
from orderloom.operators.ranking import preview, limit_by_keys
from orderloom.operators.validation import ORDER_COLUMNS
from orderloom.plans import analysis, dashboards, layouts, monitoring
from orderloom.plans.dashboards import figures_from_bronze
from orderloom.queries import feed
from orderloom.queries.feed import AS_OF
from orderloom.queries.sales import LATEST_LATE_PCT_SQL
from orderloom.queries.sql import LAYERS_SQL, NOW_SQL, VALID_SQL, percentage_sql
from orderloom.queries.timeliness import PROCESSING_LATENCY_SQL, ROW_LATENCY_SQL
from orderloom.sources.storage import scratch_folder

_TOTALS_SQL = f"""{LAYERS_SQL}, totals AS (
    SELECT count(*) AS raw, count(*) FILTER (ok) AS valid, count(quarantine_reason) AS quarantined,
           count(*) FILTER (ingestion_time >= {NOW_SQL} - INTERVAL 5 MINUTE) AS raw_lately,
           count(*) FILTER (ok AND processed_time >= {NOW_SQL} - INTERVAL 5 MINUTE) AS valid_lately,
           count(DISTINCT (user_id, order_time::DATE)) FILTER (ok) AS user_days,
           count(DISTINCT [product_id]) FILTER (ok) AS products,
           max(ingestion_time) AS raw_time, max(processed_time) FILTER (ok) AS valid_time,
           date_sub('minute', raw_time, {NOW_SQL}) AS raw_age,
           date_sub('minute', valid_time, {NOW_SQL}) AS valid_age,
           {percentage_sql("raw - valid", "raw")} AS rejected_pct,
           {percentage_sql("quarantined", "raw")} AS quarantined_pct
    FROM (SELECT *, {VALID_SQL} AS ok FROM bronze)
)"""


def throughput_counter(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the rows loaded into bronze and silver in the last five minutes."""
    bronze_df = feed.bronze(spark, data_dir)
    silver_df = feed.silver(spark, data_dir)
    return layers.throughput_counter(bronze_df, silver_df, as_of)


THROUGHPUT_COUNTER_SQL = f"""{_TOTALS_SQL}
SELECT unnest(['Bronze', 'Silver']) AS layer, unnest([raw_lately, valid_lately]) AS rows_processed
FROM totals"""


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for bronze, silver and the two main gold tables."""
    tables = feed.tables(spark, data_dir)
    table_names = dashboards.OPERATIONS_LAYERS.values()
    return dashboards.layer_panel(figures_from_bronze(tables, table_names, AS_OF))


LAYER_COUNTS_SQL = f"""{_TOTALS_SQL}
SELECT unnest(['Bronze', 'Silver', 'Gold Users', 'Gold Products']) AS layer,
       unnest([raw, valid, user_days, products]) AS record_count
FROM totals"""


def rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of bronze rows excluded from silver."""
    return layers.rejection_rate(
        feed.bronze(spark, data_dir), feed.silver(spark, data_dir)
    )


REJECTION_RATE_SQL = (
    f"{_TOTALS_SQL} SELECT rejected_pct AS rejection_rate_pct FROM totals"
)


def quarantine_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of bronze rows that are quarantined."""
    return layers.quarantine_rate(
        feed.bronze(spark, data_dir), feed.quarantine(spark, data_dir)
    )


QUARANTINE_RATE_SQL = (
    f"{_TOTALS_SQL} SELECT quarantined_pct AS rejection_rate_pct FROM totals"
)


def freshness_board(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return row count, last update time and lag for bronze, silver and daily user sales."""
    tables = feed.tables(spark, data_dir, as_of)
    table_names = dashboards.FRESHNESS_DATASETS.values()
    return dashboards.freshness_panel(
        figures_from_bronze(tables, table_names, as_of), as_of
    )


FRESHNESS_BOARD_SQL = f"""{_TOTALS_SQL}
SELECT unnest(['Bronze Orders', 'Silver Orders', 'Gold User Sales']) AS dataset,
       unnest([raw, valid, user_days]) AS total_rows,
       unnest([raw_time, valid_time, valid_time]) AS last_updated,
       unnest([raw_age, valid_age, valid_age]) AS minutes_ago
FROM totals"""


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Refresh the six panels of the operations dashboard and return its key metrics."""
    tables = feed.tables(spark, data_dir, as_of)
    output_dir = scratch_folder(spark, "dashboard")
    panels = dashboards.refresh_operations(
        tables, output_dir, as_of, figures_from_bronze
    )
    return dashboards.operations_summary(panels)


DASHBOARD_REFRESH_SQL = f"""{_TOTALS_SQL}
SELECT raw AS bronze_rows, valid AS silver_rows, raw_lately AS bronze_last_5min,
       valid_lately AS silver_last_5min, user_days AS gold_user_rows, products AS gold_product_rows,
       ({PROCESSING_LATENCY_SQL}) AS avg_latency_seconds, rejected_pct AS rejection_rate_pct,
       raw_age AS bronze_minutes_ago, valid_age AS silver_minutes_ago
FROM totals"""


def sla_scorecard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Refresh the eight scorecard widgets and evaluate the pipeline against its SLAs."""
    output_dir = scratch_folder(spark, "scorecard")
    tables = feed.tables(spark, data_dir, as_of).store(output_dir, [layouts.HOURLY])
    widgets = dashboards.refresh_scorecard(
        tables, output_dir, as_of, measure=figures_from_bronze
    )
    return widgets["grades"]


SLA_SCORECARD_SQL = f"""{_TOTALS_SQL}, gauges AS (
    SELECT *, ({ROW_LATENCY_SQL}) AS latency, ({LATEST_LATE_PCT_SQL}) AS late FROM totals
)
SELECT unnest(['rows_per_5min', 'silver_minus_bronze', 'latency_seconds', 'quarantine_pct',
               'late_pct']) AS metric,
       unnest([valid_lately, valid - raw, latency, quarantined_pct, late]) AS value,
       unnest([
           if(valid_lately < 10, 'ALERT', 'OK'),
           if(valid > raw, 'ALERT', 'OK'),
           CASE WHEN latency < 10 THEN 'REAL_TIME' WHEN latency < 60 THEN 'NEAR_REAL_TIME'
                WHEN latency < 300 THEN 'BATCH' WHEN latency >= 300 THEN 'ALERT' END,
           CASE WHEN quarantined_pct > 10 THEN 'ALERT' WHEN quarantined_pct <= 10 THEN 'OK' END,
           CASE WHEN late < 5 THEN 'GREEN' WHEN late <= 10 THEN 'YELLOW'
                WHEN late > 10 THEN 'RED' END
       ]) AS level
FROM gauges"""


def monitoring_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the on-call report: row counts and freshness of the main tables, and rejection rate."""
    tables = feed.tables(spark, data_dir, as_of).store(
        scratch_folder(spark, "tables"),
        [layouts.SILVER, layouts.DAILY_SALES, layouts.PRODUCTS],
    )
    return monitoring.monitoring_report(tables, as_of).drop("alert")


MONITORING_REPORT_SQL = f"""{_TOTALS_SQL}, report AS (
    SELECT unnest(['bronze_orders', 'silver_orders', 'gold_daily_user_sales',
                   'gold_product_performance']) AS table_name,
           unnest([raw, valid, user_days, products]) AS total_records,
           unnest([raw_time, valid_time, valid_time]) AS latest_data_time,
           unnest([coalesce(age, 0) FOR age IN [raw_age, valid_age, valid_age]]) AS lag_minutes,
           rejected_pct
    FROM totals
)
SELECT * EXCLUDE (rejected_pct), lag_minutes <= 30 AS is_fresh,
       coalesce(rejected_pct, 0) AS rejection_rate_pct
FROM report"""


def layer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a few example rows from the bronze, quarantine and deduplicated silver layers."""
    columns = ["record_id", *ORDER_COLUMNS, "source_file"]
    sample_orders_df = limit_by_keys(feed.silver(spark, data_dir), "order_id", 10)
    previews = {
        "Bronze": preview(feed.bronze(spark, data_dir), columns, 10),
        "Quarantine": preview(feed.quarantine(spark, data_dir), columns, 5),
        "Silver Deduped": preview(
            feed.deduplicate_orders(sample_orders_df), columns, 10
        ),
    }
    return union_with_labels("layer", previews)


def table_analysis_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Analyze all layers and return one table with each section's name and its rows as JSON."""
    tables = feed.tables(spark, data_dir, as_of)
    output_dir = scratch_folder(spark, "tables")
    gold_tables = [layouts.USERS, layouts.PRODUCTS, layouts.DAILY_SALES]
    shared_tables = [layouts.QUARANTINE, layouts.DEDUPED, *gold_tables]
    return analysis.union_sections(
        analysis.build_analysis_sections(tables.store(output_dir, shared_tables))
    )
