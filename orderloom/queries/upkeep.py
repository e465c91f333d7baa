"""Maintenance jobs for tables built from the exported feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from orderloom.functions.clock import DAY, utc
from orderloom.functions.money import exact_sum
from orderloom.operators import layers
from orderloom.operators.changes import ORDER_CHANGES, get_latest_changes
from orderloom.operators.customers import gold_user_dimension
from orderloom.operators.expectations import Rules, passes
from orderloom.operators.figures import union_with_labels, combine_single_rows
from orderloom.operators.validation import ORDER_RULES
from orderloom.plans import retention, upkeep
from orderloom.plans.layouts import (
    BRONZE,
    DAILY_SALES,
    LOAD_TIME_COLUMNS,
    PRODUCTS,
    QUARANTINE,
    SILVER,
    USERS,
    View,
)
from orderloom.plans.monitoring import AMOUNT_COLUMNS
from orderloom.plans.rebuild import reprocess
from orderloom.plans.warehouse import Warehouse
from orderloom.queries import feed
from orderloom.queries.customers import STANDARD_TIER_SQL
from orderloom.queries.feed import AS_OF
from orderloom.queries.sql import (
    CHANGES_SQL,
    LAYERS_SQL,
    NOW_SQL,
    PICOS_SQL,
    VALID_SQL,
    percentage_sql,
)
from orderloom.session import run_in_parallel, library_defaults
from orderloom.sources.exports import read_export
from orderloom.sources.storage import join, scratch_folder, stage
from orderloom.sources.tables import append_batch, materialize

# Timestamps of the last full build of daily sales, the last gold table refresh, the first backup of
# the user dimension, and the point at which the change feed view stopped updating.
INITIAL_BUILD_TIME = utc(2025, 6, 30, 8)
LAST_REFRESH_TIME = utc(2025, 6, 30, 17, 45)
FIRST_BACKUP_TIME = utc(2025, 6, 1)
VIEW_STALL_TIME = utc(2025, 2, 1)

RULES_WITH_REFUNDS = {**ORDER_RULES, "valid_amount": "amount <> 0"}


def materialize_partitioned(
    spark: SparkSession, data_dir: str, built_at: datetime = INITIAL_BUILD_TIME
) -> DataFrame:
    """Build daily sales as of ``built_at``, then restate date partitions affected by later rows."""
    silver_df = feed.silver(spark, data_dir)
    is_before_build = col("processed_time") < built_at
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"), feed.layout())
    with library_defaults(spark):
        upkeep.restate_daily_sales(
            warehouse, silver_df.filter(is_before_build), delivery=0
        )
        return upkeep.restate_daily_sales(
            warehouse, silver_df.filter(~is_before_build), delivery=1
        )


MATERIALIZE_PARTITIONED_SQL = f"""{LAYERS_SQL}
SELECT order_date, count(DISTINCT user_id) AS user_rows, count(*) AS total_orders,
       sum(amount) AS total_sales,
       CASE WHEN max(processed_time) < '{INITIAL_BUILD_TIME:%F %T}' THEN 'kept'
            WHEN min(processed_time) >= '{INITIAL_BUILD_TIME:%F %T}' THEN 'new'
            ELSE 'restated' END AS action
FROM silver GROUP BY 1"""


def restate_gold_tables(
    spark: SparkSession, data_dir: str, refreshed_at: datetime = LAST_REFRESH_TIME
) -> DataFrame:
    """Refresh stale gold tables and report the number of changed rows in each."""
    silver_df = feed.silver(spark, data_dir)
    folder = scratch_folder(spark, "gold")
    keys = {
        DAILY_SALES: ["order_date", "user_id"],
        PRODUCTS: ["product_id"],
        USERS: ["user_id"],
    }

    def build_and_restate(view: View) -> tuple[str, DataFrame]:
        view_path = join(folder, view.name)
        audit_path = join(folder, f"{view.name}_changes")
        materialize(
            view.build(silver_df.filter(col("processed_time") < refreshed_at)),
            view_path,
        )
        diff_df = upkeep.audit_view(
            view.build(silver_df), view_path, keys[view.name], audit_path
        )
        totals_df = spark.read.parquet(view_path).agg(
            count("*").alias("row_count"),
            exact_sum(AMOUNT_COLUMNS[view.name]).alias("amount_total"),
        )
        report_df = combine_single_rows(
            totals_df, diff_df.agg(count("*").alias("restated_rows"))
        )
        return view.name, report_df.select("row_count", "restated_rows", "amount_total")

    views = feed.layout().fed_by(SILVER, View)
    return union_with_labels(
        "table_name", dict(run_in_parallel(spark, build_and_restate, views))
    )


RESTATE_GOLD_TABLES_SQL = f"""{LAYERS_SQL}, members AS (
    SELECT amount, processed_time >= '{LAST_REFRESH_TIME:%F %T}' AS is_new,
           (order_date, user_id) AS user_day, [product_id] AS product, user_id
    FROM silver
)
SELECT unnest(['gold_daily_user_sales', 'gold_product_performance', 'gold_user_dimension'])
           AS table_name,
       unnest([count(DISTINCT user_day), count(DISTINCT product), count(DISTINCT user_id)])
           AS row_count,
       unnest([count(DISTINCT user_day) FILTER (is_new), count(DISTINCT product) FILTER (is_new),
               count(DISTINCT user_id) FILTER (is_new)]) AS restated_rows,
       sum(amount) AS amount_total
FROM members"""


def snapshot_table(
    spark: SparkSession,
    data_dir: str,
    first_backup_at: datetime = FIRST_BACKUP_TIME,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Back up the user dimension to the same path on two dates; only the first backup is kept."""
    silver_df = feed.silver(spark, data_dir)
    path = join(scratch_folder(spark, "backup"), USERS)
    historical_df = silver_df.filter(col("processed_time") < first_backup_at)
    upkeep.snapshot_table(
        gold_user_dimension(historical_df, first_backup_at), path, first_backup_at
    )
    return upkeep.snapshot_table(
        gold_user_dimension(silver_df, as_of), path, as_of
    ).select(
        "user_id",
        "lifetime_orders",
        "lifetime_value",
        "customer_tier",
        "last_updated",
        "backup_date",
    )


SNAPSHOT_TABLE_SQL = f"""{LAYERS_SQL}, users AS (
    SELECT user_id, count(*) AS n, sum(picos) AS total, max(processed_time) AS last_updated
    FROM silver WHERE processed_time < '{FIRST_BACKUP_TIME:%F %T}' GROUP BY 1
)
SELECT user_id, n AS lifetime_orders, total / 1e12 AS lifetime_value,
       {STANDARD_TIER_SQL} AS customer_tier, last_updated, DATE '{FIRST_BACKUP_TIME:%F}' AS backup_date
FROM users"""


def retention_purge(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the quarantine and audit log tables, purge expired rows, and report row counts."""
    tables = feed.tables(spark, data_dir, as_of)
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"), tables.layout)

    def write_and_purge(name: str) -> tuple[str, DataFrame]:
        time_col = LOAD_TIME_COLUMNS[name]
        retention_period = retention.RETENTION_DAYS[name] * DAY
        append_batch(tables.table(name), warehouse.path(name), time_col, batch_id=0)
        purged_count = lit(
            retention.purge(warehouse, name, retention_period, as_of)
        ).cast("long")
        return name, warehouse.table(name).agg(
            (count("*") + purged_count).alias("rows_before"),
            purged_count.alias("rows_purged"),
            count("*").alias("rows_kept"),
            F.min(time_col).alias("oldest_kept"),
        )

    with library_defaults(spark):
        reports = run_in_parallel(spark, write_and_purge, retention.RETENTION_DAYS)
    return union_with_labels("table_name", dict(reports))


RETENTION_PURGE_SQL = f"""{LAYERS_SQL}, counts AS (
    SELECT 'quarantine_orders' AS table_name, count(*) AS rows_before, count(kept) AS rows_kept,
           min(kept) AS oldest_kept
    FROM (SELECT if(processed_time >= {NOW_SQL} - INTERVAL 90 DAY, processed_time, NULL) AS kept
          FROM quarantine)
    UNION ALL
    SELECT 'cdc_audit_log', count(*), count(kept), min(kept)
    FROM (SELECT if(processed_time >= {NOW_SQL} - INTERVAL 365 DAY, processed_time, NULL) AS kept
          FROM silver)
)
SELECT table_name, rows_before, rows_before - rows_kept AS rows_purged, rows_kept, oldest_kept
FROM counts"""


def dashboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an end-of-day snapshot of the dashboard counts for each historical date."""
    history_df = layers.dashboard_history(
        feed.bronze(spark, data_dir),
        feed.quarantine(spark, data_dir),
        feed.silver(spark, data_dir),
        bronze_time="processed_time",
    )
    return upkeep.export_history(
        history_df, join(scratch_folder(spark, "dashboard"), "history")
    )


DASHBOARD_HISTORY_SQL = f"""{LAYERS_SQL}, marked AS (
    SELECT *, processed_time::DATE AS snapshot_date, ({VALID_SQL}) IS TRUE AS ok FROM bronze
), running AS (
    SELECT DISTINCT snapshot_date, count(*) OVER so_far AS bronze_rows,
           count(quarantine_reason) OVER so_far AS quarantine_rows,
           count(*) FILTER (ok) OVER so_far AS silver_rows,
           count(DISTINCT order_id) FILTER (ok) OVER so_far AS deduped_rows,
           count(DISTINCT user_id) FILTER (ok) OVER so_far AS gold_users,
           count(DISTINCT [product_id]) FILTER (ok) OVER so_far AS gold_products
    FROM marked WINDOW so_far AS (ORDER BY snapshot_date)
)
SELECT *, {percentage_sql("quarantine_rows", "bronze_rows")} AS rejection_rate_pct FROM running"""


def reprocess_from_bronze(
    spark: SparkSession,
    data_dir: str,
    old_rules: Rules = ORDER_RULES,
    new_rules: Rules = RULES_WITH_REFUNDS,
) -> DataFrame:
    """Build the layers, rebuild them from bronze to allow refunds, and compare customer metrics."""
    folder = scratch_folder(spark, "warehouse")
    materialize(feed.bronze(spark, data_dir), join(folder, BRONZE))

    def build_customer_metrics(rules: Rules, suffix: str) -> DataFrame:
        layout = feed.layout(rules=rules).only(
            SILVER, QUARANTINE, DAILY_SALES, PRODUCTS, USERS
        )
        users_df = reprocess(Warehouse(spark, folder, layout)).table(USERS)
        metrics_df = users_df.select(
            "user_id", "lifetime_orders", "lifetime_value", "customer_tier"
        )
        return metrics_df.toDF(
            "user_id", f"orders_{suffix}", f"value_{suffix}", f"tier_{suffix}"
        )

    before_df = stage(build_customer_metrics(old_rules, "before"), "before")
    return before_df.join(
        build_customer_metrics(new_rules, "after"), "user_id", "right"
    )


REPROCESS_FROM_BRONZE_SQL = f"""{LAYERS_SQL}, users AS (
    SELECT refunds, user_id, count(*) AS n, sum(picos) AS total, {STANDARD_TIER_SQL} AS tier
    FROM bronze, (VALUES (false), (true)) AS admitted(refunds)
    WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND (amount > 0 OR refunds AND amount < 0)
    GROUP BY 1, 2
)
SELECT user_id, a.n AS orders_before, a.total / 1e12 AS value_before, a.tier AS tier_before,
       b.n AS orders_after, b.total / 1e12 AS value_after, b.tier AS tier_after
FROM (FROM users WHERE NOT refunds) a RIGHT JOIN (FROM users WHERE refunds) b USING (user_id)"""


def stale_view_audit(
    spark: SparkSession, data_dir: str, stalled_at: datetime = VIEW_STALL_TIME
) -> DataFrame:
    """List the missing, orphaned and outdated customers in a stale view, and refresh the view."""

    def aggregate_by_customer(df: DataFrame) -> DataFrame:
        is_valid_upsert = ~ORDER_CHANGES.is_delete() & passes(ORDER_RULES)
        grouped = (
            get_latest_changes(df, ORDER_CHANGES)
            .filter(is_valid_upsert)
            .groupBy("user_id")
        )
        return grouped.agg(
            count("*").alias("orders"),
            exact_sum("amount").alias("value"),
            F.max("order_timestamp").alias("last_order"),
        )

    cdc_df = read_export(spark, data_dir, "order_changes")
    folder = scratch_folder(spark, "views")
    view_path = join(folder, "customers")
    audit_path = join(folder, "findings")
    materialize(
        aggregate_by_customer(cdc_df.filter(col("processed_time") < stalled_at)),
        view_path,
    )
    return upkeep.audit_view(
        aggregate_by_customer(cdc_df), view_path, ["user_id"], audit_path
    )


STALE_VIEW_AUDIT_SQL = f"""{CHANGES_SQL}, winners AS (
    FROM changes, (VALUES (false), (true)) AS sides(is_current)
    WHERE is_current OR processed_time < '{VIEW_STALL_TIME:%F %T}'
    QUALIFY row_number() OVER (PARTITION BY is_current, order_id
                               ORDER BY order_timestamp DESC, processed_time, change_id) = 1
), users AS (
    SELECT is_current, user_id, count(*) AS n, sum({PICOS_SQL}) / 1e12 AS total,
           max(order_timestamp) AS latest
    FROM winners WHERE operation_type IS DISTINCT FROM 'DELETE' AND {VALID_SQL} GROUP BY 1, 2
)
SELECT user_id,
       CASE WHEN a.n IS NULL THEN 'MISSING' WHEN b.n IS NULL THEN 'ORPHANED' ELSE 'OUTDATED'
       END AS problem,
       a.n AS stored_orders, a.total AS stored_value, a.latest AS stored_last_order,
       b.n AS current_orders, b.total AS current_value, b.latest AS current_last_order
FROM (FROM users WHERE NOT is_current) a FULL JOIN (FROM users WHERE is_current) b USING (user_id)
WHERE (a.n, a.total, a.latest) IS DISTINCT FROM (b.n, b.total, b.latest)"""
