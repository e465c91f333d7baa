"""Queries that aggregate sales by customer and day, by product, and by hour."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.functions.clock import parse_iso_timestamp
from orderloom.operators import prices, sales
from orderloom.operators.figures import union_with_labels
from orderloom.operators.validation import ORDER_COLUMNS, silver_orders
from orderloom.plans.layouts import DAILY_SALES, HOURLY, PRODUCTS, WINDOWS
from orderloom.queries import feed
from orderloom.queries.feed import AS_OF
from orderloom.queries.sql import LAYERS_SQL, NOW_SQL, percentage_sql, rounded_sql
from orderloom.streaming import windows


def _daily_user_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.gold_daily_user_sales(feed.silver(spark, data_dir))


def _product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.gold_product_performance(feed.silver(spark, data_dir))


def _hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.gold_hourly_metrics(feed.deduped(spark, data_dir))


_FIGURES_SQL = """
    count(*) AS n, sum(picos) AS total, sum(picos) / 1e12 AS revenue, avg(amount) AS mean,
    min(amount) AS low, max(amount) AS high, max(processed_time) AS last_updated,
    count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products"""

_SALES_SQL = f"""{LAYERS_SQL}, user_days AS (
    SELECT order_date, user_id, {_FIGURES_SQL},
           coalesce(list(status ORDER BY status) FILTER (status IS NOT NULL), []) AS statuses
    FROM silver GROUP BY 1, 2
), by_product AS (
    SELECT product_id, {_FIGURES_SQL} FROM silver GROUP BY 1
), by_hour AS (
    SELECT date_trunc('hour', processed_time) AS start, processed_time::DATE AS metric_date,
           hour(processed_time)::INT AS metric_hour, {_FIGURES_SQL},
           count(*) FILTER (is_late_data) AS late_data_count,
           {percentage_sql("late_data_count", "n")} AS late_data_pct
    FROM deduped GROUP BY 1, 2, 3
)"""


def gold_daily_user_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily order and sales metrics for each customer."""
    return feed.materialize_view(_daily_user_sales(spark, data_dir), DAILY_SALES)


GOLD_DAILY_USER_SALES_SQL = f"""{_SALES_SQL}
SELECT order_date, user_id, n AS total_orders, revenue AS total_sales, mean AS avg_order_value,
       low AS min_order_value, high AS max_order_value, products AS unique_products,
       statuses AS order_statuses, last_updated
FROM user_days"""


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active users, order count and total sales per day."""
    return sales.daily_sales_trend(_daily_user_sales(spark, data_dir))


DAILY_SALES_TREND_SQL = f"""{_SALES_SQL}
SELECT order_date, count(*) AS active_users, sum(n)::BIGINT AS total_orders,
       {rounded_sql("sum(total)")} AS total_sales,
       {rounded_sql("sum((total + n - 1) // n)", "count(*)")} AS avg_order_value
FROM user_days GROUP BY 1"""


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for daily user sales."""
    return sales.sales_summary(_daily_user_sales(spark, data_dir))


SALES_SUMMARY_SQL = f"""{_SALES_SQL}
SELECT count(DISTINCT order_date) AS unique_dates, count(DISTINCT user_id) AS unique_users,
       sum(n)::BIGINT AS overall_orders, sum(revenue) AS overall_revenue,
       avg(mean) AS avg_order_value
FROM user_days"""


def top_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (user, date) pairs by total sales."""
    return sales.top_user_days(_daily_user_sales(spark, data_dir))


TOP_USER_DAYS_SQL = f"""{_SALES_SQL}
SELECT row_number() OVER (
           ORDER BY {rounded_sql("total")} DESC, order_date NULLS LAST, user_id)::INT AS rank_no,
       order_date, user_id, n AS total_orders, {rounded_sql("total")} AS total_sales,
       {rounded_sql("total", "n")} AS avg_order_value, products AS unique_products
FROM user_days QUALIFY rank_no <= 10"""


def top_users_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by total sales, with their number of active days."""
    return sales.top_users_by_sales(_daily_user_sales(spark, data_dir))


TOP_USERS_BY_SALES_SQL = f"""{_SALES_SQL}
SELECT row_number() OVER (ORDER BY sum(total) DESC, user_id)::INT AS rank_no, user_id,
       sum(n)::BIGINT AS total_orders, sum(revenue) AS total_sales, avg(mean) AS avg_order_value,
       count(order_date) AS active_days
FROM user_days GROUP BY user_id QUALIFY rank_no <= 10"""


def gold_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize order count, revenue, average price and distinct customer count per product."""
    return feed.materialize_view(_product_performance(spark, data_dir), PRODUCTS)


GOLD_PRODUCT_PERFORMANCE_SQL = f"""{_SALES_SQL}
SELECT product_id, n AS total_orders, revenue AS total_revenue, mean AS avg_price,
       users AS unique_customers, last_updated
FROM by_product"""


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for product performance."""
    return sales.product_summary(_product_performance(spark, data_dir))


PRODUCT_SUMMARY_SQL = f"""{_SALES_SQL}
SELECT count(product_id) AS unique_products, sum(n)::BIGINT AS total_orders,
       sum(revenue) AS total_revenue, avg(mean) AS avg_price
FROM by_product"""


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue, with revenue per customer."""
    return sales.top_products_by_revenue(_product_performance(spark, data_dir))


TOP_PRODUCTS_BY_REVENUE_SQL = f"""{_SALES_SQL}
SELECT row_number() OVER (
           ORDER BY {rounded_sql("total")} DESC, product_id NULLS LAST)::INT AS rank_no,
       product_id, n AS total_orders, {rounded_sql("total")} AS total_revenue,
       {rounded_sql("total", "n")} AS avg_price, users AS unique_customers,
       {rounded_sql("total", "users")} AS revenue_per_customer
FROM by_product QUALIFY rank_no <= 10"""


def top_products_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by order count."""
    return sales.top_products_by_orders(_product_performance(spark, data_dir))


TOP_PRODUCTS_BY_ORDERS_SQL = f"""{_SALES_SQL}
SELECT row_number() OVER (ORDER BY n DESC, product_id NULLS LAST)::INT AS rank_no, product_id,
       n AS total_orders, users AS unique_customers, {rounded_sql("total")} AS total_revenue,
       {rounded_sql("total", "n")} AS avg_price
FROM by_product QUALIFY rank_no <= 10"""


def slow_moving_products(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find products whose order count fell by at least 50% in the last 30 days vs. the prior 30."""
    return sales.slow_moving_products(feed.silver(spark, data_dir), as_of)


SLOW_MOVING_PRODUCTS_SQL = f"""{LAYERS_SQL}
SELECT product_id, count(*) FILTER (order_time < {NOW_SQL} - INTERVAL 30 DAY) AS earlier_orders,
       count(*) - earlier_orders AS recent_orders, max(order_time) AS last_ordered
FROM silver WHERE product_id IS NOT NULL AND
            order_time BETWEEN {NOW_SQL} - INTERVAL 60 DAY AND {NOW_SQL}
GROUP BY 1 HAVING 2 * recent_orders <= earlier_orders"""


def product_price_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price distribution and the price that would have maximized revenue."""
    return prices.price_analysis(feed.silver(spark, data_dir))


PRODUCT_PRICE_ANALYSIS_SQL = f"""{LAYERS_SQL}, priced AS (
    SELECT product_id, amount, picos,
           count(*) OVER (PARTITION BY product_id ORDER BY amount DESC) AS demand
    FROM silver WHERE product_id IS NOT NULL
)
SELECT product_id, count(*) AS total_orders, count(DISTINCT amount) AS price_points,
       min(amount) AS min_price, quantile_cont(amount, 0.25) AS p25_price,
       quantile_cont(amount, 0.5) AS median_price, quantile_cont(amount, 0.75) AS p75_price,
       max(amount) AS max_price, avg(amount) AS avg_price,
       first(amount ORDER BY picos * demand DESC, amount) AS best_price,
       first(demand ORDER BY picos * demand DESC, amount) AS best_price_orders,
       best_price * best_price_orders AS best_price_revenue
FROM priced GROUP BY 1"""


def gold_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize metrics for deduplicated orders by processing hour.

    Includes order count, revenue, distinct users and products, and the late data percentage.
    """
    return feed.materialize_view(_hourly_metrics(spark, data_dir), HOURLY)


GOLD_HOURLY_METRICS_SQL = f"""{_SALES_SQL}
SELECT metric_date, metric_hour, n AS orders_count, revenue AS total_revenue,
       mean AS avg_order_value, low AS min_order_value, high AS max_order_value,
       users AS active_users, products AS products_sold, late_data_count, late_data_pct
FROM by_hour"""


def hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for the latest 24 processing hours that have orders."""
    return sales.hourly_report(_hourly_metrics(spark, data_dir), 24)


HOURLY_REPORT_SQL = f"""{_SALES_SQL}
SELECT row_number() OVER (ORDER BY start DESC)::INT AS rank_no, metric_date, metric_hour,
       n AS orders_count, {rounded_sql("total")} AS total_revenue,
       {rounded_sql("total", "n")} AS avg_order_value, users AS active_users,
       products AS products_sold, late_data_count, late_data_pct
FROM by_hour QUALIFY rank_no <= 24"""


def latest_late_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of late-arriving orders in the latest processing hour."""
    latest_hour_df = feed.deduplicate_orders(
        sales.filter_latest_hour(feed.silver(spark, data_dir))
    )
    return sales.latest_late_pct(sales.gold_hourly_metrics(latest_hour_df))


LATEST_LATE_PCT_SQL = (
    f"{_SALES_SQL} SELECT late_data_pct FROM by_hour ORDER BY start DESC LIMIT 1"
)


def hour_over_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each processing hour with the previous hour and flag each day's peak hour."""
    return sales.hour_over_hour(_hourly_metrics(spark, data_dir))


HOUR_OVER_HOUR_SQL = f"""{_SALES_SQL}
SELECT this.metric_date, this.metric_hour, this.n AS orders_count, this.revenue AS total_revenue,
       this.n - coalesce(earlier.n, 0) AS orders_change,
       this.revenue / earlier.revenue AS revenue_ratio,
       row_number() OVER (PARTITION BY this.metric_date ORDER BY this.n DESC, this.start) = 1
           AS is_peak_hour
FROM by_hour AS this LEFT JOIN by_hour AS earlier ON earlier.start = this.start - INTERVAL 1 HOUR"""


def gold_realtime_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders, revenue and approximate distinct counts per five-minute window to a table."""
    closed_windows_df = windows.gold_realtime_metrics(
        feed.silver(spark, data_dir, stream=True)
    )
    return feed.materialize_stream(closed_windows_df, WINDOWS)


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ten orders from each of bronze (by raw timestamp string) and silver."""
    bronze_df = feed.bronze(spark, data_dir).withColumn(
        "as_sent", col("order_timestamp")
    )
    layers = {
        "Bronze": bronze_df,
        "Silver": silver_orders(bronze_df, keep=["record_id", "as_sent"]),
    }
    output_columns = [
        "rank_no",
        "record_id",
        *ORDER_COLUMNS,
        col("as_sent").alias("order_timestamp"),
        parse_iso_timestamp("as_sent").alias("order_time"),
        "source_file",
    ]
    latest_dfs = {
        name: sales.latest_orders(df, ["record_id"]) for name, df in layers.items()
    }
    return union_with_labels(
        "layer", {name: df.select(*output_columns) for name, df in latest_dfs.items()}
    )


LATEST_ORDERS_SQL = f"""{LAYERS_SQL}, ranked AS (
    SELECT 'Bronze' AS layer, *,
           row_number() OVER (ORDER BY order_timestamp DESC NULLS LAST, record_id) AS place
    FROM bronze
    UNION ALL BY NAME
    SELECT 'Silver' AS layer, *,
           row_number() OVER (ORDER BY order_time DESC NULLS LAST, record_id) AS place
    FROM silver
)
SELECT layer, place::INT AS rank_no, record_id, order_id, user_id, product_id, amount, status,
       order_timestamp, order_time, source_file
FROM ranked WHERE place <= 10"""
