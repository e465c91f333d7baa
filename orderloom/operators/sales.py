"""Sales aggregates by customer and day, by product and by hour, and the reports built on them.

Every status counts as revenue, including cancelled and refunded orders. Duplicate handling depends
on the input: pass silver to count every delivery, or deduplicated orders to count each order once.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    desc_nulls_last,
    explode_outer,
    lag,
    lit,
    row_number,
    size,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from orderloom.functions.clock import (
    DAY,
    HOUR,
    Clock,
    floor_to,
    hour_start,
    to_timestamp_column,
    shift_timestamp,
    utc_date,
    utc_hour,
    within_last,
)
from orderloom.functions.lists import value_count_struct, expand_value_counts
from orderloom.functions.money import (
    round_to_cents,
    exact_sum,
    percentage,
    rounded_mean_of_ratios,
    rounded_ratio,
)
from orderloom.operators.ranking import SortOrder, top_rows

# These statuses cover nearly all orders. Other values are supported but cost more to process.
STANDARD_STATUSES = ("pending", "completed", "cancelled", "refunded")

# The order columns required to compute daily user sales.
DAILY_INPUT_COLUMNS = (
    "order_timestamp",
    "user_id",
    "product_id",
    "amount",
    "status",
    "processed_time",
)


def _sum_and_mean(sum_name: str, mean_name: str) -> tuple[Column, Column]:
    total = exact_sum("amount")
    return total.alias(sum_name), try_divide(total, count("amount")).alias(mean_name)


def _newest_hour_first() -> SortOrder:
    return [desc("metric_date"), desc("metric_hour")]


def gold_daily_user_sales(orders: DataFrame) -> DataFrame:
    """Aggregate orders and sales per customer and day.

    Orders are pre-aggregated by product to spread a skewed user-day across tasks. Statuses are
    counted rather than collected, since a list aggregate makes Spark sort all its input rows, and
    are expanded into a list only in the output. An order with a nonstandard status is also counted
    in an extra row for that status, which is then merged into the main user-day row.
    """
    status = col("status")
    user_day_keys = ["order_date", "user_id"]
    total_only = array(lit(None))
    total_and_status = array(lit(None), status)
    exploded_df = orders.withColumn(
        "order_date", utc_date("order_timestamp")
    ).withColumn(
        "unusual",
        explode_outer(
            when(~status.isin(*STANDARD_STATUSES), total_and_status).otherwise(
                total_only
            )
        ),
    )
    other_status = col("unusual")
    by_product_df = exploded_df.groupBy(*user_day_keys, other_status, "product_id").agg(
        count("*").alias("orders"),
        count("amount").alias("amounts"),
        exact_sum("amount").alias("sales"),
        F.min("amount").alias("least"),
        F.max("amount").alias("greatest"),
        F.max("processed_time").alias("processed_time"),
        *(count_if(status == name).alias(name) for name in STANDARD_STATUSES),
    )
    total_sales = exact_sum("sales")
    metrics = {
        "total_orders": F.sum("orders"),
        "total_sales": total_sales,
        "avg_order_value": try_divide(total_sales, F.sum("amounts")),
        "min_order_value": F.min("least"),
        "max_order_value": F.max("greatest"),
        "unique_products": count("product_id"),
    }
    repartitioned_df = by_product_df.repartition(*user_day_keys)
    totals_df = repartitioned_df.groupBy(*user_day_keys, other_status).agg(
        *(metric.alias(name) for name, metric in metrics.items()),
        *(F.sum(name).alias(name) for name in STANDARD_STATUSES),
        F.max("processed_time").alias("last_updated"),
    )
    standard_counts = array(
        *(value_count_struct(lit(name), col(name)) for name in STANDARD_STATUSES)
    )
    other_counts = collect_list(
        when(
            other_status.isNotNull(),
            value_count_struct(other_status, col("total_orders")),
        )
    )
    # Standard statuses are presorted, so only lists containing other statuses need sorting.
    status_arrays = (
        array_repeat(lit(s), col(s).cast("int")) for s in sorted(STANDARD_STATUSES)
    )
    statuses = when(size("others") == 0, concat(*status_arrays)).otherwise(
        expand_value_counts(concat(standard_counts, "others"))
    )
    # Lead with a hash: Spark sorts fastest on a high-cardinality first column, which a date is not.
    user_day_window = Window.partitionBy(xxhash64(*user_day_keys), *user_day_keys)
    return (
        totals_df.withColumn("others", other_counts.over(user_day_window))
        .filter(other_status.isNull())
        .select(
            *user_day_keys, *metrics, statuses.alias("order_statuses"), "last_updated"
        )
    )


def gold_product_performance(orders: DataFrame) -> DataFrame:
    """Aggregate order count, revenue, average price and unique customers per product."""
    return orders.groupBy("product_id").agg(
        count("*").alias("total_orders"),
        *_sum_and_mean("total_revenue", "avg_price"),
        count_distinct("user_id").alias("unique_customers"),
        F.max("processed_time").alias("last_updated"),
    )


def gold_hourly_metrics(deduped: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, distinct users and products, and late data per processing hour."""
    late_count = count_if("is_late_data")
    return deduped.groupBy(
        utc_date("processed_time").alias("metric_date"),
        utc_hour("processed_time").alias("metric_hour"),
    ).agg(
        count("*").alias("orders_count"),
        *_sum_and_mean("total_revenue", "avg_order_value"),
        F.min("amount").alias("min_order_value"),
        F.max("amount").alias("max_order_value"),
        count_distinct("user_id").alias("active_users"),
        count_distinct("product_id").alias("products_sold"),
        late_count.alias("late_data_count"),
        percentage(late_count, count("*")).alias("late_data_pct"),
    )


def daily_sales_trend(daily_df: DataFrame) -> DataFrame:
    """Return daily users, orders and sales, newest first. The mean weights user-days equally."""
    by_order_count_df = daily_df.groupBy(
        "order_date", col("total_orders").alias("orders_each")
    ).agg(count("*").alias("users"), exact_sum("total_sales").alias("sales"))
    return (
        by_order_count_df.groupBy("order_date")
        .agg(
            F.sum("users").alias("active_users"),
            F.sum(col("users") * col("orders_each")).alias("total_orders"),
            round_to_cents(exact_sum("sales")).alias("total_sales"),
            rounded_mean_of_ratios("sales", "orders_each", "users").alias(
                "avg_order_value"
            ),
        )
        .orderBy(desc("order_date"))
    )


def sales_summary(daily_df: DataFrame) -> DataFrame:
    """Return overall totals for daily user sales. The mean weights user-days equally."""
    return daily_df.agg(
        count_distinct("order_date").alias("unique_dates"),
        count_distinct("user_id").alias("unique_users"),
        F.sum("total_orders").alias("overall_orders"),
        exact_sum("total_sales").alias("overall_revenue"),
        avg("avg_order_value").alias("avg_order_value"),
    )


def recent_customer_days(
    daily_df: DataFrame,
    users_df: DataFrame,
    as_of: Clock = None,
    lookback_days: int = 30,
) -> DataFrame:
    """Join daily sales for the ``lookback_days`` up to ``as_of`` to customer lifetime metrics."""
    end_date = utc_date(to_timestamp_column(as_of))
    recent_df = daily_df.filter(
        col("order_date").between(date_sub(end_date, lookback_days - 1), end_date)
    )
    return recent_df.join(users_df, "user_id").select(
        "user_id",
        "order_date",
        "total_orders",
        "total_sales",
        "unique_products",
        "lifetime_orders",
        "lifetime_value",
    )


def top_user_days(daily_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` user-days by sales."""
    user_days_df = daily_df.select(
        "order_date",
        "user_id",
        "total_orders",
        round_to_cents("total_sales").alias("total_sales"),
        rounded_ratio("total_sales", "total_orders").alias("avg_order_value"),
        "unique_products",
    )
    return top_rows(
        user_days_df, [desc("total_sales"), asc_nulls_last("order_date"), "user_id"], n
    )


def top_users_by_sales(daily_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` users by sales, with active days and the mean of daily averages."""
    user_totals_df = daily_df.groupBy("user_id").agg(
        F.sum("total_orders").alias("total_orders"),
        exact_sum("total_sales").alias("total_sales"),
        avg("avg_order_value").alias("avg_order_value"),
        count("order_date").alias("active_days"),
    )
    return top_rows(user_totals_df, [desc("total_sales"), "user_id"], n)


def product_summary(products_df: DataFrame) -> DataFrame:
    """Return overall totals for product performance. The mean weights products equally."""
    return products_df.agg(
        count("product_id").alias("unique_products"),
        F.sum("total_orders").alias("total_orders"),
        exact_sum("total_revenue").alias("total_revenue"),
        avg("avg_price").alias("avg_price"),
    )


def top_products_by_revenue(products_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue, including revenue per customer."""
    rounded_df = products_df.select(
        "product_id",
        "total_orders",
        round_to_cents("total_revenue").alias("total_revenue"),
        rounded_ratio("total_revenue", "total_orders").alias("avg_price"),
        "unique_customers",
        rounded_ratio("total_revenue", "unique_customers").alias(
            "revenue_per_customer"
        ),
    )
    return top_rows(
        rounded_df, [desc("total_revenue"), asc_nulls_last("product_id")], n
    )


def top_products_by_orders(products_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by order count."""
    rounded_df = products_df.select(
        "product_id",
        "total_orders",
        "unique_customers",
        round_to_cents("total_revenue").alias("total_revenue"),
        rounded_ratio("total_revenue", "total_orders").alias("avg_price"),
    )
    return top_rows(rounded_df, [desc("total_orders"), asc_nulls_last("product_id")], n)


def slow_moving_products(
    orders: DataFrame,
    as_of: Clock = None,
    period: timedelta = 30 * DAY,
    max_ratio: float = 0.5,
) -> DataFrame:
    """Return products whose order count is at most ``max_ratio`` times the previous period's.

    The current ``period`` ends at ``as_of``.
    """
    is_recent = within_last("order_timestamp", period, as_of)
    return (
        orders.filter(within_last("order_timestamp", 2 * period, as_of))
        .filter(col("order_timestamp") <= to_timestamp_column(as_of))
        .dropna(subset=["product_id"])
        .groupBy("product_id")
        .agg(
            count_if(~is_recent).alias("earlier_orders"),
            count_if(is_recent).alias("recent_orders"),
            F.max("order_timestamp").alias("last_ordered"),
        )
        .filter(col("recent_orders") <= col("earlier_orders") * max_ratio)
    )


def latest_orders(
    orders: DataFrame, tiebreakers: SortOrder = ("order_id",), n: int = 10
) -> DataFrame:
    """Return the latest orders by ``order_timestamp`` (string in bronze, timestamp in silver)."""
    return top_rows(orders, [desc_nulls_last("order_timestamp"), *tiebreakers], n)


def hourly_report(hourly_df: DataFrame, n: int | None = None) -> DataFrame:
    """Return hourly metrics rounded to cents, newest first.

    If ``n`` is given, return only the latest ``n`` hours that have orders.
    """
    report_df = hourly_df.select(
        "metric_date",
        "metric_hour",
        "orders_count",
        round_to_cents("total_revenue").alias("total_revenue"),
        rounded_ratio("total_revenue", "orders_count").alias("avg_order_value"),
        "active_users",
        "products_sold",
        "late_data_count",
        "late_data_pct",
    )
    sort_order = _newest_hour_first()
    return (
        report_df.orderBy(*sort_order)
        if n is None
        else top_rows(report_df, sort_order, n)
    )


def filter_latest_hour(silver: DataFrame) -> DataFrame:
    """Return the rows in the latest clock hour of ``processed_time``.

    Deduplication keeps each order's last processed version, so that hour needs only these rows.
    """
    (start_micros,) = silver.agg(
        unix_micros(floor_to(F.max("processed_time"), HOUR))
    ).first()
    return silver.filter(col("processed_time") >= timestamp_micros(lit(start_micros)))


def latest_late_pct(hourly_df: DataFrame) -> DataFrame:
    """Return the late data percentage for the latest hour that has orders."""
    return hourly_df.orderBy(*_newest_hour_first()).limit(1).select("late_data_pct")


def hour_over_hour(hourly_df: DataFrame) -> DataFrame:
    """Compare each hour with the preceding clock hour and flag the peak hour of each day.

    The input has one row per hour, so its size depends on the time range, not the order volume.
    """
    start_time = hour_start("metric_date", "metric_hour")
    time_window = Window.orderBy("metric_date", "metric_hour")
    peak_window = Window.partitionBy("metric_date").orderBy(
        desc("orders_count"), "metric_hour"
    )

    def lag_one_hour(col_name: str) -> Column:
        is_consecutive = lag(start_time).over(time_window) == shift_timestamp(
            start_time, -HOUR
        )
        return when(is_consecutive, lag(col_name).over(time_window))

    orders_change = col("orders_count") - coalesce(lag_one_hour("orders_count"), lit(0))
    return hourly_df.select(
        "metric_date",
        "metric_hour",
        "orders_count",
        "total_revenue",
        orders_change.alias("orders_change"),
        try_divide("total_revenue", lag_one_hour("total_revenue")).alias(
            "revenue_ratio"
        ),
        (row_number().over(peak_window) == 1).alias("is_peak_hour"),
    )
