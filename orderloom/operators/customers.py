"""Customer analytics: lifetime metrics, segmentation, cohort retention and cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lag,
    lit,
    months_between,
    struct,
)

from orderloom.functions.clock import Clock, utc_date, utc_month
from orderloom.functions.money import round_to_cents, exact_sum, rounded_ratio
from orderloom.functions.segments import (
    RFM_RECENCY,
    RFM_TIERS,
    STANDARD_RECENCY,
    STANDARD_TIERS,
    RecencyScheme,
    TierScheme,
)
from orderloom.operators.ranking import top_per_key, top_rows
from orderloom.operators.running import RunningWindow
from orderloom.sources.storage import stage


def gold_user_dimension(
    orders: DataFrame,
    as_of: Clock = None,
    tiers: TierScheme = STANDARD_TIERS,
    recency: RecencyScheme = STANDARD_RECENCY,
) -> DataFrame:
    """Return each customer's lifetime metrics, value tier and activity status."""
    lifetime_metrics = orders.groupBy("user_id").agg(
        F.min("order_timestamp").alias("first_order_date"),
        F.max("order_timestamp").alias("last_order_date"),
        count("*").alias("lifetime_orders"),
        exact_sum("amount").alias("lifetime_value"),
        F.max("processed_time").alias("last_updated"),
    )
    lifetime_value = col("lifetime_value")
    return lifetime_metrics.select(
        "user_id",
        "first_order_date",
        "last_order_date",
        "lifetime_orders",
        "lifetime_value",
        (lifetime_value / col("lifetime_orders")).alias("avg_order_value"),
        tiers.tier(lifetime_value).alias("customer_tier"),
        recency.status("last_order_date", as_of).alias("customer_status"),
        "last_updated",
    )


def user_dimension_rfm(deduped: DataFrame, as_of: Clock = None) -> DataFrame:
    """Build the user dimension with RFM (recency, frequency, monetary value) segments."""
    return gold_user_dimension(deduped, as_of, RFM_TIERS, RFM_RECENCY)


def tier_stats(users: DataFrame, tiers: TierScheme = STANDARD_TIERS) -> DataFrame:
    """Return the customer count and lifetime value statistics per tier, highest tier first."""
    stats = users.groupBy("customer_tier").agg(
        count("*").alias("customer_count"),
        rounded_ratio(exact_sum("lifetime_value"), count("*")).alias(
            "avg_lifetime_value"
        ),
        round_to_cents(F.min("lifetime_value")).alias("min_value"),
        round_to_cents(F.max("lifetime_value")).alias("max_value"),
    )
    rank = tiers.rank(col("customer_tier")).alias("tier_rank")
    return stats.select("customer_tier", rank, *stats.columns[1:]).orderBy("tier_rank")


def tier_distribution(users: DataFrame, tiers: TierScheme = RFM_TIERS) -> DataFrame:
    """Count customers per tier, highest tier first."""
    return tier_stats(users, tiers).select(
        "customer_tier", "tier_rank", "customer_count"
    )


def status_stats(users: DataFrame) -> DataFrame:
    """Return the customer count and mean lifetime value per status, largest group first."""
    return (
        users.groupBy("customer_status")
        .agg(
            count("*").alias("customer_count"),
            rounded_ratio(exact_sum("lifetime_value"), count("*")).alias(
                "avg_lifetime_value"
            ),
        )
        .orderBy(desc("customer_count"), "customer_status")
    )


def top_customers(users: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by lifetime value, with tier, status and tenure."""
    customers = users.select(
        "user_id",
        "customer_tier",
        "customer_status",
        "lifetime_orders",
        round_to_cents("lifetime_value").alias("lifetime_value"),
        rounded_ratio("lifetime_value", "lifetime_orders").alias("avg_order_value"),
        utc_date("first_order_date").alias("first_order"),
        utc_date("last_order_date").alias("last_order"),
    )
    return top_rows(customers, [desc("lifetime_value"), "user_id"], n)


def reengagement_list(orders: DataFrame, as_of: Clock = None) -> DataFrame:
    """Return at-risk and inactive customers, ranked by lifetime value within each status.

    Includes each customer's most frequently ordered product, for personalized offers.
    """
    users = gold_user_dimension(orders, as_of).dropna(subset=["last_order_date"])
    purchase_counts = (
        orders.dropna(subset=["product_id"]).groupBy("user_id", "product_id").count()
    )
    favourite_product = F.min(struct(-col("count"), "product_id"))["product_id"]
    favourites = purchase_counts.groupBy("user_id").agg(
        favourite_product.alias("favourite_product")
    )
    lapsed_users = users.filter(col("customer_status") != "Active").join(
        favourites, "user_id", "left"
    )
    sort_order = [desc("lifetime_value"), "user_id"]
    status_window = RunningWindow.of(
        stage(lapsed_users, "lapsed"), ["customer_status"], sort_order
    )
    return status_window.with_sum("ahead", lit(1)).rows.select(
        "user_id",
        "customer_status",
        (col("ahead") + 1).alias("rank_no"),
        "last_order_date",
        "lifetime_orders",
        "lifetime_value",
        "customer_tier",
        "favourite_product",
    )


def _monthly_user_sales(orders: DataFrame) -> DataFrame:
    """Sum sales by user and month, so per-user windows see one row a month at any order volume."""
    return (
        orders.filter(col("order_timestamp").isNotNull())
        .groupBy("user_id", utc_month("order_timestamp").alias("month_start"))
        .agg(exact_sum("amount").alias("sales"))
    )


def tier_growth_monthly(deduped: DataFrame, tiers: TierScheme = RFM_TIERS) -> DataFrame:
    """Count customers and new entrants per tier at the end of each month that has orders.

    Counts are cumulative sums of tier transitions, so no row is needed for a month in which a
    customer placed no orders.
    """
    user_window = Window.partitionBy("user_id").orderBy("month_start")
    current_tier = col("tier")
    previous_tier = col("tier_before")
    monthly_tiers = (
        _monthly_user_sales(deduped)
        .withColumn("value", exact_sum("sales", over=user_window))
        .withColumn("tier", tiers.tier(col("value")))
        .withColumn("tier_before", lag("tier", default="").over(user_window))
    )
    transitions = [
        struct(
            lit(name).alias("customer_tier"),
            count_if((current_tier == name) & (previous_tier != name)).alias(
                "entered_count"
            ),
            count_if((current_tier != name) & (previous_tier == name)).alias(
                "left_count"
            ),
        )
        for name in tiers.names
    ]
    tier_window = Window.partitionBy("customer_tier").orderBy("month_start")
    customer_count = F.sum(col("entered_count") - col("left_count")).over(tier_window)
    return (
        monthly_tiers.groupBy("month_start")
        .agg(array(*transitions).alias("moves"))
        .select("month_start", inline("moves"))
        .select(
            "month_start",
            "customer_tier",
            customer_count.alias("customer_count"),
            "entered_count",
        )
        .filter(col("customer_count") > 0)
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    cohort_months = (
        _monthly_user_sales(orders)
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_month", "month_start")
        .agg(count("*").alias("active_users"), exact_sum("sales").alias("total_sales"))
    )
    # Every member of a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return cohort_months.select(
        "cohort_month",
        months_between("month_start", "cohort_month").cast("int").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_users",
        (col("active_users") * 100 / cohort_size).alias("retention_pct"),
        "total_sales",
    )


def cross_sell_products(
    deduped: DataFrame, tiebreak: str = "order_id", n: int = 5
) -> DataFrame:
    """For each product, return the top ``n`` other products ordered next, by customer count."""
    purchases = deduped.select(
        "user_id", "order_timestamp", tiebreak, "product_id"
    ).dropna(subset=["order_timestamp", "product_id"])
    user_window = RunningWindow.of(
        stage(purchases, "purchases"), ["user_id"], ["order_timestamp", tiebreak]
    )
    product_pairs = user_window.with_previous(
        "previous", col("product_id")
    ).rows.select(
        "user_id",
        col("previous").alias("product_id"),
        col("product_id").alias("next_product_id"),
    )
    customer_counts = (
        product_pairs.filter(col("product_id") != col("next_product_id"))
        .groupBy("product_id", "next_product_id")
        .agg(count_distinct("user_id").alias("customers"))
    )
    top_pairs = top_per_key(
        customer_counts, ["product_id"], [desc("customers"), "next_product_id"], n
    )
    return top_pairs.select("product_id", "rank_no", "next_product_id", "customers")
