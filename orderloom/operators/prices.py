"""Price distribution analysis per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, floor, struct, when

from orderloom.operators.running import RunningWindow
from orderloom.sources.storage import stage

QUARTILES = {"p25_price": 0.25, "median_price": 0.5, "p75_price": 0.75}


def price_analysis(orders: DataFrame) -> DataFrame:
    """Compute exact price quartiles and the revenue-maximizing price for each product.

    Demand at a price is the number of orders that paid at least that much; revenue ties go to the
    lowest price. Orders are pre-aggregated by price and metrics are derived from the running
    count, so no single task holds all the orders of a popular product.
    """
    price, order_count, orders_below, total_orders = map(
        col, ("amount", "paid", "cheaper", "total_orders")
    )
    price_counts_df = (
        orders.dropna(subset=["product_id", "amount"])
        .groupBy("product_id", price)
        .count()
    )
    price_counts_df = stage(
        price_counts_df.withColumnRenamed("count", "paid"), "price-points"
    )
    totals_df = stage(
        price_counts_df.groupBy("product_id").agg(
            F.sum(order_count).alias("total_orders")
        ),
        "totals",
    )
    cumulative_df = (
        RunningWindow.of(price_counts_df, ["product_id"], ["amount"])
        .with_sum("cheaper", order_count)
        .rows
    )

    def compute_quantile(probability: float) -> Column:
        position = (total_orders - 1) * probability
        lower = F.max(when(orders_below <= floor(position), price))
        upper = F.max(when(orders_below <= ceil(position), price))
        return lower + (upper - lower) * (position - floor(position))

    demand = total_orders - orders_below
    exact_revenue = price.try_cast("decimal(24,12)") * demand.cast("decimal(13,0)")
    revenue = coalesce(exact_revenue.cast("double"), price * demand).alias("earnings")
    optimum = F.max(struct(revenue, exact_revenue, demand.alias("demand"), price))
    return (
        cumulative_df.join(totals_df, "product_id")
        .groupBy("product_id", total_orders)
        .agg(
            count("*").alias("price_points"),
            F.min(price).alias("min_price"),
            *(
                compute_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max(price).alias("max_price"),
            (F.sum(price * order_count) / total_orders).alias("avg_price"),
            optimum["amount"].alias("best_price"),
            optimum["demand"].alias("best_price_orders"),
            optimum["earnings"].alias("best_price_revenue"),
        )
    )
