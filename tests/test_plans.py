"""Tests for report query plans: scan counts, aggregation strategy and predicate pushdown."""

import pytest

from orderloom.operators import layers, sales
from orderloom.plans import dashboards
from orderloom.queries import feed
from orderloom.queries.dashboards import layer_preview
from orderloom.queries.sales import latest_late_pct
from tests.support import (
    NOW,
    assert_same_rows,
    frame,
    get_executed_plan,
    rows,
    sample_dir,
    count_table_scans,
)


@pytest.fixture
def folder(configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    return sample_dir("sf0.001")


def test_daily_sales_use_single_scan(spark, folder):
    assert (
        count_table_scans(sales.gold_daily_user_sales(feed.silver(spark, folder))) == 1
    )


def test_daily_sales_collect_unknown_statuses_without_sort_based_aggregation(spark):
    records = [
        ("u1", "p1", "pending"),
        ("u1", "p1", "held"),
        ("u1", "p2", "held"),
        ("u1", None, None),
    ]
    orders_df = frame(
        spark,
        [(*order, 1.5, NOW, NOW) for order in [*records, (None, "p1", "")]],
        "user_id string, product_id string, status string, amount double, "
        "order_timestamp timestamp, processed_time timestamp",
    )
    daily_df = sales.gold_daily_user_sales(orders_df)
    assert "ObjectHashAggregate" not in get_executed_plan(
        daily_df
    ) and "SortAggregate" not in get_executed_plan(daily_df)
    assert_same_rows(
        rows(
            daily_df,
            "user_id",
            "total_orders",
            "total_sales",
            "unique_products",
            "order_statuses",
        ),
        [("u1", 4, 6.0, 2, ["held", "held", "pending"]), (None, 1, 1.5, 1, [""])],
    )


@pytest.mark.parametrize(
    "shown", [dashboards.OPERATIONS_LAYERS, dashboards.SCORECARD_LAYERS]
)
def test_single_bronze_scan_computes_metrics_for_all_layers(spark, folder, shown):
    args = feed.tables(spark, folder), shown.values(), NOW
    metrics_df = dashboards.figures_from_bronze(*args)
    assert count_table_scans(metrics_df) == 1
    expected_df = dashboards.stored_figures(*args)
    assert_same_rows(
        rows(metrics_df.drop("recent_rows")), rows(expected_df.drop("recent_rows"))
    )


def test_dashboard_history_scans_each_layer_once(spark, folder):
    source_dfs = (
        read_layer(spark, folder)
        for read_layer in (feed.bronze, feed.quarantine, feed.silver)
    )
    assert count_table_scans(layers.dashboard_history(*source_dfs)) == 3


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (latest_late_pct, "GreaterThanOrEqual(processed_time,"),
        (layer_preview, "In(order_id,"),
    ],
)
def test_filters_are_pushed_down_before_deduplication(spark, folder, query, condition):
    assert condition in get_executed_plan(query(spark, folder))
