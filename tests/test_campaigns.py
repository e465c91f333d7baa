"""Tests for marketing and pricing reports, using hand-computed expected rows."""

from datetime import date

from orderloom.functions.clock import DAY, SECOND
from orderloom.operators.customers import reengagement_list
from orderloom.operators.prices import price_analysis
from orderloom.operators.sales import slow_moving_products
from orderloom.operators.snapshots import order_book_history
from tests.support import NOW, assert_same_rows, frame, rows
from tests.test_upserts import make_change


def orders(spark, *order_rows):
    schema = (
        "user_id string, product_id string, amount double, order_timestamp timestamp"
    )
    return frame(
        spark,
        [(*row, NOW) for row in order_rows],
        f"{schema}, processed_time timestamp",
    )


def test_lapsed_customers_are_ranked_within_their_status(spark):
    at_risk_ts = NOW - 90 * DAY
    inactive_ts = NOW - 90 * DAY - SECOND
    orders_df = orders(
        spark,
        ("active", "p1", 900.0, NOW - 30 * DAY),
        ("undated", "p1", 900.0, None),
        ("b", "p2", 249.9, at_risk_ts),
        ("b", "p1", 0.1, None),
        ("a", None, 250.0, at_risk_ts),
        ("c", "p1", 1.0, inactive_ts),
        *[("c", "p9", 600.0, inactive_ts)] * 2,
    )
    assert sorted(rows(reengagement_list(orders_df, NOW))) == [
        ("a", "At Risk", 1, at_risk_ts, 1, 250.0, "SILVER", None),
        ("b", "At Risk", 2, at_risk_ts, 2, 250.0, "SILVER", "p1"),
        ("c", "Inactive", 1, inactive_ts, 3, 1201.0, "PLATINUM", "p9"),
    ]


def test_best_price_uses_decimal_comparison_and_breaks_ties_by_lowest_price(spark):
    prices = {
        "tie": [0.7, 0.8, 2.1],
        "dear": [1.0, 1.0, 9.0, 10.0],
        "once": [5.0],
        None: [3.0],
    }
    orders_df = orders(
        spark,
        *(
            ("u", product, price, NOW)
            for product in prices
            for price in prices[product]
        ),
    )
    expected = [
        ("tie", 3, 3, 0.7, 0.75, 0.8, 1.45, 2.1, 1.2, 0.7, 3, 2.1),
        ("dear", 4, 3, 1.0, 1.0, 5.0, 9.25, 10.0, 5.25, 9.0, 2, 18.0),
        ("once", 1, 1, 5.0, 5.0, 5.0, 5.0, 5.0, 5.0, 5.0, 1, 5.0),
    ]
    assert_same_rows(rows(price_analysis(orders_df)), expected)


def test_slow_moving_products_ignores_orders_after_as_of_date(spark):
    orders_df = orders(
        spark, *(("u", "p1", 1.0, NOW + days * DAY) for days in (-50, -40, 0, 1, 2))
    )
    assert rows(slow_moving_products(orders_df, NOW)) == [("p1", 2, 1, NOW)]


def test_order_book_fills_date_gaps_and_ignores_superseded_changes(spark):
    minutes_per_day = 24 * 60
    changes = [
        make_change(0, 0, status="pending"),
        make_change(3, 2 * minutes_per_day, status="completed", amount=None),
        make_change(6, minutes_per_day, status="overtaken"),
        make_change(9, 3 * minutes_per_day, operation="DELETE"),
    ]
    assert sorted(
        rows(order_book_history(frame(spark, changes * 2, "order_changes")))
    ) == [
        (date(2025, 6, 30), "pending", 1, 10.0),
        (date(2025, 7, 1), "pending", 1, 10.0),
        (date(2025, 7, 2), "completed", 1, 0.0),
    ]
