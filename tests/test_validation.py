"""Edge-case tests for data quality rules, quarantine, deduplication and late-arriving data."""

import pytest
from pyspark.errors import PySparkException

from orderloom.functions.clock import HOUR, MINUTE, SECOND
from orderloom.operators import dedup, lateness, sales
from orderloom.operators.expectations import expect_or_fail, rule_report
from orderloom.operators.validation import ORDER_RULES, quarantine_orders, silver_orders
from orderloom.queries import feed
from tests.support import (
    NOW,
    frame,
    get_executed_plan,
    make_raw_order,
    rows,
    sample_dir,
    values,
)


@pytest.fixture
def bronze(spark):
    orders = [
        make_raw_order("valid", user_id="", order_timestamp="never"),
        make_raw_order("no user", user_id=None, amount=-5.0),
        make_raw_order(None, amount=0.0),
        make_raw_order(None),
        make_raw_order("no amount", amount=None),
        make_raw_order("refund", amount=-5.0),
    ]
    return frame(spark, orders, "order_feed")


def test_silver_keeps_rows_with_empty_ids_and_unparseable_timestamps(bronze):
    assert rows(silver_orders(bronze, NOW), "order_id", "order_timestamp") == [
        ("valid", None)
    ]


def test_quarantine_records_first_failure_reason(bronze):
    reasons = values(quarantine_orders(bronze), "quarantine_reason")
    assert reasons == [
        "NULL_USER_ID",
        "INVALID_AMOUNT",
        "NULL_ORDER_ID",
        "INVALID_AMOUNT",
    ]


def test_complete_quarantine_and_silver_counts_reconcile_with_bronze(bronze):
    quarantined_df = quarantine_orders(bronze, complete=True)
    assert quarantined_df.count() + silver_orders(bronze).count() == bronze.count()
    assert ("no amount", "UNKNOWN") in rows(
        quarantined_df, "order_id", "quarantine_reason"
    )


def test_relaxed_rule_moves_rows_from_quarantine_to_silver(bronze):
    rules = {**ORDER_RULES, "valid_amount": "amount <> 0"}
    assert "refund" in values(silver_orders(bronze, rules=rules), "order_id")
    assert "refund" not in values(quarantine_orders(bronze, rules=rules), "order_id")


def test_rule_report_counts_each_rule_independently(bronze):
    assert rows(rule_report(bronze, ORDER_RULES)) == [
        ("valid_user_id", 5, 1),
        ("valid_amount", 2, 4),
        ("valid_order_id", 4, 2),
        ("all_rules", 1, 5),
    ]


def test_strict_rule_fails_even_if_its_column_is_not_selected(bronze):
    checked_df = expect_or_fail(bronze.filter("amount IS NULL"), ORDER_RULES)
    with pytest.raises(PySparkException, match="valid_amount"):
        checked_df.select("status").collect()


def test_file_is_late_after_more_than_one_hour(spark):
    modified_times = [NOW - HOUR, NOW - HOUR - SECOND, None]
    orders_df = frame(
        spark,
        [make_raw_order(file_modified_time=mtime) for mtime in modified_times],
        "order_feed",
    )
    assert values(lateness.flag_late_file(orders_df), "is_late_data") == [
        False,
        True,
        False,
    ]


def test_order_is_late_when_at_least_25_hours_old(spark):
    timestamp_rows = [(NOW - 25 * HOUR + MINUTE,), (NOW - 25 * HOUR,), (None,)]
    flagged_df = lateness.flag_late_event(
        frame(spark, timestamp_rows, "order_timestamp timestamp"), NOW
    )
    assert rows(flagged_df, "age_hours", "is_late_data") == [
        (24, False),
        (25, True),
        (None, False),
    ]


def test_deduplication_tie_breaking_is_independent_of_row_order(spark):
    versions = [
        make_raw_order(amount=amount, status=s)
        for amount in (1.0, 2.0)
        for s in ("a", "b")
    ]
    for input_rows in (versions, versions[::-1]):
        silver_df = silver_orders(frame(spark, input_rows, "order_feed"), NOW)
        assert rows(dedup.silver_orders_deduped(silver_df), "amount", "status") == [
            (2.0, "a")
        ]


def test_daily_sales_list_known_and_unknown_statuses_in_sorted_order(spark):
    statuses = [
        "refunded",
        "on hold",
        None,
        "completed",
        "Pending",
        "completed",
        "on hold",
    ]
    orders = [
        make_raw_order(status=s, user_id=None, order_timestamp=None) for s in statuses
    ]
    daily_df = sales.gold_daily_user_sales(
        silver_orders(frame(spark, orders, "order_feed"), rules={})
    )
    assert rows(daily_df, "total_orders", "order_statuses") == [
        (7, sorted(filter(None, statuses)))
    ]


def test_deduplication_applies_window_group_limit_before_shuffle(spark):
    plan = get_executed_plan(feed.deduped(spark, sample_dir("sf0.001")))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]
