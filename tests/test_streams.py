"""Tests for append-mode streams and event-time windows across restarts."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from orderloom.functions.clock import DAY, MINUTE, SECOND
from orderloom.operators.ingestion import filter_recent_rows
from orderloom.queries import feed, sales
from orderloom.session import CLUSTER_DEFAULTS
from orderloom.sources.tables import read_table
from orderloom.streaming.appends import append_table, catch_up, consume
from orderloom.streaming.windows import gold_realtime_metrics
from tests.support import (
    NOW,
    write_stream_file,
    get_executed_plan,
    collect_as_dicts,
    rows,
    sample_dir,
    values,
)

SILVER = """
    user_id string, product_id string, amount double, order_timestamp timestamp,
    ingestion_time timestamp, file_modified_time timestamp"""
EVENTS_SCHEMA = "id long, time timestamp"


def read_parquet_stream(spark, folder, schema):
    return spark.readStream.schema(schema).parquet(str(folder))


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_DEFAULTS], ids=["on heap", "off heap"]
)
@pytest.mark.parametrize("exact", [False, True], ids=["estimated", "exact"])
def test_windows_emit_once_and_restore_state_on_restart(
    spark, configure, tmp_path, exact, settings
):
    for key, value in settings.items():
        configure(key, value)

    def process_orders(*orders):
        records = [
            (
                user_id,
                product_id,
                0.1,
                minute and NOW + minute * MINUTE,
                NOW,
                NOW - delay * MINUTE,
            )
            for minute, user_id, product_id, delay in orders
        ]
        write_stream_file(tmp_path / "in", records, SILVER)
        windows_df = gold_realtime_metrics(
            read_parquet_stream(spark, tmp_path / "in", SILVER), exact=exact
        )
        output_df = catch_up(windows_df, str(tmp_path / "windows"))
        return sorted(rows(output_df.drop("window_end", "avg_order_value")))

    first_window = (NOW, 3, 0.3, 2, 1, 1)
    initial_orders = [
        (1, "a", "p", 10),
        (2, "", None, 11),
        (4, "a", "p", 0),
        (None, "a", "p", 0),
    ]
    assert process_orders(*initial_orders, (5, "a", "p", 0), (15, "a", "p", 0)) == [
        first_window
    ]
    assert process_orders(
        (3, "too late", "p", 0), (9, "b", "", 0), (20, "a", "p", 0)
    ) == [
        first_window,
        (NOW + 5 * MINUTE, 2, 0.2, 2, 2, 0),
    ]


def test_approximate_window_metrics_match_exact_values_within_tolerance(spark):
    silver_rows = collect_as_dicts(
        feed.silver(spark, sample_dir("sf0.01")).dropna(subset="order_timestamp")
    )
    watermark = max(order["order_timestamp"] for order in silver_rows) - 10 * MINUTE
    closed_windows = defaultdict(list)
    for order in silver_rows:
        window_start = order["order_timestamp"] - (order["order_timestamp"] - NOW) % (
            5 * MINUTE
        )
        if window_start + 5 * MINUTE <= watermark:
            closed_windows[window_start].append(order)

    windows = collect_as_dicts(sales.gold_realtime_metrics(spark, sample_dir("sf0.01")))
    assert sorted(window["window_start"] for window in windows) == sorted(
        closed_windows
    )
    for window in windows:
        orders = closed_windows[window["window_start"]]
        assert window["orders_in_window"] == len(orders)
        assert window["revenue_in_window"] == pytest.approx(
            sum(o["amount"] for o in orders)
        )
        for metric, column in (
            ("active_users", "user_id"),
            ("products_sold", "product_id"),
        ):
            distinct_ids = {order[column] for order in orders} - {None}
            assert window[metric] == pytest.approx(len(distinct_ids), rel=0.05)


def test_consumers_track_offsets_independently(spark, tmp_path):
    def run_consumer(name):
        events_df = read_parquet_stream(spark, tmp_path / "in", EVENTS_SCHEMA)
        return consume(
            events_df, lambda df: df.filter(col("id") > 1), str(tmp_path / name)
        )

    write_stream_file(tmp_path / "in", [(1, NOW), (2, NOW)], EVENTS_SCHEMA)
    assert run_consumer("prompt") == (2, 1)
    write_stream_file(tmp_path / "in", [(3, NOW)], EVENTS_SCHEMA)
    assert run_consumer("prompt") == (1, 1)
    assert run_consumer("stalled") == (3, 2)
    assert run_consumer("prompt") == (0, 0)


def test_trailing_window_prunes_old_load_date_partitions(spark, configure, tmp_path):
    configure("spark.sql.maxMetadataStringLength", "1000")
    write_stream_file(
        tmp_path / "in", [(days, NOW - days * DAY) for days in range(3)], EVENTS_SCHEMA
    )
    target = str(tmp_path / "table")
    events_df = read_parquet_stream(spark, tmp_path / "in", EVENTS_SCHEMA)
    append_table(events_df, target, dated_by="time").awaitTermination()

    recent_df = read_table(spark, target, since=NOW - DAY + SECOND)
    assert recent_df.columns == ["id", "time"]
    assert sorted(values(recent_df, "id")) == [0, 1]
    scan_filters = get_executed_plan(
        filter_recent_rows(recent_df, "time", MINUTE, NOW)
    ).partition("PartitionFilters")[2]
    assert ">= 2025-06-29" in scan_filters
    assert "GreaterThanOrEqual(time," in scan_filters


def test_consumer_counts_rows_beyond_recent_progress_limit(spark, configure, tmp_path):
    configure("spark.sql.streaming.numRecentProgressUpdates", "5")
    for event_id in range(12):
        write_stream_file(tmp_path / "in", [(event_id, NOW)], EVENTS_SCHEMA)
    events = spark.readStream.schema(EVENTS_SCHEMA).option("maxFilesPerTrigger", 1)
    events = events.parquet(str(tmp_path / "in"))
    assert consume(
        events, lambda df: df.filter("id % 2 = 0"), str(tmp_path / "even")
    ) == (12, 6)
