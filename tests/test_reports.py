"""Tests for freshness checks, layer previews and the analysis report."""

import json
from collections import Counter

from orderloom.functions.clock import MINUTE, SECOND
from orderloom.plans import layouts, monitoring
from orderloom.plans.warehouse import Warehouse
from orderloom.queries import dashboards, feed, health, sales
from orderloom.sources.tables import materialize
from tests.support import (
    NOW,
    frame,
    make_raw_order,
    collect_as_dicts,
    rows,
    sample_dir,
    write_export,
)


def test_data_freshness_reports_fresh_lagging_empty_and_unreadable_tables(
    spark, tmp_path
):
    folder = write_export(
        tmp_path,
        order_feed=[make_raw_order(ingestion_time=NOW - 31 * MINUTE + SECOND)] * 2,
        order_changes=[{"processed_time": NOW - 31 * MINUTE}],
    )
    (tmp_path / "metric_readings.parquet").write_text("damaged for the test")
    report = {row[0]: row[1:] for row in rows(health.data_freshness(spark, folder))}

    assert report["order_feed"] == (
        2,
        NOW - 31 * MINUTE + SECOND,
        30,
        True,
        "Data is fresh",
    )
    assert report["order_changes"][2:] == (31, False, "Data is lagging by 31 minutes")
    assert report["run_log"] == (0, None, 0, True, "Data is fresh")
    for name in ("metric_readings", "missing_table"):
        assert report[name][:4] == (None, None, None, False)
        assert report[name][4].startswith("Table is unreadable")


def test_monitoring_report_tolerates_missing_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), feed.layout())
    materialize(
        frame(spark, [make_raw_order()], "order_feed"), warehouse.path(layouts.BRONZE)
    )
    report_df = monitoring.monitoring_report(warehouse, NOW)
    assert rows(report_df, "total_records", "is_fresh") == [
        (1, True),
        *[(None, False)] * 3,
    ]


def test_layer_preview_returns_subset_of_each_layer(spark, tmp_path):
    valid_orders = [make_raw_order(f"o{i % 3}", record_id=i) for i in range(8)]
    folder = write_export(
        tmp_path, order_feed=[*valid_orders, *[make_raw_order(None, record_id=9)] * 6]
    )
    preview_df = dashboards.layer_preview(spark, folder)
    layers = {
        "Bronze": (feed.bronze, 10),
        "Quarantine": (feed.quarantine, 5),
        "Silver Deduped": (feed.deduped, 3),
    }
    for name, (read_layer, expected_count) in layers.items():
        preview_rows = [row for row in rows(preview_df) if row[0] == name]
        layer_rows = rows(read_layer(spark, folder), *preview_df.columns[2:])
        assert sorted(row[1] for row in preview_rows) == list(
            range(1, expected_count + 1)
        )
        assert Counter(row[2:] for row in preview_rows) <= Counter(layer_rows)


def test_analysis_report_includes_all_sections_untruncated(spark):
    folder = sample_dir("sf0.001")
    report = rows(dashboards.table_analysis_report(spark, folder))
    row_counts = Counter(section for section, _ in report)
    assert len(row_counts) == 19
    assert (
        row_counts["daily_sales_trend"]
        == sales.daily_sales_trend(spark, folder).count()
    )
    assert (
        row_counts["hourly_report"] == sales.gold_hourly_metrics(spark, folder).count()
    )
    ranking = [
        json.loads(row)
        for section, row in report
        if section == "top_products_by_revenue"
    ]
    assert ranking == collect_as_dicts(sales.top_products_by_revenue(spark, folder))
