"""Tests for idempotent daily restatement, history export, strict loads, repairs and retention."""

from datetime import date

import pytest

from orderloom.functions.clock import DAY, SECOND
from orderloom.operators.validation import ORDER_RULES, quarantine_orders, silver_orders
from orderloom.plans import readmission, retention, upkeep
from orderloom.plans.layouts import AUDIT, DAILY_SALES, QUARANTINE, SILVER
from orderloom.plans.warehouse import Warehouse
from orderloom.queries import feed, validation
from orderloom.sources import storage
from orderloom.sources.tables import append_batch, materialize
from tests.support import (
    NOW,
    assert_same_rows,
    get_parquet_mtimes,
    frame,
    get_executed_plan,
    make_raw_order,
    rows,
    unreadable,
    values,
    write_export,
)


def test_restatement_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    def make_silver_df(*days):
        orders = [
            make_raw_order(order_timestamp=day and f"2025-06-0{day}") for day in days
        ]
        return silver_orders(frame(spark, orders, "order_feed"), NOW)

    warehouse = Warehouse(spark, str(tmp_path), feed.layout())
    upkeep.restate_daily_sales(warehouse, make_silver_df(1, 2, None), delivery=0)
    for expected_action in ("new", "restated"):
        with unreadable(tmp_path.glob("*/*=2025-06-01/*.parquet")):
            report_df = upkeep.restate_daily_sales(
                warehouse, make_silver_df(2, 3, None), delivery=1
            )
        assert set(rows(report_df, "order_date", "total_orders", "action")) == {
            (date(2025, 6, 1), 1, "kept"),
            (date(2025, 6, 2), 2, "restated"),
            (date(2025, 6, 3), 1, expected_action),
            (None, 2, "restated"),
        }
    assert len(get_parquet_mtimes(warehouse.path(DAILY_SALES))) == 4

    recent_df = warehouse.table(DAILY_SALES).filter("order_date >= '2025-06-03'")
    assert (
        ">= 2025-06-03" in get_executed_plan(recent_df).partition("PartitionFilters")[2]
    )


def test_audit_reports_and_repairs_view_discrepancies(spark, tmp_path):
    def make_customers_df(*records):
        return frame(spark, records, "user_id string, orders long")

    view_path = str(tmp_path / "view")
    findings_path = str(tmp_path / "findings")
    materialize(make_customers_df(("same", None), ("gone", 1), (None, 1)), view_path)
    current_df = make_customers_df(("same", None), ("new", 1), (None, 2))
    assert set(
        rows(upkeep.audit_view(current_df, view_path, ["user_id"], findings_path))
    ) == {
        ("gone", "ORPHANED", 1, None),
        ("new", "MISSING", None, 1),
        (None, "OUTDATED", 1, 2),
    }
    assert upkeep.audit_view(
        current_df, view_path, ["user_id"], findings_path
    ).isEmpty()


def test_history_export_upserts_by_snapshot_date(spark, tmp_path):
    def export_snapshots(*snapshots):
        history_df = frame(spark, snapshots, "snapshot_date date, bronze_rows long")
        return sorted(
            rows(upkeep.export_history(history_df, str(tmp_path / "history")))
        )

    dec_31 = date(2024, 12, 31)
    jan_1 = date(2025, 1, 1)
    jan_2 = date(2025, 1, 2)
    export_snapshots((dec_31, 1), (jan_1, 2), (jan_2, 3))
    assert export_snapshots((jan_2, 9)) == [(dec_31, 1), (jan_1, 2), (jan_2, 9)]


def test_strict_load_publishes_all_rows_or_none(spark, tmp_path):
    valid_order = make_raw_order("o1")
    invalid_order = make_raw_order("o2", amount=None)
    with pytest.raises(
        upkeep.RuleViolationError, match=r"1 of 2 rows .* valid_amount \(1 rows\)"
    ):
        upkeep.validate_and_publish(
            frame(spark, [valid_order, invalid_order], "order_feed"),
            ORDER_RULES,
            str(tmp_path),
        )
    assert not get_parquet_mtimes(tmp_path)
    published_df = upkeep.validate_and_publish(
        frame(spark, [valid_order], "order_feed"), ORDER_RULES, str(tmp_path)
    )
    assert values(published_df, "order_id") == ["o1"]


def test_repair_and_recovery_do_not_duplicate_silver_records(spark, tmp_path):
    amounts = {1: -5.0, 2: -6.0, 3: None, 4: 7.0}
    raw_orders = [
        make_raw_order(record_id=record_id, amount=amount)
        for record_id, amount in amounts.items()
    ]
    bronze_df = frame(spark, [*raw_orders, raw_orders[0]], "order_feed")
    keep_columns = ["record_id"]
    warehouse = Warehouse(spark, str(tmp_path), feed.layout())
    materialize(silver_orders(bronze_df, keep=keep_columns), warehouse.path(SILVER))
    materialize(
        quarantine_orders(bronze_df, complete=True, keep=keep_columns),
        warehouse.path(QUARANTINE),
    )

    fix_rows = [(1, 1, None, None, 5.0, NOW), (2, 3, None, "u2", None, NOW)]
    fixes_df = frame(spark, fix_rows, "quarantine_fixes")
    for _ in range(2):
        outcomes_df = readmission.repair_quarantined(warehouse, fixes_df).sort(
            "record_id"
        )
        readmission.recover_quarantined(warehouse)
    assert values(outcomes_df, "outcome") == ["REINJECTED", "NO_FIX", "STILL_INVALID"]
    assert values(warehouse.table(SILVER).sort("record_id"), "amount") == [
        5.0,
        -6.0,
        7.0,
    ]
    assert values(readmission.get_unresolved_records(warehouse), "record_id") == [3]


def test_silver_includes_repaired_orders(spark, tmp_path, monkeypatch):
    raw_orders = [make_raw_order("o1"), make_raw_order("o2", record_id=2, user_id=None)]
    fix = (1, 2, None, "u2", None, NOW)
    export_dir = write_export(tmp_path, order_feed=raw_orders, quarantine_fixes=[fix])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), feed.layout())
    monkeypatch.setattr(validation, "scratch_folder", lambda *_: warehouse.folder)
    validation.repair_quarantined(spark, export_dir)
    assert sorted(rows(warehouse.silver(), "order_id", "user_id", "is_recovered")) == [
        ("o1", "u1", False),
        ("o2", "u2", True),
    ]


RETENTION_CUTOFF = NOW - 45 * DAY
TIMESTAMP_ROWS = [
    (RETENTION_CUTOFF - 100 * DAY,),
    (RETENTION_CUTOFF - SECOND,),
    (RETENTION_CUTOFF,),
    (NOW,),
    (None,),
]


@pytest.fixture
def audited(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), feed.layout())
    audit_df = frame(spark, TIMESTAMP_ROWS, "processed_time timestamp")
    storage.create_owned_folder_if_absent(spark, warehouse.path(AUDIT))
    append_batch(audit_df, warehouse.path(AUDIT), "processed_time", 0)
    return warehouse


def test_purge_deletes_expired_rows_from_storage(spark, audited):
    assert retention.purge(audited, AUDIT, 45 * DAY, NOW) == 2
    assert retention.purge(audited, AUDIT, 45 * DAY, NOW) == 0
    for df in (
        spark.read.parquet(*get_parquet_mtimes(audited.folder)),
        audited.table(AUDIT),
    ):
        assert_same_rows(rows(df), TIMESTAMP_ROWS[2:])


def test_purge_marks_previous_run_files_obsolete_without_deleting_them(
    audited, as_new_run
):
    as_new_run()
    assert retention.purge(audited, AUDIT, 45 * DAY, NOW) == 2
    assert_same_rows(rows(audited.table(AUDIT)), TIMESTAMP_ROWS[2:])
    (obsolete_dir,) = audited.obsolete_folders()
    assert len(get_parquet_mtimes(obsolete_dir)) == 2
