"""Tests for the medallion pipeline: layouts, restarts, full refreshes and continuous mode."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.functions.clock import DAY, HOUR
from orderloom.operators.expectations import rule_totals
from orderloom.plans import layouts
from orderloom.plans.config import LoadConfig
from orderloom.plans.monitoring import control_totals, file_totals, view_lag
from orderloom.plans.readmission import (
    FIXES_SCHEMA,
    recover_quarantined,
    repair_quarantined,
    get_unresolved_records,
)
from orderloom.sources import tables
from orderloom.streaming.ingest import load_bronze
from tests.support import (
    NOW,
    get_parquet_mtimes,
    frame,
    write_landing_file,
    order,
    rows,
    values,
)

FIRST_FILE_ORDERS = [
    order("o1", amount=10.0),
    order("o1", amount=30.0),
    order(
        "o2",
        user_id="u2",
        product_id=None,
        amount=5.0,
        order_timestamp="2025-06-30 13:00:00",
    ),
    order("o3", user_id=None, amount=1.0),
    order("o4", amount=-2.0),
    order("o5", amount="free"),
    "",
    # Deliberately truncated JSON record.
    '{"order_id": "o6", "amo',
]


def totals(warehouse):
    return {
        name: (count, amount) for name, count, amount in rows(control_totals(warehouse))
    }


@pytest.mark.parametrize("layout", layouts.LAYOUTS)
def test_creates_empty_tables_without_input_files(new_load, layout):
    assert set(totals(new_load(layout=layout).run()).values()) == {(0, None)}


def delete_commit_files(folder, *patterns):
    """Delete commit files to simulate a stream crashing just before committing a batch."""
    for pattern in patterns:
        for commit_file in Path(folder).glob(f"{pattern}/*"):
            commit_file.unlink()


def test_uncommitted_bronze_rows_are_not_duplicated(spark, new_load, landing):
    write_landing_file(landing, "1.json", FIRST_FILE_ORDERS)
    bronze_path = new_load().warehouse().path(layouts.BRONZE)
    load_bronze(spark, str(landing), bronze_path, NOW).awaitTermination()
    delete_commit_files(bronze_path, "_spark_metadata", "_checkpoint/commits")
    assert rows(file_totals(new_load().run())) == [("1.json", NOW, 7, 3, 3, 3, 0)]


def test_rows_are_processed_exactly_once_after_all_streams_crash_mid_batch(
    new_load, landing
):
    write_landing_file(landing, "1.json", FIRST_FILE_ORDERS)
    folder = new_load(clock=NOW - DAY).run().folder
    delete_commit_files(folder, "*/_checkpoint/commits", "_progress/*/commits")

    write_landing_file(landing, "2.json", [order("o7")])
    assert sorted(rows(file_totals(new_load().run()))) == [
        ("1.json", NOW - DAY, 7, 3, 3, 3, 0),
        ("2.json", NOW, 1, 1, 1, 0, 0),
    ]
    warehouse = new_load().warehouse()
    assert set(values(view_lag(warehouse), "rows_behind")) == {0}
    assert sorted(
        rows(rule_totals(warehouse.quality_log().read(), "validated_at"))
    ) == [
        (NOW - DAY, "all_rules", 3, 4),
        (NOW - DAY, "valid_amount", 4, 3),
        (NOW - DAY, "valid_order_id", 6, 1),
        (NOW - DAY, "valid_user_id", 5, 2),
        (NOW, "all_rules", 1, 0),
        (NOW, "valid_amount", 1, 0),
        (NOW, "valid_order_id", 1, 0),
        (NOW, "valid_user_id", 1, 0),
    ]


def test_daily_summaries_recompute_only_dates_with_new_rows(new_load, landing):
    for i, clock in enumerate([NOW - DAY, NOW - HOUR]):
        write_landing_file(landing, f"{i}.json", FIRST_FILE_ORDERS)
        warehouse = new_load(clock=clock).run()
    for table in (layouts.BRONZE, layouts.QUARANTINE, layouts.AUDIT):
        for path in Path(warehouse.path(table)).glob("*=2025-06-29/*.parquet"):
            path.write_bytes(b"made unreadable for the test")

    write_landing_file(
        landing, "2.json", [order("o7", user_id="u3"), order("o8", amount=0)]
    )
    new_load().run()
    yesterday = date(2025, 6, 29)
    today = date(2025, 6, 30)
    assert sorted(rows(warehouse.table(layouts.AUDIT_SUMMARY))) == [
        (yesterday, "INSERT", 3, 2, 45.0),
        (today, "INSERT", 4, 3, 55.0),
    ]
    ingested = sorted(
        row[:3] for row in rows(warehouse.table(layouts.INGESTION_SUMMARY))
    )
    assert ingested == [(yesterday, 18, 7), (today, 17, 7), (today, 18, 2)]
    assert (
        sum(values(warehouse.table(layouts.QUARANTINE_SUMMARY), "quarantine_count"))
        == 7
    )


def test_failed_view_refresh_is_retried_on_next_run(new_load, landing, monkeypatch):
    write_landing_file(landing, "1.json", [order("o1")])
    load = new_load(layout="strict")
    load.run()
    write_landing_file(landing, "2.json", [order("o2")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(tables, "materialize", lambda *_: 1 / 0)
        load.run()
    assert values(load.warehouse().table(layouts.PRODUCTS), "total_orders") == [1]
    assert (layouts.PRODUCTS, 2, 1, 1) in rows(view_lag(load.warehouse()))
    assert values(load.run().table(layouts.PRODUCTS), "total_orders") == [2]
    assert values(view_lag(load.warehouse()), "rows_behind") == [0, 0]


def test_full_refresh_resets_ingestion_time_and_incremental_runs_resume(
    new_load, landing
):
    write_landing_file(landing, "1.json", [order("o1")], modified=NOW - DAY)
    new_load(clock=NOW - DAY).run()
    new_load().full_refresh()
    write_landing_file(landing, "2.json", [order("o2")])
    assert sorted(rows(file_totals(new_load(clock=NOW + HOUR).run()))) == [
        ("1.json", NOW, 1, 1, 1, 0, 1),
        ("2.json", NOW + HOUR, 1, 1, 1, 0, 0),
    ]


def test_full_refresh_deletes_current_run_tables_and_archives_previous_run_tables(
    new_load, landing, as_new_run
):
    write_landing_file(landing, "1.json", [order("o1")])
    load = new_load(layout="strict")
    old_mtimes = get_parquet_mtimes(load.run().folder)
    unmanaged_file = Path(load.config.target, "reports", "mine.txt")
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("not the library's")
    warehouse = load.full_refresh()
    new_mtimes = get_parquet_mtimes(warehouse.folder)
    assert (
        len(new_mtimes) == len(old_mtimes) and not old_mtimes.keys() & new_mtimes.keys()
    )
    assert warehouse.obsolete_folders() == []

    as_new_run()
    (obsolete_folder,) = load.full_refresh().obsolete_folders()
    assert len(get_parquet_mtimes(obsolete_folder)) == len(new_mtimes)
    assert unmanaged_file.exists() and (landing / "1.json").exists()


def test_reprocess_revalidates_bronze_history_after_rule_change(new_load, landing):
    write_landing_file(
        landing,
        "1.json",
        [order("o1"), order("refund", amount=-4.0), order(None, amount=1.0)],
    )
    warehouse = new_load().run()
    for reason in ("INVALID_AMOUNT", "NULL_ORDER_ID"):
        recover_quarantined(warehouse, reason)
    bronze_mtimes = get_parquet_mtimes(warehouse.path(layouts.BRONZE))
    (landing / "1.json").unlink()

    relaxed_load = new_load(rules={"valid_amount": "amount <> 0"})
    table_totals = totals(relaxed_load.reprocess())
    assert (table_totals[layouts.SILVER], table_totals[layouts.USERS]) == (
        (3, 7.0),
        (1, 7.0),
    )
    assert table_totals[layouts.QUARANTINE] == (1, 1.0)
    assert get_parquet_mtimes(warehouse.path(layouts.BRONZE)) == bronze_mtimes
    warehouse_mtimes = get_parquet_mtimes(warehouse.folder)
    assert get_parquet_mtimes(relaxed_load.reprocess().folder) == warehouse_mtimes


def test_purge_deletes_expired_rows_and_load_resumes(new_load, landing):
    write_landing_file(landing, "1.json", FIRST_FILE_ORDERS)
    new_load(clock=NOW - 100 * DAY).run()
    load = new_load(retention_days={layouts.AUDIT: 100})
    assert load.purge() == {layouts.QUARANTINE: 3, layouts.AUDIT: 0}
    assert not get_parquet_mtimes(load.warehouse().path(layouts.QUARANTINE))
    write_landing_file(landing, "2.json", [order("o7", amount=0)])
    assert values(load.run().table(layouts.QUARANTINE), "order_id") == ["o7"]


def test_schema_evolution_adds_columns_while_load_is_running(spark, new_load, landing):
    load = new_load(layout="strict", schema_mode="evolve", interval="200 milliseconds")
    records = [
        order("o1"),
        order("o2", note="lower", Status="shipped"),
        order("o3", Note=[1]),
    ]
    with load.start() as running_load:
        for i, record in enumerate(records):
            write_landing_file(landing, f"{i}.json", [record])
            running_load.wait_until_caught_up()
            running_load.check()
    assert not spark.streams.active

    write_landing_file(landing, "3.json", [order("o4", Note="upper")])
    warehouse = load.run()
    bronze_df = warehouse.table(layouts.BRONZE).sort("order_id")
    assert rows(bronze_df, "status", "Status_2", "note", "Note_2", "_rescued_data") == [
        ("completed", None, None, None, None),
        ("completed", "shipped", "lower", None, None),
        ("completed", None, None, "[1]", None),
        ("completed", None, None, "upper", None),
    ]
    assert totals(warehouse)[layouts.SILVER] == (4, 40.0)


def test_continuous_load_ingests_files_on_arrival(spark, new_load, landing):
    load = new_load(clock=None, mode="continuous", interval="200 milliseconds")
    with load.start() as running_load:
        for i in (1, 2):
            write_landing_file(landing, f"{i}.json", [order(f"o{i}")])
            running_load.wait_until_caught_up()
            assert values(
                running_load.warehouse.table(layouts.USERS), "lifetime_orders"
            ) == [i]
    assert not spark.streams.active

    write_landing_file(landing, "3.json", [order("o3")])
    assert values(load.run().table(layouts.USERS), "lifetime_orders") == [3]


def test_strict_layout_rejects_invalid_records(new_load, landing):
    write_landing_file(
        landing,
        "1.json",
        [order("o1", user_id=7), order("o2", coupon=None), *FIRST_FILE_ORDERS[3:]],
    )
    products_df = new_load(layout="strict").run().table(layouts.PRODUCTS)
    assert rows(products_df) == [("p1", 1, 10.0, 10.0, 1, NOW)]


def test_upsert_layout_keeps_latest_version_by_order_timestamp(new_load, landing):
    old_timestamp = "2025-06-01 00:00:00"
    write_landing_file(
        landing,
        "1.json",
        [order("o1"), order("o2", order_timestamp=old_timestamp)],
        NOW - HOUR,
    )
    new_load(layout="upsert").run()
    updates = [
        order("o1", amount=99.0),
        order("o1", order_timestamp=old_timestamp),
        order("o2", amount=2e3),
    ]
    write_landing_file(landing, "2.json", [*updates, order("o3", order_timestamp=None)])
    warehouse = new_load(layout="upsert").run()
    metric_columns = ("lifetime_orders", "lifetime_value", "customer_tier")
    assert rows(warehouse.table(layouts.USERS), *metric_columns) == [
        (2, 2010.0, "SILVER")
    ]
    assert sum(values(warehouse.table(layouts.SILVER), "is_late_data")) == 2


def test_violation_in_fail_mode_blocks_load_until_rule_is_relaxed(new_load, landing):
    write_landing_file(landing, "1.json", [order("o1"), order("refund", amount=-4.0)])
    strict_load = new_load(layout="strict", on_violation="fail")
    with pytest.raises(StreamingQueryException, match="valid_amount"):
        strict_load.run()
    assert strict_load.warehouse().table(layouts.SILVER).isEmpty()

    relaxed_load = new_load(
        layout="strict", on_violation="fail", rules={"valid_amount": "amount <> 0"}
    )
    assert totals(relaxed_load.run())[layouts.SILVER] == (2, 6.0)


def test_evolved_columns_do_not_propagate_past_bronze(new_load, landing):
    load = new_load(layout="strict", schema_mode="evolve")
    write_landing_file(landing, "1.json", [order("o1")])
    silver_columns = load.run().table(layouts.SILVER).columns
    write_landing_file(landing, "2.json", [order("o2", channel="web")])
    warehouse = load.run()
    assert values(warehouse.table(layouts.BRONZE).sort("order_id"), "channel") == [
        None,
        "web",
    ]
    assert warehouse.table(layouts.SILVER).columns == silver_columns
    assert totals(warehouse)[layouts.PRODUCTS] == (1, 20.0)


@pytest.mark.parametrize(("layout", "revenue"), [("standard", 2.0), ("upsert", 6.0)])
def test_recovered_orders_reach_audit_and_gold_exactly_once(
    new_load, landing, layout, revenue
):
    write_landing_file(
        landing,
        "1.json",
        [order("o1"), *[order("refund", amount=-4.0)] * 2, order(None)],
    )
    load = new_load(layout=layout)
    warehouse = load.run()
    for _ in range(2):
        recover_quarantined(warehouse)
    table_totals = totals(load.run())
    assert table_totals[layouts.SILVER] == table_totals[layouts.AUDIT] == (3, 2.0)
    assert table_totals[layouts.USERS] == (1, revenue)


def test_quarantine_fix_matches_record_id_after_full_refresh(spark, new_load, landing):
    write_landing_file(
        landing, "1.json", [order("o1", amount=None), order("o2", user_id=None)]
    )
    unresolved_df = get_unresolved_records(
        new_load(NOW - DAY, complete_quarantine=True).run()
    )
    fix = {
        "record_id": dict(rows(unresolved_df, "order_id", "record_id"))["o1"],
        "amount": 8.0,
    }

    warehouse = new_load(complete_quarantine=True).full_refresh()
    repair_quarantined(warehouse, frame(spark, [fix], FIXES_SCHEMA))
    assert rows(warehouse.table(layouts.SILVER), "order_id", "amount") == [("o1", 8.0)]
    assert values(get_unresolved_records(warehouse), "order_id") == ["o2"]


@pytest.mark.parametrize(
    "settings",
    [
        {"layout": "gold"},
        {"on_violation": "ignore"},
        {"retention_days": {"silver_orders": 30}},
        {"target": "/orders/tables"},
    ],
)
def test_load_config_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        LoadConfig(**{"landing": "/orders", "target": "/orders-tables", **settings})
