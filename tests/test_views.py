"""Test gold tables refreshed incrementally by date partition against a full recomputation."""

import random
import shutil
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.functions.clock import DAY, HOUR
from orderloom.operators.dedup import silver_orders_deduped
from orderloom.operators.sales import DAILY_INPUT_COLUMNS
from orderloom.plans import layouts, views
from orderloom.plans.flows import Flows
from orderloom.plans.warehouse import Warehouse
from orderloom.streaming.ingest import load_bronze
from tests.support import (
    NOW,
    assert_same_rows,
    get_parquet_mtimes,
    write_landing_file,
    order,
    rows,
    unreadable,
    values,
)

GOLD = (layouts.DAILY_SALES, layouts.PRODUCTS, layouts.USERS, layouts.HOURLY)


def assert_gold_is_current(warehouse):
    for view in map(warehouse.layout.find, GOLD):
        stored_df = warehouse.table(view.name)
        expected_df = view.build(warehouse.table(view.source))
        assert stored_df.dtypes == expected_df.dtypes
        new_session_df = warehouse.spark.newSession().read.parquet(
            warehouse.path(view.name)
        )
        assert_same_rows(rows(new_session_df, *expected_df.columns), rows(expected_df))


def generate_random_orders(rng, count):
    """Return random orders whose IDs often repeat with a different user, product or date."""
    return [
        order(
            f"o{rng.randrange(25)}",
            user_id=rng.choice(["hot", "hot", "", f"u{rng.randrange(30)}"]),
            product_id=rng.choice([None, "p1", f"p{rng.randrange(30)}"]),
            amount=rng.choice([0.1, 0.2, 249.7, 6000.0]),
            status=rng.choice([None, "pending", "on hold"]),
            order_timestamp=rng.choice(
                [None, *(f"2025-06-{day}" for day in range(10, 20))]
            ),
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("layout", ["standard", "upsert"])
def test_incremental_refresh_matches_full_rebuild(
    new_load, landing, as_new_run, layout
):
    rng = random.Random(2)
    for run_index, count in enumerate([40, 3, 12, 6]):
        as_new_run()
        write_landing_file(
            landing, f"{run_index}.json", generate_random_orders(rng, count)
        )
        load = new_load(clock=NOW + run_index * 35 * DAY, layout=layout)
        warehouse = load.run()
        assert_gold_is_current(warehouse)

    obsolete_dirs = warehouse.obsolete_folders()
    assert obsolete_dirs
    for obsolete_dir in obsolete_dirs:
        shutil.rmtree(obsolete_dir)
    assert_gold_is_current(warehouse)


def test_copy_partitioned_by_order_date_has_only_daily_sales_input_columns(
    spark, new_load, landing
):
    write_landing_file(landing, "1.json", [order("o1")])
    copy_path = (
        new_load(layout="strict").run().dated_path(layouts.SILVER, "order_timestamp")
    )
    assert set(spark.read.parquet(*get_parquet_mtimes(copy_path)).columns) == set(
        DAILY_INPUT_COLUMNS
    )


def generate_orders_for_many_customers():
    return [order(f"o{n}", user_id=f"u{n}", product_id=f"p{n}") for n in range(200)]


@pytest.mark.parametrize("layout", ["standard", "upsert"])
def test_daily_refresh_does_not_read_unaffected_partitions(
    spark, new_load, landing, layout
):
    earlier_orders = [
        order(f"o{day}", order_timestamp=f"2025-06-{day}") for day in range(20, 29)
    ]
    write_landing_file(landing, "1.json", earlier_orders)
    warehouse_dir = new_load(clock=NOW - 2 * DAY, layout=layout).run().folder

    write_landing_file(landing, "2.json", [order("new")])
    load = new_load(layout=layout)
    daily_layout = load.layout.only(
        *set(load.layout.names) - {layouts.USERS, layouts.PRODUCTS}
    )
    with unreadable(Path(warehouse_dir).glob("*/*=2025-06-2?/*.parquet")):
        load_bronze(
            spark, str(landing), f"{warehouse_dir}/{layouts.BRONZE}", NOW
        ).awaitTermination()
        Flows(Warehouse(spark, warehouse_dir, daily_layout)).catch_up()
    assert (
        sum(values(load.warehouse().table(layouts.DAILY_SALES), "total_orders")) == 10
    )
    assert sum(values(load.warehouse().table(layouts.HOURLY), "orders_count")) == 10
    assert_gold_is_current(load.run())


def test_order_id_resent_daily_reads_only_its_latest_partition(new_load, landing):
    def run_daily_load(day):
        write_landing_file(
            landing, f"{day}.json", [order("placeholder"), order(f"o{day}")]
        )
        return new_load(clock=NOW.replace(day=day)).run()

    for day in (1, 2, 3):
        deduped_path = Path(run_daily_load(day).path(layouts.DEDUPED))
    with unreadable(deduped_path.glob("*=2025-06-0[12]/*.parquet")):
        warehouse = run_daily_load(4)
    assert sorted(values(warehouse.table(layouts.HOURLY), "orders_count")) == [
        1,
        1,
        1,
        2,
    ]
    assert_gold_is_current(warehouse)


def test_changing_order_date_and_user_removes_stale_aggregates(new_load, landing):
    write_landing_file(
        landing,
        "1.json",
        [order("o1", order_timestamp="2025-06-01"), order("o2", user_id="u2")],
    )
    new_load(clock=NOW - DAY, layout="upsert").run()
    write_landing_file(landing, "2.json", [order("o1", user_id="u2")])
    warehouse = new_load(layout="upsert").run()
    assert rows(
        warehouse.table(layouts.DAILY_SALES), "order_date", "user_id", "total_orders"
    ) == [(NOW.date(), "u2", 2)]
    assert_gold_is_current(warehouse)


def test_continuous_load_refreshes_rollups_on_separate_schedule(new_load, landing):
    load = new_load(layout="strict", interval="200 milliseconds", roll_up_minutes=0.02)
    with load.start() as running_load:
        products_path = running_load.warehouse.path(layouts.PRODUCTS)
        initial_files = get_parquet_mtimes(products_path)
        deadline = time.monotonic() + 120
        write_landing_file(landing, "1.json", [order("o1")])
        while all(Path(file).exists() for file in initial_files):
            running_load.check()
            assert time.monotonic() < deadline
            time.sleep(0.2)
    assert values(running_load.warehouse.table(layouts.PRODUCTS), "total_orders") == [1]


def test_retry_after_failure_removes_hour_with_only_superseded_orders(
    new_load, landing, monkeypatch
):
    for hour_offset, orders in enumerate(
        [generate_orders_for_many_customers(), [order("resent")]]
    ):
        write_landing_file(landing, f"{hour_offset}.json", orders)
        new_load(clock=NOW + hour_offset * HOUR).run()

    write_landing_file(landing, "2.json", [order("resent", amount=7.0)])
    load = new_load(clock=NOW + 2 * HOUR)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(views, "restate_dates", lambda *_: 1 / 0)
        load.run()
    warehouse = load.run()
    assert sorted(values(warehouse.table(layouts.HOURLY), "metric_hour")) == [18, 20]
    expected_df = silver_orders_deduped(warehouse.table(layouts.SILVER))
    assert_same_rows(rows(warehouse.table(layouts.DEDUPED)), rows(expected_df))
    assert_gold_is_current(warehouse)


def test_same_day_batch_is_merged_without_rebalancing(new_load, landing, written_plans):
    write_landing_file(landing, "1.json", generate_orders_for_many_customers())
    new_load().run()
    write_landing_file(landing, "2.json", [order("o1", amount=7.0), order("new")])
    warehouse = new_load(clock=NOW + HOUR).run()
    merge_plans = written_plans(warehouse.path(layouts.DEDUPED))
    assert len(merge_plans) == 2 and not any(
        "Rebalance" in plan for plan in merge_plans
    )
    expected_df = silver_orders_deduped(warehouse.table(layouts.SILVER))
    assert_same_rows(rows(warehouse.table(layouts.DEDUPED)), rows(expected_df))
