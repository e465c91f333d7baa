"""Test CDC upserts against a reference implementation that applies changes in arrival order."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from orderloom.functions.clock import DAY, MINUTE
from orderloom.operators.changes import END_AT, IS_CURRENT, START_AT
from orderloom.sources.exports import SCHEMAS
from orderloom.streaming.alerts import GradedReadings
from orderloom.streaming.upserts import CurrentRows, CustomerTotals, RowHistory
from tests.support import (
    NOW,
    assert_same_rows,
    get_parquet_mtimes,
    write_stream_file,
    frame,
    rows,
    unreadable,
)


def make_change(change_id, minute, order_id="o1", operation="UPDATE", **overrides):
    return {
        "change_id": change_id,
        "order_id": order_id,
        "user_id": "u1",
        "amount": 10.0,
        "order_timestamp": None if minute is None else NOW + minute * MINUTE,
        "operation_type": operation,
        "processed_time": NOW + change_id // 3 * MINUTE,
        **overrides,
    }


def generate_shuffled_changes():
    """Return shuffled changes with timestamp ties, duplicates and orders that change user."""
    rng = random.Random(11)
    changes = [
        make_change(
            change_id,
            rng.choice([None, *[change_id // 10 + rng.randrange(-3, 3)] * 15]),
            rng.choice([None, "hot", "hot", "hot", *[f"o{rng.randrange(40)}"] * 6]),
            rng.choice(["INSERT", "UPDATE", "DELETE", "delete", None]),
            user_id=rng.choice([None, "", *(f"u{n}" for n in range(12))]),
            amount=rng.choice([None, -1.0, 0.1, 0.2, 999.7, 6000.0]),
        )
        for change_id in range(240)
    ]
    return rng.sample(changes + changes[::4], 300)


def group_accepted_changes_by_order(changes):
    versions_by_order = defaultdict(list)
    valid_changes = [c for c in changes if c["order_id"] and c["order_timestamp"]]
    valid_changes.sort(
        key=lambda c: (c["processed_time"], c["order_timestamp"], c["change_id"])
    )
    for change in valid_changes:
        versions = versions_by_order[change["order_id"]]
        if not versions or change["order_timestamp"] > versions[-1]["order_timestamp"]:
            versions.append(change)
    return versions_by_order.values()


def get_current_orders(changes):
    latest_versions = (
        versions[-1] for versions in group_accepted_changes_by_order(changes)
    )
    return [
        version for version in latest_versions if version["operation_type"] != "DELETE"
    ]


def check_current_rows(table, changes):
    expected = [(c["order_id"], c["change_id"]) for c in get_current_orders(changes)]
    assert_same_rows(rows(table.read(), "order_id", "change_id"), expected)


def check_history(table, changes):
    expected = []
    for versions in group_accepted_changes_by_order(changes):
        end_times = [version["order_timestamp"] for version in versions[1:]] + [None]
        for version, end in zip(versions, end_times):
            if version["operation_type"] != "DELETE":
                expected.append(
                    (version["change_id"], version["order_timestamp"], end, not end)
                )
    assert_same_rows(
        rows(table.read(), "change_id", START_AT, END_AT, IS_CURRENT), expected
    )


def check_totals(table, changes):
    orders_by_user = defaultdict(list)
    for order in get_current_orders(changes):
        if order["user_id"] is not None and (order["amount"] or 0) > 0:
            orders_by_user[order["user_id"]].append(
                (order["order_timestamp"], Decimal(str(order["amount"])))
            )
    expected = [
        (
            user_id,
            len(orders),
            float(sum(amount for _, amount in orders)),
            max(orders)[0],
        )
        for user_id, orders in orders_by_user.items()
    ]
    assert_same_rows(rows(table.read().drop("customer_tier")), expected)


CHECKS = {
    CurrentRows: check_current_rows,
    RowHistory: check_history,
    CustomerTotals: check_totals,
}


@pytest.mark.parametrize("kind", CHECKS)
def test_results_are_unaffected_by_batching_replay_and_compaction(
    spark, many_partitions, tmp_path, kind
):
    table = kind(spark, str(tmp_path))
    changes = generate_shuffled_changes()
    for batch_id, (start, end) in enumerate(
        [(0, 90), (90, 200), (200, 200), (200, 300)]
    ):
        batch_df = frame(spark, changes[start:end], "order_changes")
        table.merge(batch_df, batch_id)
        CHECKS[kind](table, changes[:end])
        if batch_id % 2:
            table.compact()
            CHECKS[kind](table, changes[:end])

    mtimes_before_replay = get_parquet_mtimes(tmp_path)
    table.merge(batch_df, batch_id)
    assert get_parquet_mtimes(tmp_path) == mtimes_before_replay
    assert all("_batch=3" in path for path in table.read().inputFiles())


@pytest.mark.parametrize("overlap", [0, 25])
def test_history_handles_ordered_and_slightly_out_of_order_changes(
    spark, tmp_path, overlap
):
    rng = random.Random(4)
    table = RowHistory(spark, str(tmp_path))
    changes = sorted(
        generate_shuffled_changes(),
        key=lambda c: c["change_id"] + rng.uniform(0, overlap),
    )
    for batch_id, start in enumerate(range(0, 300, 100)):
        table.merge(
            frame(spark, changes[start : start + 100], "order_changes"), batch_id
        )
    check_history(table, changes)


def test_in_order_batch_does_not_read_closed_versions(spark, tmp_path):
    table = RowHistory(spark, str(tmp_path))
    changes = [make_change(n, n) for n in range(50)]
    table.merge(frame(spark, changes, "order_changes"), 0)
    new_changes = [make_change(60, 7), make_change(61, 70)]
    with unreadable(tmp_path.glob("closed/*/*.parquet")):
        table.merge(frame(spark, new_changes, "order_changes"), 1)
    check_history(table, changes + new_changes)


def follow(spark, table, input_dir, records, schema_name="order_changes"):
    write_stream_file(input_dir, records, schema_name)
    table.follow(
        spark.readStream.schema(SCHEMAS[schema_name]).parquet(str(input_dir))
    ).awaitTermination()
    return table.read()


def test_tombstone_persists_across_restarts(spark, tmp_path):
    def restart_and_apply(*changes):
        table = CurrentRows(spark, str(tmp_path / "orders"))
        return rows(follow(spark, table, tmp_path / "in", changes), "change_id")

    assert (
        restart_and_apply(
            make_change(1, minute=1), make_change(2, minute=5, operation="DELETE")
        )
        == []
    )
    assert restart_and_apply(make_change(3, minute=4), make_change(4, minute=5)) == []
    assert restart_and_apply(make_change(5, minute=6)) == [(5,)]


def test_order_reassignment_recomputes_only_old_and_new_customer_totals(
    spark, tmp_path
):
    totals = CustomerTotals(spark, str(tmp_path / "totals"))
    first_batch = [
        make_change(1, 1, "o1", user_id="seller"),
        make_change(2, 1, "o2", user_id="bystander"),
    ]
    follow(spark, totals, tmp_path / "in", first_batch)
    second_batch = [
        make_change(3, 2, "o1", user_id="buyer"),
        make_change(4, 0, "o2", user_id="too late"),
    ]
    totals_df = follow(spark, totals, tmp_path / "in", second_batch)
    assert sorted(rows(totals_df, "user_id")) == [("buyer",), ("bystander",)]
    assert sorted(rows(totals.stored.batch(1), "user_id")) == [("buyer",), ("seller",)]


def test_replay_completes_partially_applied_batch(spark, tmp_path, monkeypatch):
    totals = CustomerTotals(spark, str(tmp_path))
    totals.merge(
        frame(spark, [make_change(1, 1, user_id="seller")], "order_changes"), 0
    )
    reassigned_df = frame(spark, [make_change(3, 2, user_id="buyer")], "order_changes")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(totals.stored, "write", lambda *_: 1 / 0)
        totals.merge(reassigned_df, 1)
    totals.compact()
    totals.merge(reassigned_df, 1)
    assert rows(totals.read(), "user_id", "lifetime_orders") == [("buyer", 1)]


def test_totals_store_one_row_per_customer_per_batch(spark, tmp_path):
    totals = CustomerTotals(spark, str(tmp_path))
    orders = [make_change(n, n, f"o{n}") for n in range(30)]
    updates = [make_change(n + 30, n + 30, f"o{n}", amount=0.1) for n in range(30)]
    latest_order_delete = [make_change(90, 90, "o29", "DELETE")]
    for batch_id, batch in enumerate([orders, updates, latest_order_delete]):
        totals.merge(frame(spark, batch, "order_changes"), batch_id)
    assert totals.stored.rows().count() == 3
    assert rows(totals.read()) == [("u1", 29, 2.9, NOW + 58 * MINUTE, "BRONZE")]


def test_merge_raises_when_previous_batch_is_missing(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks batch 0"):
        CurrentRows(spark, str(tmp_path)).merge(frame(spark, [], "order_changes"), 1)


def test_graded_readings_are_deduplicated_regardless_of_lateness(spark, tmp_path):
    rules_df = frame(spark, [(1, "lag", ">", 30.0, "ALERT", 3)], "alert_rules")
    old_reading = (1, "job", "lag", NOW - 300 * DAY, 31.0)
    new_reading = (2, "job", "lag", NOW, 30.0)
    for readings in (
        [old_reading],
        [],
        [new_reading, new_reading],
        [old_reading, (3, "job", "lag", NOW - 400 * DAY, None)],
    ):
        table = GradedReadings(spark, str(tmp_path / "graded"), rules_df)
        graded_df = follow(spark, table, tmp_path / "in", readings, "metric_readings")
    assert sorted(rows(graded_df, "reading_id", "level")) == [
        (1, "ALERT"),
        (2, "OK"),
        (3, "NO_DATA"),
    ]
