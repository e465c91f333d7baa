"""Tests for the supervisor's recovery policy, using injected failures and corrupt checkpoints."""

import threading
from datetime import timedelta
from pathlib import Path

import pytest

from orderloom.functions.clock import DAY
from orderloom.operators.health import job_health, time_to_recovery
from orderloom.plans.layouts import BRONZE, PRODUCTS
from orderloom.plans.medallion import RunningLoad
from orderloom.plans.supervisor import RunResult, Supervisor
from tests.support import NOW, write_landing_file, order, rows, values

NO_DELAY = timedelta(0)


def inject_failures(load, failures):
    """Stub `run` and `full_refresh` to raise each error, then succeed; return the call log."""
    calls = []

    def stub(method_name):
        calls.append(method_name)
        if failures:
            raise failures.pop(0)

    load.run = lambda: stub("run")
    load.full_refresh = lambda: stub("full_refresh")
    return calls


@pytest.mark.parametrize(
    ("failures", "outcome"),
    [
        (0, RunResult("COMPLETED")),
        (1, RunResult("COMPLETED", "restart", 1)),
        (2, RunResult("COMPLETED", "restart", 2)),
        (3, RunResult("COMPLETED", "full_refresh", 3)),
        (4, RunResult("FAILED", "manual_intervention", 3, "no space in /checkpoint")),
    ],
)
def test_escalates_from_restart_to_full_refresh_to_manual_intervention(
    new_load, failures, outcome
):
    load = new_load()
    calls = inject_failures(load, [OSError("no space in /checkpoint")] * failures)
    supervisor = Supervisor(load, pause=NO_DELAY)
    assert supervisor.run() == outcome
    assert calls == ["run", "run", "run", "full_refresh"][: failures + 1]
    assert values(job_health(supervisor.run_log()), "is_healthy") == [failures < 4]


def test_auto_recovery_can_be_disabled(new_load):
    load = new_load(auto_recover=False)
    calls = inject_failures(load, [OSError("timeout")])
    assert Supervisor(load).run() == RunResult(
        "FAILED", "manual_intervention", 0, "timeout"
    )
    assert calls == ["run"]


def test_exceeding_max_new_fields_requires_manual_intervention_without_retry(
    new_load, landing
):
    write_landing_file(landing, "1.json", [order("o1", a=1, b=2)])
    outcome = Supervisor(
        new_load(layout="strict", schema_mode="evolve", max_new_fields=1)
    ).run()
    assert (outcome.strategy, outcome.attempts) == ("manual_intervention", 0)
    assert "max_new_fields" in outcome.error


def test_attempt_count_resets_after_recovery(new_load):
    load = new_load()
    supervisor = Supervisor(load, pause=NO_DELAY)
    for _ in range(2):
        inject_failures(load, [OSError("timeout")] * 2)
        assert supervisor.run() == RunResult("COMPLETED", "restart", 2)
    outages_df = time_to_recovery(supervisor.run_log())
    assert sorted(rows(outages_df, "outage_no", "failed_checks")) == [(1, 2), (2, 2)]
    assert "OSError: timeout" in values(supervisor.run_log(), "error_message")


@pytest.mark.parametrize(
    "damaged", ["offsets/0", "commits/0", "sources/0/0", "metadata"]
)
def test_corrupt_checkpoint_triggers_immediate_full_refresh(new_load, landing, damaged):
    write_landing_file(landing, "1.json", [order("o1")])
    bronze_path = new_load(layout="strict", clock=NOW - DAY).run().path(BRONZE)
    Path(bronze_path, "_checkpoint", damaged).write_text("garbled for the test")

    write_landing_file(landing, "2.json", [order("o2")])
    load = new_load(layout="strict")
    assert Supervisor(load, pause=NO_DELAY).run() == RunResult(
        "COMPLETED", "full_refresh", 1
    )
    assert values(load.warehouse().table(BRONZE), "ingestion_time") == [NOW, NOW]


def test_failed_full_refresh_keeps_existing_tables_active(new_load, landing):
    write_landing_file(landing, "1.json", [order("o1"), order("o2", amount=0)])
    new_load(layout="strict").run()
    load = new_load(layout="strict", on_violation="fail")
    outcome = Supervisor(load).attempt(load.full_refresh)
    assert outcome.state == "FAILED"
    assert "valid_amount" in outcome.error and "checkpoint" not in outcome.error
    assert values(load.warehouse().table(PRODUCTS), "total_orders") == [1]


def test_watch_restarts_continuous_load_after_failure(
    spark, new_load, landing, monkeypatch
):
    stop_event = threading.Event()
    failures = [OSError("executor lost")]

    def fake_check(running_load):
        running_load.wait_until_caught_up()
        if failures:
            write_landing_file(landing, "2.json", [order("o2")])
            raise failures.pop()
        stop_event.set()

    monkeypatch.setattr(RunningLoad, "check", fake_check)
    write_landing_file(landing, "1.json", [order("o1")])
    load = new_load(layout="strict", mode="continuous", interval="200 milliseconds")
    outcome = Supervisor(load, pause=NO_DELAY).watch(stop_event, check_every=NO_DELAY)
    assert outcome == RunResult("COMPLETED", "restart", 1)
    assert values(load.warehouse().table(PRODUCTS), "total_orders") == [2]
    assert not spark.streams.active
