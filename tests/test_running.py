"""Compare running aggregates and derived job health metrics with pure Python implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from orderloom.functions.clock import MINUTE
from orderloom.operators import health
from orderloom.operators.running import LONG_HISTORY_SETTING, RunningWindow
from tests.support import NOW, assert_same_rows, frame, rows, values

SCHEMA = "key string, position int, value long"


@pytest.fixture(
    params=[1000, 100, 1], ids=["no key sliced", "some sliced", "all sliced"]
)
def any_slicing(request, many_partitions, configure):
    configure(LONG_HISTORY_SETTING, str(request.param))


def generate_skewed_rows():
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "b", "z"]
    return [
        (rng.choice(keys), n, rng.choice([None, rng.randrange(-99, 99)]))
        for n in range(600)
    ]


def test_running_aggregates_cover_exactly_the_preceding_rows(spark, any_slicing):
    data = generate_skewed_rows()
    value_col = col("value")
    window = RunningWindow.of(frame(spark, data, SCHEMA), ["key"], ["position"])
    result = window.with_sum("total", value_col).with_max("high", value_col)
    result = result.with_min("low", value_col).with_previous("previous", value_col)

    expected = []
    for row in data:
        preceding = [other[2] for other in data[: row[1]] if other[0] == row[0]]
        non_null = [value for value in preceding if value is not None]
        extremes = max(non_null, default=None), min(non_null, default=None)
        expected.append(
            (*row, sum(non_null), *extremes, preceding[-1] if preceding else None)
        )
    assert_same_rows(rows(result.rows), expected)


def test_only_hot_keys_are_sliced(spark, configure):
    configure(LONG_HISTORY_SETTING, "100")
    window = RunningWindow.of(
        frame(spark, generate_skewed_rows(), SCHEMA), ["key"], ["position"]
    )
    assert set(values(window.sliced, "key")) == {"hot", None}


def test_hot_key_is_split_into_balanced_slices(spark, many_partitions):
    window = RunningWindow.of(
        frame(spark, generate_skewed_rows(), SCHEMA), ["key"], ["position"]
    )
    assert max(Counter(values(window.sliced, "_slice")).values()) < 600 / 5


@pytest.fixture
def checks():
    rng = random.Random(5)
    return [
        {
            "check_id": check_id,
            "job_id": rng.choice(["busy", "busy", "busy", "other"]),
            "check_time": NOW + check_id // 2 * MINUTE,
            "state": (
                "IDLE" if rng.random() < 0.3 and not 100 < check_id < 250 else "FAILED"
            ),
            "error_message": rng.choice(
                [None, None, "timeout", "CHECKPOINT is unreadable"]
            ),
        }
        for check_id in range(400)
    ]


def test_recovery_actions_escalate_with_attempt_count(spark, any_slicing, checks):
    attempts, expected = Counter(), []
    for check in checks:
        job_id = check["job_id"]
        if check["state"] == "IDLE":
            attempts[job_id] = 0
        elif attempts[job_id] == 3:
            attempts[job_id] = 0
            expected.append((check["check_id"], None, "manual_intervention"))
        else:
            attempts[job_id] += 1
            needs_refresh = attempts[job_id] == 3 or "CHECKPOINT" in (
                check["error_message"] or ""
            )
            action = "full_refresh" if needs_refresh else "restart"
            expected.append((check["check_id"], attempts[job_id], action))
    actions_df = health.recovery_actions(frame(spark, checks, "run_log"))
    assert_same_rows(rows(actions_df, "check_id", "attempt", "action"), expected)


def test_outages_last_until_the_next_healthy_check(spark, any_slicing, checks):
    outages = []
    open_outages = {}
    outage_counts = Counter()
    for check in checks:
        job_id = check["job_id"]
        check_time = check["check_time"]
        if check["state"] == "FAILED":
            if job_id not in open_outages:
                outage_counts[job_id] += 1
                open_outages[job_id] = {
                    "job": job_id,
                    "no": outage_counts[job_id],
                    "from": check_time,
                    "n": 0,
                    "to": None,
                }
                outages.append(open_outages[job_id])
            open_outages[job_id]["n"] += 1
        elif job_id in open_outages:
            open_outages.pop(job_id)["to"] = check_time
    actual_df = health.time_to_recovery(frame(spark, checks, "run_log")).drop(
        "recovery_seconds"
    )
    assert_same_rows(rows(actual_df), [tuple(outage.values()) for outage in outages])
