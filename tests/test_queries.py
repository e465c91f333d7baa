"""Compare queries with their reference SQL on sample tables and edge-case data."""

import inspect
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from orderloom import queries
from orderloom.session import library_defaults
from tests.support import (
    LARGE_DATA_CONF,
    NOW,
    assert_matches_sql,
    get_executed_plan,
    make_raw_order,
    sample_dir,
    write_export,
)

QUERIES = queries.get_queries_by_name()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# Physical plan operators that scale poorly on a cluster.
EXPENSIVE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def generate_edge_case_feed(rng):
    """Yield low-cardinality orders to exercise ties, duplicates and boundary values."""
    ages_seconds = [
        0,
        0.5,
        300,
        600,
        3600,
        3 * 3600,
        86400,
        40 * 86400,
        90 * 86400,
        400 * 86400,
    ]
    formats = [
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%dT%H:%M:%SZ",
        "%Y-%m-%dT%H:%M:%S.250+05:30",
        "%Y-%m-%d",
    ]
    # Deliberately unparseable order timestamps.
    invalid_timestamps = [None, "", "soon", "2025-02-30 10:00:00", "30/06/2025 10:00"]
    for record_id in range(300):
        processed_at = NOW - timedelta(seconds=rng.choice(ages_seconds))
        ingested_at = processed_at - timedelta(seconds=rng.choice([0, 1.5, 59]))
        landed_at = ingested_at - timedelta(
            seconds=rng.choice([0, 600, 601, 3600, 3601])
        )
        ordered_at = processed_at - timedelta(
            hours=rng.choice([-2, 0, 0.25, 24, 25, 30 * 24, 90 * 24])
        )
        valid_timestamps = [ordered_at.strftime(fmt) for fmt in formats]
        row = make_raw_order(
            rng.choice(
                [
                    None,
                    "",
                    "O1",
                    " o1",
                    "hot",
                    "hot",
                    "hot",
                    *[f"o{record_id % 90}"] * 9,
                ]
            ),
            record_id=record_id,
            user_id=rng.choice(
                [None, "", "U1", "é", "é", "u1", "u1", f"u{record_id}"]
            ),
            product_id=rng.choice([None, "", "p1", "P1", "p2", f"p{record_id % 40}"]),
            amount=rng.choice(
                [None, 0.0, -1.2345678, 0.1, 0.2, 1.005, 249.99, 250.0, 1e3, 5e3]
            ),
            status=rng.choice(
                [None, "", "pending", "refunded", "Pending", "on hold", "📦"]
            ),
            order_timestamp=rng.choice(valid_timestamps * 6 + invalid_timestamps),
            ingestion_time=ingested_at,
            source_file=rng.choice(["a.json", "A.json", "b c.json"]),
            file_modified_time=rng.choice([None, landed_at, landed_at, landed_at]),
            processed_time=processed_at,
        )
        yield from [row] * rng.choice([1, 1, 1, 2])


def generate_edge_case_run_log(rng):
    for check_id in rng.sample(range(1000), 150):
        yield {
            "check_id": check_id,
            "job_id": rng.choice(["a", "a", "A", ""]),
            "job_name": rng.choice([None, "", "nightly"]),
            "check_time": NOW - timedelta(seconds=rng.randrange(40) * 2.5),
            "state": rng.choice(
                [None, "RUNNING", "IDLE", "running", "FAILED", "FAILED"]
            ),
            "update_state": rng.choice([None, "COMPLETED", "FAILED"]),
            "error_message": rng.choice(
                [None, "", "bad\nCheckPoint file", "out of memory"]
            ),
        }


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    rng = random.Random(7)
    feed = list(generate_edge_case_feed(rng))
    # Rows sharing a change_id must be exact duplicates, so derive the operation from the ID.
    operations = ["INSERT", "update", "DELETE", None]
    changes = [
        {
            **row,
            "change_id": n,
            "order_timestamp": NOW,
            "operation_type": operations[n % 4],
        }
        for row in feed[:80]
        for n in [row["record_id"]]
    ]
    fixes = [
        (
            n,
            rng.randrange(320),
            rng.choice([None, ""]),
            rng.choice([None, "u9"]),
            amount,
            NOW,
        )
        for n, amount in enumerate([None, 0.0, 5.0] * 80)
    ]
    readings = [
        (m, value)
        for m in ("lag", "LAG", "rate")
        for value in (None, 4.0, 5.0, 10.0, 11.0)
    ]
    return write_export(
        tmp_path_factory.mktemp("awkward"),
        order_feed=feed,
        order_changes=changes,
        quarantine_fixes=fixes,
        run_log=list(generate_edge_case_run_log(rng)),
        metric_readings=[
            (n, "a", metric, NOW, v) for n, (metric, v) in enumerate(readings)
        ]
        * 2,
        alert_rules=[
            (4, "lag", ">=", 5.0, "YELLOW", 1),
            (3, "lag", ">", 10.0, "RED", 2),
            (2, "lag", "<=", 5.0, "GREEN", 1),
            (1, "rate", "<", 5.0, "ALERT", 3),
        ],
        file_listing=[
            ("a.json", NOW + timedelta(seconds=1), 5),
            ("A.json", NOW - timedelta(days=1), 0),
            ("empty.json", NOW - timedelta(days=1), 0),
            ("pending.json", NOW - timedelta(hours=1), 5),
            ("stuck.json", NOW - timedelta(hours=1, seconds=1), 5),
        ],
    )


def run_checks_concurrently(check, query_names):
    """Return one future per query, running checks concurrently as small queries leave cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in query_names}


@pytest.fixture(scope="module")
def sample_checks(spark):
    def check_query(name):
        result_df = QUERIES[name](spark, sample_dir("sf0.01"))
        assert_matches_sql(result_df, SQL[name], sample_dir("sf0.01"))
        plan = get_executed_plan(result_df)
        assert not [operator for operator in EXPENSIVE_OPERATORS if operator in plan]

    return run_checks_concurrently(check_query, SQL)


@pytest.fixture(scope="module")
def awkward_checks(spark, awkward_dir):
    non_utc_session = spark.newSession()
    for key, value in {
        **LARGE_DATA_CONF,
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }.items():
        non_utc_session.conf.set(key, value)

    def check_query(name):
        assert_matches_sql(
            QUERIES[name](non_utc_session, awkward_dir), SQL[name], awkward_dir
        )

    with library_defaults(non_utc_session):
        return run_checks_concurrently(check_query, SQL)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_sample_tables(sample_checks, name):
    sample_checks[name].result()


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_edge_cases_in_non_utc_time_zone(awkward_checks, name):
    awkward_checks[name].result()
