"""Health and recovery reports for load jobs, derived from their health check log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    when,
)

from orderloom.functions.clock import SECOND, elapsed_units
from orderloom.functions.segments import first_matching_label
from orderloom.operators.ranking import first_per_key
from orderloom.operators.running import RunningWindow

# Recovery policy: restart, run a full refresh on the last attempt, then require manual intervention.
MAX_ATTEMPTS = 3
RESTART = "restart"
FULL_REFRESH = "full_refresh"
MANUAL_INTERVENTION = "manual_intervention"


def _null_safe_equals(column: str, value: str) -> Column:
    return col(column).eqNullSafe(value)


def is_healthy() -> Column:
    """Check that the job is running or idle and its last update did not fail."""
    return (
        _null_safe_equals("state", "RUNNING") | _null_safe_equals("state", "IDLE")
    ) & ~_null_safe_equals("update_state", "FAILED")


def is_healthy_strict() -> Column:
    """Check that a triggered job is running, or idle after a completed update."""
    return _null_safe_equals("state", "RUNNING") | (
        _null_safe_equals("state", "IDLE")
        & _null_safe_equals("update_state", "COMPLETED")
    )


def job_health(run_log: DataFrame) -> DataFrame:
    """Return the current health of each job, based on its latest check."""
    errors = array(
        when(_null_safe_equals("state", "FAILED"), "Pipeline in FAILED state"),
        when(_null_safe_equals("update_state", "FAILED"), "Last update FAILED"),
    )
    latest_checks = first_per_key(
        run_log, ["job_id"], [desc("check_time"), desc("check_id")]
    )
    return latest_checks.select(
        "job_id",
        when(col("job_name") != "", col("job_name"))
        .otherwise("Unknown")
        .alias("job_name"),
        coalesce("state", lit("UNKNOWN")).alias("state"),
        col("update_time").alias("last_update_time"),
        col("update_state").alias("last_update_state"),
        is_healthy().alias("is_healthy"),
        is_healthy_strict().alias("is_healthy_strict"),
        array_compact(errors).alias("errors"),
    )


def recovery_actions(run_log: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Return the recovery action for each failed health check.

    The action is a restart, or a full refresh on the last attempt or after a checkpoint error.
    Once attempts are exhausted, the policy escalates to manual intervention and resets, so the
    attempt number can be derived from the count of consecutive failures.
    """
    healthy = col("healthy")
    checks = run_log.select(
        "check_id",
        "job_id",
        "check_time",
        is_healthy().alias("healthy"),
        col("error_message").ilike("%checkpoint%").alias("checkpoint_error"),
    )
    failure_history = (
        _job_check_history(checks)
        .with_sum("failures", (~healthy).cast("long"))
        .with_max("failures_when_healthy", when(healthy, col("failures")))
    )
    consecutive_failures = col("failures") - coalesce("failures_when_healthy", lit(0))
    attempt = (consecutive_failures % (max_attempts + 1) + 1).cast("int")
    escalations = [
        (MANUAL_INTERVENTION, attempt > max_attempts),
        (FULL_REFRESH, (attempt == max_attempts) | col("checkpoint_error")),
    ]
    return failure_history.rows.filter(~healthy).select(
        "check_id",
        "job_id",
        "check_time",
        when(attempt <= max_attempts, attempt).alias("attempt"),
        first_matching_label(escalations, RESTART).alias("action"),
    )


def time_to_recovery(run_log: DataFrame) -> DataFrame:
    """Group consecutive failed checks into outages, with the time until the next healthy check."""
    healthy = col("healthy")
    check_time = col("check_time")
    outage_start_flag = (~healthy & coalesce("was_healthy", lit(True))).cast("long")
    checks = run_log.select(
        "check_id", "job_id", "check_time", is_healthy().alias("healthy")
    )
    outage_history = (
        _job_check_history(checks)
        .with_previous("was_healthy", healthy)
        .with_sum("outages", outage_start_flag)
    )
    return (
        outage_history.rows.withColumn(
            "outage_no", (col("outages") + outage_start_flag).cast("int")
        )
        .filter(~healthy | ~col("was_healthy"))
        .groupBy("job_id", "outage_no")
        .agg(
            F.min(check_time).alias("started_at"),
            count_if(~healthy).alias("failed_checks"),
            F.min(when(healthy, check_time)).alias("recovered_at"),
        )
        .withColumn(
            "recovery_seconds", elapsed_units("started_at", "recovered_at", SECOND)
        )
    )


def job_reliability(outages: DataFrame) -> DataFrame:
    """Return the outage count and mean and maximum time to recovery for each job with outages."""
    return outages.groupBy("job_id").agg(
        count("*").alias("outages"),
        F.sum("failed_checks").alias("failed_checks"),
        avg("recovery_seconds").alias("mean_recovery_seconds"),
        F.max("recovery_seconds").alias("max_recovery_seconds"),
        bool_or(col("recovered_at").isNull()).alias("is_down"),
    )


def _job_check_history(checks: DataFrame) -> RunningWindow:
    return RunningWindow.of(checks, keys=["job_id"], order=["check_time", "check_id"])
