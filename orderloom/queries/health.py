"""Health monitoring queries for load jobs and their target tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import health
from orderloom.plans import monitoring
from orderloom.queries.feed import AS_OF
from orderloom.queries.sql import utc_sql
from orderloom.session import library_defaults
from orderloom.sources.exports import read_export
from orderloom.sources.storage import scratch_folder
from orderloom.streaming.alerts import GradedReadings

# Monitored tables and their timestamp columns. The last table is intentionally absent from all
# exports, to verify that the alert for an unreadable table still fires.
WATCHED_TABLES = {
    "order_feed": "ingestion_time",
    "order_changes": "processed_time",
    "run_log": "check_time",
    "metric_readings": "observed_at",
    "missing_table": "processed_time",
}


def data_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    watched_tables: Mapping[str, str] = WATCHED_TABLES,
) -> DataFrame:
    """Report whether each monitored table is fresh, stale or unreadable."""
    return monitoring.data_freshness(
        spark, partial(read_export, spark, data_dir), watched_tables, as_of
    )


_CHECKS_SQL = f"""
WITH judged AS (
    SELECT * REPLACE ({utc_sql("check_time", "update_time")}),
           coalesce(state IN ('RUNNING', 'IDLE'), false)
               AND update_state IS DISTINCT FROM 'FAILED' AS healthy
    FROM run_log
), checks AS (
    SELECT *, count(*) FILTER (healthy) OVER (
                  PARTITION BY job_id ORDER BY check_time, check_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS spell
    FROM judged
)"""


def job_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current health status of each load job."""
    return health.job_health(read_export(spark, data_dir, "run_log"))


JOB_HEALTH_SQL = f"""{_CHECKS_SQL}
SELECT job_id, coalesce(nullif(job_name, ''), 'Unknown') AS job_name,
       coalesce(state, 'UNKNOWN') AS state, update_time AS last_update_time,
       update_state AS last_update_state, healthy AS is_healthy,
       (state = 'RUNNING' OR state = 'IDLE' AND update_state = 'COMPLETED') IS TRUE
           AS is_healthy_strict,
       if(state = 'FAILED', ['Pipeline in FAILED state'], [])
           || if(update_state = 'FAILED', ['Last update FAILED'], []) AS errors
FROM checks
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY check_time DESC, check_id DESC) = 1"""


def recovery_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recovery action per failed check: restart, full refresh or manual intervention."""
    return health.recovery_actions(read_export(spark, data_dir, "run_log"))


RECOVERY_ACTIONS_SQL = f"""{_CHECKS_SQL}, failures AS (
    SELECT *, nullif(row_number() OVER (
                  PARTITION BY job_id, spell ORDER BY check_time, check_id) % 4, 0)::INT AS attempt
    FROM checks WHERE NOT healthy
)
SELECT check_id, job_id, check_time, attempt,
       CASE WHEN attempt IS NULL THEN 'manual_intervention'
            WHEN attempt = 3 OR error_message ILIKE '%checkpoint%' THEN 'full_refresh'
            ELSE 'restart' END AS action
FROM failures"""


def time_to_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's outages and their recovery times."""
    return health.time_to_recovery(read_export(spark, data_dir, "run_log"))


TIME_TO_RECOVERY_SQL = f"""{_CHECKS_SQL}
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY spell)::INT AS outage_no,
       min(check_time) AS started_at, count(*) FILTER (NOT healthy) AS failed_checks,
       max(check_time) FILTER (healthy) AS recovered_at,
       date_sub('second', started_at, recovered_at) AS recovery_seconds
FROM checks GROUP BY job_id, spell HAVING failed_checks > 0"""


def job_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outage count and mean time to recovery (MTTR) for each job that has failed."""
    return health.job_reliability(time_to_recovery(spark, data_dir))


JOB_RELIABILITY_SQL = f"""
SELECT job_id, count(*) AS outages, sum(failed_checks)::BIGINT AS failed_checks,
       avg(recovery_seconds) AS mean_recovery_seconds,
       max(recovery_seconds) AS max_recovery_seconds, count(recovered_at) < count(*) AS is_down
FROM ({TIME_TO_RECOVERY_SQL}) GROUP BY 1"""


def sla_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream job metric readings into a table, evaluating each once against the alert rules."""
    rules_df = read_export(spark, data_dir, "alert_rules")
    alert_sink = GradedReadings(
        spark, scratch_folder(spark, "graded_readings"), rules_df
    )
    readings_df = read_export(spark, data_dir, "metric_readings", stream=True)
    with library_defaults(spark):
        alert_sink.follow(readings_df).awaitTermination()
    return alert_sink.read()


SLA_ALERTS_SQL = f"""
SELECT reading_id, job_id, reading.metric, {utc_sql("observed_at")}, value, rule_id,
       coalesce(level, if(value IS NULL, 'NO_DATA', 'OK')) AS level
FROM metric_readings AS reading
LEFT JOIN alert_rules AS rule
    ON rule.metric = reading.metric
    AND CASE comparison WHEN '<' THEN value < threshold WHEN '<=' THEN value <= threshold
                        WHEN '>' THEN value > threshold ELSE value >= threshold END
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY priority DESC, rule_id) = 1"""
