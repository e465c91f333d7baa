"""Queries for quarantined records and their failure reasons."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import quarantine
from orderloom.plans.layouts import QUARANTINE_SUMMARY
from orderloom.queries import feed
from orderloom.queries.feed import AS_OF
from orderloom.queries.sql import LAYERS_SQL, NOW_SQL, percentage_sql


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine.quarantine_summary(feed.quarantine(spark, data_dir))


_SUMMARY_SQL = f"""{LAYERS_SQL}, summary AS (
    SELECT processed_time::DATE AS quarantine_date, quarantine_reason,
           count(*) AS quarantine_count, count(DISTINCT source_file) AS affected_files,
           max(processed_time) AS last_quarantine_time
    FROM quarantine GROUP BY 1, 2
)"""


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize quarantined row and affected file counts by day and reason, most rows first."""
    return quarantine.sort_by_quarantine_count(
        feed.materialize_view(_summary(spark, data_dir), QUARANTINE_SUMMARY)
    )


QUARANTINE_SUMMARY_SQL = f"{_SUMMARY_SQL} FROM summary"


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined row and affected file counts by day and reason, most rows first."""
    return quarantine.quarantine_report(_summary(spark, data_dir))


QUARANTINE_REPORT_SQL = (
    f"{_SUMMARY_SQL} SELECT * EXCLUDE (last_quarantine_time) FROM summary"
)


def quarantine_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of quarantined rows for each reason."""
    return quarantine.quarantine_breakdown(feed.quarantine(spark, data_dir))


QUARANTINE_BREAKDOWN_SQL = f"""{LAYERS_SQL}
SELECT quarantine_reason, count(*) AS failed_count,
       {percentage_sql("count(*)", "sum(count(*)) OVER ()")} AS pct_of_failures
FROM quarantine GROUP BY 1"""


def quarantine_files(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count rows quarantined on the `as_of` date by reason, listing each row's source file."""
    return quarantine.quarantine_files(feed.quarantine(spark, data_dir), as_of)


QUARANTINE_FILES_SQL = f"""{LAYERS_SQL}
SELECT quarantine_reason, count(*) AS quarantine_count,
       list(source_file ORDER BY source_file) AS files
FROM quarantine WHERE processed_time::DATE = {NOW_SQL}::DATE GROUP BY 1"""


def quarantine_file_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count rows quarantined on the `as_of` date by reason and source file.

    Use this instead of `quarantine_files` when there are too many rows to collect into a list.
    """
    return quarantine.quarantine_file_counts(feed.quarantine(spark, data_dir), as_of)


QUARANTINE_FILE_COUNTS_SQL = f"""{LAYERS_SQL}
SELECT quarantine_reason, source_file, count(*) AS quarantine_count
FROM quarantine WHERE processed_time::DATE = {NOW_SQL}::DATE GROUP BY 1, 2"""


def quarantine_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 data points for the quarantine trend chart."""
    return quarantine.quarantine_trend(_summary(spark, data_dir))


QUARANTINE_TREND_SQL = f"""{_SUMMARY_SQL}
SELECT row_number() OVER (ORDER BY quarantine_date DESC, quarantine_reason)::INT AS rank_no,
       quarantine_date, quarantine_reason, quarantine_count
FROM summary QUALIFY rank_no <= 100"""


def quarantine_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily quarantine counts, flagging spikes and new reasons."""
    return quarantine.quarantine_anomalies(_summary(spark, data_dir))


QUARANTINE_ANOMALIES_SQL = f"""{_SUMMARY_SQL}
SELECT today.quarantine_date, today.quarantine_reason, today.quarantine_count,
       avg(past.quarantine_count) FILTER (past.quarantine_date >= today.quarantine_date - 7)
           AS baseline,
       coalesce(today.quarantine_count > 2 * baseline, false) AS is_spike,
       count(past.quarantine_date) = 0 AS is_new_reason
FROM summary AS today
LEFT JOIN summary AS past
    ON past.quarantine_reason = today.quarantine_reason
    AND past.quarantine_date < today.quarantine_date
GROUP BY 1, 2, 3"""
