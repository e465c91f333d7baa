"""Ingestion monitoring queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.clock import HOUR
from orderloom.operators import ingestion
from orderloom.plans.layouts import INGESTION_SUMMARY
from orderloom.queries import feed
from orderloom.queries.feed import AS_OF
from orderloom.queries.sql import LAYERS_SQL, NOW_SQL, utc_sql
from orderloom.sources.exports import read_export
from orderloom.sources.landing import rescue_columns


def _hourly_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingestion.data_quality_metrics(feed.bronze(spark, data_dir))


def data_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize hourly record and file counts and first/last ingestion times, latest first."""
    return ingestion.ingestion_report(
        feed.materialize_view(
            _hourly_quality_metrics(spark, data_dir), INGESTION_SUMMARY
        )
    )


DATA_QUALITY_METRICS_SQL = f"""{LAYERS_SQL}
SELECT ingestion_time::DATE AS metric_date, hour(ingestion_time)::INT AS metric_hour,
       count(*) AS total_records_ingested, count(DISTINCT source_file) AS files_processed,
       min(ingestion_time) AS first_record_time, max(ingestion_time) AS last_record_time
FROM bronze GROUP BY 1, 2"""


def ingestion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly ingestion metrics, latest first, without materializing them."""
    return ingestion.ingestion_report(_hourly_quality_metrics(spark, data_dir))


INGESTION_REPORT_SQL = f"{DATA_QUALITY_METRICS_SQL} ORDER BY 1 DESC, 2 DESC"


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown fields and type mismatches in landing files, and when each first appeared."""
    return ingestion.schema_drift(
        rescue_columns(read_export(spark, data_dir, "landing_lines"))
    )


def bronze_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, file count and ingestion time range of the bronze table."""
    return ingestion.bronze_stats(feed.bronze(spark, data_dir))


BRONZE_STATS_SQL = f"""{LAYERS_SQL}
SELECT count(*) AS total_records, count(DISTINCT source_file) AS total_files,
       min(ingestion_time) AS first_ingestion, max(ingestion_time) AS last_ingestion,
       max(source_file) AS last_file
FROM bronze"""


def last_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last file by name and the latest ingestion time, to diagnose a stalled load."""
    return ingestion.last_ingested(feed.bronze(spark, data_dir))


LAST_INGESTED_SQL = f"SELECT last_file, last_ingestion FROM ({BRONZE_STATS_SQL})"


def trailing_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the bronze rows ingested in the last hour."""
    return ingestion.filter_recent_rows(
        feed.bronze(spark, data_dir), "ingestion_time", HOUR, as_of
    )


TRAILING_ROWS_SQL = f"""{LAYERS_SQL}
SELECT * EXCLUDE (order_time, picos, quarantine_reason)
FROM bronze WHERE ingestion_time >= {NOW_SQL} - INTERVAL 1 HOUR"""


_MINUTES_SQL = f"""{LAYERS_SQL}, by_minute AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, ingestion_time) AS time_bucket, count(*) AS n,
           count(DISTINCT source_file) AS files, avg(amount) AS avg_amount
    FROM bronze GROUP BY 1
)"""


def ingestion_rate(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return record and file counts per minute for the last hour."""
    return ingestion.ingestion_rate(feed.bronze(spark, data_dir), as_of)


INGESTION_RATE_SQL = f"""{_MINUTES_SQL}
SELECT time_bucket, n AS records_per_minute, files AS files_processed
FROM by_minute WHERE time_bucket >= {NOW_SQL} - INTERVAL 1 HOUR"""


def minute_throughput(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return record count, file count and mean raw amount per minute for the last ten minutes."""
    return ingestion.minute_throughput(feed.bronze(spark, data_dir), as_of)


MINUTE_THROUGHPUT_SQL = f"""{_MINUTES_SQL}
SELECT time_bucket, n AS records_per_minute, files AS files_in_minute, avg_amount
FROM by_minute WHERE time_bucket >= {NOW_SQL} - INTERVAL 10 MINUTE"""


def ingestion_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find gaps of two or more consecutive hours in which no file was ingested."""
    return ingestion.ingestion_gaps(_hourly_quality_metrics(spark, data_dir), as_of)


INGESTION_GAPS_SQL = f"""{LAYERS_SQL}, active AS (
    SELECT DISTINCT date_trunc('hour', ingestion_time) AS start FROM bronze
), idle AS (
    SELECT unnest(range(min(start), {NOW_SQL}, INTERVAL 1 HOUR)) AS start FROM active
    EXCEPT FROM active
), runs AS (
    SELECT start, start - to_hours(row_number() OVER (ORDER BY start)) AS run FROM idle
)
SELECT min(start) AS gap_start, max(start) + INTERVAL 1 HOUR AS gap_end, count(*) AS empty_hours,
       gap_end = {NOW_SQL} AS is_open
FROM runs GROUP BY run HAVING empty_hours >= 2"""


def unprocessed_files(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find landing files whose current contents have not been ingested into bronze."""
    listing_df = read_export(spark, data_dir, "file_listing")
    return ingestion.unprocessed_files(listing_df, feed.bronze(spark, data_dir), as_of)


UNPROCESSED_FILES_SQL = f"""{LAYERS_SQL}, files AS (
    SELECT * REPLACE ({utc_sql("file_modified_time")}),
           (SELECT max(ingestion_time) FROM bronze WHERE source_file = file_listing.source_file)
               AS last_ingestion
    FROM file_listing
)
SELECT *, CASE WHEN last_ingestion IS NOT NULL THEN 'CHANGED' WHEN size_bytes = 0 THEN 'EMPTY'
               WHEN file_modified_time < {NOW_SQL} - INTERVAL 1 HOUR THEN 'STUCK'
               ELSE 'PENDING' END AS problem
FROM files WHERE last_ingestion IS NULL OR file_modified_time > last_ingestion"""
