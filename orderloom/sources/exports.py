"""Read exported tables, each stored as a ``<name>.parquet`` file or directory in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.storage import join

SCHEMAS = {
    # Raw orders with their recorded ingestion and validation timestamps.
    "order_feed": """
        record_id bigint, order_id string, user_id string, product_id string, amount double,
        status string, order_timestamp string, created_at string, ingestion_time timestamp,
        source_file string, file_modified_time timestamp, operation_type string,
        processed_time timestamp""",
    # Order CDC events (inserts, updates and deletes), sequenced by order_timestamp.
    "order_changes": """
        change_id bigint, order_id string, user_id string, product_id string, amount double,
        status string, order_timestamp timestamp, operation_type string, source_file string,
        ingestion_time timestamp, processed_time timestamp""",
    # Raw lines from the files in a landing folder.
    "landing_lines": """
        source_file string, line_no bigint, file_modified_time timestamp, line string""",
    # The latest file listing of a landing folder.
    "file_listing": "source_file string, file_modified_time timestamp, size_bytes bigint",
    # Manual corrections to raw orders; null leaves the original value unchanged.
    "quarantine_fixes": """
        fix_id bigint, record_id bigint, order_id string, user_id string, amount double,
        fixed_at timestamp""",
    # Health checks of load jobs.
    "run_log": """
        check_id bigint, job_id string, job_name string, check_time timestamp, state string,
        update_time timestamp, update_state string, error_message string""",
    # Gauge metrics reported by load jobs.
    "metric_readings": """
        reading_id bigint, job_id string, metric string, observed_at timestamp, value double""",
    # Alert thresholds for those metrics; a higher priority is more severe.
    "alert_rules": """
        rule_id bigint, metric string, comparison string, threshold double, level string,
        priority int""",
}


def read_export(
    spark: SparkSession, folder: str, name: str, stream: bool = False
) -> DataFrame:
    """Read an exported table as a batch or a stream. Streaming requires an entry in ``SCHEMAS``."""
    if stream:
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        return spark.readStream.schema(SCHEMAS[name]).parquet(
            join(folder, f"{name}[.]parquet")
        )
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(join(folder, f"{name}.parquet"))
