"""Ingestion monitoring: volumes, rates, gaps and unprocessed files."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    desc,
    explode,
    explode_outer,
    inline,
    lead,
    lit,
    map_filter,
    struct,
    when,
)

from orderloom.functions.clock import (
    HOUR,
    MINUTE,
    Clock,
    elapsed_units,
    floor_to,
    hour_start,
    to_timestamp_column,
    shift_timestamp,
    utc_date,
    utc_hour,
    within_last,
)


def filter_recent_rows(
    df: DataFrame, column: str, lookback: timedelta, as_of: Clock = None
) -> DataFrame:
    """Keep rows with a timestamp at or after ``as_of - lookback``, with no upper bound."""
    return df.filter(within_last(column, lookback, as_of))


def data_quality_metrics(bronze: DataFrame) -> DataFrame:
    """Return record and file counts and the first and last ingestion time for each hour."""
    return bronze.groupBy(
        utc_date("ingestion_time").alias("metric_date"),
        utc_hour("ingestion_time").alias("metric_hour"),
    ).agg(
        count("*").alias("total_records_ingested"),
        count_distinct("source_file").alias("files_processed"),
        F.min("ingestion_time").alias("first_record_time"),
        F.max("ingestion_time").alias("last_record_time"),
    )


def ingestion_report(hourly_metrics: DataFrame) -> DataFrame:
    """Return the hourly ingestion metrics, newest first."""
    return hourly_metrics.orderBy(desc("metric_date"), desc("metric_hour"))


def bronze_stats(bronze: DataFrame) -> DataFrame:
    """Return the bronze table's size and time range. ``last_file`` is last by name, not by time."""
    file_stats = bronze.groupBy("source_file").agg(
        count("*").alias("rows"),
        F.min("ingestion_time").alias("first"),
        F.max("ingestion_time").alias("last"),
    )
    return file_stats.agg(
        coalesce(F.sum("rows"), lit(0)).alias("total_records"),
        count("source_file").alias("total_files"),
        F.min("first").alias("first_ingestion"),
        F.max("last").alias("last_ingestion"),
        F.max("source_file").alias("last_file"),
    )


def last_ingested(bronze: DataFrame) -> DataFrame:
    """Return the high-water marks for file name and ingestion time."""
    return bronze_stats(bronze).select("last_file", "last_ingestion")


def minute_throughput(
    bronze: DataFrame, as_of: Clock = None, lookback: timedelta = 10 * MINUTE
) -> DataFrame:
    """Return record and file counts and mean raw amount per recent minute with data, newest first."""
    return (
        filter_recent_rows(bronze, "ingestion_time", lookback, as_of)
        .groupBy(floor_to("ingestion_time", MINUTE).alias("time_bucket"))
        .agg(
            count("*").alias("records_per_minute"),
            count_distinct("source_file").alias("files_in_minute"),
            avg("amount").alias("avg_amount"),
        )
        .orderBy(desc("time_bucket"))
    )


def ingestion_rate(
    bronze: DataFrame, as_of: Clock = None, lookback: timedelta = HOUR
) -> DataFrame:
    """Count records and files for each recent minute with data, newest first."""
    return minute_throughput(bronze, as_of, lookback).select(
        "time_bucket",
        "records_per_minute",
        col("files_in_minute").alias("files_processed"),
    )


def ingestion_gaps(
    hourly_metrics: DataFrame, as_of: Clock = None, min_hours: int = 2
) -> DataFrame:
    """Find gaps of at least ``min_hours`` complete clock hours with no ingestion.

    The hourly metrics omit empty hours, so gaps are measured between consecutive rows. A gap that
    reaches the current hour is flagged ``is_open``. The input size grows with elapsed time rather
    than data volume.
    """
    current_start = hour_start("metric_date", "metric_hour")
    as_of_hour = floor_to(to_timestamp_column(as_of), HOUR)
    next_start = lead(current_start).over(Window.orderBy(current_start))
    return (
        hourly_metrics.filter(current_start < as_of_hour)
        .select(
            shift_timestamp(current_start, HOUR).alias("gap_start"),
            coalesce(next_start, as_of_hour).alias("gap_end"),
        )
        .withColumn("empty_hours", elapsed_units("gap_start", "gap_end", HOUR))
        .withColumn("is_open", col("gap_end") == as_of_hour)
        .filter(col("empty_hours") >= min_hours)
    )


def unprocessed_files(
    listing: DataFrame,
    bronze: DataFrame,
    as_of: Clock = None,
    grace_period: timedelta = HOUR,
) -> DataFrame:
    """Return listed files whose current content is not in bronze, with the reason in ``problem``.

    An ingested file is ``CHANGED`` if it was modified afterwards. A file not yet ingested is
    ``EMPTY`` if its size is zero, ``PENDING`` if modified within ``grace_period``, or else ``STUCK``.
    """
    ingested_files = bronze.groupBy("source_file").agg(
        F.max("ingestion_time").alias("last_ingestion")
    )
    last_ingestion = col("last_ingestion")
    problem = (
        when(
            last_ingestion.isNotNull(),
            when(col("file_modified_time") > last_ingestion, "CHANGED"),
        )
        .when(col("size_bytes") == 0, "EMPTY")
        .when(within_last("file_modified_time", grace_period, as_of), "PENDING")
        .otherwise("STUCK")
    )
    return (
        listing.join(ingested_files, "source_file", "left")
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull())
    )


def schema_drift(rescued: DataFrame) -> DataFrame:
    """Return line and file counts and first and last seen times for fields that violate the schema.

    Lines that are not JSON objects are reported under a null ``field_name``.
    """
    drifted_fields = when(col("is_malformed"), array(lit(None))).otherwise(
        col("rescued_fields")
    )
    return (
        rescued.withColumn("field_name", explode(drifted_fields))
        .groupBy("field_name")
        .agg(
            count("*").alias("line_count"),
            count_distinct("source_file").alias("file_count"),
            F.min("file_modified_time").alias("first_seen"),
            F.max("file_modified_time").alias("last_seen"),
        )
    )


def field_coverage(bronze: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Count non-null and null rows per field in one scan. ``fields`` maps names to columns."""
    counts = []
    for name, column in fields.items():
        non_null_count = count(_quoted_column(column))
        counts.append(
            struct(
                lit(name).alias("field_name"),
                non_null_count.alias("non_null_rows"),
                (count("*") - non_null_count).alias("null_rows"),
            )
        )
    return bronze.agg(array(*counts).alias("counts")).select(inline("counts"))


def field_values(bronze: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Unpivot string fields to one row per non-null value, or one null row if an order has none."""
    entries = (
        expr
        for name, column in fields.items()
        for expr in (lit(name), _quoted_column(column))
    )
    values = create_map(*entries).cast("map<string,string>")
    non_null_values = map_filter(values, lambda _, value: value.isNotNull())
    return bronze.select(
        "source_file",
        "order_id",
        explode_outer(non_null_values).alias("field_name", "field_value"),
    )


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
