"""Reports on quarantined orders: counts, reasons, source files and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    unix_date,
)

from orderloom.functions.clock import (
    DAY,
    Clock,
    floor_to,
    to_timestamp_column,
    shift_timestamp,
    utc_date,
)
from orderloom.functions.lists import collect_repeated_values
from orderloom.operators.figures import category_distribution
from orderloom.operators.ranking import top_rows

_DAILY_COUNT_COLUMNS = ("quarantine_date", "quarantine_reason", "quarantine_count")


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Count quarantined rows and affected files per day and reason."""
    quarantine_date = utc_date("quarantine_time").alias("quarantine_date")
    return quarantine.groupBy(quarantine_date, "quarantine_reason").agg(
        count("*").alias("quarantine_count"),
        count_distinct("source_file").alias("affected_files"),
        F.max("quarantine_time").alias("last_quarantine_time"),
    )


def sort_by_quarantine_count(summary_df: DataFrame) -> DataFrame:
    return summary_df.orderBy(
        desc("quarantine_count"), "quarantine_date", "quarantine_reason"
    )


def quarantine_report(summary_df: DataFrame) -> DataFrame:
    """Return the summary counts, sorted by quarantine count descending."""
    return sort_by_quarantine_count(
        summary_df.select(*_DAILY_COUNT_COLUMNS, "affected_files")
    )


def quarantine_breakdown(quarantine: DataFrame) -> DataFrame:
    """Return the count and percentage for each reason, most frequent first."""
    counts_df = category_distribution(
        quarantine, "quarantine_reason", "failed_count", "pct_of_failures"
    )
    return counts_df.orderBy(desc("failed_count"), "quarantine_reason")


def quarantine_trend(summary_df: DataFrame, n: int = 100) -> DataFrame:
    """Return the latest ``n`` data points for the trend chart."""
    newest_first = [desc("quarantine_date"), "quarantine_reason"]
    return top_rows(summary_df.select(*_DAILY_COUNT_COLUMNS), newest_first, n)


def quarantine_file_counts(quarantine: DataFrame, as_of: Clock = None) -> DataFrame:
    """Count today's quarantined rows per reason and file. Scales to any volume, unlike a list."""
    day_start = floor_to(to_timestamp_column(as_of), DAY)
    quarantine_time = col("quarantine_time")
    return (
        quarantine.filter(
            (quarantine_time >= day_start)
            & (quarantine_time < shift_timestamp(day_start, DAY))
        )
        .groupBy("quarantine_reason", "source_file")
        .agg(count("*").alias("quarantine_count"))
    )


def quarantine_files(quarantine: DataFrame, as_of: Clock = None) -> DataFrame:
    """Count today's quarantined rows per reason and list the source file of each row."""
    return (
        quarantine_file_counts(quarantine, as_of)
        .withColumnRenamed("quarantine_count", "rows")
        .groupBy("quarantine_reason")
        .agg(
            F.sum("rows").alias("quarantine_count"),
            collect_repeated_values("source_file", "rows").alias("files"),
        )
    )


def quarantine_anomalies(
    summary_df: DataFrame, spike_factor: float = 2, lookback_days: int = 7
) -> DataFrame:
    """Flag the first day a reason appears, and counts above ``spike_factor`` times its baseline.

    The baseline is the mean over the preceding ``lookback_days``, ignoring days without the reason.
    """
    reason_window = Window.partitionBy("quarantine_reason").orderBy(
        unix_date("quarantine_date")
    )
    baseline = avg("quarantine_count").over(
        reason_window.rangeBetween(-lookback_days, -1)
    )
    return summary_df.select(
        *_DAILY_COUNT_COLUMNS,
        baseline.alias("baseline"),
        coalesce(col("quarantine_count") > baseline * spike_factor, lit(False)).alias(
            "is_spike"
        ),
        (row_number().over(reason_window) == 1).alias("is_new_reason"),
    )
