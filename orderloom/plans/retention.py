"""Time-based retention for stored tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql.functions import col

from orderloom.functions.clock import to_timestamp_column, resolve_as_of, utc_date
from orderloom.plans.layouts import AUDIT, LOAD_TIME_COLUMNS, QUARANTINE
from orderloom.plans.warehouse import Warehouse
from orderloom.sources import tables
from orderloom.sources.schemas import PARTITION_DATE

# Quarantined rows are kept for analysis, audit rows for compliance.
RETENTION_DAYS = {QUARANTINE: 90, AUDIT: 365}


def purge(
    warehouse: Warehouse, name: str, retention: timedelta, as_of: datetime | None = None
) -> int:
    """Delete rows whose load time is older than ``retention`` and return the number deleted.

    Rows exactly at the cutoff are retained. Older date partitions are dropped and the cutoff
    partition is rewritten. Newer partitions are never read, so a load can run concurrently.
    """
    spark = warehouse.spark
    target = warehouse.path(name)
    time_column = LOAD_TIME_COLUMNS[name]
    cutoff = resolve_as_of(as_of) - retention
    is_expired = col(time_column) < to_timestamp_column(cutoff)
    tables.resume_partition_overwrite(spark, target)
    candidates_df = tables.read_table(spark, target, until=cutoff)
    expired_counts_by_date = dict(
        candidates_df.filter(is_expired)
        .groupBy(utc_date(time_column))
        .count()
        .collect()
    )
    if expired_counts_by_date:
        retained_df = tables.with_date_partition(
            candidates_df.filter(~is_expired), time_column
        )
        tables.materialize_partitioned(
            retained_df, target, PARTITION_DATE, emptied=expired_counts_by_date
        )
    return sum(expired_counts_by_date.values())
