"""Assign SLA alert levels to a stream of metric readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from orderloom.operators.alerts import sla_alerts
from orderloom.streaming.batches import BatchedTable
from orderloom.streaming.upserts import MergedTable


class GradedReadings(MergedTable):
    """Deduplicated metric readings with the alert level assigned by the rules.

    Readings can arrive arbitrarily late, so no watermark could safely evict streaming
    deduplication state. Each batch is anti-joined against the table instead. Duplicates share the
    original's timestamp, so only stored rows within the batch's time range are read.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: DataFrame):
        self.rules = rules
        self.stored = BatchedTable(spark, folder)

    def read(self) -> DataFrame:
        return self.stored.read()

    def _apply(self, batch_df: DataFrame, batch_id: int, scratch_dir: str) -> None:
        alerts_df = sla_alerts(batch_df, self.rules)
        if batch_id:
            observed_micros = unix_micros("observed_at")
            time_range = batch_df.agg(
                F.min(observed_micros), F.max(observed_micros)
            ).first()
            earliest, latest = (timestamp_micros(lit(micros)) for micros in time_range)
            existing_df = self.stored.rows().filter(
                col("observed_at").between(earliest, latest)
            )
            alerts_df = alerts_df.join(existing_df, "reading_id", "left_anti").select(
                *alerts_df.columns
            )
        self.stored.write(batch_id, alerts_df)
