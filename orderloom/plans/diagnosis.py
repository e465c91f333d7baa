"""Diagnostics for a load that runs but has missing or incorrect data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from orderloom.functions.clock import resolve_as_of
from orderloom.operators import ingestion, quarantine
from orderloom.operators.dedup import find_duplicate_keys
from orderloom.operators.expectations import rule_totals
from orderloom.plans.layouts import BRONZE, QUARANTINE, QUARANTINE_SUMMARY, SILVER
from orderloom.plans.medallion import MedallionLoad
from orderloom.plans.monitoring import view_lag
from orderloom.sources.landing import list_files


def diagnose(load: MedallionLoad) -> dict[str, DataFrame]:
    """Return findings by check name, from landing to gold, each with the most severe rows first."""
    config = load.config
    warehouse = load.warehouse()
    now = resolve_as_of(load.config.clock)
    bronze = warehouse.table(BRONZE)
    landing_files = list_files(load.spark, config.landing, config.source_options)
    gaps = ingestion.ingestion_gaps(ingestion.data_quality_metrics(bronze), now)
    duplicate_orders = find_duplicate_keys(warehouse.table(SILVER), ["order_id"])
    findings = {
        "last_ingested": ingestion.last_ingested(bronze),
        "unprocessed_files": ingestion.unprocessed_files(
            landing_files, bronze, now
        ).orderBy("file_modified_time"),
        "ingestion_gaps": gaps.orderBy(desc("gap_end")),
        "quality_rules": rule_totals(warehouse.quality_log().read()),
        "resent_orders": duplicate_orders.orderBy(desc("dup_count")),
        "view_lag": view_lag(warehouse).orderBy(desc("rows_behind"), "view"),
    }
    if QUARANTINE in load.layout.names:
        daily_stats = quarantine.quarantine_anomalies(
            warehouse.table(QUARANTINE_SUMMARY)
        )
        anomalies = daily_stats.filter(col("is_spike") | col("is_new_reason"))
        today_counts = quarantine.quarantine_file_counts(
            warehouse.table(QUARANTINE, since=now), now
        )
        findings["quarantine_anomalies"] = anomalies.orderBy(desc("quarantine_date"))
        findings["quarantined_today"] = today_counts.orderBy(desc("quarantine_count"))
    return findings
