"""Medallion layers derived from the exported order feed, used as query inputs.

The feed includes timestamps recorded at load time. Queries use these instead of the wall
clock, so results are deterministic across runs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from orderloom.functions.clock import utc
from orderloom.operators.dedup import latest_per_key, silver_orders_deduped
from orderloom.operators.expectations import Rules
from orderloom.operators.validation import ORDER_RULES, quarantine_orders, silver_orders
from orderloom.plans.layouts import Layout, QualityGate, standard_layout
from orderloom.plans.warehouse import DerivedTables
from orderloom.sources.exports import read_export
from orderloom.sources.storage import scratch_folder
from orderloom.sources.tables import materialize
from orderloom.streaming.appends import catch_up

# Timestamp of the export, used as the default reference time for queries.
AS_OF = utc(2025, 6, 30, 18)


def bronze(spark: SparkSession, data_dir: str, stream: bool = False) -> DataFrame:
    return read_export(spark, data_dir, "order_feed", stream)


def silver(spark: SparkSession, data_dir: str, stream: bool = False) -> DataFrame:
    bronze_df = bronze(spark, data_dir, stream)
    return silver_orders(bronze_df, col("processed_time"), keep=["record_id"])


def quarantine(
    spark: SparkSession, data_dir: str, stream: bool = False, complete: bool = False
) -> DataFrame:
    bronze_df = bronze(spark, data_dir, stream)
    return quarantine_orders(
        bronze_df, col("processed_time"), complete, keep=["record_id"]
    )


def deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_orders(silver(spark, data_dir))


def deduplicate_orders(orders_df: DataFrame) -> DataFrame:
    """Return the last processed version of each order."""
    return silver_orders_deduped(orders_df, [desc("record_id")])


def newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order by event time, breaking ties by earliest arrival."""
    tiebreakers = ["processed_time", "record_id"]
    return latest_per_key(
        silver(spark, data_dir), ["order_id"], "order_timestamp", tiebreakers
    )


def layout(as_of: datetime = AS_OF, rules: Rules = ORDER_RULES) -> Layout:
    return standard_layout(
        QualityGate(col("processed_time"), rules, keep=["record_id"]), as_of
    )


def tables(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DerivedTables:
    """Return all thirteen tables, keyed by name."""
    return DerivedTables(bronze(spark, data_dir), layout(as_of))


def materialize_view(df: DataFrame, table_name: str) -> DataFrame:
    return materialize(df, scratch_folder(df.sparkSession, table_name))


def materialize_stream(stream: DataFrame, table_name: str) -> DataFrame:
    return catch_up(stream, scratch_folder(stream.sparkSession, table_name))
