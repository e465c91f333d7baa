"""Readmit quarantined orders to silver, either as is or after manual correction.

Readmitted orders are visible in silver immediately, and the next load run propagates them to the
audit log and gold tables. The original rows stay in the quarantine table as a historical record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.functions.clock import Clock
from orderloom.operators import validation
from orderloom.operators.expectations import Rules
from orderloom.plans.layouts import QUARANTINE
from orderloom.plans.warehouse import READMITTED, REPAIR_OUTCOMES, Warehouse
from orderloom.sources import storage
from orderloom.sources.tables import materialize

# Schema for manual corrections. A null leaves the value unchanged, and the latest fix applies.
FIXES_SCHEMA = """
    fix_id bigint, record_id string, order_id string, user_id string, amount double,
    fixed_at timestamp"""


def recover_quarantined(
    warehouse: Warehouse, reason: str = "INVALID_AMOUNT", clock: Clock = None
) -> None:
    """Readmit orders quarantined for ``reason``, skipping any that were already readmitted."""
    _readmit(
        validation.recover_quarantined(_read_quarantine(warehouse), reason, clock),
        warehouse,
    )


def repair_quarantined(
    warehouse: Warehouse,
    fixes_df: DataFrame,
    clock: Clock = None,
    rules: Rules = validation.ORDER_RULES,
) -> DataFrame:
    """Apply fixes by ``record_id`` and return the outcome for every quarantined record.

    Records that now pass validation are appended to silver unless already readmitted.
    """
    revalidated_df = validation.apply_fixes(
        _read_quarantine(warehouse), fixes_df, rules
    )
    outcomes_df = materialize(revalidated_df, warehouse.path(REPAIR_OUTCOMES))
    valid_df = outcomes_df.filter(col("outcome") == "REINJECTED")
    _readmit(validation.to_silver_schema(valid_df, clock), warehouse)
    return outcomes_df


def replay_readmissions(previous_path: str, warehouse: Warehouse) -> bool:
    """Replay earlier readmissions of still-quarantined orders; return whether any files existed."""
    if not storage.find(warehouse.spark, previous_path, "*.parquet"):
        return False
    orders_df = warehouse.spark.read.parquet(previous_path)
    _readmit(
        orders_df.join(_read_quarantine(warehouse), "record_id", "left_semi"), warehouse
    )
    return True


def get_unresolved_records(warehouse: Warehouse) -> DataFrame:
    """Return quarantined records not yet readmitted, with the ``record_id`` that fixes refer to."""
    return _exclude_readmitted(_read_quarantine(warehouse), warehouse)


def _read_quarantine(warehouse: Warehouse) -> DataFrame:
    return validation.with_record_id(warehouse.table(QUARANTINE))


def _readmit(orders_df: DataFrame, warehouse: Warehouse) -> None:
    _exclude_readmitted(orders_df, warehouse).write.mode("append").parquet(
        warehouse.path(READMITTED)
    )


def _exclude_readmitted(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    spark = warehouse.spark
    path = warehouse.path(READMITTED)
    if not storage.exists(spark, path):
        return df
    readmitted_ids_df = spark.read.schema(df.select("record_id").schema).parquet(path)
    return df.join(readmitted_ids_df.distinct(), "record_id", "left_anti")
