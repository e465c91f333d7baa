"""Validate raw orders into silver and quarantine, and recover quarantined orders."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lit,
    md5,
    struct,
    to_json,
)

from orderloom.functions.clock import Clock, to_timestamp_column, parse_iso_timestamp
from orderloom.functions.segments import first_matching_label
from orderloom.operators.expectations import (
    Rules,
    violates_any_rule,
    rule_conditions,
    expect_or_drop,
    passes,
)
from orderloom.operators.figures import union_by_name
from orderloom.operators.ranking import first_per_key

# Data quality rules an order must pass to be written to silver.
ORDER_RULES = {
    "valid_user_id": "user_id IS NOT NULL",
    "valid_amount": "amount > 0",
    "valid_order_id": "order_id IS NOT NULL",
}

# Additional rule for strict loads: the whole record must match the schema.
SCHEMA_RULES = {"valid_json": "_rescued_data IS NULL"}

# Quarantine reasons in priority order; only the first match is recorded.
QUARANTINE_REASONS = {
    "NULL_USER_ID": "user_id IS NULL",
    "INVALID_AMOUNT": "amount <= 0",
    "NULL_ORDER_ID": "order_id IS NULL",
}
UNKNOWN_REASON = "UNKNOWN"

ORDER_COLUMNS = ("order_id", "user_id", "product_id", "amount", "status")
FIXABLE_COLUMNS = ("order_id", "user_id", "amount")


def silver_orders(
    bronze: DataFrame,
    clock: Clock = None,
    rules: Rules = ORDER_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return orders that pass the rules, with a parsed order timestamp and ``processed_time``.

    Unparseable timestamps become null. Extra bronze columns are dropped unless listed in ``keep``.
    """
    return expect_or_drop(bronze, rules).select(
        *keep,
        *ORDER_COLUMNS,
        parse_iso_timestamp("order_timestamp").alias("order_timestamp"),
        "created_at",
        "ingestion_time",
        "source_file",
        "file_modified_time",
        "operation_type",
        to_timestamp_column(clock).alias("processed_time"),
    )


def quarantine_reason() -> Column:
    return first_matching_label(
        rule_conditions(QUARANTINE_REASONS).items(), UNKNOWN_REASON
    )


def is_quarantined(complete: bool = False, rules: Rules = ORDER_RULES) -> Column:
    has_reason = reduce(operator.or_, rule_conditions(QUARANTINE_REASONS).values())
    return (
        violates_any_rule(rules) if complete else has_reason & violates_any_rule(rules)
    )


def quarantine_orders(
    bronze: DataFrame,
    clock: Clock = None,
    complete: bool = False,
    rules: Rules = ORDER_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the raw orders that violate a rule and match a quarantine reason.

    An order with both IDs but a null amount fails validation without matching any reason.
    ``complete`` also quarantines such orders, as ``UNKNOWN``, so that the silver and quarantine
    row counts add up to bronze.
    """
    return bronze.filter(is_quarantined(complete, rules)).select(
        *keep,
        *ORDER_COLUMNS,
        "order_timestamp",
        "ingestion_time",
        "source_file",
        quarantine_reason().alias("quarantine_reason"),
        to_timestamp_column(clock).alias("quarantine_time"),
    )


def layer_reconciliation(
    bronze: DataFrame, silver: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Count rows per source file in bronze, in silver and for each quarantine reason.

    Each table is counted independently, so missing or duplicate rows show up as a mismatch.
    """
    count_aliases = {
        "bronze": "bronze_rows",
        "silver": "silver_rows",
        "NULL_USER_ID": "null_user_rows",
        "INVALID_AMOUNT": "invalid_amount_rows",
        "NULL_ORDER_ID": "null_order_rows",
        UNKNOWN_REASON: "unknown_rows",
    }
    labeled_rows = union_by_name(
        [
            bronze.select("source_file", lit("bronze").alias("place")),
            silver.select("source_file", lit("silver").alias("place")),
            quarantine.select("source_file", col("quarantine_reason").alias("place")),
        ]
    )
    return labeled_rows.groupBy("source_file").agg(
        *(
            count_if(col("place") == label).alias(name)
            for label, name in count_aliases.items()
        )
    )


def with_record_id(quarantine: DataFrame) -> DataFrame:
    """Add a ``record_id`` hashed from the source file and order values, unless one exists.

    The ID is deterministic, so fixes can be reapplied after the tables are rebuilt.
    """
    if "record_id" in quarantine.columns:
        return quarantine
    record_json = to_json(struct("source_file", *ORDER_COLUMNS, "order_timestamp"))
    return quarantine.select(md5(record_json).alias("record_id"), "*")


def to_silver_schema(quarantined: DataFrame, clock: Clock = None) -> DataFrame:
    """Convert quarantined rows to the silver schema, filling missing columns with nulls."""
    keep = ["record_id"] if "record_id" in quarantined.columns else []
    missing_columns = {
        "created_at": lit(None).cast("string"),
        "file_modified_time": lit(None).cast("timestamp"),
        "operation_type": lit(None).cast("string"),
    }
    return silver_orders(
        quarantined.withColumns(missing_columns), clock, rules={}, keep=keep
    )


def recover_quarantined(
    quarantine: DataFrame, reason: str = "INVALID_AMOUNT", clock: Clock = None
) -> DataFrame:
    """Return orders quarantined for ``reason``, such as refunds, as silver rows.

    Orders with a null amount are excluded.
    """
    is_recoverable = (col("quarantine_reason") == reason) & col("amount").isNotNull()
    return to_silver_schema(quarantine.filter(is_recoverable), clock)


def apply_fixes(
    quarantine: DataFrame, fixes: DataFrame, rules: Rules = ORDER_RULES
) -> DataFrame:
    """Deduplicate quarantined records, apply the latest fix to each, and add an ``outcome``."""
    latest_fixes = first_per_key(
        fixes, ["record_id"], [desc("fixed_at"), desc("fix_id")]
    ).select("record_id", "fix_id", struct(*FIXABLE_COLUMNS).alias("fix"))
    outcome = first_matching_label(
        [("NO_FIX", col("fix").isNull()), ("REINJECTED", passes(rules))],
        "STILL_INVALID",
    )
    return (
        first_per_key(quarantine, ["record_id"], ["quarantine_time"])
        .join(latest_fixes, "record_id", "left")
        .withColumns({name: coalesce(f"fix.{name}", name) for name in FIXABLE_COLUMNS})
        .withColumn("outcome", outcome)
        .drop("fix")
    )
