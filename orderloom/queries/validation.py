"""Raw order validation and quarantine handling."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import expectations, validation
from orderloom.operators.figures import literal_table
from orderloom.plans import readmission
from orderloom.plans.layouts import QUARANTINE, SILVER
from orderloom.plans.upkeep import RuleViolationError, validate_and_publish
from orderloom.plans.warehouse import Warehouse
from orderloom.queries import feed
from orderloom.queries.feed import AS_OF
from orderloom.queries.sql import LAYERS_SQL, NOW_SQL, VALID_SQL
from orderloom.session import run_in_parallel
from orderloom.sources import landing
from orderloom.sources.exports import read_export
from orderloom.sources.storage import scratch_folder
from orderloom.sources.tables import materialize, read_table, get_table_schema_store


def rescue_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines against the order schema, keeping nonconforming values as rescued data."""
    lines_df = read_export(spark, data_dir, "landing_lines").drop("file_modified_time")
    return landing.rescue_columns(lines_df)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid orders into a silver table, with parsed order timestamps."""
    return feed.materialize_stream(
        feed.silver(spark, data_dir, stream=True).drop("record_id"), SILVER
    )


SILVER_ORDERS_SQL = f"""{LAYERS_SQL}
SELECT order_id, user_id, product_id, amount, status, order_time AS order_timestamp, created_at,
       ingestion_time, source_file, file_modified_time, operation_type, processed_time
FROM silver"""


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders that fail validation into a quarantine table, with their rejection reasons."""
    quarantine_df = feed.quarantine(spark, data_dir, stream=True).drop("record_id")
    return feed.materialize_stream(quarantine_df, QUARANTINE)


QUARANTINE_ORDERS_SQL = f"""{LAYERS_SQL}
SELECT order_id, user_id, product_id, amount, status, order_timestamp, ingestion_time,
       source_file, quarantine_reason, processed_time AS quarantine_time
FROM quarantine"""


def expect_or_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows that pass every rule, and report pass and fail counts per rule."""
    bronze_df = feed.bronze(spark, data_dir)
    feed.materialize_view(
        expectations.expect_or_drop(bronze_df, validation.ORDER_RULES), "passed"
    )
    return expectations.rule_report(bronze_df, validation.ORDER_RULES)


EXPECT_OR_DROP_SQL = f"""
SELECT rule_name, passed_rows, total - passed_rows AS failed_rows
FROM (
    SELECT count(*) AS total,
           count(user_id) AS valid_user_id,
           count(*) FILTER (amount > 0) AS valid_amount,
           count(order_id) AS valid_order_id,
           count(*) FILTER ({VALID_SQL}) AS all_rules
    FROM order_feed
) UNPIVOT (passed_rows FOR rule_name IN (valid_user_id, valid_amount, valid_order_id, all_rules))"""


def expect_or_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all-or-nothing loads of the raw and validated feeds, and report each outcome."""
    bronze_df = feed.bronze(spark, data_dir)
    rules = validation.ORDER_RULES
    inputs = {
        "raw": bronze_df,
        "validated": expectations.expect_or_drop(bronze_df, rules),
    }

    def run_load(name: str) -> tuple:
        target_path = scratch_folder(spark, name)
        try:
            validate_and_publish(inputs[name], rules, target_path)
            load_result = inputs[name].count(), 0, "COMPLETED"
        except RuleViolationError as error:
            load_result = error.input_rows, error.violating_rows, "FAILED"
        is_published = get_table_schema_store(spark, target_path).latest() is not None
        return (
            name,
            *load_result,
            read_table(spark, target_path).count() if is_published else 0,
        )

    return literal_table(
        spark,
        run_in_parallel(spark, run_load, inputs),
        "load_name string, input_rows bigint, violating_rows bigint, outcome string, "
        "published_rows bigint",
    )


EXPECT_OR_FAIL_SQL = f"""
WITH counts AS (
    SELECT count(*) AS total, count(*) FILTER ({VALID_SQL}) AS passing FROM order_feed
)
SELECT 'raw' AS load_name, total AS input_rows, total - passing AS violating_rows,
       if(total = passing, 'COMPLETED', 'FAILED') AS outcome,
       if(total = passing, total, 0) AS published_rows
FROM counts
UNION ALL SELECT 'validated', passing, 0, 'COMPLETED', passing FROM counts"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a complete quarantine table and reconcile row counts across layers per source file."""
    quarantine_df = feed.materialize_view(
        feed.quarantine(spark, data_dir, complete=True), QUARANTINE
    )
    return validation.layer_reconciliation(
        feed.bronze(spark, data_dir), feed.silver(spark, data_dir), quarantine_df
    )


LAYER_RECONCILIATION_SQL = f"""{LAYERS_SQL}
SELECT source_file, count(*) AS bronze_rows, count(*) FILTER ({VALID_SQL}) AS silver_rows,
       count(*) FILTER (quarantine_reason = 'NULL_USER_ID') AS null_user_rows,
       count(*) FILTER (quarantine_reason = 'INVALID_AMOUNT') AS invalid_amount_rows,
       count(*) FILTER (quarantine_reason = 'NULL_ORDER_ID') AS null_order_rows,
       count(*) FILTER (quarantine_reason IS NULL AND amount IS NULL) AS unknown_rows
FROM bronze GROUP BY source_file"""


def recover_quarantined(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return silver after recovering orders quarantined for an invalid amount, such as refunds."""
    layers = {
        SILVER: feed.silver(spark, data_dir),
        QUARANTINE: feed.quarantine(spark, data_dir),
    }
    warehouse = _stored(spark, layers)
    readmission.recover_quarantined(warehouse, "INVALID_AMOUNT", as_of)
    return warehouse.silver().drop("record_id")


RECOVER_QUARANTINED_SQL = f"""{LAYERS_SQL}
SELECT order_id, user_id, product_id, amount, status, order_time AS order_timestamp, created_at,
       ingestion_time, source_file, file_modified_time, operation_type, processed_time,
       false AS is_recovered
FROM silver
UNION ALL
SELECT order_id, user_id, product_id, amount, status, order_time, NULL,
       ingestion_time, source_file, NULL, NULL, {NOW_SQL}, true
FROM quarantine WHERE quarantine_reason = 'INVALID_AMOUNT'"""


def repair_quarantined(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply manual fixes to quarantined orders, reload the valid ones, and return the outcomes."""
    quarantine_df = feed.quarantine(spark, data_dir, complete=True)
    warehouse = _stored(
        spark, {SILVER: feed.silver(spark, data_dir), QUARANTINE: quarantine_df}
    )
    fixes_df = read_export(spark, data_dir, "quarantine_fixes")
    outcomes_df = readmission.repair_quarantined(warehouse, fixes_df, as_of)
    return outcomes_df.select(
        "record_id", "fix_id", *validation.FIXABLE_COLUMNS, "outcome"
    )


REPAIR_QUARANTINED_SQL = f"""
WITH rejected AS (
    SELECT DISTINCT record_id, order_id, user_id, amount
    FROM order_feed WHERE ({VALID_SQL}) IS NOT TRUE
), fix AS (
    FROM quarantine_fixes
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY fixed_at DESC, fix_id DESC) = 1
), fixed AS (
    SELECT record_id, fix_id, coalesce(fix.order_id, rejected.order_id) AS order_id,
           coalesce(fix.user_id, rejected.user_id) AS user_id,
           coalesce(fix.amount, rejected.amount) AS amount
    FROM rejected LEFT JOIN fix USING (record_id)
)
SELECT *, CASE WHEN fix_id IS NULL THEN 'NO_FIX' WHEN {VALID_SQL} THEN 'REINJECTED'
               ELSE 'STILL_INVALID' END AS outcome
FROM fixed"""


def _stored(spark: SparkSession, tables: dict[str, DataFrame]) -> Warehouse:
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"), feed.layout())
    run_in_parallel(
        spark, lambda name: materialize(tables[name], warehouse.path(name)), tables
    )
    return warehouse
