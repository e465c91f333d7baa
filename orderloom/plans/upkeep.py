"""Scheduled table maintenance: daily restatements, history exports, backups and strict loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when, year

from orderloom.functions.clock import Clock, to_timestamp_column, utc_date
from orderloom.functions.money import exact_sum
from orderloom.operators.expectations import (
    ALL_RULES,
    Rules,
    expect_or_fail,
    rule_report,
)
from orderloom.operators.snapshots import diff_view
from orderloom.plans.layouts import DAILY_SALES, SILVER
from orderloom.plans.views import initialize_empty_views, restate_dates
from orderloom.plans.warehouse import Warehouse
from orderloom.sources import storage
from orderloom.sources.tables import (
    append_batch,
    resume_partition_overwrite,
    is_in_dates,
    materialize,
    materialize_partitioned,
    read_table,
    list_partition_dates,
    write_if_absent,
)


def restate_daily_sales(
    warehouse: Warehouse, batch_df: DataFrame, delivery: int
) -> DataFrame:
    """Append a batch of silver rows, partitioned by order date, and recompute the affected dates.

    ``delivery`` is the batch ID. The recompute reads no other partitions. Returns a lazy DataFrame
    of every stored date with its totals and whether it was ``kept``, ``restated`` or ``new``.
    """
    initialize_empty_views(warehouse, SILVER, batch_df)
    existing_dates = list_partition_dates(warehouse.spark, warehouse.path(DAILY_SALES))
    time_column = warehouse.layout.find(DAILY_SALES).clock
    affected_dates = append_batch(
        batch_df, warehouse.dated_path(SILVER, time_column), time_column, delivery
    )
    restate_dates(warehouse, SILVER, time_column, affected_dates)
    action = (
        when(~is_in_dates("order_date", affected_dates), "kept")
        .when(is_in_dates("order_date", existing_dates), "restated")
        .otherwise("new")
    )
    sales_by_date = warehouse.table(DAILY_SALES).groupBy("order_date")
    return sales_by_date.agg(
        F.count("*").alias("user_rows"),
        F.sum("total_orders").alias("total_orders"),
        exact_sum("total_sales").alias("total_sales"),
        action.alias("action"),
    )


def audit_view(
    expected_df: DataFrame, target: str, keys: Sequence[str], diff_path: str
) -> DataFrame:
    """Diff a stored view against the expected rows, save the diff, and refresh the view."""
    spark = expected_df.sparkSession
    with storage.temporary_folder(spark, "audit") as staging_dir:
        expected_df = storage.stage(expected_df, "current", staging_dir)
        diff_df = materialize(
            diff_view(read_table(spark, target), expected_df, keys), diff_path
        )
        materialize(expected_df, target)
    return diff_df


def export_history(snapshots_df: DataFrame, target: str) -> DataFrame:
    """Upsert daily snapshots into the dashboard history by date and return the full history."""
    spark = snapshots_df.sparkSession
    output_df = snapshots_df.withColumn("year", year("snapshot_date"))
    if storage.exists(spark, target):
        resume_partition_overwrite(spark, target)
        output_df = storage.stage(output_df, "history-days")
        existing_df = read_table(spark, target).join(output_df, "year", "left_semi")
        output_df = output_df.unionByName(
            existing_df.join(output_df, "snapshot_date", "left_anti")
        )
    materialize_partitioned(output_df, target, by="year")
    return read_table(spark, target).drop("year")


def snapshot_table(df: DataFrame, target: str, as_of: Clock = None) -> DataFrame:
    """Back up a table with its ``backup_date``, unless the target exists, and return the backup."""
    write_if_absent(
        df.withColumn("backup_date", utc_date(to_timestamp_column(as_of))), target
    )
    return read_table(df.sparkSession, target)


class RuleViolationError(Exception):
    """Raised when the input to a strict load violates a data quality rule."""

    def __init__(
        self, failures_by_rule: dict[str, int], violating_rows: int, input_rows: int
    ):
        failure_summary = ", ".join(
            f"{name} ({count} rows)"
            for name, count in failures_by_rule.items()
            if count
        )
        super().__init__(
            f"{violating_rows} of {input_rows} rows break a quality rule: {failure_summary}"
        )
        self.violating_rows = violating_rows
        self.input_rows = input_rows


def validate_and_publish(df: DataFrame, rules: Rules, target: str) -> DataFrame:
    """Publish the DataFrame only if every row passes all rules.

    An initial scan of the rules' columns rejects invalid input before anything is written. The
    rules are enforced again during the write, in case the input has changed since the scan.
    """
    report = {row.rule_name: row for row in rule_report(df, rules).collect()}
    totals = report.pop(ALL_RULES)
    if totals.failed_rows:
        failures_by_rule = {name: row.failed_rows for name, row in report.items()}
        raise RuleViolationError(
            failures_by_rule,
            totals.failed_rows,
            totals.passed_rows + totals.failed_rows,
        )
    return materialize(expect_or_fail(df, rules), target)
