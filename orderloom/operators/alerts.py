"""Evaluate metric readings against a table of alert thresholds."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, when

from orderloom.operators.figures import literal_table
from orderloom.operators.ranking import first_per_key
from orderloom.sources.exports import SCHEMAS

COMPARISONS = {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge}

# SLA rules for the order load: (metric, comparison, threshold, level, priority).
SERVICE_LEVELS = (
    ("rows_per_5min", "<", 10, "ALERT", 3),
    ("silver_minus_bronze", ">", 0, "ALERT", 3),
    ("latency_seconds", "<", 10, "REAL_TIME", 0),
    ("latency_seconds", ">=", 10, "NEAR_REAL_TIME", 1),
    ("latency_seconds", ">=", 60, "BATCH", 2),
    ("latency_seconds", ">=", 300, "ALERT", 3),
    ("quarantine_pct", ">", 10, "ALERT", 3),
    ("late_pct", "<", 5, "GREEN", 0),
    ("late_pct", ">=", 5, "YELLOW", 2),
    ("late_pct", ">", 10, "RED", 3),
)
BREACH_LEVELS = ("ALERT", "RED")


def service_level_rules(spark: SparkSession) -> DataFrame:
    """Return :data:`SERVICE_LEVELS` as a rules DataFrame."""
    rows = [(rule_id, *rule) for rule_id, rule in enumerate(SERVICE_LEVELS, 1)]
    return literal_table(spark, rows, SCHEMAS["alert_rules"])


def sla_alerts(
    readings: DataFrame,
    rules: DataFrame,
    key: str = "reading_id",
    no_data: str | None = "NO_DATA",
) -> DataFrame:
    """Return one row per reading, with the ``rule_id`` and ``level`` of its most severe match.

    If no rule matches, the level is ``OK``, or ``no_data`` if the value is null. Spark broadcasts
    the rules as long as they fit within the broadcast threshold.
    """
    value = col("value")
    meets_threshold = coalesce(
        *(
            when(col("comparison") == symbol, compare(value, col("threshold")))
            for symbol, compare in COMPARISONS.items()
        )
    )
    matches = readings.join(
        rules.withColumnRenamed("metric", "rule_metric"),
        (col("metric") == col("rule_metric")) & meets_threshold,
        "left",
    )
    level = when(value.isNull(), lit(no_data)).otherwise(coalesce("level", lit("OK")))
    most_severe = first_per_key(matches, [key], [desc("priority"), "rule_id"])
    return most_severe.select(*readings.columns, "rule_id", level.alias("level"))


def breaches(alerts: DataFrame) -> DataFrame:
    """Return the readings whose level indicates an SLA breach."""
    return alerts.filter(col("level").isin(*BREACH_LEVELS))
