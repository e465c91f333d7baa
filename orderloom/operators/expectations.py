"""Named data quality rules and handling for rows that violate them.

A rule is a boolean column or SQL condition. Only true passes, so a null fails.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

Rules = Mapping[str, Column | str]

ALL_RULES = "all_rules"


def rule_conditions(rules: Rules) -> dict[str, Column]:
    return {
        name: expr(rule) if isinstance(rule, str) else rule
        for name, rule in rules.items()
    }


def passes(rules: Rules) -> Column:
    """Return a condition that is true if a row passes every rule, otherwise false or null."""
    return reduce(operator.and_, rule_conditions(rules).values(), lit(True))


def violates_any_rule(rules: Rules) -> Column:
    """Return a non-null condition that is true if a row violates any rule."""
    return ~passes(rules).eqNullSafe(True)


def expect_or_drop(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep only the rows that pass every rule."""
    return df.filter(passes(rules))


def expect_or_fail(df: DataFrame, rules: Rules) -> DataFrame:
    """Return all rows, failing the consuming batch or stream with the name of any violated rule.

    The check is a filter, so column pruning cannot remove it.
    """
    for name, condition in rule_conditions(rules).items():
        error = raise_error(lit(f"Quality rule {name} is violated"))
        df = df.filter(when(condition, True).otherwise(error))
    return df


def rule_report(df: DataFrame, rules: Rules, *extra_aggregates: Column) -> DataFrame:
    """Count passing and failing rows for each rule and for ``all_rules`` combined, in one scan.

    Any ``extra_aggregates`` are computed over all rows and repeated on each rule's output row.
    """
    checks = {**rule_conditions(rules), ALL_RULES: passes(rules)}
    rule_counts = [
        struct(
            lit(name).alias("rule_name"),
            count_if(check).alias("passed_rows"),
            (count("*") - count_if(check)).alias("failed_rows"),
        )
        for name, check in checks.items()
    ]
    summary = df.agg(array(*rule_counts).alias("outcomes"), *extra_aggregates)
    return summary.select(inline("outcomes"), *summary.columns[1:])


def rule_totals(reports: DataFrame, *group_by: Column | str) -> DataFrame:
    """Sum rule reports by rule and any ``group_by`` keys, ignoring reports that checked no rows."""
    counts = (F.sum(name).alias(name) for name in ("passed_rows", "failed_rows"))
    non_empty_reports = reports.filter(col("passed_rows") + col("failed_rows") > 0)
    return non_empty_reports.groupBy(*group_by, "rule_name").agg(*counts)
