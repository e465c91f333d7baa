"""List-valued aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    flatten,
    sort_array,
    struct,
    transform,
    when,
)


def collect_repeated_values(value_col: str, count_col: str) -> Column:
    """Aggregate non-null values into an ascending array, repeating each ``count_col`` times.

    Pre-aggregating the counts means each value is shuffled and sorted once, regardless of its
    frequency. Duplicates are only expanded in the output row.
    """
    value_count = when(
        col(value_col).isNotNull(), value_count_struct(col(value_col), col(count_col))
    )
    return expand_value_counts(collect_list(value_count))


def value_count_struct(value: Column, count: Column) -> Column:
    return struct(value.alias("value"), count.cast("int").alias("times"))


def expand_value_counts(value_counts: Column) -> Column:
    """Sort an array of :func:`value_count_struct` entries and repeat each value by its count."""
    repeated_values = transform(
        sort_array(value_counts), lambda x: array_repeat(x.value, x.times)
    )
    return flatten(repeated_values)
