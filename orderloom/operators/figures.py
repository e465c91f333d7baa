"""Build report tables from small results, such as single-row aggregates."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from orderloom.functions.money import percentage


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_labels(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` with the name of each row's source."""
    return union_by_name(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames into one row. Each column must have at most one non-null value."""
    combined = union_by_name(dfs)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def category_distribution(
    df: DataFrame, category: str, count_column: str, pct_column: str
) -> DataFrame:
    """Return the row count and percentage for each value of a low-cardinality column."""
    total = F.sum(count_column).over(Window.partitionBy())
    counts = df.groupBy(category).agg(count("*").alias(count_column))
    return counts.withColumn(pct_column, percentage(count_column, total))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame of settings or job results from literals, without a Python worker."""
    fields = StructType.fromDDL(schema)
    structs = [
        struct(*(lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)))
        for row in rows
    ]
    values = array(*structs).cast(f"array<{fields.simpleString()}>")
    return spark.range(0, 1, numPartitions=1).select(inline(values))


def materialize_small_result(df: DataFrame) -> DataFrame:
    """Collect a small result into a literal DataFrame so it can be reused without recomputation."""
    rows = [
        [
            value.astimezone(timezone.utc) if isinstance(value, datetime) else value
            for value in row
        ]
        for row in df.collect()
    ]
    return literal_table(df.sparkSession, rows, df.schema.toDDL())
