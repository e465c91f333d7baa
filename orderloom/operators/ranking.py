"""Row selection helpers: top N per key, top N overall and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

SortOrder = Sequence[Column | str]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows for each key, numbered by ``rank_no``.

    Spark applies the rank limit both before and after the shuffle, so even a hot key shuffles at
    most ``n`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row for each key."""
    return top_per_key(df, keys, order, 1).drop("rank_no")


def top_rows(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows, numbered by ``rank_no``. The limit is applied before ranking."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(rank.alias("rank_no"), "*")


def preview(df: DataFrame, columns: Sequence[str], n: int) -> DataFrame:
    """Return ``n`` arbitrary rows, numbered by ``row_no``."""
    row_number = F.row_number().over(Window.orderBy(*columns))
    return df.limit(n).select(row_number.alias("row_no"), *columns)


def limit_by_keys(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return all rows for ``n`` arbitrary non-null keys, selected without a shuffle."""
    seen_keys: set = set()
    while len(seen_keys) < n:
        new_key_rows = (
            df.select(key).dropna().filter(~col(key).isin(seen_keys)).take(10 * n)
        )
        if not new_key_rows:
            break
        seen_keys.update(value for (value,) in new_key_rows)
    return df.filter(col(key).isin(sorted(seen_keys)[:n]))
