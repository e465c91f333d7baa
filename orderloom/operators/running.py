"""Skew-aware running aggregates for keys that may have too many rows for one task.

A plain window sends all rows of a key to a single task, which works for all but a few hot keys.
Rows with hot keys are range-partitioned by key and sort order, splitting each key into a number of
slices proportional to its share of the data. The window is evaluated per slice, then combined with
an aggregate of the key's preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    lag,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.operators.ranking import SortOrder
from orderloom.sources.storage import stage

Aggregate = Callable[[Column], Column]

# Session config for the row count at which a key is treated as hot and sliced.
LONG_HISTORY_SETTING = "spark.orderloom.longHistoryRows"
LONG_HISTORY_ROWS = 20_000

# Keys beyond this frequency rank hold too small a share of the rows to need slicing.
MAX_SLICED_KEYS = 10_000

# Expected sample size for a key at the threshold, enough to tell hot keys from the rest.
_SAMPLED_ROWS = 50


@dataclass(frozen=True)
class RunningWindow:
    """An ordered window per key. Every ``with_*`` method uses only the preceding rows."""

    whole: DataFrame
    sliced: DataFrame | None
    keys: Sequence[str]
    order: SortOrder

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: SortOrder,
        staging_dir: str | None = None,
    ) -> RunningWindow:
        """Build a window, splitting hot keys into slices that Spark sizes like shuffle partitions.

        ``df`` is read several times, so stage it first if it is expensive to compute.
        """
        is_hot_key = _hot_key_condition(df, keys) if keys else lit(True)
        unsliced_df = df.withColumn("_slice", lit(0))
        if is_hot_key is None:
            return cls(unsliced_df, None, keys, order)
        partitioned_df = df.filter(is_hot_key).repartitionByRange(*keys, *order)
        # Range bounds are sampled, so materialize the slices to keep them consistent across reads.
        sliced_df = stage(
            partitioned_df.withColumn("_slice", spark_partition_id()),
            "slices",
            staging_dir,
        )
        return cls(unsliced_df.filter(~is_hot_key), sliced_df, keys, order)

    @property
    def rows(self) -> DataFrame:
        df = self.whole if self.sliced is None else self.whole.unionByName(self.sliced)
        return df.drop("_slice")

    def with_sum(self, output_col: str, value: Column) -> RunningWindow:
        """Add the sum of ``value`` over preceding rows, or 0 for the first row."""
        partial_sums = F.sum(value).over(self._earlier_rows), col("_carried")
        return self._with(output_col, sum(map(zeroifnull, partial_sums)), F.sum, value)

    def with_max(self, output_col: str, value: Column) -> RunningWindow:
        """Add the maximum ``value`` over preceding rows, or null for the first row."""
        running_max = greatest(F.max(value).over(self._earlier_rows), "_carried")
        return self._with(output_col, running_max, F.max, value)

    def with_min(self, output_col: str, value: Column) -> RunningWindow:
        """Add the minimum ``value`` over preceding rows, or null for the first row."""
        running_min = least(F.min(value).over(self._earlier_rows), "_carried")
        return self._with(output_col, running_min, F.min, value)

    def with_previous(self, output_col: str, value: Column) -> RunningWindow:
        """Add the previous row's ``value``. The sort order must be unique and use column names."""
        is_slice_start = row_number().over(self._slice) == 1
        previous_value = when(is_slice_start, col("_carried._value")).otherwise(
            lag(value).over(self._slice)
        )
        return self._with(
            output_col,
            previous_value,
            F.max,
            struct(*self.order, value.alias("_value")),
        )

    @property
    def _slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)

    @property
    def _earlier_rows(self) -> WindowSpec:
        return self._slice.rowsBetween(Window.unboundedPreceding, -1)

    def _with(
        self, output_col: str, expr: Column, agg_func: Aggregate, value: Column
    ) -> RunningWindow:
        """Add ``expr``, which may use ``_carried``, the aggregate of the key's preceding slices."""

        def add_output_column(df: DataFrame) -> DataFrame:
            return df.withColumn(output_col, expr).drop("_carried")

        unsliced_df = add_output_column(
            self.whole.withColumn("_carried", when(lit(False), value))
        )
        sliced_df = (
            None
            if self.sliced is None
            else add_output_column(self._carrying(agg_func, value))
        )
        return replace(self, whole=unsliced_df, sliced=sliced_df)

    def _carrying(self, agg_func: Aggregate, value: Column) -> DataFrame:
        """Add ``_carried``, broadcasting at most one row per hot key plus one per slice."""
        slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        join_key = struct(*self.keys, "_slice")
        prefix_agg_df = (
            self.sliced.groupBy(*self.keys, "_slice")
            .agg(agg_func(value).alias("_own"))
            .select(
                join_key.alias("_place"),
                agg_func(col("_own")).over(preceding_slices).alias("_carried"),
            )
        )
        join_condition = join_key == col("_place")
        return self.sliced.join(broadcast(prefix_agg_df), join_condition, "left").drop(
            "_place"
        )


def _hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for hot keys, if any. Sampling affects performance, not results."""
    threshold = int(
        df.sparkSession.conf.get(LONG_HISTORY_SETTING, str(LONG_HISTORY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS / threshold)
    key_hash = xxhash64(*keys)
    counts_df = (
        df.select(key_hash.alias("key")).sample(fraction, seed=0).groupBy("key").count()
    )
    hot_keys_df = counts_df.filter(col("count") >= threshold * fraction).orderBy(
        desc("count")
    )
    hot_key_hashes = [row.key for row in hot_keys_df.take(MAX_SLICED_KEYS)]
    return key_hash.isin(hot_key_hashes) if hot_key_hashes else None
