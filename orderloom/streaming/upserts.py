"""Tables maintained from a CDC stream: current rows, row history and customer totals.

Results are independent of micro-batch boundaries and query restarts.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.segments import RFM_TIERS, TierScheme
from orderloom.operators.changes import (
    ORDER_CHANGES,
    STALE,
    SUCCESSOR,
    ChangeFeed,
    compute_history_updates,
    get_latest_changes,
)
from orderloom.operators.expectations import passes
from orderloom.operators.figures import union_by_name
from orderloom.operators.validation import ORDER_RULES
from orderloom.sources.storage import join, stage, temporary_folder
from orderloom.streaming.appends import get_checkpoint_path, on_each_batch
from orderloom.streaming.batches import BatchedTable


class MergedTable(ABC):
    """Base class for micro-batch merge targets. A batch is committed once written to ``stored``."""

    stored: BatchedTable
    helper: BatchedTable | None = None

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start merging the stream into the table, resuming from the checkpoint."""
        return on_each_batch(
            stream_df, self.merge, get_checkpoint_path(self.stored.folder), every
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch idempotently."""
        for table in filter(None, [self.helper, self.stored]):
            table.recover()
        next_batch_id = self.stored.batches_written()
        if batch_id > next_batch_id:
            raise ValueError(
                f"{self.stored.folder} lacks batch {next_batch_id} before {batch_id}"
            )
        if batch_id == next_batch_id:
            with temporary_folder(self.stored.spark, "merge") as scratch_dir:
                self._apply(batch_df, batch_id, scratch_dir)

    def compact(self) -> None:
        """Drop superseded rows, skipping ``helper`` while a partially applied batch needs them."""
        if (
            self.helper
            and self.helper.batches_written() == self.stored.batches_written()
        ):
            self.helper.compact()
        self.stored.compact()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""

    @abstractmethod
    def _apply(self, batch_df: DataFrame, batch_id: int, scratch_dir: str) -> None:
        """Compute the batch's updates and write them to ``stored`` as the final step."""


class CurrentRows(MergedTable):
    """The current row for each key (SCD Type 1).

    Write cost depends only on batch size: each batch stores its latest change per key, and reads
    select the latest across batches. Deletes are retained as tombstones, so they always take
    precedence over older changes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, feed: ChangeFeed = ORDER_CHANGES
    ):
        self.feed = feed
        self.stored = BatchedTable(spark, folder, feed.keys, feed.precedence())

    def read(self) -> DataFrame:
        return self.stored.read().filter(~self.feed.is_delete())

    def _apply(self, batch_df: DataFrame, batch_id: int, scratch_dir: str) -> None:
        self.stored.write(batch_id, get_latest_changes(batch_df, self.feed))


class RowHistory(MergedTable):
    """Every version of each key with its validity interval (SCD Type 2).

    Open and closed versions are stored separately. A batch reads closed versions only if it
    contains an out-of-order change, one that arrived no later than its key's open version.
    """

    def __init__(
        self, spark: SparkSession, folder: str, feed: ChangeFeed = ORDER_CHANGES
    ):
        self.feed = feed
        self.stored = BatchedTable(spark, join(folder, "open"), feed.keys)
        self.helper = BatchedTable(spark, join(folder, "closed"), feed.identity())

    def read(self) -> DataFrame:
        closed_df = self.helper.read(before=self.stored.batches_written())
        versions_df = self.stored.read().unionByName(closed_df)
        return versions_df.filter(~col(STALE) & ~self.feed.is_delete()).drop(
            STALE, SUCCESSOR
        )

    def _apply(self, batch_df: DataFrame, batch_id: int, scratch_dir: str) -> None:
        affected_df = (
            self._affected(batch_df, batch_id, scratch_dir) if batch_id else None
        )
        updates_df = stage(
            compute_history_updates(affected_df, batch_df, self.feed, scratch_dir),
            "updates",
            scratch_dir,
        )
        is_open = col(SUCCESSOR).isNull()
        self.helper.write(batch_id, updates_df.filter(~is_open))
        self.stored.write(batch_id, updates_df.filter(is_open))

    def _affected(
        self, batch_df: DataFrame, batch_id: int, scratch_dir: str
    ) -> DataFrame:
        """Return the stored versions not yet closed when their key's first new change arrived."""
        keys = list(self.feed.keys)
        arrival = self.feed.arrival()
        first_arrival = col("_first")
        first_arrivals_df = (
            self.feed.usable(batch_df)
            .groupBy(*keys)
            .agg(F.min(arrival).alias("_first"))
        )
        open_df = stage(
            self.stored.look_up(batch_df, batch_id).join(first_arrivals_df, keys),
            "open",
            scratch_dir,
        )
        out_of_order_df = open_df.filter(arrival >= first_arrival).select(
            *keys, first_arrival
        )
        if out_of_order_df.isEmpty():
            return open_df
        closed_df = self.helper.look_up(out_of_order_df, batch_id, keys).join(
            out_of_order_df, keys
        )
        return open_df.unionByName(
            closed_df.filter(~col(STALE) & (col(SUCCESSOR) >= first_arrival))
        )


class CustomerTotals(MergedTable):
    """Customer lifetime totals and tiers, based on the current state of their orders.

    Each batch adds the order versions that become current, subtracts those they supersede, and
    applies the delta to the stored totals using exact decimals. A customer's other orders are
    read only when the latest one is retracted, to recompute the last order date.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feed: ChangeFeed = ORDER_CHANGES,
        tiers: TierScheme = RFM_TIERS,
    ):
        self.feed = feed
        self.tiers = tiers
        self.stored = BatchedTable(spark, join(folder, "customers"), ["user_id"])
        self.helper = BatchedTable(
            spark, join(folder, "orders"), feed.keys, feed.precedence()
        )

    def read(self) -> DataFrame:
        lifetime_value = col("lifetime_value").cast("double")
        customers_df = self.stored.read().filter(col("lifetime_orders") > 0)
        return customers_df.withColumns(
            {
                "lifetime_value": lifetime_value,
                "customer_tier": self.tiers.tier(lifetime_value),
            }
        )

    def _apply(self, batch_df: DataFrame, batch_id: int, scratch_dir: str) -> None:
        self.helper.write(batch_id, get_latest_changes(batch_df, self.feed))
        input_dfs = [
            stage(self._net_entries(batch_id, scratch_dir), "entries", scratch_dir)
        ]
        if batch_id:
            totals_df = self.stored.look_up(input_dfs[0], batch_id)
            input_dfs.append(totals_df.toDF("user_id", "orders", "value", "held"))
        order_count = F.sum("orders")
        last_stored_ts = F.max("held")
        last_retracted_ts = F.max("lost")
        latest_ts = greatest(last_stored_ts, F.max("gained"))
        is_latest_known = (
            last_retracted_ts.isNull()
            | (latest_ts > last_retracted_ts)
            | (F.max("gained") == last_retracted_ts)
        )
        by_customer = union_by_name(input_dfs).groupBy("user_id")
        totals_df = by_customer.agg(
            order_count.alias("lifetime_orders"),
            F.sum("value").alias("lifetime_value"),
            when(is_latest_known, latest_ts).alias("last_order_date"),
        )
        totals_df = stage(totals_df, "totals", scratch_dir)
        self.stored.write(batch_id, self._with_newest(totals_df, batch_id, scratch_dir))

    def _counts(self, orders_df: DataFrame) -> DataFrame:
        return orders_df.filter(~self.feed.is_delete() & passes(ORDER_RULES))

    def _net_entries(self, batch_id: int, scratch_dir: str) -> DataFrame:
        """Return signed deltas for new and superseded order versions; unchanged ones cancel out."""
        changes_df = self.helper.batch(batch_id)
        before_df = stage(
            self.helper.look_up(changes_df, batch_id), "before", scratch_dir
        )
        after_df = get_latest_changes(before_df.unionByName(changes_df), self.feed)
        signed_df = union_by_name(
            [after_df.withColumn("sign", lit(1)), before_df.withColumn("sign", lit(-1))]
        )
        sign = col("orders")
        order_ts = col(self.feed.sequence_by)
        return (
            self._counts(signed_df)
            .groupBy(*self.feed.keys, "user_id", "amount", order_ts)
            .agg(F.sum("sign").alias("orders"))
            .filter(sign != 0)
            .select(
                "user_id",
                sign,
                (sign * col("amount")).cast("decimal(38,16)").alias("value"),
                when(lit(False), order_ts).alias("held"),
                when(sign > 0, order_ts).alias("gained"),
                when(sign < 0, order_ts).alias("lost"),
            )
        )

    def _with_newest(
        self, totals_df: DataFrame, batch_id: int, scratch_dir: str
    ) -> DataFrame:
        is_date_missing = col("last_order_date").isNull() & (col("lifetime_orders") > 0)
        missing_date_df = totals_df.filter(is_date_missing).drop("last_order_date")
        if missing_date_df.isEmpty():
            return totals_df
        candidate_orders_df = self.helper.rows().join(
            missing_date_df, "user_id", "left_semi"
        )
        candidate_orders_df = stage(
            candidate_orders_df.select(*self.feed.keys), "ever-held", scratch_dir
        )
        last_order_dates_df = (
            self._counts(self.helper.look_up(candidate_orders_df, batch_id + 1))
            .groupBy("user_id")
            .agg(F.max(self.feed.sequence_by).alias("last_order_date"))
        )
        return totals_df.filter(~is_date_missing).unionByName(
            missing_date_df.join(last_order_dates_df, "user_id")
        )
