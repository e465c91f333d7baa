"""Apply a CDC feed to get each key's current state (SCD Type 1) or full history (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from orderloom.operators.ranking import SortOrder, first_per_key
from orderloom.operators.running import RunningWindow

START_AT = "__START_AT"
END_AT = "__END_AT"
IS_CURRENT = "__IS_CURRENT"

# History metadata columns: whether a change was superseded before it arrived, and the arrival key
# of the change that closed its validity interval.
STALE = "_stale"
SUCCESSOR = "_successor"


@dataclass(frozen=True)
class ChangeFeed:
    """Configuration for a CDC feed.

    ``sequence_by`` orders changes by when they were made. Among changes with the same key and
    sequence, the first by ``tiebreak`` takes precedence; to build a history, ``tiebreak`` must name
    the columns that define arrival order. ``delete_when`` is the SQL condition that marks a delete.
    Changes with a null key are skipped unless ``null_is_key`` is true.
    """

    keys: Sequence[str]
    sequence_by: str
    tiebreak: SortOrder = ()
    delete_when: str = "false"
    null_is_key: bool = False

    def usable(self, changes: DataFrame) -> DataFrame:
        """Drop changes with a null sequence or, unless ``null_is_key`` is true, a null key."""
        required_keys = [] if self.null_is_key else self.keys
        return changes.dropna(subset=[*required_keys, self.sequence_by])

    def precedence(self) -> SortOrder:
        return [desc(self.sequence_by), *self.tiebreak]

    def rank(self) -> Column:
        """Return the precedence as one ascending sort key. The sequence must be a timestamp."""
        return struct(-unix_micros(self.sequence_by), *self.tiebreak)

    def is_delete(self) -> Column:
        return expr(self.delete_when).eqNullSafe(True)

    def arrival(self) -> Column:
        """Return a struct that sorts changes in arrival order and includes their sequence."""
        return struct(*self.tiebreak, col(self.sequence_by).alias("_sequence"))

    def identity(self) -> list[str]:
        """Return the columns that uniquely identify a change."""
        return list(dict.fromkeys([*self.keys, self.sequence_by, *self.tiebreak]))


ORDER_CHANGES = ChangeFeed(
    keys=("order_id",),
    sequence_by="order_timestamp",
    tiebreak=("processed_time", "order_timestamp", "change_id"),
    delete_when="operation_type = 'DELETE'",
)


def get_latest_changes(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the latest change for each key, which may be a delete."""
    return first_per_key(feed.usable(changes), feed.keys, feed.precedence())


def compute_history_updates(
    existing_history: DataFrame | None,
    changes: DataFrame,
    feed: ChangeFeed,
    scratch: str | None = None,
) -> DataFrame:
    """Return the SCD Type 2 rows that ``changes`` insert or update in ``existing_history``.

    A change is stale if one with an equal or greater sequence arrived before it. This is detected
    with a running minimum of the arrival key in descending sequence order. For a non-stale change,
    that minimum also identifies the successor that closes its validity interval. Among duplicates,
    only the first is kept.

    A stored change is returned as stale if the new changes show that it was superseded before it
    arrived. The history therefore does not depend on how the feed is split into batches.
    """
    arrival = feed.arrival()
    successor = col(SUCCESSOR)
    candidates = feed.usable(changes).withColumns(
        {"_stored": lit(False), "_stored_successor": when(lit(False), arrival)}
    )
    if existing_history is not None:
        stored_changes = existing_history.withColumns(
            {"_stored": lit(True), "_stored_successor": successor}
        )
        candidates = candidates.unionByName(stored_changes.select(*candidates.columns))

    # Break ties by input partition id so that even duplicates can be split across window slices.
    sort_order = [*feed.precedence(), desc("_stored"), "_reader"]
    history_window = RunningWindow.of(
        candidates.withColumn("_reader", spark_partition_id()),
        feed.keys,
        sort_order,
        scratch,
    )
    is_stale = coalesce(successor <= arrival, lit(False))
    end_at = successor["_sequence"]
    needs_update = when(
        col("_stored"), is_stale | ~successor.eqNullSafe(col("_stored_successor"))
    )
    return (
        history_window.with_min(SUCCESSOR, arrival)
        .rows.filter(needs_update.otherwise(~is_stale))
        .select(
            *changes.columns,
            col(feed.sequence_by).alias(START_AT),
            end_at.alias(END_AT),
            (end_at.isNull() & ~feed.is_delete()).alias(IS_CURRENT),
            is_stale.alias(STALE),
            successor,
        )
    )
