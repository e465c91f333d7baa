"""Daily order book snapshots and reconciliation of stored views against current data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from orderloom.functions.clock import utc_date
from orderloom.operators.changes import (
    END_AT,
    ORDER_CHANGES,
    START_AT,
    ChangeFeed,
    compute_history_updates,
)


def order_book_history(
    changes_df: DataFrame, feed: ChangeFeed = ORDER_CHANGES
) -> DataFrame:
    """Return the end-of-day order count and amount per status for each day of the change feed.

    Each version contributes a positive delta on its start date and a negative delta on its end
    date. Only the deltas are summed, so orders are not expanded across the days in between.
    """
    (last_day,) = feed.usable(changes_df).agg(utc_date(F.max(feed.sequence_by))).first()
    versions_df = compute_history_updates(None, changes_df, feed).filter(
        ~feed.is_delete()
    )
    delta_dates = create_map(lit(1), utc_date(START_AT), lit(-1), utc_date(END_AT))
    signed_amount = (col("sign") * coalesce("amount", lit(0.0))).cast("decimal(38,16)")
    status_window = Window.partitionBy("status").orderBy("day")
    valid_until = coalesce(date_sub(lead("day").over(status_window), 1), lit(last_day))
    return (
        versions_df.select(
            "status", "amount", explode(delta_dates).alias("sign", "day")
        )
        .dropna(subset=["day"])
        .groupBy("status", "day")
        .agg(
            F.sum(F.sum("sign")).over(status_window).alias("order_count"),
            F.sum(F.sum(signed_amount))
            .over(status_window)
            .cast("double")
            .alias("total_amount"),
            valid_until.alias("until"),
        )
        .filter(col("order_count") > 0)
        .withColumn("as_of_date", explode(sequence("day", "until")))
        .select("as_of_date", "status", "order_count", "total_amount")
    )


def diff_view(
    stored_df: DataFrame, current_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ, with a ``problem`` label and stored and current values.

    A key is ``MISSING`` from the stored view, ``ORPHANED`` in it, or ``OUTDATED``. Both key and
    value comparisons are null-safe.
    """
    value_cols = [name for name in current_df.columns if name not in keys]
    old_df, new_df = (
        df.select(struct(*keys).alias("key"), struct(*value_cols).alias(side))
        for df, side in ((stored_df, "stored"), (current_df, "current"))
    )
    diff_type = (
        when(col("stored").isNull(), "MISSING")
        .when(col("current").isNull(), "ORPHANED")
        .otherwise("OUTDATED")
    )
    comparison_cols = [
        col(s)[name].alias(f"{s}_{name}")
        for s in ("stored", "current")
        for name in value_cols
    ]
    return (
        old_df.join(new_df, "key", "full")
        .filter(~col("stored").eqNullSafe(col("current")))
        .select("key.*", diff_type.alias("problem"), *comparison_cols)
    )
