"""Customer segmentation schemes: value tiers and activity status."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, datediff, lit, when

from orderloom.functions.clock import (
    DAY,
    Clock,
    to_timestamp_column,
    utc_date,
    within_last,
)


def first_matching_label(
    conditions: Iterable[tuple[str, Column]], default: str
) -> Column:
    """Return the label of the first true condition, or ``default`` if none matches."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions), lit(default)
    )


@dataclass(frozen=True)
class TierScheme:
    """Customer tiers by lifetime value. ``limits`` lists thresholds from highest tier to lowest."""

    limits: Mapping[str, float]
    lowest: str
    limit_qualifies: bool

    @property
    def names(self) -> list[str]:
        return [*self.limits, self.lowest]

    def tier(self, value: Column) -> Column:
        conditions = (
            (name, value >= threshold if self.limit_qualifies else value > threshold)
            for name, threshold in self.limits.items()
        )
        return first_matching_label(conditions, self.lowest)

    def rank(self, tier: Column) -> Column:
        """Return the tier's rank, starting at 1 for the highest tier."""
        return array_position(lit(self.names), tier).cast("int")


@dataclass(frozen=True)
class RecencyScheme:
    """Activity status by last-order recency, measured in elapsed time or calendar days."""

    max_days: Mapping[str, int]
    lapsed: str
    calendar_days: bool

    def status(self, last_order_col: str, as_of: Clock = None) -> Column:
        def is_within_days(days: int) -> Column:
            if self.calendar_days:
                return (
                    datediff(
                        utc_date(to_timestamp_column(as_of)), utc_date(last_order_col)
                    )
                    <= days
                )
            return within_last(last_order_col, days * DAY, as_of)

        conditions = (
            (name, is_within_days(days)) for name, days in self.max_days.items()
        )
        return first_matching_label(conditions, self.lapsed)


# Segments for the standard user dimension.
STANDARD_TIERS = TierScheme(
    {"PLATINUM": 1000, "GOLD": 500, "SILVER": 250}, "BRONZE", limit_qualifies=True
)
STANDARD_RECENCY = RecencyScheme(
    {"Active": 30, "At Risk": 90}, "Inactive", calendar_days=False
)

# RFM (recency, frequency, monetary value) segments, intended for deduplicated orders.
RFM_TIERS = TierScheme(
    {"VIP": 10000, "GOLD": 5000, "SILVER": 1000}, "BRONZE", limit_qualifies=False
)
RFM_RECENCY = RecencyScheme(
    {"Active": 30, "At Risk": 90}, "Churned", calendar_days=True
)
