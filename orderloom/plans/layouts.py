"""Definitions of the tables built from bronze in the standard, strict and upsert layouts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from orderloom.functions.clock import Clock, to_timestamp_column
from orderloom.functions.segments import (
    RFM_RECENCY,
    RFM_TIERS,
    STANDARD_RECENCY,
    STANDARD_TIERS,
    RecencyScheme,
    TierScheme,
)
from orderloom.operators.audit import cdc_audit_log, cdc_metrics_summary
from orderloom.operators.changes import ChangeFeed
from orderloom.operators.customers import gold_user_dimension
from orderloom.operators.dedup import amount_desc_tiebreak
from orderloom.operators.expectations import Rules, expect_or_fail
from orderloom.operators.ingestion import data_quality_metrics
from orderloom.operators.lateness import flag_late_event, flag_late_file
from orderloom.operators.quarantine import quarantine_summary
from orderloom.operators.sales import (
    DAILY_INPUT_COLUMNS,
    gold_daily_user_sales,
    gold_hourly_metrics,
    gold_product_performance,
)
from orderloom.operators.validation import (
    ORDER_RULES,
    SCHEMA_RULES,
    quarantine_orders,
    silver_orders,
)
from orderloom.streaming.windows import gold_realtime_metrics

BRONZE = "bronze_orders"
QUARANTINE = "quarantine_orders"
SILVER = "silver_orders"
DEDUPED = "silver_orders_deduped"
AUDIT = "cdc_audit_log"
DAILY_SALES = "gold_daily_user_sales"
PRODUCTS = "gold_product_performance"
HOURLY = "gold_hourly_metrics"
USERS = "gold_user_dimension"
WINDOWS = "gold_realtime_metrics"
QUARANTINE_SUMMARY = "quarantine_summary"
INGESTION_SUMMARY = "data_quality_metrics"
AUDIT_SUMMARY = "cdc_metrics_summary"

# Tables partitioned by load date, mapped to the timestamp column that date is derived from.
LOAD_TIME_COLUMNS = {
    BRONZE: "ingestion_time",
    QUARANTINE: "quarantine_time",
    SILVER: "processed_time",
    DEDUPED: "processed_time",
    AUDIT: "processed_time",
}

_BY_ORDER_DATE = ("order_date", "order_timestamp", DAILY_INPUT_COLUMNS)

Transform = Callable[[DataFrame], DataFrame]


class TableNotFoundError(LookupError):
    """Raised when the requested table is not part of the layout."""


@dataclass(frozen=True)
class AppendTable:
    """An append-only table populated by applying ``build`` to its source stream.

    If ``expires`` is set, old rows can be purged, and only views may depend on the table.
    """

    name: str
    source: str
    build: Transform
    expires: bool = False


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per key, upserted from its source stream after applying ``build``."""

    name: str
    source: str
    feed: ChangeFeed
    build: Transform = lambda df: df


@dataclass(frozen=True)
class View:
    """A materialized view, recomputed with ``build`` whenever its source changes.

    A daily view is grouped and partitioned by ``day_column``, the date of the source timestamp
    column named by ``clock``. Only partitions with changed rows are recomputed. If ``inputs`` is
    set, any copy of the source maintained for the view needs only those columns.
    """

    name: str
    source: str
    build: Transform
    day_column: str | None = None
    clock: str | None = None
    inputs: Sequence[str] = ()


Table = AppendTable | UpsertTable | View


@dataclass(frozen=True)
class Layout:
    """The tables downstream of bronze, in dependency order."""

    gate: QualityGate
    tables: tuple[Table, ...]
    tiers: TierScheme = STANDARD_TIERS

    @property
    def names(self) -> list[str]:
        return [BRONZE, *(table.name for table in self.tables)]

    @property
    def views(self) -> list[View]:
        return [table for table in self.tables if isinstance(table, View)]

    @property
    def roll_ups(self) -> list[str]:
        """The names of the all-time views, which are not partitioned by date."""
        return [view.name for view in self.views if not view.day_column]

    def find(self, name: str) -> Table | None:
        """Return a table's definition, or ``None`` for bronze, which is ingested from files."""
        if name not in self.names:
            raise TableNotFoundError(f"This layout has no table {name}")
        return next((table for table in self.tables if table.name == name), None)

    def fed_by(self, source: str, table_type: type) -> list:
        return [
            t for t in self.tables if t.source == source and isinstance(t, table_type)
        ]

    def daily_views(self, source: str) -> list[View]:
        return [view for view in self.fed_by(source, View) if view.day_column]

    def clocks(self, source: str) -> list[str]:
        """Return the timestamp columns of ``source`` that its daily views derive dates from."""
        return sorted({view.clock for view in self.daily_views(source)})

    def only(self, *names: str) -> Layout:
        return replace(
            self, tables=tuple(table for table in self.tables if table.name in names)
        )


@dataclass(frozen=True)
class QualityGate:
    """Splits bronze into silver and quarantine according to data quality rules.

    ``clock`` supplies the row timestamps. With ``fail``, a rule violation fails the load instead of
    dropping the row; with ``complete``, every dropped row is quarantined. Columns in ``keep`` are
    passed through.
    """

    clock: Clock = None
    rules: Rules = field(default_factory=ORDER_RULES.copy)
    fail: bool = False
    complete: bool = False
    keep: Sequence[str] = ()

    def silver(self, bronze: DataFrame) -> DataFrame:
        if self.fail:
            return silver_orders(
                expect_or_fail(bronze, self.rules), self.clock, {}, self.keep
            )
        return silver_orders(bronze, self.clock, self.rules, self.keep)

    def quarantine(self, bronze: DataFrame) -> DataFrame:
        return quarantine_orders(
            bronze, self.clock, self.complete, self.rules, self.keep
        )


def standard_layout(gate: QualityGate, as_of: Clock = None) -> Layout:
    """Build the 13-table layout. In gold, only the hourly metrics use deduplicated orders.

    ``as_of`` is the reference time for customer status. If the gate keeps a ``record_id``, it is
    used as the deduplication tiebreaker.
    """
    tiebreak = (
        [-col("record_id")] if "record_id" in gate.keep else amount_desc_tiebreak()
    )
    change_feed = ChangeFeed(["order_id"], "processed_time", tiebreak, null_is_key=True)
    return Layout(
        gate,
        (
            AppendTable(QUARANTINE, BRONZE, gate.quarantine, expires=True),
            AppendTable(SILVER, BRONZE, gate.silver),
            AppendTable(AUDIT, SILVER, cdc_audit_log, expires=True),
            AppendTable(WINDOWS, SILVER, gold_realtime_metrics),
            UpsertTable(DEDUPED, SILVER, change_feed, flag_late_file),
            *_gold_views(SILVER, as_of, STANDARD_TIERS, STANDARD_RECENCY),
            *_summary_views(audit_by_hour=False),
        ),
    )


def strict_layout(gate: QualityGate, as_of: Clock = None) -> Layout:
    """Build the 4-table layout. Silver also rejects records that do not match the schema."""

    def with_aggregation_time(build: Transform) -> Transform:
        def transform(silver: DataFrame) -> DataFrame:
            return (
                build(silver)
                .drop("last_updated")
                .withColumn("aggregation_time", to_timestamp_column(as_of))
            )

        return transform

    gate = replace(gate, rules={**gate.rules, **SCHEMA_RULES})
    return Layout(
        gate,
        (
            AppendTable(SILVER, BRONZE, gate.silver),
            View(
                DAILY_SALES,
                SILVER,
                with_aggregation_time(gold_daily_user_sales),
                *_BY_ORDER_DATE,
            ),
            View(PRODUCTS, SILVER, with_aggregation_time(gold_product_performance)),
        ),
    )


def upsert_layout(gate: QualityGate, as_of: Clock = None) -> Layout:
    """Build the 12-table layout, in which all gold tables use deduplicated orders.

    Orders are upserted on ``order_id`` and sequenced by ``order_timestamp``.
    """

    def build_silver(bronze: DataFrame) -> DataFrame:
        return flag_late_event(gate.silver(bronze), col("processed_time")).drop(
            "age_hours"
        )

    # Break ties on order timestamp by keeping the version from the earliest file.
    tiebreak = [
        isnull("file_modified_time"),
        "file_modified_time",
        *amount_desc_tiebreak(),
    ]
    return Layout(
        gate,
        (
            AppendTable(QUARANTINE, BRONZE, gate.quarantine, expires=True),
            AppendTable(SILVER, BRONZE, build_silver),
            AppendTable(AUDIT, SILVER, cdc_audit_log, expires=True),
            UpsertTable(
                DEDUPED, SILVER, ChangeFeed(["order_id"], "order_timestamp", tiebreak)
            ),
            *_gold_views(DEDUPED, as_of, RFM_TIERS, RFM_RECENCY),
            *_summary_views(audit_by_hour=True),
        ),
        RFM_TIERS,
    )


def _gold_views(
    source: str, as_of: Clock, tiers: TierScheme, recency: RecencyScheme
) -> list[View]:
    build_users = partial(
        gold_user_dimension, as_of=as_of, tiers=tiers, recency=recency
    )
    return [
        View(DAILY_SALES, source, gold_daily_user_sales, *_BY_ORDER_DATE),
        View(PRODUCTS, source, gold_product_performance),
        View(USERS, source, build_users),
        _view_by_load_date(HOURLY, DEDUPED, gold_hourly_metrics, "metric_date"),
    ]


def _summary_views(audit_by_hour: bool) -> list[View]:
    build_audit_summary = partial(cdc_metrics_summary, by_hour=audit_by_hour)
    return [
        _view_by_load_date(
            QUARANTINE_SUMMARY, QUARANTINE, quarantine_summary, "quarantine_date"
        ),
        _view_by_load_date(
            INGESTION_SUMMARY, BRONZE, data_quality_metrics, "metric_date"
        ),
        _view_by_load_date(
            AUDIT_SUMMARY, AUDIT, build_audit_summary, "processing_date"
        ),
    ]


def _view_by_load_date(
    name: str, source: str, build: Transform, day_column: str
) -> View:
    return View(name, source, build, day_column, LOAD_TIME_COLUMNS[source])


LAYOUTS = {
    "standard": standard_layout,
    "strict": strict_layout,
    "upsert": upsert_layout,
}
