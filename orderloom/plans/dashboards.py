"""The operations dashboard and the service-level scorecard.

A refresh materializes every panel as a small view, so that viewers never query the large tables.
All row counts and latest timestamps come from one metrics table, which scans each layer once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from orderloom.functions.clock import (
    HOUR,
    MINUTE,
    elapsed_units,
    to_timestamp_column,
    parse_iso_timestamp,
    resolve_as_of,
    utc_date,
    within_last,
)
from orderloom.functions.money import percentage
from orderloom.operators.alerts import breaches, service_level_rules, sla_alerts
from orderloom.operators.customers import tier_distribution
from orderloom.operators.expectations import passes
from orderloom.operators.figures import (
    materialize_small_result,
    union_with_labels,
    combine_single_rows,
)
from orderloom.operators.ingestion import ingestion_rate
from orderloom.operators.latency import processing_latency, row_latency
from orderloom.operators.quarantine import quarantine_trend
from orderloom.operators.sales import hourly_report, latest_late_pct
from orderloom.operators.validation import is_quarantined
from orderloom.plans.layouts import (
    BRONZE,
    DAILY_SALES,
    DEDUPED,
    HOURLY,
    PRODUCTS,
    QUARANTINE,
    QUARANTINE_SUMMARY,
    SILVER,
    USERS,
)
from orderloom.plans.warehouse import Tables
from orderloom.session import run_in_parallel
from orderloom.sources.storage import join
from orderloom.sources.tables import materialize

Panels = Mapping[str, DataFrame]

# Upper bound on any panel's trailing window, so older load date partitions can be pruned.
MAX_LOOKBACK = HOUR
THROUGHPUT_PERIOD = 5 * MINUTE

# Panel display labels mapped to table names.
OPERATIONS_LAYERS = {
    "Bronze": BRONZE,
    "Silver": SILVER,
    "Gold Users": DAILY_SALES,
    "Gold Products": PRODUCTS,
}
SCORECARD_LAYERS = {
    "Bronze": BRONZE,
    "Quarantine": QUARANTINE,
    "Silver": SILVER,
    "Silver Deduped": DEDUPED,
    "Gold Users": USERS,
    "Gold Products": PRODUCTS,
}
FRESHNESS_DATASETS = {
    "Bronze Orders": BRONZE,
    "Silver Orders": SILVER,
    "Gold User Sales": DAILY_SALES,
}
UPDATE_TIME_COLUMNS = {
    BRONZE: "ingestion_time",
    SILVER: "processed_time",
    DAILY_SALES: "last_updated",
}

# Returns one row per requested table: table_name, total_rows, recent_rows and last_updated.
TableMetricsFn = Callable[[Tables, Iterable[str], datetime], DataFrame]


def stored_figures(tables: Tables, names: Iterable[str], now: datetime) -> DataFrame:
    """Compute metrics from each stored table, so that lagging tables can be detected."""

    def compute_metrics(name: str) -> DataFrame:
        return tables.table(name).agg(
            *_table_metric_columns(name, lit(True), None, now)
        )

    return union_with_labels(
        "table_name", {name: compute_metrics(name) for name in names}
    )


def figures_from_bronze(
    tables: Tables, names: Iterable[str], now: datetime
) -> DataFrame:
    """Derive metrics for the standard layout's tables in one bronze scan, without building them."""
    gate = tables.layout.gate
    is_valid = passes(gate.rules)
    order_date = utc_date(parse_iso_timestamp("order_timestamp"))
    filters_and_keys = {
        BRONZE: (lit(True), None),
        QUARANTINE: (is_quarantined(gate.complete, gate.rules), None),
        SILVER: (is_valid, None),
        DEDUPED: (is_valid, struct("order_id")),
        USERS: (is_valid, struct("user_id")),
        PRODUCTS: (is_valid, struct("product_id")),
        DAILY_SALES: (is_valid, struct("user_id", order_date)),
    }
    metric_structs = [
        struct(
            lit(name).alias("table_name"),
            *_table_metric_columns(name, *filters_and_keys[name], now),
        )
        for name in names
    ]
    time_columns = dict.fromkeys(
        ["processed_time", "last_updated"], to_timestamp_column(gate.clock)
    )
    bronze = tables.table(BRONZE).withColumns(time_columns)
    return bronze.agg(array(*metric_structs).alias("figures")).select(inline("figures"))


def layer_panel(
    metrics: DataFrame, layers: Mapping[str, str] = OPERATIONS_LAYERS
) -> DataFrame:
    """Return the row count of each layer, in descending order."""
    counts = _build_panel(
        metrics, "layer", layers, col("total_rows").alias("record_count")
    )
    return counts.orderBy(desc("record_count"), "layer")


def freshness_panel(metrics: DataFrame, now: datetime) -> DataFrame:
    """Return the row count, last update time and its age in minutes for the main tables.

    The update time and age are null for an empty table.
    """
    age = elapsed_units("last_updated", to_timestamp_column(now), MINUTE).alias(
        "minutes_ago"
    )
    return _build_panel(
        metrics, "dataset", FRESHNESS_DATASETS, "total_rows", "last_updated", age
    )


def refresh_operations(
    tables: Tables,
    target: str,
    as_of: datetime | None = None,
    measure: TableMetricsFn = stored_figures,
) -> Panels:
    """Refresh the six panels of the operations dashboard, all as of the same timestamp."""
    now = resolve_as_of(as_of)
    metrics = materialize_small_result(measure(tables, OPERATIONS_LAYERS.values(), now))
    recent_bronze, recent_silver = _read_recent_layers(tables, now)
    builders = {
        "latency": lambda: processing_latency(recent_silver, tables.table(BRONZE), now),
        "throughput": lambda: _throughput_panel(
            metrics, {"Bronze": BRONZE, "Silver": SILVER}
        ),
        "layers": lambda: layer_panel(metrics),
        "rejection_rate": lambda: _rejection_rate_panel(
            metrics, _table_row_count(BRONZE) - _table_row_count(SILVER)
        ),
        "ingestion_rate": lambda: ingestion_rate(recent_bronze, now),
        "freshness": lambda: freshness_panel(metrics, now),
    }
    return _refresh_panels(tables, builders, target)


def operations_summary(panels: Panels) -> DataFrame:
    """Return the key metrics of the operations dashboard as a single row."""

    def select_metrics(
        panel: str, label_column: str, value_column: str, **labels: str
    ) -> DataFrame:
        columns = (
            when(col(label_column) == label, col(value_column)).alias(name)
            for name, label in labels.items()
        )
        return panels[panel].select(*columns)

    return combine_single_rows(
        select_metrics(
            "layers",
            "layer",
            "record_count",
            bronze_rows="Bronze",
            silver_rows="Silver",
        ),
        select_metrics(
            "throughput",
            "layer",
            "rows_processed",
            bronze_last_5min="Bronze",
            silver_last_5min="Silver",
        ),
        select_metrics(
            "layers",
            "layer",
            "record_count",
            gold_user_rows="Gold Users",
            gold_product_rows="Gold Products",
        ),
        panels["latency"],
        panels["rejection_rate"],
        select_metrics(
            "freshness",
            "dataset",
            "minutes_ago",
            bronze_minutes_ago="Bronze Orders",
            silver_minutes_ago="Silver Orders",
        ),
    )


def refresh_scorecard(
    tables: Tables,
    target: str,
    as_of: datetime | None = None,
    rules: DataFrame | None = None,
    measure: TableMetricsFn = stored_figures,
) -> Panels:
    """Refresh the eight scorecard panels as of one timestamp, and add SLA grades and breaches.

    If provided, the alert ``rules`` replace the default service-level rules.
    """
    now = resolve_as_of(as_of)
    metrics = materialize_small_result(measure(tables, SCORECARD_LAYERS.values(), now))
    hourly, (_, recent_silver) = tables.table(HOURLY), _read_recent_layers(tables, now)
    builders = {
        "throughput": lambda: _throughput_panel(metrics, {"Silver": SILVER}),
        "layers": lambda: layer_panel(metrics, SCORECARD_LAYERS),
        "latency": lambda: row_latency(recent_silver, now),
        "quarantine_rate": lambda: _rejection_rate_panel(
            metrics, _table_row_count(QUARANTINE)
        ),
        "tiers": lambda: tier_distribution(tables.table(USERS), tables.layout.tiers),
        "quarantine_trend": lambda: quarantine_trend(tables.table(QUARANTINE_SUMMARY)),
        "late_data": lambda: latest_late_pct(hourly),
        "hourly": lambda: hourly_report(hourly, 24),
    }
    panels = _refresh_panels(tables, builders, target)
    rules = service_level_rules(tables.spark) if rules is None else rules
    grades = sla_alerts(
        _scorecard_metrics(panels), rules, key="metric", no_data=None
    ).drop("rule_id")
    return {**panels, "grades": grades, "breaches": breaches(grades)}


def _table_metric_columns(
    name: str, row_filter: Column, key: Column | None, now: datetime
) -> list[Column]:
    """Build a table's metric aggregations over the rows matching ``row_filter``.

    If ``key`` is given, ``total_rows`` counts distinct keys instead of rows.
    """
    total = (
        count_if(row_filter) if key is None else count_distinct(when(row_filter, key))
    )
    recent = lit(None).cast("long")
    latest = lit(None).cast("timestamp")
    if time_column := UPDATE_TIME_COLUMNS.get(name):
        recent = count_if(row_filter & within_last(time_column, THROUGHPUT_PERIOD, now))
        latest = F.max(when(row_filter, col(time_column)))
    return [
        total.alias("total_rows"),
        recent.alias("recent_rows"),
        latest.alias("last_updated"),
    ]


def _build_panel(
    metrics: DataFrame,
    label_column: str,
    layers: Mapping[str, str],
    *columns: Column | str,
) -> DataFrame:
    name = col("table_name")
    label = coalesce(*(when(name == table, label) for label, table in layers.items()))
    return metrics.filter(name.isin(*layers.values())).select(
        label.alias(label_column), *columns
    )


def _throughput_panel(metrics: DataFrame, layers: Mapping[str, str]) -> DataFrame:
    return _build_panel(
        metrics, "layer", layers, col("recent_rows").alias("rows_processed")
    )


def _table_row_count(name: str) -> Column:
    return F.max(when(col("table_name") == name, col("total_rows")))


def _rejection_rate_panel(metrics: DataFrame, rejected_count: Column) -> DataFrame:
    return metrics.agg(
        percentage(rejected_count, _table_row_count(BRONZE)).alias("rejection_rate_pct")
    )


def _read_recent_layers(tables: Tables, now: datetime) -> tuple[DataFrame, DataFrame]:
    since = now - MAX_LOOKBACK
    return tables.table(BRONZE, since), tables.table(SILVER, since)


def _scorecard_metrics(panels: Panels) -> DataFrame:
    """Return one row per SLA metric, with a null value if its panel is empty."""

    def layer_row_count(layer: str) -> Column:
        return F.max(when(col("layer") == layer, col("record_count")))

    metric_specs = {
        "rows_per_5min": ("throughput", F.max("rows_processed")),
        "silver_minus_bronze": (
            "layers",
            layer_row_count("Silver") - layer_row_count("Bronze"),
        ),
        "latency_seconds": ("latency", F.max("avg_latency_seconds")),
        "quarantine_pct": ("quarantine_rate", F.max("rejection_rate_pct")),
        "late_pct": ("late_data", F.max("late_data_pct")),
    }
    metric_values = {
        metric: panels[panel].agg(agg_expr.cast("double").alias("value"))
        for metric, (panel, agg_expr) in metric_specs.items()
    }
    return union_with_labels("metric", metric_values)


def _refresh_panels(
    tables: Tables, builders: Mapping[str, Callable[[], DataFrame]], target: str
) -> Panels:
    def materialize_panel(name: str) -> DataFrame:
        return materialize(builders[name](), join(target, name))

    return dict(
        zip(builders, run_in_parallel(tables.spark, materialize_panel, builders))
    )
