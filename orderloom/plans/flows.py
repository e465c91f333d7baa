"""Streaming queries that propagate rows from bronze to all downstream warehouse tables.

Each query has its own checkpoint, so a run without new rows is a no-op and a failed step is
retried at the next start.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.clock import to_timestamp_column
from orderloom.operators.expectations import rule_report
from orderloom.plans import views
from orderloom.plans.layouts import (
    BRONZE,
    LOAD_TIME_COLUMNS,
    SILVER,
    AppendTable,
    Layout,
    UpsertTable,
)
from orderloom.plans.warehouse import PROGRESS, Warehouse
from orderloom.session import run_in_parallel
from orderloom.sources import storage, tables
from orderloom.streaming.appends import append_table, get_checkpoint_path, on_each_batch


class _StreamSpec(NamedTuple):
    """A stream's start function, and its append target if downstream streams can read from it."""

    start: Callable[[], StreamingQuery]
    appends_to: str | None = None


class Flows:
    """Runs a warehouse's streams until caught up or, with trigger intervals, until stopped."""

    def __init__(
        self,
        warehouse: Warehouse,
        every: str | None = None,
        views_every: str | None = None,
    ):
        # Fail fast if there is no checkpoint directory, even though only later steps need it.
        storage.get_checkpoint_dir(warehouse.spark)
        self.warehouse = warehouse
        self.layout = warehouse.layout
        self.every = every
        self.views_every = views_every or every

    def start_below(
        self, source: str, on_start: Callable[[StreamingQuery], object]
    ) -> None:
        """Start all streams downstream of ``source``.

        Each query is passed to ``on_start``, which must return before its dependents start.
        """

        def start_stream(spec: _StreamSpec) -> None:
            on_start(spec.start())
            if spec.appends_to:
                self.start_below(spec.appends_to, on_start)

        run_in_parallel(self.warehouse.spark, start_stream, self._reading(source))

    def catch_up(self) -> None:
        """Propagate all pending bronze rows to the downstream tables."""
        self.start_below(BRONZE, StreamingQuery.awaitTermination)

    def start_roll_up(self) -> StreamingQuery:
        """Recompute the all-time views once, if silver has new rows since the last roll-up."""
        warehouse = self.warehouse
        view_names = self.layout.roll_ups
        is_first_run = not storage.exists(warehouse.spark, self._checkpoint("roll_up"))
        if is_first_run and not warehouse.table(SILVER).inputFiles():
            views.recompute_views(warehouse, view_names)
        return on_each_batch(
            warehouse.stream(SILVER),
            lambda *_: views.recompute_views(warehouse, view_names),
            self._checkpoint("roll_up"),
        )

    def _reading(self, source: str) -> list[_StreamSpec]:
        specs = [
            _StreamSpec(
                partial(self._append, table), None if table.expires else table.name
            )
            for table in self.layout.fed_by(source, AppendTable)
        ]
        specs += [
            _StreamSpec(partial(self._upsert, t))
            for t in self.layout.fed_by(source, UpsertTable)
        ]
        if self.layout.daily_views(source):
            specs.append(_StreamSpec(partial(self._restate, source)))
        if source == BRONZE:
            specs.append(_StreamSpec(self._log_quality))
        if source == SILVER and self.layout.roll_ups and not self.every:
            specs.append(_StreamSpec(self.start_roll_up))
        return specs

    def _append(self, table: AppendTable) -> StreamingQuery:
        df = table.build(self.warehouse.stream(table.source))
        target = self.warehouse.path(table.name)
        time_column = LOAD_TIME_COLUMNS.get(table.name)
        if not table.expires:
            return append_table(df, target, self.every, time_column)

        # Tables with retention avoid Spark's file sink, whose log would still list purged files.
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # No need to repartition: each source file already holds a single load date.
            dates = tables.append_batch(
                batch, target, time_column, batch_id, gather=False
            )
            views.restate_dates(self.warehouse, table.name, time_column, dates)

        self._declare(table.name, df)
        return on_each_batch(
            df, write_batch, get_checkpoint_path(target), self.views_every
        )

    def _upsert(self, table: UpsertTable) -> StreamingQuery:
        changes = table.build(self.warehouse.stream(table.source))
        self._declare(table.name, changes)
        return on_each_batch(
            views.stream_current_versions(self.warehouse, table, changes),
            partial(views.take_updates, self.warehouse, table),
            get_checkpoint_path(self.warehouse.path(table.name)),
            self.views_every,
            mode="update",
        )

    def _restate(self, source: str) -> StreamingQuery:
        stream = self.warehouse.stream(source)
        views.initialize_empty_views(self.warehouse, source, stream)
        refresh_views = partial(views.take_arrivals, self.warehouse, source)
        return on_each_batch(
            stream, refresh_views, self._checkpoint(source), self.views_every
        )

    def _log_quality(self) -> StreamingQuery:
        bronze = self.warehouse.stream(BRONZE)
        quality_log = self.warehouse.quality_log()
        clock = self.layout.gate.clock

        def build_report(batch: DataFrame) -> DataFrame:
            validated_at = F.max(to_timestamp_column(clock)).alias("validated_at")
            counts = rule_report(batch, self.layout.gate.rules, validated_at)
            return counts.withColumn("rules", lit(format_rules(self.layout)))

        quality_log.declare(build_report(bronze))
        return on_each_batch(
            bronze,
            lambda batch, batch_id: quality_log.write(batch_id, build_report(batch)),
            get_checkpoint_path(quality_log.folder),
            self.every,
        )

    def _declare(self, name: str, df: DataFrame) -> None:
        schema_store = tables.get_table_schema_store(
            self.warehouse.spark, self.warehouse.path(name)
        )
        schema_store.save(
            tables.with_date_partition(df, LOAD_TIME_COLUMNS[name]).schema
        )
        views.initialize_empty_views(self.warehouse, name, df)

    def _checkpoint(self, name: str) -> str:
        return storage.join(self.warehouse.path(PROGRESS), name)


def format_rules(layout: Layout) -> str:
    """Serialize a layout's rules to JSON, as recorded in the quality log."""
    return json.dumps(dict(layout.gate.rules), sort_keys=True, default=str)
