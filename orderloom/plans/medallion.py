"""The main job: load JSON files from a landing folder into bronze, silver and gold tables."""

from __future__ import annotations

import logging
import threading
from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.clock import DAY
from orderloom.plans import rebuild, retention
from orderloom.plans.config import LoadConfig
from orderloom.plans.flows import Flows
from orderloom.plans.layouts import BRONZE
from orderloom.plans.views import recompute_views
from orderloom.plans.warehouse import Warehouse
from orderloom.session import run_in_background, library_defaults
from orderloom.sources import storage
from orderloom.streaming.ingest import EvolvingQuery, load_bronze

log = logging.getLogger(__name__)


class MedallionLoad:
    """A configured load. Each table is stored under the target in a folder of the same name."""

    def __init__(self, spark: SparkSession, config: LoadConfig):
        self.spark = spark
        self.config = config
        self.layout = config.build_layout()

    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.config.target, self.layout)

    def run(self) -> Warehouse:
        """Ingest new files and block until all tables are up to date.

        This also resumes a stopped or failed load.
        """
        return self._catch_up()

    def start(self) -> RunningLoad:
        """Start a continuous load, resuming from the existing checkpoints."""
        flows = Flows(self.warehouse(), self.config.interval, self.config.view_interval)
        running_load = RunningLoad(flows)
        try:
            with library_defaults(self.spark):
                running_load.queries.append(self._load_bronze(self.config.interval))
                flows.start_below(BRONZE, running_load.queries.append)
            running_load.roll_up_every(60 * self.config.roll_up_minutes)
        except BaseException:
            running_load.stop(drain=False)
            raise
        return running_load

    def full_refresh(self) -> Warehouse:
        """Rebuild all tables from the source files, with new checkpoints and load timestamps."""
        warehouse = self.warehouse()
        rebuild.rebuild(warehouse, warehouse.folders, self._catch_up)
        return warehouse

    def reprocess(self) -> Warehouse:
        """Revalidate all of bronze against the configured rules and rebuild downstream tables."""
        return rebuild.reprocess(self.warehouse())

    def refresh_views(self, names: Collection[str] = ()) -> Warehouse:
        """Recompute the named views, or all views by default.

        This is needed to keep customer status current when no new files arrive.
        """
        warehouse = self.warehouse()
        with library_defaults(self.spark):
            recompute_views(warehouse, names)
        return warehouse

    def purge(self) -> dict[str, int]:
        """Delete expired quarantine and audit log rows, and return the count deleted per table."""
        retention_days = {**retention.RETENTION_DAYS, **self.config.retention_days}
        return {
            name: retention.purge(
                self.warehouse(), name, retention_days[name] * DAY, self.config.clock
            )
            for name in retention_days
            if name in self.layout.names
        }

    def _catch_up(self) -> Warehouse:
        flows = Flows(self.warehouse())
        log.info("Loading %s into %s", self.config.landing, self.config.target)
        with library_defaults(self.spark):
            self._load_bronze().awaitTermination()
            flows.catch_up()
        return flows.warehouse

    def _load_bronze(
        self, trigger_interval: str | None = None
    ) -> StreamingQuery | EvolvingQuery:
        config, warehouse = self.config, self.warehouse()
        for name in warehouse.load_folders:
            storage.create_owned_folder_if_absent(self.spark, warehouse.path(name))
        return load_bronze(
            self.spark,
            config.landing,
            warehouse.path(BRONZE),
            config.clock,
            config.schema_mode,
            trigger_interval,
            config.source_options,
            max_new_fields=config.max_new_fields,
        )


class RunningLoad:
    """A handle to the streaming queries of a continuous load, in dependency order."""

    def __init__(self, flows: Flows):
        self.warehouse = flows.warehouse
        self.queries: list[StreamingQuery | EvolvingQuery] = []
        self._flows, self._roll_ups = flows, None
        self._rolling_up = threading.Lock()
        self._stopping = threading.Event()

    def __enter__(self) -> RunningLoad:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        self.stop(drain=error is None)

    def roll_up(self) -> None:
        """Refresh the all-time views."""
        with self._rolling_up, library_defaults(self.warehouse.spark):
            self._flows.start_roll_up().awaitTermination()

    def roll_up_every(self, interval_seconds: float) -> None:
        """Refresh the all-time views now, then repeat with a fixed delay until the load stops."""

        def run_periodically() -> None:
            while not self._stopping.wait(interval_seconds):
                self.roll_up()

        self.roll_up()
        self._roll_ups = run_in_background(run_periodically)

    def wait_until_caught_up(self) -> None:
        """Block until every file that has landed so far is reflected in all tables."""
        for query in self.queries:
            query.processAllAvailable()
        self.roll_up()

    def check(self) -> None:
        """Re-raise the exception from a failed query or background roll-up, if any."""
        for query in self.queries:
            if error := query.exception():
                raise error
        if self._roll_ups and self._roll_ups.done():
            self._roll_ups.result()

    def stop(self, drain: bool = True) -> None:
        """Stop all queries. With ``drain``, first stop ingestion and process the bronze backlog."""
        self._stopping.set()
        try:
            if drain:
                self.queries.pop(0).stop()
                self.wait_until_caught_up()
        finally:
            for query in self.queries:
                query.stop()
            if self._roll_ups:
                self._roll_ups.exception()
