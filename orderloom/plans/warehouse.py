"""Access a layout's tables by name, either from storage or derived from bronze on demand."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom.operators.changes import get_latest_changes
from orderloom.plans.layouts import (
    BRONZE,
    LOAD_TIME_COLUMNS,
    SILVER,
    Layout,
    UpsertTable,
)
from orderloom.session import run_in_parallel
from orderloom.sources import storage
from orderloom.sources.tables import materialize, read_table
from orderloom.streaming.batches import BatchedTable

# A streaming sink owns its output folder, so orders readmitted to silver are stored separately.
READMITTED = f"{SILVER}_readmitted"
REPAIR_OUTCOMES = "repair_outcomes"
QUALITY_LOG = "quality_log"

# Checkpoints for streams that have no output table of their own.
PROGRESS = "_progress"

# Folders that hold one view per panel.
DASHBOARD = "dashboard"
SCORECARD = "scorecard"


class Tables(Protocol):
    """The interface that dashboards and reports use to read tables."""

    spark: SparkSession
    layout: Layout

    def table(self, name: str, since: datetime | None = None) -> DataFrame:
        """Return a snapshot of the table. Rows loaded before ``since`` may be omitted."""


class Warehouse:
    """A folder with one stored table in each subfolder."""

    def __init__(self, spark: SparkSession, folder: str, layout: Layout):
        self.spark = spark
        self.folder = folder
        self.layout = layout

    @property
    def load_folders(self) -> list[str]:
        """The names of the subfolders that the load writes."""
        partitioned_names = {
            _partitioned_table_name(view.source, view.clock)
            for view in self.layout.views
            if view.clock
        }
        return sorted({*self.layout.names, *partitioned_names, QUALITY_LOG, PROGRESS})

    @property
    def folders(self) -> list[str]:
        """The names of the subfolders written by the load and by downstream jobs."""
        return [*self.load_folders, READMITTED, REPAIR_OUTCOMES, DASHBOARD, SCORECARD]

    def path(self, name: str) -> str:
        return storage.join(self.folder, name)

    def table(self, name: str, since: datetime | None = None) -> DataFrame:
        """Return a snapshot of the table, pruning load dates before the date of ``since``."""
        if name == SILVER:
            return self.silver(since=since).drop("is_recovered")
        return read_table(self.spark, self.path(name), since=since)

    def dated_path(self, name: str, time_column: str) -> str:
        """Return the path of the table, or its copy, partitioned by the date of ``time_column``."""
        return self.path(_partitioned_table_name(name, time_column))

    def stream(self, name: str) -> DataFrame:
        """Read an append-only table as a stream."""
        if name == SILVER:
            return self.silver(stream=True).drop("is_recovered")
        return read_table(self.spark, self.path(name), stream=True)

    def quality_log(self) -> BatchedTable:
        """Return the log of pass and fail counts per rule for each bronze batch."""
        return BatchedTable(self.spark, self.path(QUALITY_LOG))

    def silver(self, stream: bool = False, since: datetime | None = None) -> DataFrame:
        """Return validated and readmitted orders, flagging the latter with ``is_recovered``."""
        validated_df = read_table(self.spark, self.path(SILVER), stream, since)
        orders_df = validated_df.withColumn("is_recovered", lit(False))
        if stream:
            # Sources cannot be added to an existing stream, so create this folder up front.
            storage.make_folder(self.spark, self.path(READMITTED))
        elif not storage.exists(self.spark, self.path(READMITTED)):
            return orders_df
        reader = self.spark.readStream if stream else self.spark.read
        readmitted_df = reader.schema(validated_df.schema).parquet(
            self.path(READMITTED)
        )
        return orders_df.unionByName(
            readmitted_df.withColumn("is_recovered", lit(True))
        )

    def register(self) -> None:
        """Register a snapshot of each table as a temp view of the same name for ``spark.sql``."""
        for name in self.layout.names:
            self.table(name).createOrReplaceTempView(name)

    def obsolete_folders(self) -> list[str]:
        """Return the non-empty folders of superseded output, which is no longer read."""
        parent_patterns = ("", "*/", f"{{{DASHBOARD},{SCORECARD}}}/*/")
        matches = (
            storage.find(self.spark, self.folder, p + storage.REPLACED)
            for p in parent_patterns
        )
        paths = [self.path(name) for names in matches for name in names]
        return [path for path in paths if storage.get_folder_size(self.spark, path)]


class DerivedTables:
    """Tables derived lazily from a single layer, for data that no load has materialized."""

    def __init__(self, rows: DataFrame, layout: Layout, layer: str = BRONZE):
        self.spark = rows.sparkSession
        self.layout = layout
        self._tables = {layer: rows}

    def table(self, name: str, since: datetime | None = None) -> DataFrame:
        """Return the full table. ``since`` is ignored because there are no partitions to prune."""
        if name not in self._tables:
            table = self.layout.find(name)
            df = table.build(self.table(table.source))
            is_upsert_table = isinstance(table, UpsertTable)
            self._tables[name] = (
                get_latest_changes(df, table.feed) if is_upsert_table else df
            )
        return self._tables[name]

    def store(self, folder: str, names: Iterable[str]) -> DerivedTables:
        """Materialize the named tables in ``folder`` so repeated reads do not recompute them."""

        def materialize_table(name: str) -> tuple[str, DataFrame]:
            return name, materialize(self.table(name), storage.join(folder, name))

        self._tables.update(run_in_parallel(self.spark, materialize_table, names))
        return self


def _partitioned_table_name(name: str, time_column: str) -> str:
    return (
        name if time_column == LOAD_TIME_COLUMNS[name] else f"{name}_by_{time_column}"
    )
