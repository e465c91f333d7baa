"""Refresh the materialized views of a warehouse.

A view with a date key is partitioned by that date, as is its source or a copy of the source, so new
rows only require recomputing the affected partitions. All-time views are refreshed less often.

Views are always recomputed from their source, so refreshes are idempotent.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_set,
    explode,
    min_by,
    size,
    struct,
)

from orderloom.functions.clock import utc_date
from orderloom.operators.figures import union_by_name
from orderloom.plans.layouts import (
    LOAD_TIME_COLUMNS,
    SILVER,
    TableNotFoundError,
    UpsertTable,
    View,
)
from orderloom.plans.warehouse import PROGRESS, DerivedTables, Warehouse
from orderloom.session import run_in_parallel
from orderloom.sources import tables
from orderloom.sources.schemas import PARTITION_DATE
from orderloom.sources.storage import (
    find,
    join,
    delete_or_archive,
    stage,
    temporary_folder,
)
from orderloom.streaming.batches import BATCH, BatchedTable


def recompute_views(warehouse: Warehouse, names: Collection[str] = ()) -> None:
    """Fully recompute the named views, or all views if no names are given."""
    views = {view.name: view for view in warehouse.layout.views}
    if unknown_names := [name for name in names if name not in views]:
        raise TableNotFoundError(f"This layout has no view {', '.join(unknown_names)}")

    def recompute(view: View) -> None:
        source = warehouse
        if isinstance(warehouse.layout.find(view.source), UpsertTable):
            # Derive from append-only silver, since a running load replaces upsert table files.
            source = DerivedTables(warehouse.table(SILVER), warehouse.layout, SILVER)
        view_df = view.build(source.table(view.source))
        target = warehouse.path(view.name)
        if view.day_column:
            tables.materialize_partitioned(
                view_df, target, view.day_column, emptied=None
            )
        else:
            tables.materialize(view_df, target)

    run_in_parallel(
        warehouse.spark, recompute, [views[name] for name in names or views]
    )


def initialize_empty_views(warehouse: Warehouse, source: str, rows: DataFrame) -> None:
    """Save missing daily view schemas so the views read as empty until the source has rows."""
    for view in warehouse.layout.daily_views(source):
        schema_store = tables.get_table_schema_store(
            warehouse.spark, warehouse.path(view.name)
        )
        if schema_store.latest() is None:
            schema_store.save(view.build(rows).schema)


def restate_dates(
    warehouse: Warehouse, source: str, clock: str, dates: Collection[date | None]
) -> None:
    """Recompute ``dates`` in the views that group ``source`` by its ``clock`` column's date."""
    if dates:
        source_df = tables.read_table(
            warehouse.spark, warehouse.dated_path(source, clock), dates=dates
        )
        for view in warehouse.layout.daily_views(source):
            if view.clock == clock:
                target = warehouse.path(view.name)
                tables.materialize_partitioned(
                    view.build(source_df), target, view.day_column, dates
                )


def take_arrivals(
    warehouse: Warehouse, source: str, arrivals: DataFrame, batch_id: int
) -> None:
    """Propagate a table's newly appended rows to its daily views."""
    for time_column in warehouse.layout.clocks(source):
        if time_column == LOAD_TIME_COLUMNS[source]:
            dates = tables.collect_distinct_dates(arrivals, time_column)
        else:
            copy_path = warehouse.dated_path(source, time_column)
            dependent_views = [
                view
                for view in warehouse.layout.daily_views(source)
                if view.clock == time_column
            ]
            required_columns = {
                name
                for view in dependent_views
                for name in view.inputs or arrivals.columns
            }
            projected_df = arrivals.select(
                *(name for name in arrivals.columns if name in required_columns)
            )
            dates = tables.append_batch(projected_df, copy_path, time_column, batch_id)
        restate_dates(warehouse, source, time_column, dates)


def stream_current_versions(
    warehouse: Warehouse, table: UpsertTable, changes_df: DataFrame
) -> DataFrame:
    """Return a stream of each changed key's current ``row`` and the dates of all its versions.

    Both are kept in Spark's state store, which avoids scanning history for the version to replace.
    """
    date_sets = (
        collect_set(utc_date(c)).alias(c)
        for c in _tracked_time_columns(warehouse, table)
    )
    current_row = min_by(struct(*changes_df.columns), table.feed.rank()).alias("row")
    return (
        table.feed.usable(changes_df)
        .groupBy(*table.feed.keys)
        .agg(current_row, *date_sets)
    )


def take_updates(
    warehouse: Warehouse, table: UpsertTable, updates: DataFrame, batch_id: int
) -> None:
    """Merge a batch from :func:`stream_current_versions` and restate the affected view dates."""
    spark = warehouse.spark
    key = struct(*table.feed.keys)
    # Join on individual key columns, which Spark sorts and hashes faster than a struct.
    join_conditions = [
        col(name).eqNullSafe(col("_key")[name]) for name in table.feed.keys
    ]
    with temporary_folder(spark, table.name) as staging_dir:
        updates = stage(updates, "updates", staging_dir)
        affected_dates_df = _affected_dates(warehouse, table, updates, batch_id)
        upserts_df = updates.select("row.*").filter(~table.feed.is_delete())

        def merge_partitions(time_column: str) -> None:
            target = warehouse.dated_path(table.name, time_column)
            dates = [
                day
                for (day,) in affected_dates_df.select(explode(time_column))
                .distinct()
                .collect()
            ]
            tables.get_table_schema_store(spark, target).save(
                tables.with_date_partition(upserts_df, time_column).schema
            )
            tables.resume_partition_overwrite(spark, target)
            unchanged_df = tables.read_table(spark, target, dates=dates).join(
                updates.select(key.alias("_key")), join_conditions, "left_anti"
            )
            merged_df = tables.with_date_partition(
                unchanged_df.unionByName(upserts_df), time_column
            )
            # Skip the shuffle when all rows belong to a single date partition.
            tables.materialize_partitioned(
                merged_df, target, PARTITION_DATE, dates, len(dates) > 1
            )
            restate_dates(warehouse, table.name, time_column, dates)

        run_in_parallel(
            spark, merge_partitions, _tracked_time_columns(warehouse, table)
        )


def _affected_dates(
    warehouse: Warehouse, table: UpsertTable, updates: DataFrame, batch_id: int
) -> DataFrame:
    """Return, per time column, arrays of the partition dates that may hold the updated keys.

    A placeholder ID sent every day accumulates every date. To avoid rewriting all those partitions,
    each batch saves an index of the current partitions of the few keys with more than two dates.
    """
    spark = warehouse.spark
    time_columns = _tracked_time_columns(warehouse, table)
    partition_index = BatchedTable(
        spark, join(warehouse.path(PROGRESS), f"{table.name}_wanderers")
    )
    keyed_df = updates.withColumn("key", struct(*table.feed.keys))
    index_columns = [
        "key",
        *(array(utc_date(col("row")[c])).alias(c) for c in time_columns),
    ]
    multi_date_keys_df = keyed_df.filter(
        array_max(array(*map(size, time_columns))) > 2
    ).select(*index_columns)
    previous_index_df = (
        partition_index.batch(batch_id - 1) if batch_id else multi_date_keys_df.limit(0)
    )
    # An explicit limit(0) lets Spark optimize away the joins below, which would shuffle every key.
    previous_index_df = (
        previous_index_df.limit(0) if previous_index_df.isEmpty() else previous_index_df
    )
    partition_index.write(
        batch_id,
        previous_index_df.join(keyed_df, "key", "left_anti").unionByName(
            multi_date_keys_df
        ),
    )
    delete_or_archive(
        spark,
        partition_index.folder,
        find(spark, partition_index.folder, f"{BATCH}={batch_id - 2}"),
    )
    unindexed_df = keyed_df.join(previous_index_df, "key", "left_anti").select(
        "key", *time_columns
    )
    return union_by_name(
        [
            unindexed_df,
            previous_index_df.join(keyed_df, "key", "left_semi"),
            multi_date_keys_df,
        ]
    )


def _tracked_time_columns(warehouse: Warehouse, table: UpsertTable) -> list[str]:
    return sorted({LOAD_TIME_COLUMNS[table.name], *warehouse.layout.clocks(table.name)})
