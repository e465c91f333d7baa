"""Ingest files from a landing folder into the bronze table."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderloom.functions.clock import Clock
from orderloom.session import run_in_background, library_defaults
from orderloom.sources import schemas
from orderloom.sources.landing import ORDER_SCHEMA, bronze_orders, read_lines
from orderloom.sources.storage import join
from orderloom.streaming.appends import append_table, get_checkpoint_path, on_each_batch

SCHEMA_MODES = ("fixed", "infer", "evolve")


def load_bronze(
    spark: SparkSession,
    landing: str,
    target: str,
    clock: Clock = None,
    schema_mode: str = "fixed",
    every: str | None = None,
    options: Mapping[str, object] | None = None,
    full_path: bool = True,
    max_new_fields: int = schemas.MAX_NEW_FIELDS,
) -> StreamingQuery | EvolvingQuery:
    """Start a query that appends unprocessed files to the bronze table at ``target``.

    Schema mode ``fixed`` creates columns for the order fields. ``infer`` adds typed fields from
    the files present at the first load. ``evolve`` adds each new field before writing the first
    row that contains it. Columns are never removed, and any other field is kept as rescued data.
    """
    if schema_mode not in SCHEMA_MODES:
        raise ValueError(f"The schema mode must be one of {', '.join(SCHEMA_MODES)}")
    store = _schema_store(spark, target)
    should_evolve = schema_mode == "evolve"

    def start(schema: StructType) -> StreamingQuery:
        lines_df = read_lines(spark, landing, stream=True, options=options)
        bronze_df = bronze_orders(
            lines_df, schema, clock, full_path, stop_at_new_field=should_evolve
        )
        with library_defaults(spark):
            return append_table(bronze_df, target, every, dated_by="ingestion_time")

    def refresh_schema() -> StructType:
        schema_errors = []

        def add_new_fields(lines_df: DataFrame, _: int) -> None:
            current_schema = record_schema(spark, target)
            try:
                store.save(
                    schemas.evolve_schema(current_schema, lines_df, max_new_fields)
                )
            except schemas.TooManyFieldsError as schema_error:
                # Keep the original exception, since its type is lost when Spark wraps it.
                schema_errors.append(schema_error)
                raise

        new_lines_df = read_lines(spark, landing, stream=True, options=options)
        try:
            with library_defaults(spark):
                query = on_each_batch(
                    new_lines_df, add_new_fields, get_checkpoint_path(store.folder)
                )
                query.awaitTermination()
        except StreamingQueryException as error:
            raise next(iter(schema_errors), error)
        return record_schema(spark, target)

    if schema_mode == "infer":
        schema_path = get_inferred_schema_path(target)
        inferred_schema = schemas.infer_schema(
            spark, landing, schema_path, options, max_new_fields
        )
        store.save(schemas.extend_schema(record_schema(spark, target), inferred_schema))
    return (
        EvolvingQuery(refresh_schema, start)
        if should_evolve
        else start(record_schema(spark, target))
    )


def record_schema(spark: SparkSession, target: str) -> StructType:
    """Return the schema of the record fields stored as columns in a bronze table."""
    return _schema_store(spark, target).latest() or ORDER_SCHEMA


def get_inferred_schema_path(target: str) -> str:
    """Return the path of a bronze table's inferred schema."""
    return join(target, "_inferred_schema")


class EvolvingQuery:
    """A streaming query wrapper that handles schema evolution by restarting the query.

    A running query cannot change its schema, so the bronze query fails on a new field before the
    batch is committed. The schema is then extended and the batch is replayed from the checkpoint.
    """

    def __init__(
        self,
        refresh_schema: Callable[[], StructType],
        start: Callable[[StructType], StreamingQuery],
    ):
        self._evolved, self._start = refresh_schema, start
        self._lock = threading.Lock()
        self._stopped = False
        self._schema = refresh_schema()
        self._query = start(self._schema)
        self._ended = run_in_background(
            lambda: self._across_restarts(StreamingQuery.awaitTermination)
        )

    def awaitTermination(self) -> None:
        self._ended.result()

    def processAllAvailable(self) -> None:
        self._across_restarts(StreamingQuery.processAllAvailable)

    def exception(self) -> BaseException | None:
        return self._ended.exception() if self._ended.done() else None

    def stop(self) -> None:
        with self._lock:
            self._stopped = True
            self._query.stop()

    def _across_restarts(self, wait: Callable[[StreamingQuery], object]) -> None:
        while not self._stopped:
            query = self._query
            try:
                wait(query)
                return
            except StreamingQueryException:
                with self._lock:
                    if self._query is query and not self._stopped:
                        if (schema := self._evolved()) == self._schema:
                            raise
                        query.stop()
                        self._schema, self._query = schema, self._start(schema)


def _schema_store(spark: SparkSession, target: str) -> schemas.SchemaStore:
    return schemas.SchemaStore(spark, join(target, "_record_schema"))
