"""Start checkpointed streaming queries and append their output to tables.

By default, a query stops after processing all available input. With a trigger interval such as
``every="5 seconds"``, it runs until stopped.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)

from orderloom.session import library_defaults
from orderloom.sources.schemas import PARTITION_DATE
from orderloom.sources.storage import join
from orderloom.sources.tables import with_date_partition, get_table_schema_store

BatchAction = Callable[[DataFrame, int], object]

LISTENER_TIMEOUT_SECONDS = 600


class Progress(NamedTuple):
    rows_read: int
    rows_written: int


def get_checkpoint_path(target: str) -> str:
    """Return the checkpoint path, located inside the table so that both are replaced together."""
    return join(target, "_checkpoint")


def append_table(
    stream_df: DataFrame,
    target: str,
    every: str | None = None,
    dated_by: str | None = None,
) -> StreamingQuery:
    """Append a stream to a table exactly once, resuming from the checkpoint on restart.

    If ``dated_by`` is given, the table is partitioned by the date of that timestamp column.
    """
    if dated_by:
        stream_df = with_date_partition(stream_df, dated_by)
    get_table_schema_store(stream_df.sparkSession, target).save(stream_df.schema)
    writer = stream_df.writeStream.format("parquet").option("path", target)
    if dated_by:
        writer = writer.partitionBy(PARTITION_DATE)
    return _start(writer, get_checkpoint_path(target), every)


def on_each_batch(
    stream_df: DataFrame,
    action: BatchAction,
    checkpoint: str,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``action`` for each micro-batch. An uncommitted batch is replayed on restart."""
    return _start(
        stream_df.writeStream.outputMode(mode).foreachBatch(action), checkpoint, every
    )


def catch_up(stream_df: DataFrame, target: str) -> DataFrame:
    """Append all available input to the table and return a DataFrame that reads from it."""
    with library_defaults(stream_df.sparkSession):
        append_table(stream_df, target).awaitTermination()
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(target)


def consume(
    stream_df: DataFrame, transform: Callable[[DataFrame], DataFrame], target: str
) -> Progress:
    """Transform and append all available input. Return this run's read and written row counts."""
    row_count = count("*").alias("rows")
    observed_df = transform(stream_df.observe("read", row_count)).observe(
        "written", row_count
    )
    streams = stream_df.sparkSession.streams
    listener = _RowCountListener(get_checkpoint_path(target))
    streams.addListener(listener)
    try:
        append_table(observed_df, target).awaitTermination()
        if not listener.complete.wait(LISTENER_TIMEOUT_SECONDS):
            raise TimeoutError(
                f"{target} has caught up, but not all its batches were reported"
            )
    finally:
        streams.removeListener(listener)
    return Progress(listener.rows["read"], listener.rows["written"])


class _RowCountListener(StreamingQueryListener):
    """Sums observed row counts over a whole run, since a query retains only recent progress."""

    def __init__(self, query_name: str):
        self.rows = {"read": 0, "written": 0}
        self.complete = threading.Event()
        self._query_name, self._run = query_name, None

    def onQueryStarted(self, event) -> None:
        if event.name == self._query_name:
            self._run = event.runId

    def onQueryProgress(self, event) -> None:
        if event.progress.runId == self._run:
            for name, metrics in event.progress.observedMetrics.items():
                if name in self.rows:
                    self.rows[name] += metrics.rows

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run:
            self.complete.set()


def _start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # The name identifies the query in logs and metrics, and prevents starting it twice.
    return writer.trigger(**trigger).start(
        checkpointLocation=checkpoint, queryName=checkpoint
    )
