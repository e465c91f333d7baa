"""Merge-on-read tables with one partition per micro-batch, for streams that are not append-only.

Plain Parquet has no ``MERGE``, and rewriting a large table for every batch is too expensive.
Instead, each batch appends only its own rows, which are deduplicated by key at read time.
Writes are idempotent: a replayed batch is skipped if its partition already exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from orderloom.operators.ranking import SortOrder, first_per_key
from orderloom.sources import storage, tables

BATCH = "_batch"


class BatchedTable:
    """A Parquet table partitioned by batch ID, starting at 0.

    With ``keys``, reads return one row per key: the first by ``precedence`` if given, otherwise
    the most recently written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        precedence: SortOrder = (),
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.precedence = [*precedence, BATCH] if precedence else [desc(BATCH)]

    def declare(self, rows: DataFrame) -> None:
        """Save the schema so that the table is readable before its first batch."""
        with_batch_id_df = rows.withColumn(BATCH, lit(0).cast("long"))
        tables.get_table_schema_store(self.spark, self.folder).save(
            with_batch_id_df.schema
        )

    def recover(self) -> None:
        """Complete an interrupted compaction."""
        tables.resume_partition_overwrite(self.spark, self.folder)

    def batches_written(self) -> int:
        folders = storage.find(self.spark, self.folder, f"{BATCH}=*")
        return max((int(folder.partition("=")[2]) + 1 for folder in folders), default=0)

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch unless its partition already exists."""
        self.declare(rows)
        tables.write_if_absent(rows, self._folder_of(batch_id))

    def rows(self, before: int | None = None) -> DataFrame:
        """Return the stored rows with their batch IDs, including superseded rows."""
        df = tables.read_table(self.spark, self.folder)
        return df if before is None else df.filter(col(BATCH) < before)

    def batch(self, batch_id: int) -> DataFrame:
        schema = tables.get_table_schema_store(self.spark, self.folder).latest()
        return (
            self.spark.read.schema(schema)
            .parquet(self._folder_of(batch_id))
            .drop(BATCH)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding batch ``before``."""
        return self._resolved(self.rows(before))

    def look_up(
        self, keys_df: DataFrame, before: int, join_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows matching ``keys_df`` from the snapshot preceding batch ``before``.

        ``join_keys`` is a subset of the table's keys and defaults to all of them. If ``keys_df``
        is materialized and small, Spark broadcasts it and shuffles only the matching rows.
        """
        previous_df = self.rows(before)
        join_keys = list(join_keys or self.keys)
        matched_df = previous_df.join(
            keys_df.select(*join_keys), join_keys, "left_semi"
        )
        return self._resolved(matched_df.select(*previous_df.columns))

    def compact(self) -> None:
        """Compact all batches into the latest. Run periodically while no batch is being written."""
        self.recover()
        if batch_count := self.batches_written():
            compacted_df = self.read().withColumn(
                BATCH, lit(batch_count - 1).cast("long")
            )
            tables.materialize_partitioned(
                compacted_df, self.folder, BATCH, emptied=None
            )

    def _folder_of(self, batch_id: int) -> str:
        return storage.join(self.folder, f"{BATCH}={batch_id}")

    def _resolved(self, rows: DataFrame) -> DataFrame:
        return (
            first_per_key(rows, self.keys, self.precedence) if self.keys else rows
        ).drop(BATCH)
