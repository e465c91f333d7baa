"""Read and write tables as plain Parquet folders compatible with ``spark.read.parquet``.

New data is fully written to a staging folder and then moved into place, so a failed refresh
leaves the table unchanged. Replaced files are deleted if this run wrote them. Files from earlier
runs are never deleted: they are archived in the table's ``_replaced`` folder, which readers ignore.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, datetime
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, coalesce, col, lit, split

from orderloom.functions.clock import to_timestamp_column, utc_date
from orderloom.sources import storage
from orderloom.sources.schemas import PARTITION_DATE, SchemaStore

# Spark's placeholder for a null partition value.
_NULL = "__HIVE_DEFAULT_PARTITION__"
_DRAFT = "_draft"
_REPLACEMENT = "_draft-partitions"


def get_table_schema_store(spark: SparkSession, target: str) -> SchemaStore:
    """Return the schema store for a table.

    A stored schema makes an empty table readable and lets older files return null for newer
    columns without scanning every Parquet footer.
    """
    return SchemaStore(spark, storage.join(target, "_schema"))


def read_table(
    spark: SparkSession,
    target: str,
    stream: bool = False,
    since: datetime | None = None,
    until: datetime | None = None,
    dates: Collection[date | None] | None = None,
) -> DataFrame:
    """Read a stored table as a snapshot, or an append-only table as a stream.

    Tables partitioned using :func:`with_date_partition` are pruned to the given ``dates``, or to
    the whole days from ``since`` through ``until``.
    """
    schema = (
        get_table_schema_store(spark, target).latest()
        or spark.read.parquet(target).schema
    )
    df = (spark.readStream if stream else spark.read).schema(schema).parquet(target)
    partition_date = col(PARTITION_DATE)
    if since and PARTITION_DATE in schema.names:
        df = df.filter(partition_date >= utc_date(to_timestamp_column(since)))
    if until:
        df = df.filter(partition_date <= utc_date(to_timestamp_column(until)))
    if dates is not None:
        df = df.filter(is_in_dates(PARTITION_DATE, dates))
    # Restore the column order, since Spark moves partition columns to the end.
    return (df if df.columns == schema.names else df.to(schema)).drop(PARTITION_DATE)


def with_date_partition(df: DataFrame, clock: str) -> DataFrame:
    """Add the UTC date of ``clock`` as the partition column, which :func:`read_table` drops."""
    return df.withColumn(PARTITION_DATE, utc_date(clock))


def collect_distinct_dates(df: DataFrame, clock: str) -> list[date | None]:
    """Return a timestamp column's distinct UTC dates, which are few enough to collect safely."""
    return [day for (day,) in df.select(utc_date(clock)).distinct().collect()]


def list_partition_dates(spark: SparkSession, target: str) -> list[date | None]:
    """Return the partition values of a date-partitioned table."""
    return _parse_partition_dates(storage.find(spark, target, "*=*"))


def is_in_dates(day: str, dates: Iterable[date | None]) -> Column:
    """Build a null-safe check that column ``day`` is in ``dates``, encoded as a single literal."""
    date_array = split(lit(",".join(map(str, dates))), ",")
    return array_contains(date_array, coalesce(col(day).cast("string"), lit(str(None))))


def materialize(df: DataFrame, target: str) -> DataFrame:
    """Create or refresh a materialized view and return a DataFrame that reads from it."""
    spark = df.sparkSession
    staging_path = _write_staging(df, target)
    storage.delete_or_archive(
        spark, target, storage.find(spark, target, "part-*.parquet")
    )
    storage.move_all(
        spark, staging_path, target, storage.find(spark, staging_path, "part-*.parquet")
    )
    storage.discard(spark, staging_path)
    return spark.read.schema(df.schema).parquet(target)


def materialize_partitioned(
    df: DataFrame,
    target: str,
    by: str,
    emptied: Iterable[object] | None = (),
    gather: bool = True,
) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    Partitions listed in ``emptied``, or all partitions if it is None, are cleared even if ``df``
    has no rows for them. ``df`` may read from the target table. If ``gather`` is false, the
    rebalance shuffle is skipped, so each task writes a file for every partition it has rows for.
    """
    spark = df.sparkSession
    resume_partition_overwrite(spark, target)
    staging_path = _write_staging(df, target, by, _REPLACEMENT, gather)
    to_clear = set(storage.find(spark, target, f"{by}=*"))
    if emptied is not None:
        to_clear &= {f"{by}={_NULL if value is None else value}" for value in emptied}
    storage.delete_or_archive(
        spark, target, to_clear - _commit_staged_partitions(spark, staging_path, target)
    )


def resume_partition_overwrite(spark: SparkSession, target: str) -> None:
    """Complete an interrupted partition overwrite. Call this before using those partitions."""
    for marker in storage.find(spark, target, f"{_REPLACEMENT}-*/_SUCCESS"):
        _commit_staged_partitions(spark, storage.join(target, dirname(marker)), target)


def append_batch(
    df: DataFrame, target: str, clock: str, batch_id: int, gather: bool = True
) -> list[date | None]:
    """Append a micro-batch to a date-partitioned table and return the affected dates.

    File names are prefixed with the batch ID, so a replayed batch replaces its previous attempt.
    For a batch with few dates, ``gather=False`` can be used to skip the rebalance shuffle.
    """
    spark = df.sparkSession
    prefix = f"batch-{batch_id}-"
    staging_path = _write_staging(
        with_date_partition(df, clock), target, PARTITION_DATE, gather=gather
    )
    staged_files = storage.find(spark, staging_path, "*=*/part-*.parquet")
    start_marker = storage.join(target, "_batches", str(batch_id))
    previous_files = []
    if storage.exists(spark, start_marker):
        # Search all partitions, since the previous attempt may have had different timestamps.
        previous_files = storage.find(spark, target, f"*=*/{prefix}*")
        storage.delete_or_archive(spark, target, previous_files)
    else:
        storage.write_text(spark, start_marker, "")
    renames = {file: file.replace("/", f"/{prefix}") for file in staged_files}
    storage.move_all(spark, staging_path, staging_path, staged_files, renames.get)
    # Move new partitions as whole folders rather than file by file.
    existing_partitions = set(storage.find(spark, target, "*=*"))
    to_move = {
        file if dirname(file) in existing_partitions else dirname(file)
        for file in renames.values()
    }
    storage.move_all(spark, staging_path, target, to_move)
    storage.discard(spark, staging_path)
    return _parse_partition_dates(
        sorted(set(map(dirname, staged_files + previous_files)))
    )


def write_if_absent(df: DataFrame, target: str) -> bool:
    """Write a table unless the target exists. Return whether it was written.

    The target is published only once complete, so a failed attempt does not block a retry.
    """
    spark = df.sparkSession
    if storage.exists(spark, target):
        return False
    staging_path = storage.new_staging_path(target)
    df.write.parquet(staging_path)
    storage.publish(spark, staging_path, target)
    return True


def _parse_partition_dates(folders: Iterable[str]) -> list[date | None]:
    values = (folder.partition("=")[2] for folder in folders)
    return [None if value == _NULL else date.fromisoformat(value) for value in values]


def _write_staging(
    df: DataFrame,
    target: str,
    by: str | None = None,
    label: str = _DRAFT,
    gather: bool = True,
) -> str:
    """Write ``df`` to a staging folder, save its schema and return the staging path.

    Rebalancing writes a small partition as one file and splits a large one across tasks.
    """
    staging_path = storage.new_owned_path(target, label)
    (df.hint("rebalance", by) if by and gather else df).write.parquet(
        staging_path, partitionBy=by
    )
    get_table_schema_store(df.sparkSession, target).save(df.schema)
    return staging_path


def _commit_staged_partitions(spark: SparkSession, draft: str, target: str) -> set[str]:
    partitions = set(storage.find(spark, draft, "*=*"))
    storage.delete_or_archive(
        spark, target, partitions.intersection(storage.find(spark, target, "*=*"))
    )
    storage.move_all(spark, draft, target, partitions)
    storage.discard(spark, draft)
    return partitions
