"""Directory and metadata file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from orderloom.session import on_single_machine

join = posixpath.join

# Archive subfolder for replaced files. Spark readers ignore names with a leading underscore.
REPLACED = "_replaced"

# Folders created, and therefore owned, by this process. Nothing outside them is ever deleted.
_own_folders: set[PurePosixPath] = set()


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def has_glob_matches(spark: SparkSession, pattern: str) -> bool:
    fs, jvm_path = hadoop_path(spark, pattern)
    return bool(fs.globStatus(jvm_path))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under the folder."""
    fs, jvm_path = hadoop_path(spark, folder)
    return fs.getContentSummary(jvm_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, jvm_path = hadoop_path(spark, path)
    fs.mkdirs(jvm_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    fs, jvm_path = hadoop_path(spark, join(folder, pattern))
    depth = pattern.count("/") + 1
    matches = fs.globStatus(jvm_path) or []
    return sorted(
        join(*match.getPath().toString().split("/")[-depth:]) for match in matches
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    staging_path = new_staging_path(path)
    fs, jvm_path = hadoop_path(spark, staging_path)
    stream = fs.create(jvm_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, staging_path, path)


def new_staging_path(path: str) -> str:
    """Return a unique staging path next to ``path`` that Spark readers ignore."""
    return new_owned_path(posixpath.dirname(path.rstrip("/")), "_draft")


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staging path ``draft`` to ``path``, which must not already exist."""
    fs, jvm_path = hadoop_path(spark, path)
    if fs.exists(jvm_path):
        raise FileExistsError(path)
    if not fs.rename(hadoop_path(spark, draft)[1], jvm_path):
        raise OSError(f"Could not publish {draft} as {path}")
    _transfer_ownership(draft, path)


def move_all(
    spark: SparkSession,
    source: str,
    target: str,
    names: Iterable[str],
    renamed: Callable[[str], str] = str,
) -> None:
    """Move entries from ``source`` to ``target``. The destination paths must not exist."""
    fs, _ = hadoop_path(spark, source)
    to_jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    moves = {join(source, name): join(target, renamed(name)) for name in names}
    for parent in set(map(posixpath.dirname, moves.values())):
        fs.mkdirs(to_jvm_path(parent))
    for old, new in moves.items():
        if not fs.rename(to_jvm_path(old), to_jvm_path(new)):
            raise OSError(f"Could not move {old} to {new}")
        _transfer_ownership(old, new)


def new_archive_path(folder: str) -> str:
    return join(folder, REPLACED, uuid.uuid4().hex)


def delete_or_archive(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Delete the named entries that this run owns and archive the rest."""
    if to_archive := [name for name in names if not discard(spark, join(folder, name))]:
        move_all(spark, folder, new_archive_path(folder), to_archive)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder in the shared checkpoint directory that is deleted on application exit."""
    return _create_temp_folder(spark, get_checkpoint_dir(spark), label)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a scratch folder and then delete it, so long-running jobs do not accumulate them."""
    folder = scratch_folder(spark, label)
    try:
        yield folder
    finally:
        discard(spark, folder)


def new_owned_path(parent: str, label: str) -> str:
    """Return a unique path registered as owned by this run, so :func:`discard` can delete it."""
    folder = join(parent, f"{label}-{uuid.uuid4().hex}")
    _own_folders.add(PurePosixPath(folder))
    return folder


def create_owned_folder_if_absent(spark: SparkSession, folder: str) -> None:
    """Create a folder if absent. Only a newly created one is registered for :func:`discard`."""
    if not _is_owned_path(folder) and not exists(spark, folder):
        make_folder(spark, folder)
        _own_folders.add(PurePosixPath(folder))


def discard(spark: SparkSession, path: str) -> bool:
    """Delete a path if it is within a folder this run owns. Return whether it was deleted."""
    if not _is_owned_path(path):
        return False
    _own_folders.discard(PurePosixPath(path))
    fs, jvm_path = hadoop_path(spark, path)
    fs.cancelDeleteOnExit(jvm_path)
    return fs.delete(jvm_path, True)


def stage(
    df: DataFrame, label: str, scratch: str | None = None, **options: str
) -> DataFrame:
    """Materialize ``df`` to shared storage so that executor loss cannot change the result."""
    folder = join(scratch or scratch_folder(df.sparkSession, "stage"), label)
    df.write.options(**options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, defaulting to a temporary one only on a single machine."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not on_single_machine(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    local_dir = _create_temp_folder(spark, f"file:{tempfile.gettempdir()}", "orderloom")
    sc.setCheckpointDir(local_dir)
    return sc.getCheckpointDir()


def _is_owned_path(path: str) -> bool:
    posix_path = PurePosixPath(path)
    return ".." not in posix_path.parts and not _own_folders.isdisjoint(
        [posix_path, *posix_path.parents]
    )


def _transfer_ownership(old: str, new: str) -> None:
    if _is_owned_path(old) and not _is_owned_path(new):
        _own_folders.add(PurePosixPath(new))
    _own_folders.discard(PurePosixPath(old))


def _create_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    folder = new_owned_path(parent, label)
    fs, jvm_path = hadoop_path(spark, folder)
    fs.mkdirs(jvm_path)
    fs.deleteOnExit(jvm_path)
    return folder
