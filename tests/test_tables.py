"""Tests for materialized views, scratch folders and session configuration."""

import os
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from orderloom.session import run_in_parallel, library_defaults
from orderloom.sources import storage
from orderloom.sources.exports import read_export
from orderloom.sources.tables import (
    append_batch,
    resume_partition_overwrite,
    materialize,
    materialize_partitioned,
    read_table,
    write_if_absent,
)
from orderloom.streaming.appends import catch_up
from tests.support import (
    NOW,
    get_parquet_mtimes,
    write_stream_file,
    frame,
    make_raw_order,
    values,
)


def create_failing_df(spark):
    return spark.range(4).select(when(col("id") == 3, raise_error("lost")).otherwise(0))


def test_materialize_can_overwrite_its_own_source(spark, tmp_path):
    target = str(tmp_path)
    view_df = materialize(spark.range(2), target)
    for _ in range(3):
        view_df = materialize(view_df.select((col("id") + 10).alias("id")), target)
    assert sorted(values(read_table(spark, target), "id")) == [30, 31]
    assert sorted(values(spark.read.parquet(target), "id")) == [30, 31]
    assert len(get_parquet_mtimes(target)) == len(view_df.inputFiles())


def test_failed_refresh_preserves_existing_data(spark, tmp_path):
    materialize(spark.range(1), str(tmp_path))
    with pytest.raises(PySparkException, match="lost"):
        materialize(create_failing_df(spark), str(tmp_path))
    assert values(read_table(spark, str(tmp_path)), "id") == [0]


def test_failed_partition_overwrite_leaves_all_partitions_unchanged(spark, tmp_path):
    daily_df = spark.range(4).withColumn("day", col("id"))
    materialize_partitioned(daily_df, str(tmp_path), "day")
    failing_df = daily_df.withColumn(
        "id", when(col("id") == 3, raise_error("lost")).otherwise(9)
    )
    with pytest.raises(PySparkException, match="lost"):
        materialize_partitioned(failing_df, str(tmp_path), "day")
    assert sorted(values(read_table(spark, str(tmp_path)), "id")) == [0, 1, 2, 3]


def test_materialize_archives_files_from_previous_run(spark, tmp_path, as_new_run):
    target = str(tmp_path)
    materialize(spark.range(100, 101), target)
    (tmp_path / "_notes.txt").write_text("not the library's")
    as_new_run()
    for row_count in (2, 3):
        materialize(spark.range(row_count), target)
    assert sorted(values(spark.read.parquet(target), "id")) == [0, 1, 2]
    assert values(
        spark.read.parquet(*get_parquet_mtimes(tmp_path / storage.REPLACED)), "id"
    ) == [100]
    assert (tmp_path / "_notes.txt").exists()


def test_interrupted_partition_overwrite_can_be_resumed(
    spark, tmp_path, monkeypatch, as_new_run
):
    daily_df = spark.range(3).withColumn("day", col("id"))
    target = str(tmp_path)
    materialize_partitioned(daily_df, target, "day")
    updates_df = (
        read_table(spark, target).filter("day > 0").withColumn("id", col("id") + 10)
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(storage, "move_all", lambda *_: 1 / 0)
        materialize_partitioned(updates_df, target, "day")
    as_new_run()
    resume_partition_overwrite(spark, target)
    assert sorted(values(read_table(spark, target), "id")) == [0, 11, 12]


def test_append_batch_is_idempotent_on_replay(spark, tmp_path, as_new_run):
    events_df = frame(spark, [(1, NOW), (2, None)], "id long, time timestamp")
    for batch_id in (1, 11, 1):
        as_new_run()
        assert append_batch(events_df, str(tmp_path), "time", batch_id) == [
            NOW.date(),
            None,
        ]
    assert sorted(values(read_table(spark, str(tmp_path)), "id")) == [1, 1, 2, 2]
    assert values(read_table(spark, str(tmp_path), dates=[None]), "id") == [2, 2]


def test_write_if_absent_can_be_retried_after_failure(spark, tmp_path):
    target = str(tmp_path / "backup")
    with pytest.raises(PySparkException, match="lost"):
        write_if_absent(create_failing_df(spark), target)
    assert write_if_absent(spark.range(1), target)
    assert not write_if_absent(spark.range(5), target)
    assert values(read_table(spark, target), "id") == [0]


def test_read_export_streams_from_directory(spark, tmp_path):
    for order_id in ("o1", "o2"):
        write_stream_file(
            tmp_path / "order_feed.parquet", [make_raw_order(order_id)], "order_feed"
        )
    stream_df = read_export(spark, str(tmp_path), "order_feed", stream=True)
    assert sorted(values(catch_up(stream_df, str(tmp_path / "out")), "order_id")) == [
        "o1",
        "o2",
    ]


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    folder = storage.scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.startswith(checkpoint_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(storage, "on_single_machine", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_folder(spark, "test")


def test_temporary_folder_is_deleted_on_exit(spark):
    with storage.temporary_folder(spark, "test") as folder:
        assert storage.stage(spark.range(3), "numbers", folder).count() == 3
    assert not storage.exists(spark, folder)


def test_discard_ignores_paths_outside_owned_scratch_folders(spark, tmp_path):
    folder, sibling_folder = (storage.scratch_folder(spark, "test") for _ in range(2))
    for path in (
        str(tmp_path),
        f"{folder}/../{Path(sibling_folder).name}",
        os.path.dirname(folder),
    ):
        assert not storage.discard(spark, path)
    assert tmp_path.exists()
    assert storage.exists(spark, sibling_folder)


def test_library_defaults_apply_temporarily_to_external_session(spark):
    external_session = spark.newSession()
    timestamp_type_key = "spark.sql.parquet.outputTimestampType"
    external_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    original_conf = external_session.conf.getAll
    with library_defaults(external_session):
        assert external_session.conf.get(timestamp_type_key) == "TIMESTAMP_MICROS"
        assert external_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert external_session.conf.getAll == original_conf


def test_parallel_actions_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda n: results.append(1 / n), range(20))
    assert len(results) == 19
