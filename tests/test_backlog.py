"""Tests for ingesting a large backlog of small files."""

from orderloom.plans import layouts
from orderloom.sources.tables import read_table
from orderloom.streaming import ingest
from orderloom.streaming.appends import on_each_batch
from orderloom.streaming.ingest import load_bronze
from tests.support import write_landing_file, order, values

N_FILES = 400


def write_backlog_files(landing, configure, **fields):
    configure("spark.sql.sources.parallelPartitionDiscovery.threshold", "32")
    for i in range(N_FILES):
        write_landing_file(landing, f"{i}.json", [order(f"o{i}", **fields)])


def max_tasks_per_stage(spark, query):
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    return max(
        tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds
    )


def test_backlog_load_avoids_one_task_per_file(spark, landing, tmp_path, configure):
    write_backlog_files(landing, configure)
    query = load_bronze(spark, str(landing), str(tmp_path / "bronze"))
    query.awaitTermination()
    assert max_tasks_per_stage(spark, query) < N_FILES / 2
    assert read_table(spark, str(tmp_path / "bronze")).count() == N_FILES


def test_restart_with_backlog_avoids_one_task_per_file(
    spark, landing, tmp_path, configure
):
    target = str(tmp_path / "bronze")
    write_landing_file(landing, "first.json", [order("first")])
    load_bronze(spark, str(landing), target).awaitTermination()
    write_backlog_files(landing, configure)
    query = load_bronze(spark, str(landing), target)
    query.awaitTermination()
    assert max_tasks_per_stage(spark, query) < N_FILES / 2
    assert read_table(spark, target).count() == N_FILES + 1


def test_schema_evolution_avoids_one_task_per_file_with_default_listing_parallelism(
    spark, landing, tmp_path, configure, monkeypatch
):
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    configure(parallelism_key, "1")
    spark.conf.unset(parallelism_key)
    scans = []

    def on_each_batch_spy(*args):
        scans.append(on_each_batch(*args))
        return scans[-1]

    monkeypatch.setattr(ingest, "on_each_batch", on_each_batch_spy)
    target = str(tmp_path / "bronze")
    write_backlog_files(landing, configure, channel="web")
    load_bronze(spark, str(landing), target, schema_mode="evolve").awaitTermination()
    assert max(max_tasks_per_stage(spark, scan) for scan in scans) < N_FILES / 2
    assert read_table(spark, target).filter("channel = 'web'").count() == N_FILES


def test_full_refresh_writes_audit_and_quarantine_without_shuffle(
    new_load, landing, written_plans
):
    for i in range(3):
        write_landing_file(
            landing, f"{i}.json", [order(f"o{i}"), order(f"r{i}", amount=-1.0)]
        )
    warehouse = new_load().full_refresh()
    for table, prefix in ((layouts.AUDIT, "o"), (layouts.QUARANTINE, "r")):
        (plan,) = written_plans(warehouse.path(table))
        assert "Rebalance" not in plan
        order_ids = sorted(values(warehouse.table(table), "order_id"))
        assert order_ids == [f"{prefix}{i}" for i in range(3)]
