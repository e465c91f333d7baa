"""CLI tests run against a small shared load."""

import json

import pytest

from orderloom import queries
from orderloom.cli import main
from orderloom.functions.clock import DAY
from tests.support import NOW, write_stream_file, write_landing_file, order, values


def write_config(folder, name, clock, **overrides):
    settings = {
        "landing": f"{folder}/in",
        "target": f"{folder}/out",
        "clock": clock.isoformat(),
    }
    (folder / name).write_text(json.dumps(settings | overrides))
    return str(folder / name)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("shop")


@pytest.fixture(scope="module")
def config(spark, folder):
    write_landing_file(
        folder / "in", "1.json", [order("o1", amount=600.0), order("o2", amount=-4.0)]
    )
    path = write_config(folder, "load.json", NOW)
    assert main(["load", path]) == 0
    return path


@pytest.mark.parametrize(
    ("command", "status", "shown"),
    [
        ("status", 0, "Data is fresh"),
        ("totals", 0, "596.0"),
        ("dashboard", 0, "Gold User Sales"),
        ("scorecard", 1, "ALERT"),
        ("purge", 0, "cdc_audit_log: 0 rows purged"),
    ],
)
def test_command_exit_code_and_output(config, capsys, command, status, shown):
    assert main([command, config]) == status
    assert shown in capsys.readouterr().out


def test_scorecard_accepts_custom_thresholds(config, tmp_path):
    write_stream_file(
        tmp_path, [(1, "quarantine_pct", ">", 60.0, "ALERT", 3)], "alert_rules"
    )
    assert main(["scorecard", config, "--rules", str(tmp_path)]) == 0


def test_tables_can_be_queried_by_name(config, capsys):
    assert main(["sql", config, "SELECT customer_tier FROM gold_user_dimension"]) == 0
    assert "GOLD" in capsys.readouterr().out


def test_history_and_backup_are_written(spark, config, tmp_path):
    for command, column in (("history", "silver_rows"), ("backup", "lifetime_orders")):
        assert main([command, config, str(tmp_path / command)]) == 0
        assert values(spark.read.parquet(str(tmp_path / command)), column) == [1]


def test_tables_go_stale_and_customers_lapse_without_new_files(config, folder, capsys):
    future_config = write_config(folder, "later.json", NOW + 60 * DAY)
    assert main(["status", future_config]) == 1
    lag_tolerant_config = write_config(
        folder, "patient.json", NOW + DAY, max_lag_minutes=24 * 60
    )
    assert main(["status", lag_tolerant_config]) == 0
    assert main(["refresh", future_config, "silver_orders"]) == 2
    assert main(["refresh", future_config, "gold_product_performance"]) == 0
    main(["sql", future_config, "SELECT customer_status FROM gold_user_dimension"])
    assert "At Risk" not in capsys.readouterr().out
    assert main(["refresh", future_config]) == 0
    main(["sql", future_config, "SELECT customer_status FROM gold_user_dimension"])
    assert "At Risk" in capsys.readouterr().out


def test_quarantined_orders_can_be_recovered(config, capsys):
    assert main(["recover", config]) == 0
    assert "1 re-admitted" in capsys.readouterr().out


def test_diagnose_reports_unprocessed_files(config, folder, capsys):
    write_landing_file(
        folder / "in", "missed one.json", [order("o9")], modified=NOW - DAY
    )
    assert main(["diagnose", config]) == 0
    unprocessed = (
        capsys.readouterr().out.split("unprocessed_files")[1].split("ingestion_gaps")[0]
    )
    assert "missed one.json" in unprocessed and "STUCK" in unprocessed
    assert "1.json" not in unprocessed


def test_replaced_tables_are_listed_as_obsolete(
    spark, landing, tmp_path, capsys, as_new_run
):
    settings = {
        "landing": str(landing),
        "target": str(tmp_path / "out"),
        "layout": "strict",
    }
    (tmp_path / "load.json").write_text(json.dumps(settings))
    for options in ([], ["--full-refresh"], ["--from-bronze"]):
        as_new_run()
        assert main(["load", str(tmp_path / "load.json"), *options]) == 0
    capsys.readouterr()
    assert main(["obsolete", str(tmp_path / "load.json")]) == 0
    assert capsys.readouterr().out.split() == [str(tmp_path / "out" / "_replaced")]


def test_follow_resumes_change_feed_from_checkpoint(spark, tmp_path, capsys):
    command = [
        "follow",
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        "--table",
        "orders",
    ]
    for days, status in enumerate(["pending", "shipped"]):
        change = {
            "order_id": "o1",
            "status": status,
            "order_timestamp": NOW + days * DAY,
        }
        write_stream_file(tmp_path / "in", [change], "order_changes")
        assert main(command) == 0
        (output_line,) = (
            line for line in capsys.readouterr().out.splitlines() if "o1" in line
        )
        assert status in output_line
    assert main(["compact", *command[2:]]) == 0
    assert values(spark.read.parquet(str(tmp_path / "out")), "status") == ["shipped"]


def test_grade_prints_only_threshold_breaches(spark, tmp_path, capsys):
    write_stream_file(
        tmp_path / "rules", [(1, "lag", ">", 30.0, "ALERT", 3)], "alert_rules"
    )
    readings = [(1, "slow job", "lag", NOW, 31.0), (2, "quick job", "lag", NOW, 30.0)]
    write_stream_file(tmp_path / "in", readings, "metric_readings")
    folders = [str(tmp_path / "in"), str(tmp_path / "out")]
    assert main(["grade", *folders, "--rules", str(tmp_path / "rules")]) == 0
    output = capsys.readouterr().out
    assert "slow job" in output and "quick job" not in output


def test_invalid_requests_print_single_line_error(config, tmp_path, capsys):
    assert main(["sql", config, "SELECT nope FROM silver_orders"]) == 2
    assert "`nope`" in capsys.readouterr().err.splitlines()[-1]
    assert main(["load", write_config(tmp_path, "load.json", NOW)]) == 2
    assert "does not exist" in capsys.readouterr().err


def test_invalid_config_is_reported_without_traceback(tmp_path, capsys):
    (tmp_path / "load.json").write_text(
        '{"landing": "in", "target": "out", "mode": "often"}'
    )
    with pytest.raises(SystemExit):
        main(["load", str(tmp_path / "load.json")])
    assert "mode must be one of" in capsys.readouterr().err
