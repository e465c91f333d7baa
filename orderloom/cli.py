"""Command-line interface to run a load, inspect its tables, consume a feed or query an export."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import sys
import threading
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderloom import queries
from orderloom.operators.alerts import breaches
from orderloom.operators.health import job_health
from orderloom.operators.layers import dashboard_history
from orderloom.operators.validation import QUARANTINE_REASONS
from orderloom.plans import (
    analysis,
    dashboards,
    layouts,
    monitoring,
    readmission,
    upkeep,
)
from orderloom.plans.config import LoadConfig
from orderloom.plans.diagnosis import diagnose
from orderloom.plans.medallion import MedallionLoad
from orderloom.plans.supervisor import COMPLETED, Supervisor
from orderloom.plans.warehouse import DASHBOARD, SCORECARD
from orderloom.session import build_session
from orderloom.sources import storage
from orderloom.sources.exports import SCHEMAS
from orderloom.streaming.alerts import GradedReadings
from orderloom.streaming.upserts import (
    CurrentRows,
    CustomerTotals,
    MergedTable,
    RowHistory,
)

# Target tables that can be maintained from the order change feed.
CHANGE_TABLES = {
    "orders": CurrentRows,
    "history": RowHistory,
    "customers": CustomerTotals,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments and run the selected command.

    The exit code is 1 if a load failed or a check found a problem, and 2 for an invalid request.
    """
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in queries.get_queries_by_name().items():
            print(f"{name:28} {query.__doc__}")
        return 0
    spark = build_session(args.master)
    try:
        return args.action(
            MedallionLoad(spark, args.config) if "config" in args else spark, args
        )
    except (AnalysisException, FileNotFoundError, layouts.TableNotFoundError) as error:
        print(f"orderloom: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return 2


def _load(load: MedallionLoad, args: argparse.Namespace) -> int:
    """Load new files, once or continuously as configured, and recover from failures."""
    if not storage.has_glob_matches(load.spark, load.config.landing):
        raise FileNotFoundError(
            f"The landing folder {load.config.landing} does not exist"
        )
    supervisor = Supervisor(load)
    if args.full_refresh:
        outcome = supervisor.attempt(load.full_refresh)
    elif args.from_bronze:
        outcome = supervisor.attempt(load.reprocess)
    elif load.config.mode == "continuous":
        stop_event = threading.Event()
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
        outcome = supervisor.watch(until=stop_event)
    else:
        outcome = supervisor.run()
    print(outcome.state, outcome.error or "")
    return int(outcome.state != COMPLETED)


def _refresh_views(load: MedallionLoad, args: argparse.Namespace) -> int:
    """Recompute the named views, or all of them, from scratch."""
    load.refresh_views(args.views)
    return 0


def _show_status(load: MedallionLoad, args: argparse.Namespace) -> int:
    """Show the load's health, and the size and freshness of its main tables."""
    config = load.config
    report = monitoring.monitoring_report(
        load.warehouse(), config.clock, config.max_lag_minutes
    )
    health = job_health(Supervisor(load).run_log())
    _show_results({"health": health, "tables": report}, args)
    checks_passed = (
        report.filter("NOT is_fresh").isEmpty()
        and health.filter("NOT is_healthy").isEmpty()
    )
    return int(not checks_passed)


def _show_totals(load: MedallionLoad, args: argparse.Namespace) -> int:
    """Show control totals: row counts and order amounts for every table."""
    _show_results({"totals": monitoring.control_totals(load.warehouse())}, args)
    return 0


def _show_dashboard(load: MedallionLoad, args: argparse.Namespace) -> int:
    """Refresh and show the operations dashboard."""
    warehouse = load.warehouse()
    _show_results(
        dashboards.refresh_operations(
            warehouse, warehouse.path(DASHBOARD), load.config.clock
        ),
        args,
    )
    return 0


def _show_scorecard(load: MedallionLoad, args: argparse.Namespace) -> int:
    """Refresh and show the service-level scorecard."""
    warehouse = load.warehouse()
    rules = _read_alert_rules(load.spark, args.rules) if args.rules else None
    widgets = dashboards.refresh_scorecard(
        warehouse, warehouse.path(SCORECARD), load.config.clock, rules
    )
    _show_results(widgets, args)
    return int(not widgets["breaches"].isEmpty())


def _show_analysis(load: MedallionLoad, args: argparse.Namespace) -> int:
    """Show previews, statistics, rankings and trends for every layer."""
    _show_results(analysis.build_analysis_sections(load.warehouse()), args)
    return 0


def _show_diagnostics(load: MedallionLoad, args: argparse.Namespace) -> int:
    """Show pending files, gaps, rule violations, duplicates, stale views and quarantine spikes."""
    _show_results(diagnose(load), args)
    return 0


def _run_sql(load: MedallionLoad, args: argparse.Namespace) -> int:
    """Register the warehouse tables by name and run a Spark SQL query against them."""
    load.warehouse().register()
    _show_results({"result": load.spark.sql(args.statement)}, args)
    return 0


def _recover(load: MedallionLoad, args: argparse.Namespace) -> int:
    """Recover orders quarantined for the given reason; the load then propagates them to gold."""
    warehouse = load.warehouse()
    readmission.recover_quarantined(warehouse, args.reason, load.config.clock)
    print(
        f"Silver holds {warehouse.silver().filter('is_recovered').count()} re-admitted orders"
    )
    return 0


def _repair_quarantine(load: MedallionLoad, args: argparse.Namespace) -> int:
    """Apply optional manual fixes to quarantined orders and show the unresolved records."""
    warehouse, config = load.warehouse(), load.config
    if args.fixes:
        fixes = load.spark.read.json(
            args.fixes, readmission.FIXES_SCHEMA, mode="FAILFAST"
        )
        outcomes = readmission.repair_quarantined(
            warehouse, fixes, config.clock, config.all_rules
        )
        _show_results({"outcomes": outcomes.groupBy("outcome").count()}, args)
    _show_results(
        {"still quarantined": readmission.get_unresolved_records(warehouse)}, args
    )
    return 0


def _export_history(load: MedallionLoad, args: argparse.Namespace) -> int:
    """Export the dashboard's daily counts to a history table."""
    sources = map(
        load.warehouse().table, (layouts.BRONZE, layouts.QUARANTINE, layouts.SILVER)
    )
    history = upkeep.export_history(dashboard_history(*sources), args.target)
    _show_results({"history": history.orderBy("snapshot_date", ascending=False)}, args)
    return 0


def _backup_table(load: MedallionLoad, args: argparse.Namespace) -> int:
    """Back up a table unless the target already exists."""
    upkeep.snapshot_table(
        load.warehouse().table(args.table), args.target, load.config.clock
    )
    return 0


def _purge_expired_rows(load: MedallionLoad, args: argparse.Namespace) -> int:
    """Purge quarantine and audit log rows that are past their retention period."""
    for name, purged_count in load.purge().items():
        print(f"{name}: {purged_count} rows purged")
    return 0


def _list_obsolete_folders(load: MedallionLoad, args: argparse.Namespace) -> int:
    """List obsolete folders, one per line, for manual deletion."""
    for folder in load.warehouse().obsolete_folders():
        print(folder)
    return 0


def _merge_change_feed(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge new change feed files into current orders, order history or customer totals."""
    table = CHANGE_TABLES[args.table](spark, args.target)
    _show_results({args.table: _merge_and_read(table, "order_changes", args)}, args)
    return 0


def _compact_table(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compact a change feed target table into one batch. Run only while its stream is stopped."""
    CHANGE_TABLES[args.table](spark, args.target).compact()
    return 0


def _evaluate_alerts(spark: SparkSession, args: argparse.Namespace) -> int:
    """Evaluate new files of metric readings against alert rules and show the latest breaches."""
    rules = _read_alert_rules(spark, args.rules)
    evaluated_df = _merge_and_read(
        GradedReadings(spark, args.target, rules), "metric_readings", args
    )
    _show_results(
        {"breaches": breaches(evaluated_df).orderBy("observed_at", ascending=False)},
        args,
    )
    return 0


def _read_alert_rules(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["alert_rules"]).parquet(path)


def _merge_and_read(
    table: MergedTable, feed_name: str, args: argparse.Namespace
) -> DataFrame:
    stream = table.stored.spark.readStream.schema(SCHEMAS[feed_name]).parquet(
        args.source
    )
    table.follow(stream, args.every).awaitTermination()
    return table.read()


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a query over a folder of exported tables."""
    query = queries.get_queries_by_name()[args.name]
    use_as_of = args.as_of and "as_of" in inspect.signature(query).parameters
    result = query(spark, args.data_dir, **({"as_of": args.as_of} if use_as_of else {}))
    if args.output:
        result.write.parquet(args.output)
    else:
        _show_results({args.name: result}, args)
    return 0


def _show_results(results: Mapping[str, DataFrame], args: argparse.Namespace) -> None:
    for title, df in results.items():
        print(title)
        df.show(args.rows, truncate=120)


def _load_config(path: str) -> LoadConfig:
    try:
        return LoadConfig.from_file(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=25, help="rows to show of each result"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    def add_load_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = add_command(name, action)
        subparser.add_argument(
            "config", type=_load_config, help="JSON file with the load's settings"
        )
        return subparser

    def add_feed_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = add_command(name, action)
        subparser.add_argument(
            "source", help="folder in which the feed's Parquet files arrive"
        )
        subparser.add_argument("target", help="folder for the table and its checkpoint")
        subparser.add_argument(
            "--every", help="keep running, at an interval such as '30 seconds'"
        )
        return subparser

    rebuild_group = add_load_command("load", _load).add_mutually_exclusive_group()
    rebuild_group.add_argument(
        "--full-refresh", action="store_true", help="rebuild from the source files"
    )
    rebuild_group.add_argument(
        "--from-bronze", action="store_true", help="apply changed rules to history"
    )
    add_load_command("refresh", _refresh_views).add_argument("views", nargs="*")
    add_load_command("status", _show_status)
    add_load_command("totals", _show_totals)
    add_load_command("dashboard", _show_dashboard)
    add_load_command("scorecard", _show_scorecard).add_argument(
        "--rules", help="Parquet table of other limits"
    )
    add_load_command("analyse", _show_analysis)
    add_load_command("diagnose", _show_diagnostics)
    add_load_command("purge", _purge_expired_rows)
    add_load_command("obsolete", _list_obsolete_folders)
    add_load_command("sql", _run_sql).add_argument("statement")
    add_load_command("recover", _recover).add_argument(
        "--reason", choices=QUARANTINE_REASONS, default="INVALID_AMOUNT"
    )
    add_load_command("repair", _repair_quarantine).add_argument(
        "fixes", nargs="?", help="JSON-lines file of fixes"
    )
    add_load_command("history", _export_history).add_argument("target")
    backup_parser = add_load_command("backup", _backup_table)
    backup_parser.add_argument("target")
    backup_parser.add_argument("--table", default=layouts.USERS)

    add_feed_command("follow", _merge_change_feed).add_argument(
        "--table", choices=CHANGE_TABLES, required=True
    )
    compact_parser = add_command("compact", _compact_table)
    compact_parser.add_argument("target")
    compact_parser.add_argument("--table", choices=CHANGE_TABLES, required=True)
    add_feed_command("grade", _evaluate_alerts).add_argument(
        "--rules", required=True, help="Parquet table of rules"
    )

    subparsers.add_parser("list", help="List the queries over exported tables.")
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=queries.get_queries_by_name(), metavar="name"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="ISO time to take as now"
    )
    query_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    return parser
