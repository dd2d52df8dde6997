"""Command-line interface with one subcommand per job, for orchestrated or manual runs."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from lendmill import queries
from lendmill.functions.dates import utc
from lendmill.jobs import partitioned, repairs
from lendmill.jobs.daily import run_daily
from lendmill.jobs.ingest import ingest, land_raw, validate_lines
from lendmill.jobs.refresh import refresh_features, refresh_kpis, refresh_master
from lendmill.jobs.reporting import REPORTS, run_report
from lendmill.jobs.setup import register_tables, set_mark, set_up
from lendmill.session import build_session
from lendmill.sources.feeds import FEEDS
from lendmill.sources.landing import read_lines
from lendmill.sources.tables import schema_to_ddl
from lendmill.streaming.inbox import LIVE_TABLES, stream_from_inbox
from lendmill.streaming.ingest import live_silver
from lendmill.streaming.live import LiveTable
from lendmill.warehouse import Run, Warehouse
from lendmill.warehouse.layout import LINEAGE_SCHEMA
from lendmill.warehouse.marks import ALL_PROCESSES

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

# Commands whose job takes only the warehouse and the run.
PLAIN_JOBS = {
    "refresh-features": (
        refresh_features,
        "merge new loans and snapshots into the features",
    ),
    "refresh-kpis": (refresh_kpis, "rebuild the KPI table"),
    "by-day": (
        partitioned.run_partitioned,
        "run both loads by day and their KPI refresh",
    ),
    "load-snapshots": (
        partitioned.load_snapshots,
        "load new snapshots into their days",
    ),
    "load-loans": (partitioned.load_loans, "load new loans into their days"),
    "refresh-days": (
        partitioned.refresh_kpis,
        "redo the KPIs of the days with new rows",
    ),
    "match-loans": (
        partitioned.match_loans,
        "enter the loans whose snapshot has arrived",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failed job raises, so the process exits with a non-zero status."""
    args = _build_parser().parse_args(argv)
    if args.command in ("queries", "reports"):
        registry = available_queries() if args.command == "queries" else REPORTS
        for name, function in sorted(registry.items()):
            print(f"{name:28} {inspect.getdoc(function).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "query":
        _run_query(spark, args)
    else:
        warehouse = Warehouse(
            spark, args.warehouse, args.customer_buckets, args.database
        )
        _run_job(warehouse, args)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the built-in queries and return them keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name == "sandbox":
            continue
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_exported = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_exported and "data_dir" in inspect.signature(function).parameters:
                registry[name] = function
    return registry


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = available_queries().get(args.name)
    if query is None:
        raise SystemExit(
            f"Unknown query {args.name!r}; the command 'queries' lists them."
        )
    _write_or_show(query(spark, args.data), args.output)


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()


def _run_job(warehouse: Warehouse, args: argparse.Namespace) -> None:
    feed = FEEDS_BY_NAME.get(getattr(args, "feed", None))
    match args.command:
        case "setup":
            set_up(warehouse)
        case "daily":
            for target, counts in run_daily(
                warehouse, args.landing, _create_run(args)
            ).items():
                print(target, counts)
        case "ingest":
            print(ingest(warehouse, feed, args.landing, _create_run(args)))
        case "refresh-master":
            print(refresh_master(warehouse, _create_run(args), strict=args.strict))
        case command if command in PLAIN_JOBS:
            print(PLAIN_JOBS[command][0](warehouse, _create_run(args)))
        case "land-raw":
            print(land_raw(warehouse, feed, args.landing, _create_run(args)))
        case "validate":
            lines = read_lines(warehouse.spark, args.landing)
            print(validate_lines(warehouse, lines, _create_run(args)))
        case "report":
            options = dict(option.split("=", 1) for option in args.options)
            result = run_report(warehouse, args.name, args.landing, **options)
            _write_or_show(result, args.output)
        case "sql":
            register_tables(warehouse)
            _write_or_show(warehouse.spark.sql(args.statement), args.output)
        case "stream":
            _run_streaming_job(live_silver(warehouse, feed, args.landing), args.every)
        case "follow":
            _run_streaming_job(
                stream_from_inbox(warehouse, args.name, args.inbox), args.every
            )
        case "rebuild-days":
            run = _create_run(args)
            partitioned.load_days(warehouse, run)
            print(repairs.rebuild_feature_days(warehouse, run, args.first, args.last))
        case "withdraw":
            delivery_keys = [(args.ingested_at, file) for file in args.files]
            deliveries = warehouse.spark.createDataFrame(
                delivery_keys, schema_to_ddl(LINEAGE_SCHEMA)
            )
            print(
                repairs.roll_back_deliveries(warehouse, _create_run(args), deliveries)
            )
        case "compact":
            tables = {table.name: table for table in warehouse.data_tables()}
            if args.table not in tables:
                raise SystemExit(
                    f"Unknown table {args.table!r}; choose from {sorted(tables)}"
                )
            print(repairs.compact(warehouse, _create_run(args), tables[args.table]))
        case "resize-master":
            print(
                repairs.resize_master(
                    warehouse, _create_run(args), args.rows_per_bucket
                )
            )
        case "marks":
            for process, watermark in warehouse.marks.read(ALL_PROCESSES).items():
                print(f"{process:28} {watermark.isoformat()}")
        case "set-mark":
            set_mark(warehouse, args.process, args.time)


def _run_streaming_job(live_table: LiveTable, trigger_interval: str | None) -> None:
    if trigger_interval:
        live_table.start(trigger_interval).awaitTermination()
    else:
        live_table.catch_up()


def _create_run(args: argparse.Namespace) -> Run:
    return Run(args.run_time, args.job_id, args.job_run_id, args.task_run_id)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_args, landing_args, feed_args, id_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    warehouse_args.add_argument(
        "--customer-buckets", type=int, help="the buckets of a new customer master"
    )
    warehouse_args.add_argument(
        "--database", help="a database to publish the tables in"
    )
    landing_args.add_argument(
        "--landing", required=True, help="the folder with one folder per feed"
    )
    feed_args.add_argument("feed", choices=FEEDS_BY_NAME)
    id_args.add_argument("--job-id", type=int, default=0)
    id_args.add_argument("--job-run-id", type=int, default=0)
    id_args.add_argument(
        "--task-run-id", type=int, help="by default a new id per job and attempt"
    )
    run_args, audit_args = (
        argparse.ArgumentParser(add_help=False, parents=[id_args]) for _ in range(2)
    )
    run_args.add_argument(
        "--run-time", type=utc, required=True, help="the cut-off; ISO, UTC by default"
    )
    audit_args.set_defaults(run_time=datetime.now(UTC))

    parser = argparse.ArgumentParser(prog="lendmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, help_text: str, *parents) -> argparse.ArgumentParser:
        return subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )

    add_command(
        "setup", "create the mark, audit and error tables if absent", warehouse_args
    )
    add_command("daily", "run all six jobs", warehouse_args, landing_args, run_args)
    add_command(
        "ingest",
        "load a feed's new files into silver",
        feed_args,
        warehouse_args,
        landing_args,
        run_args,
    )
    master_parser = add_command(
        "refresh-master",
        "merge new customer records into the master",
        warehouse_args,
        run_args,
    )
    master_parser.add_argument(
        "--strict", action="store_true", help="fail on several records for an id"
    )
    for name, (_, help_text) in PLAIN_JOBS.items():
        add_command(name, help_text, warehouse_args, run_args)
    add_command(
        "land-raw",
        "keep a raw copy of a feed's files",
        feed_args,
        warehouse_args,
        landing_args,
        audit_args,
    )
    add_command(
        "validate",
        "sort landed lines into typed tables or quarantine",
        warehouse_args,
        landing_args,
        audit_args,
    )
    stream_parser = add_command(
        "stream", "ingest a feed as a stream", feed_args, warehouse_args, landing_args
    )
    follow_parser = add_command(
        "follow",
        "keep a live table current from an inbox of Parquet files",
        warehouse_args,
    )
    follow_parser.add_argument("name", choices=LIVE_TABLES)
    follow_parser.add_argument(
        "--inbox", required=True, help="has a folder per feed, and one for audit"
    )
    for streaming_parser in (stream_parser, follow_parser):
        streaming_parser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    rebuild_parser = add_command(
        "rebuild-days", "backfill days of the features", warehouse_args, audit_args
    )
    rebuild_parser.add_argument("first", type=date.fromisoformat)
    rebuild_parser.add_argument("last", type=date.fromisoformat)
    withdraw_parser = add_command(
        "withdraw",
        "take loan deliveries out of the tables by day",
        warehouse_args,
        audit_args,
    )
    withdraw_parser.add_argument("ingested_at", type=utc, help="the time of their load")
    withdraw_parser.add_argument("files", nargs="+")
    add_command(
        "compact", "merge a table's small files", warehouse_args, audit_args
    ).add_argument("table")
    resize_parser = add_command(
        "resize-master",
        "fit the master's buckets to its size",
        warehouse_args,
        audit_args,
    )
    resize_parser.add_argument(
        "--rows-per-bucket", type=int, default=repairs.ROWS_PER_BUCKET
    )
    sql_parser = add_command(
        "sql", "run SQL over the warehouse's tables", warehouse_args
    )
    sql_parser.add_argument("statement")
    add_command("marks", "show how far each process has got", warehouse_args)
    watermark_parser = add_command("set-mark", "set one process's mark", warehouse_args)
    watermark_parser.add_argument("process", choices=ALL_PROCESSES)
    watermark_parser.add_argument("time", type=utc)
    add_command("reports", "list the reports")
    report_parser = add_command(
        "report", "run a report or model over the warehouse", warehouse_args
    )
    report_parser.add_argument("name", choices=REPORTS, metavar="name")
    report_parser.add_argument(
        "options", nargs="*", metavar="option=value", help="its dates and limits"
    )
    report_parser.add_argument(
        "--landing", help="the landing folder, for the reports on landed files"
    )
    add_command("queries", "list the ready-made queries")
    query_parser = add_command("query", "run a ready-made query over an extract")
    query_parser.add_argument("name")
    query_parser.add_argument("--data", required=True, help="the folder of the extract")
    for output_parser in (report_parser, query_parser, sql_parser):
        output_parser.add_argument(
            "--output", help="a new folder for the result; by default it is shown"
        )
    return parser
