"""Command-line interface for managing the warehouse and running built-in jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from fraudmart.fraud.rules import DEFAULT_RULES, Rules
from fraudmart.plans.catalog import JOBS
from fraudmart.runtime import session_builder
from fraudmart.sources.database import Database
from fraudmart.sources.deliveries import LandingFeedSource
from fraudmart.sources.landing import read_all_workbook_files
from fraudmart.sources.tables import BankTables
from fraudmart.warehouse.branches import load_workbooks
from fraudmart.warehouse.daily import DailyRun, rebuild_daily_report
from fraudmart.warehouse.late import load_late_arrivals
from fraudmart.warehouse.opening import open_warehouse
from fraudmart.warehouse.store import Warehouse


def _get_spark_session() -> SparkSession:
    return session_builder().getOrCreate()


def _create_database_client(args: argparse.Namespace) -> Database:
    return Database(
        _get_spark_session(), **json.loads(args.database.read_text("utf-8"))
    )


def _load_rules(args: argparse.Namespace) -> Rules:
    return (
        Rules(**json.loads(args.rules.read_text("utf-8")))
        if args.rules
        else DEFAULT_RULES
    )


def _cmd_init(args: argparse.Namespace) -> None:
    """Create a warehouse, either empty or on top of existing tables. Idempotent."""
    if (args.stored is None) != (args.mark is None):
        raise SystemExit("--stored and --mark go together")
    if args.stored:
        open_warehouse(
            BankTables(_get_spark_session(), args.stored), args.warehouse, args.mark
        )
    Warehouse(_get_spark_session(), args.warehouse).create()


def _cmd_daily(args: argparse.Namespace) -> None:
    """Load late-arriving files for closed days, then load and report the pending days."""
    spark = _get_spark_session()
    feeds = LandingFeedSource(spark, args.landing, _create_database_client(args))
    daily_run = DailyRun(
        Warehouse(spark, args.warehouse), feeds, _load_rules(args), args.delete_day
    )
    if late_days := load_late_arrivals(daily_run.warehouse, feeds, daily_run.rules):
        print("loaded late:", ", ".join(map(str, late_days)))
    loaded_days = daily_run.run(args.max_days)
    print("loaded:", ", ".join(map(str, loaded_days)) or "nothing was pending")


def _cmd_branches(args: argparse.Namespace) -> None:
    """Load the terminal and blacklist workbooks of branches that use their own terminal ids."""
    spark = _get_spark_session()
    load_workbooks(
        Warehouse(spark, args.warehouse), read_all_workbook_files(spark, args.landing)
    )


def _cmd_obsolete(args: argparse.Namespace) -> None:
    """List the folders referenced only by earlier warehouse versions. Nothing is deleted."""
    for path in Warehouse(_get_spark_session(), args.warehouse).obsolete_paths():
        print(path)


def _report(args: argparse.Namespace) -> None:
    """Rebuild one day of the fraud mart, including late-arriving rows."""
    rebuild_daily_report(
        Warehouse(_get_spark_session(), args.warehouse), args.day, _load_rules(args)
    )


def _cmd_export(args: argparse.Namespace) -> None:
    """Append one day of the fraud mart to a database table. Rerunning it duplicates the rows."""
    report = Warehouse(_get_spark_session(), args.warehouse).report()
    _create_database_client(args).append(
        report.filter(report.report_dt == args.day), args.table
    )


def _cmd_status(args: argparse.Namespace) -> None:
    """Show the row count, key count and load watermark of every table."""
    Warehouse(_get_spark_session(), args.warehouse).inventory().orderBy("entity").show()


def _cmd_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in JOBS.items():
        print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")


def _cmd_run(args: argparse.Namespace) -> None:
    """Run a built-in job on a folder of bank tables and write its result as Parquet."""
    job = JOBS[args.job]
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    job_kwargs = {"out": args.out} if "out" in parameters else {}
    for setting in args.set:
        name, _, raw_value = setting.partition("=")
        if name not in parameters:
            raise SystemExit(
                f"{args.job} takes only: {', '.join(parameters) or 'no settings'}"
            )
        parse = {date: date.fromisoformat, int: int}.get(
            type(parameters[name].default), str
        )
        job_kwargs[name] = parse(raw_value)
    job(_get_spark_session(), args.data, **job_kwargs).write.parquet(args.result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fraudmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        if needs_warehouse:
            subparser.add_argument("warehouse", help="the warehouse's folder")
        return subparser

    init = add_command("init", _cmd_init)
    init.add_argument(
        "--stored", help="folder of bank tables to start from, left where it is"
    )
    init.add_argument(
        "--mark", type=date.fromisoformat, help="last day that those tables hold"
    )

    daily = add_command("daily", _cmd_daily)
    branches = add_command("branches", _cmd_branches)
    for command in (daily, branches):
        command.add_argument(
            "--landing", required=True, help="folder below which files arrive"
        )
    daily.add_argument("--max-days", type=int, help="stop after this many days")
    daily.add_argument(
        "--delete-day", type=date.fromisoformat, help="date deletions by this day"
    )

    report = add_command("report", _report)
    export = add_command("export", _cmd_export)
    for command in (report, export):
        command.add_argument("day", type=date.fromisoformat)
    export.add_argument("table", help="created if it is missing")
    for command in (daily, export):
        command.add_argument(
            "--database", required=True, type=Path, help="connection, as a JSON file"
        )
    for command in (daily, report):
        command.add_argument(
            "--rules", type=Path, help="settings of the rules, as a JSON file"
        )

    add_command("status", _cmd_status)
    add_command("obsolete", _cmd_obsolete)
    add_command("jobs", _cmd_jobs, needs_warehouse=False)

    run = add_command("run", _cmd_run, needs_warehouse=False)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data", help="folder of bank tables")
    run.add_argument("result", help="new folder for the result, as Parquet")
    run.add_argument(
        "--out", help="folder for the tables and models that the job keeps"
    )
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fraudmart").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.action(args)
