"""Command-line interface. Run ``python -m starwright --help`` to list the commands."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starwright.errors import WarehouseError
from starwright.jobs import JOBS
from starwright.options import DEFAULT_OPTIONS, BuildOptions
from starwright.plans.build import build_status, warehouse_build
from starwright.plans.catalog import publish_to_catalog
from starwright.plans.lines import append_order_lines, archive_summary
from starwright.plans.refresh import warehouse_refresh
from starwright.session import get_session
from starwright.sources.extracts import open_extracts
from starwright.sources.locations import DataLocations, Sources
from starwright.sources.store import Store
from starwright.sources.warehouse import published_warehouse
from starwright.tables import ORDER_DETAILS

_SOURCES_HELP = (
    "a folder of stacked extracts, or NAME=PLACE,NAME=PLACE for separate databases"
)
_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}


class UsageError(WarehouseError):
    """A command-line option or parameter is invalid for the selected job."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        print(
            "\n".join(
                f"{name:30}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
            )
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starwright").setLevel(logging.INFO)
    try:
        result = options.action(get_session(options.master), options)
        if options.save:
            result.write.parquet(options.save)
        else:
            result.show(options.rows, truncate=60)
    except WarehouseError as error:
        print(f"starwright: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master, if not the cluster's default"
    )
    common.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new folder"
    )
    common.add_argument(
        "--rows", type=int, default=30, help="how many rows to print otherwise"
    )
    parser = argparse.ArgumentParser(
        "starwright", description="Run the sales warehouse's jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, action: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        return subparser

    build = add_command(
        "build", "rebuild the warehouse from the order databases", _cmd_build
    )
    build.add_argument("sources", type=_parse_sources, help=_SOURCES_HELP)
    build.add_argument("warehouse")
    build.add_argument(
        "--resume", action="store_true", help="keep the tables already finished"
    )
    build.add_argument(
        "--strict", action="store_true", help="fail rather than quarantine a row"
    )
    build.add_argument(
        "--calendar",
        nargs=2,
        type=date.fromisoformat,
        default=[DEFAULT_OPTIONS.calendar_start, DEFAULT_OPTIONS.calendar_end],
        metavar=("START", "END"),
        help="the calendar's first day, and the day after its last",
    )
    build.add_argument(
        "--first", nargs="+", default=[], metavar="DB", help="load these first"
    )
    build.add_argument(
        "--shipped", action="store_true", help="fill in the shipped date"
    )
    build.add_argument(
        "--discounted", action="store_true", help="book totals net of discount"
    )

    refresh = add_command(
        "refresh", "merge new extracts into a standing warehouse", _cmd_refresh
    )
    refresh.add_argument("sources", type=_parse_sources, help=_SOURCES_HELP)
    refresh.add_argument("warehouse")
    refresh.add_argument(
        "output", help="where to publish; the warehouse itself to update it"
    )

    archive = add_command(
        "archive", "append an extract's new order lines to an archive", _cmd_archive
    )
    archive.add_argument("extracts")
    archive.add_argument("archive")

    run = add_command("run", "run any job by name", _cmd_run)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("location", help=_SOURCES_HELP)
    run.add_argument(
        "--warehouse", help="the standing warehouse, if it is not at that location"
    )
    run.add_argument("--output", help="where a job that writes publishes its tables")
    run.add_argument(
        "--every", metavar="INTERVAL", help='keep a stream running, e.g. "1 minute"'
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    status = add_command(
        "status", "list the tables that a build has finished", _cmd_status
    )
    status.add_argument("warehouse")

    show = add_command(
        "show", "read a published table, such as a quarantine", _cmd_show
    )
    show.add_argument("location")
    show.add_argument("table")

    name = add_command(
        "name", "make a warehouse's tables readable in SQL by name", _name
    )
    name.add_argument("warehouse")
    name.add_argument("database")

    sql = add_command(
        "sql", "run a query against a warehouse whose tables have names", _sql
    )
    sql.add_argument("warehouse")
    sql.add_argument("query")

    subparsers.add_parser("jobs", help="list the jobs and what each does")
    return parser


def _cmd_build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    build_options = BuildOptions(
        *options.calendar, tuple(options.first), options.shipped, options.discounted
    )
    flags = {"resume": options.resume, "strict": options.strict}
    return warehouse_build(
        spark, options.sources, options.warehouse, build_options, **flags
    )


def _cmd_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return warehouse_refresh(spark, options.sources, options.warehouse, options.output)


def _cmd_archive(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = Store(spark, options.archive)
    append_order_lines(
        store, open_extracts(spark, options.extracts).table(ORDER_DETAILS)
    )
    return archive_summary(store)


def _cmd_status(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return build_status(spark, options.warehouse)


def _cmd_show(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return Store(spark, options.location).read(options.table)


def _name(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = Store(spark, options.warehouse)
    publish_to_catalog(published_warehouse(store), store, options.database)
    return spark.sql("SHOW VIEWS IN IDENTIFIER(?)", [options.database])


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    Store(spark, options.warehouse).attach()
    return spark.sql(options.query)


def _cmd_run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = JOBS[options.job]
    defaults = {
        name: param.default for name, param in inspect.signature(job).parameters.items()
    }
    job_kwargs = dict(_parse_parameter(setting, defaults) for setting in options.set)
    if options.output:
        if "output" not in defaults:
            raise UsageError(
                f"{options.job} publishes no tables; use --save for its result"
            )
        job_kwargs["output"] = options.output
    if options.every:
        if "pace" not in defaults:
            raise UsageError(f"{options.job} is not a stream")
        job_kwargs["pace"] = replace(defaults["pace"], interval=options.every)
    locations = DataLocations(
        _parse_sources(options.location), options.warehouse or options.location
    )
    return job(spark, locations, **job_kwargs)


def _parse_parameter(
    setting: str, defaults: Mapping[str, object]
) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, converting the value to the type of the parameter's default."""
    name, _, text = setting.partition("=")
    settable = [
        param for param, default in defaults.items() if type(default) in _PARSERS
    ]
    if name not in settable:
        raise UsageError(
            f"cannot set {name}; this job has: {', '.join(settable) or 'nothing'}"
        )
    try:
        return name, _PARSERS[type(defaults[name])](text)
    except ValueError:
        raise UsageError(
            f"{name} needs a value like {defaults[name]}, not {text!r}"
        ) from None


def _parse_sources(text: str) -> Sources:
    """Parse ``NAME=PLACE,...`` into database locations. Any other text is a directory path."""
    if not text.partition("=")[0].isidentifier() or "=" not in text:
        return text
    return {
        name: location
        for name, _, location in (pair.partition("=") for pair in text.split(","))
    }
