"""Command-line interface to list, run and inspect jobs and queries, or run ad hoc SQL.

Job and query parameters are exposed as options, so `as_of` is passed as `--as-of`.
"""

import argparse
import inspect
import json
import pkgutil
import re
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from types import NoneType, UnionType
from typing import get_args

from pyspark.sql import DataFrame

from freshet import registry
from freshet.operators.embedding import Model
from freshet.session import build_session
from freshet.sinks.database import DatabaseTable
from freshet.sinks.outbox import relay
from freshet.sources.database import Database
from freshet.sources.kafka import Broker
from freshet.sources.source import Source
from freshet.sql_functions import register_functions
from freshet.streaming.job import Job
from freshet.streaming.sql_view import SqlViewJob

_INJECTED_PARAMETERS = ("spark", "folder", "source")
_EVERY_HELP = 'keep running, with a batch at this interval, such as "30 seconds"'
_TIME_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as `90s`, `10m` or `-3d`."""
    match = re.fullmatch(r"([+-]?\d+)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_TIME_UNITS[match[2]]: int(match[1])})


def database(path: str) -> Database:
    """Load JDBC settings from a JSON file, which keeps passwords out of the process list."""
    options = json.loads(Path(path).read_text())
    return Database(options.pop("url"), options)


def database_table(text: str) -> DatabaseTable:
    """Parse a table reference of the form `TABLE@JDBC.json`."""
    table_name, config_path = text.split("@", 1)
    return DatabaseTable(database(config_path), table_name)


_OPTIONS_BY_TYPE = {
    datetime: {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    timedelta: {"type": duration, "metavar": "N{s,m,h,d}"},
    Database: {"type": database, "metavar": "JDBC.json"},
    DatabaseTable: {"type": database_table, "metavar": "TABLE@JDBC.json"},
    Model: {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"},
    Sequence[str]: {"nargs": "+"},
    bool: {"action": argparse.BooleanOptionalAction},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    arguments.perform(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="freshet", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list all jobs and queries").set_defaults(
        perform=_run_list
    )
    _add_job_commands(subparsers.add_parser("job", help="run a job"))
    _add_query_commands(subparsers.add_parser("query", help="run a query once"))
    _configure_sql_parser(
        subparsers.add_parser("sql", help="run a Spark SQL statement over the inputs")
    )
    _add_job_command(subparsers, "view", SqlViewJob)
    _configure_relay_parser(
        subparsers.add_parser("relay", help="forward a job's outbox to a broker")
    )
    return parser


def _add_job_commands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in registry.jobs().items():
        _add_job_command(subparsers, name, job)


def _add_job_command(subparsers: argparse.Action, name: str, job: Callable) -> None:
    parser = _add_command(subparsers, name, job, _run_job)
    _add_topic_options(parser)
    _add_result_options(parser)
    if inspect.isclass(job):
        mode_group = parser.add_mutually_exclusive_group()
        mode_group.add_argument("--every", metavar="INTERVAL", help=_EVERY_HELP)
        mode_group.add_argument(
            "--sql", help=f"only query {', '.join([*job.table_names(), 'activity'])}"
        )


def _add_query_commands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in registry.queries().items():
        _add_result_options(_add_command(subparsers, name, query, _run_query))


def _configure_sql_parser(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(perform=_run_sql)
    parser.add_argument("statement")
    parser.add_argument(
        "--input", required=True, metavar="FOLDER", help="where the inputs are"
    )
    _add_topic_options(parser)
    _add_result_options(parser)


def _configure_relay_parser(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(perform=_run_relay)
    parser.add_argument("outbox", help="the outbox's folder")
    parser.add_argument(
        "options", nargs="+", metavar="NAME=VALUE", help="the sink's options"
    )
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--format", default="kafka", help="the streaming sink")
    parser.add_argument("--every", metavar="INTERVAL", help=_EVERY_HELP)


def _add_topic_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--kafka", metavar="SERVERS", help="read topics from this cluster"
    )
    parser.add_argument(
        "--from-topics",
        nargs="+",
        default=(),
        metavar="TABLE",
        help="decode these from topics",
    )
    parser.add_argument(
        "--change-topics",
        nargs="+",
        default=(),
        metavar="TOPIC",
        help="Debezium's change events",
    )


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")
    parser.add_argument(
        "--save", metavar="FOLDER", help="write all rows as Parquet instead"
    )


def _add_command(
    subparsers: argparse.Action, name: str, target: Callable, handler: Callable
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(
        name, help=registry.get_summary(target), description=inspect.getdoc(target)
    )
    parser.set_defaults(member=target, perform=handler)
    parser.add_argument(
        "--input", required=True, metavar="FOLDER", help="where the inputs are"
    )
    for parameter in _get_cli_parameters(target):
        param_type = parameter.annotation
        if isinstance(param_type, UnionType):
            (param_type,) = set(get_args(param_type)) - {NoneType}
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=parameter.default is parameter.empty,
            default=parameter.default,
            **_OPTIONS_BY_TYPE.get(param_type, {"type": param_type}),
        )
    return parser


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(target).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in _INJECTED_PARAMETERS
    ]


def _get_command_kwargs(arguments: argparse.Namespace) -> dict[str, object]:
    return {
        param.name: getattr(arguments, param.name)
        for param in _get_cli_parameters(arguments.member)
    }


def _run_list(_: argparse.Namespace) -> None:
    for kind, targets in (("job", registry.jobs()), ("query", registry.queries())):
        for name, target in targets.items():
            print(f"{kind} {name}: {registry.get_summary(target)}")


def _run_job(arguments: argparse.Namespace) -> None:
    result: Job | DataFrame = arguments.member(
        _build_source(arguments), **_get_command_kwargs(arguments)
    )
    if isinstance(result, DataFrame):
        _output_result(result, arguments)
    elif arguments.sql:
        _output_result(_execute_sql(result, arguments.sql), arguments)
    else:
        result.start(arguments.every).awaitTermination()


def _run_query(arguments: argparse.Namespace) -> None:
    _output_result(
        arguments.member(
            build_session(), arguments.input, **_get_command_kwargs(arguments)
        ),
        arguments,
    )


def _run_sql(arguments: argparse.Namespace) -> None:
    _output_result(
        _execute_sql(_build_source(arguments), arguments.statement), arguments
    )


def _run_relay(arguments: argparse.Namespace) -> None:
    options = dict(option.split("=", 1) for option in arguments.options)
    relay_args = (arguments.outbox, arguments.checkpoint, arguments.format, options)
    relay(build_session(), *relay_args, arguments.every).awaitTermination()


def _execute_sql(view_provider: Source | Job, statement: str) -> DataFrame:
    view_provider.register_views()
    register_functions(view_provider.spark)
    return view_provider.spark.sql(statement)


def _build_source(arguments: argparse.Namespace) -> Source:
    broker = Broker(arguments.kafka) if arguments.kafka else None
    topics = (arguments.from_topics, arguments.change_topics)
    return Source(build_session(), arguments.input, broker, *topics)


def _output_result(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        df.write.parquet(arguments.save)
    else:
        df.show(arguments.rows, truncate=60)
