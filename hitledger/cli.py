"""Run a log job, report or model from the command line. Tables persist between commands."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone
from types import ModuleType
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hitledger.functions.line_forms import EXACT, LENIENT, OPEN, LineForm
from hitledger.jobs import files, publishing, repairs, upkeep
from hitledger.models import forecast, outliers, robots, segments, suggestions
from hitledger.reports import (
    audience,
    campaigns,
    delivery,
    errors,
    estimates,
    navigation,
    pages,
    quality,
    records,
    security,
    traffic,
    visits,
)
from hitledger.session import build_session
from hitledger.sources.catalog import open_storage
from hitledger.sources.messages import read_message_files, stream_message_files
from hitledger.sources.tables import read_table
from hitledger.sources.text import read_lines, read_numbered_lines, stream_lines
from hitledger.sources.versions import replace_table
from hitledger.streaming import loading, recovery, users
from hitledger.streaming import traffic as streamed_traffic
from hitledger.streaming.job import StreamJob


class _Group(NamedTuple):
    """Modules whose public functions become subcommands. DataFrame inputs not in `readers` are read as tables."""

    summary: str
    modules: Sequence[ModuleType]
    readers: Mapping[str, Callable[[SparkSession, str], DataFrame]] = {}


_COMMAND_GROUPS = {
    "files": _Group("turn log files into tables", [files]),
    "upkeep": _Group("keep standing tables current", [upkeep], {"lines": read_lines}),
    "repair": _Group(
        "quarantine and recover bad lines", [repairs], {"lines": read_numbered_lines}
    ),
    "publish": _Group("derive tables and exports from a log table", [publishing]),
    "stream": _Group(
        "follow a stream of messages or files",
        [streamed_traffic, loading, users, recovery],
        {"lines": stream_lines, "messages": stream_message_files},
    ),
    "report": _Group(
        "write a report to a table",
        [audience, campaigns, delivery, errors, estimates, navigation]
        + [pages, quality, records, security, traffic, visits],
        {"lines": read_numbered_lines, "messages": read_message_files},
    ),
    "model": _Group(
        "write a model's results to a table",
        [forecast, outliers, robots, segments, suggestions],
    ),
}

_ARGUMENT_HELP = {
    "pattern": "file, folder or glob of JSON log lines",
    "lines": "file, folder or glob of JSON log lines",
    "messages": "folder or glob of Parquet files of messages",
    "logs": "table of log records",
    "table": "table to write",
    "checkpoint": "shared folder for the stream's progress",
    "sql": "Spark SQL query over a table called logs",
    "form": "open, exact or lenient",
    "strict": "fail on the first rejected line instead of setting it aside",
    "delay": "how long to wait for late messages",
    "every": "keep running with this trigger interval, instead of stopping when caught up",
}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _line_form(name: str) -> LineForm:
    profiles = {"open": OPEN, "exact": EXACT, "lenient": LENIENT}
    if name not in profiles:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(profiles)}")
    return profiles[name]


# argparse options by parameter annotation. Arguments of any other type remain strings.
_ARGPARSE_OPTIONS_BY_TYPE: dict[Any, dict[str, Any]] = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    datetime: {"type": _instant},
    datetime | None: {"type": _instant},
    LineForm: {"type": _line_form},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
}


def _add_command(commands: argparse.Action, job: Callable, group: _Group) -> None:
    """Register a job as a subcommand. Required parameters become positional arguments; the rest become options."""
    description = inspect.getdoc(job)
    signature = inspect.signature(job)
    summary = description.splitlines()[0].replace("%", "%%")
    command = commands.add_parser(
        job.__name__.replace("_", "-"), help=summary, description=description
    )
    command.set_defaults(job=job, readers=group.readers)
    for name, parameter in signature.parameters.items():
        options = {
            "help": _ARGUMENT_HELP.get(name),
            **_ARGPARSE_OPTIONS_BY_TYPE.get(parameter.annotation, {}),
        }
        if parameter.default is not parameter.empty:
            command.add_argument(
                f"--{name.replace('_', '-')}", default=parameter.default, **options
            )
        elif parameter.annotation is not SparkSession:
            command.add_argument(name, **options)
    if signature.return_annotation is DataFrame:
        command.add_argument("table", help=_ARGUMENT_HELP["table"])


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for `hitledger [--storage FOLDER] GROUP JOB ...`."""
    parser = argparse.ArgumentParser(prog="hitledger", description=__doc__)
    parser.add_argument(
        "--storage",
        help="folder that holds the tables, by default the session's warehouse",
    )
    groups = parser.add_subparsers(required=True, metavar="GROUP")
    for group_name, group in _COMMAND_GROUPS.items():
        commands = groups.add_parser(group_name, help=group.summary).add_subparsers(
            required=True, metavar="JOB"
        )
        for module in group.modules:
            for name, job in inspect.getmembers(module, inspect.isfunction):
                if job.__module__ == module.__name__ and not name.startswith("_"):
                    _add_command(commands, job, group)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"hitledger {args.job.__name__}"
    )
    if args.storage:
        spark.catalog.setCurrentDatabase(open_storage(spark, args.storage))
    job_kwargs = {}
    for name, parameter in inspect.signature(args.job).parameters.items():
        if parameter.annotation is SparkSession:
            job_kwargs[name] = spark
        elif parameter.annotation is DataFrame:
            job_kwargs[name] = args.readers.get(name, read_table)(
                spark, getattr(args, name)
            )
        else:
            job_kwargs[name] = getattr(args, name)
    result = args.job(**job_kwargs)
    if isinstance(result, DataFrame):
        replace_table(result, args.table)
    elif isinstance(result, StreamJob):
        result.wait()
    elif result:
        print(*([result] if isinstance(result, str) else result), sep="\n")
