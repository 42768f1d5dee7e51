"""Command-line interface. Each job is a subcommand, with options generated from its parameters."""

import argparse
import inspect
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from importlib import import_module
from types import UnionType
from typing import Any, get_args, get_origin
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import build_session
from eventlens.sinks.tables import save_snapshot
from eventlens.sinks.topics import FolderTopic, KafkaTopic, Topic
from eventlens.sources.feeds import FEEDS, Feed
from eventlens.sources.streams import (
    CsvLineSource,
    ParquetSource,
    SocketSource,
    Source,
    TextSource,
)
from eventlens.streaming.options import StreamOptions

SUBJECTS = (
    "items traffic weblog shoppers marketing ads logins orders payments messages ingest"
)
UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}
VALUE_HELP = """\
A duration is written like 500ms, 5s, 15m, 1h or 1d, and a negative one like --lower=-5s.
A table is the path of Parquet files.
A source is such a path, csv-lines:PATH, text:PATH, socket://HOST:PORT or a topic.
A topic is kafka://SERVERS/NAME or topic:FOLDER/NAME; append ?earliest to read it from its start.
Kafka options are appended likewise, as in ?earliest&maxOffsetsPerTrigger=100000.
--until is end, caught-up or stopped."""


def parse_duration(text: str) -> timedelta:
    """Parse a duration string such as ``15m``."""
    match = re.fullmatch(r"(-?\d+)(ms|s|m|h|d)", text)
    if not match:
        raise ValueError(f"{text!r} is not a duration such as 5s or 15m")
    return timedelta(**{UNITS[match[2]]: int(match[1])})


def parse_topic(text: str) -> Topic:
    """Parse ``kafka://SERVERS/NAME`` or ``topic:FOLDER/NAME``, with an optional query string.

    ``earliest`` reads from the earliest offset. Other parameters are passed to the Kafka connector.
    """
    address, _, query_string = text.partition("?")
    pairs = (param.partition("=") for param in query_string.split("&") if param)
    options = {name: unquote(value) for name, _, value in pairs}
    from_latest = options.pop("earliest", None) is None
    location, _, name = address.rpartition("/")
    if location.startswith("kafka://"):
        return KafkaTopic(location.removeprefix("kafka://"), name, from_latest, options)
    if location.startswith("topic:") and not options:
        return FolderTopic(location.removeprefix("topic:"), name, from_latest)
    raise ValueError(f"{text!r} is not a topic")


def parse_source(text: str) -> Source:
    """Parse a source URI. Anything without a known scheme is treated as a Parquet path."""
    scheme, _, path = text.partition(":")
    match scheme:
        case "kafka" | "topic":
            return parse_topic(text)
        case "socket":
            return SocketSource(urlsplit(text).hostname, urlsplit(text).port)
        case "text":
            return TextSource(path)
        case "csv-lines":
            return CsvLineSource(path)
    return ParquetSource(text)


def parse_feed(name: str) -> Feed:
    """Look up a feed by name."""
    if name not in FEEDS:
        raise ValueError(f"{name!r} is not one of {', '.join(FEEDS)}")
    return FEEDS[name]


PARSERS: dict[Any, Callable[[str], Any]] = {
    timedelta: parse_duration,
    date: date.fromisoformat,
    Source: parse_source,
    Topic: parse_topic,
    Feed: parse_feed,
    DataFrame: lambda path: SparkSession.active().read.parquet(path),
}


def jobs() -> dict[str, Callable]:
    """Return all jobs, keyed by command name."""
    packages = (
        import_module(f"eventlens.jobs.{subject}") for subject in SUBJECTS.split()
    )
    return {
        _to_kebab_case(name): getattr(module, name)
        for module in packages
        for name in module.__all__
    }


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries that run on a directory of tables, keyed by name."""
    modules = (
        import_module(f"eventlens.jobs.{subject}.queries")
        for subject in SUBJECTS.split()
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a job with its default parameters on a directory of Parquet tables."""
    if name not in queries():
        raise SystemExit(f"unknown query {name!r}; choose from {', '.join(queries())}")
    return queries()[name](spark, data_dir)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="eventlens", description="Analytics for event logs."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in ({"query": query} | jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            epilog=VALUE_HELP,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        _add_function_options(subparser, job)
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--save", help="store the result here instead of showing it"
            )
        subparser.set_defaults(job=job, save=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    build_session(f"eventlens {args.command}")
    try:
        job_kwargs = _build_call_arguments(args.job, vars(args))
    except ValueError as error:
        parser.error(str(error))
    result = args.job(**job_kwargs)
    if args.save:
        save_snapshot(result, args.save)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)


def _add_function_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        annotation = parameter.annotation
        flag = f"--{_to_kebab_case(name)}"
        if annotation is StreamOptions:
            _add_function_options(parser, StreamOptions)
        elif annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif annotation is not SparkSession:
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                required=required,
                nargs="+" if get_origin(annotation) in (Sequence, Mapping) else None,
                metavar="NAME=VALUE" if get_origin(annotation) is Mapping else None,
                help=(
                    None
                    if required
                    else f"default: {_format_cli_value(parameter.default)}"
                ),
            )


def _build_call_arguments(
    function: Callable, cli_args: Mapping[str, Any]
) -> dict[str, Any]:
    kwargs = {}
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.annotation is SparkSession:
            kwargs[name] = SparkSession.active()
        elif parameter.annotation is StreamOptions:
            kwargs[name] = StreamOptions(
                **_build_call_arguments(StreamOptions, cli_args)
            )
        elif name in cli_args:
            kwargs[name] = _parse_value(cli_args[name], parameter.annotation)
    return kwargs


def _parse_value(value: Any, kind: Any) -> Any:
    origin = get_origin(kind)
    type_args = get_args(kind)
    if origin is UnionType:
        return None if value == "none" else _parse_value(value, type_args[0])
    if origin is Sequence:
        return [_parse_value(item, type_args[0]) for item in value]
    if origin is Mapping:
        pairs = (item.split("=", 1) for item in value)
        return {key: _parse_value(text, type_args[1]) for key, text in pairs}
    return PARSERS.get(kind, kind)(value)


def _format_cli_value(value: Any) -> str:
    """Format a value as it would be written on the command line."""
    if isinstance(value, timedelta):
        unit_durations = {unit: timedelta(**{name: 1}) for unit, name in UNITS.items()}
        unit = [
            unit for unit, duration in unit_durations.items() if not value % duration
        ][-1]
        return f"{value // unit_durations[unit]}{unit}"
    if isinstance(value, Mapping):
        return " ".join(f"{key}={item}" for key, item in value.items())
    if isinstance(value, tuple):
        return " ".join(map(str, value)) or "none"
    if isinstance(value, Feed):
        return value.name
    return "none" if value is None else str(value)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
