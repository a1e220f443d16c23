"""Command-line interface: one subcommand per job, and `query NAME` for each built-in query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from tripstrata.catalog import all_queries
from tripstrata.commands import COMMANDS
from tripstrata.session import build_session

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
_MAX_DISPLAY_ROWS = 100


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripstrata", description="Build and analyse a lake of taxi trips."
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        _add_subcommand(subparsers, name, function)

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in all_queries().items():
        _add_subcommand(query_subparsers, name, function).add_argument(
            "--output", help="a new folder for the result as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    output = options.pop("output", None)
    spark_conf = dict(options.pop("conf") or [])
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripstrata").setLevel(logging.INFO)

    result = function(
        build_session(f"tripstrata {function.__name__}", spark_conf), **options
    )
    if output is not None:
        result.write.parquet(output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)


def _add_subcommand(
    subparsers, name: str, function: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand with an option for each parameter after `spark`, required unless it has a default."""
    docstring = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name, help=docstring.splitlines()[0], description=docstring
    )
    parser.set_defaults(function=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        flag = (
            "--data-dir"
            if parameter.name == "sf_dir"
            else f"--{parameter.name.replace('_', '-')}"
        )
        param_type = _unwrap_annotation(parameter.annotation, UnionType)
        value_type = _unwrap_annotation(param_type, list)
        if value_type is bool:
            parser.add_argument(flag, action="store_true")
            continue
        required = parameter.default is parameter.empty
        parser.add_argument(
            flag,
            dest=parameter.name,
            type=_PARSERS.get(value_type, value_type),
            nargs=None if value_type is param_type else "+",
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
        )
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _unwrap_annotation(annotation, origin):
    """Return X from `X | None` or `list[X]` if the annotation's origin is `origin`, else the annotation itself."""
    return get_args(annotation)[0] if get_origin(annotation) is origin else annotation
