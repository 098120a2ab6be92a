"""Command-line interface. Each function in ``commands`` becomes a subcommand, with its parameters as arguments."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Sequence
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from tallyband.commands import COMMANDS
from tallyband.functions.dates import parse_day
from tallyband.session import start_session


def _parse_day_argument(text: str) -> dt.date:
    try:
        return parse_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a parameter as an option if it has a default, otherwise as a positional argument. Booleans become flags."""
    annotation = parameter.annotation
    option = f"--{parameter.name.replace('_', '-')}"
    if annotation is bool:
        parser.add_argument(option, action="store_true")
        return
    if get_origin(annotation) is Literal:
        kwargs = {"choices": get_args(annotation)}
    else:
        value_type = next(iter(get_args(annotation)), annotation)
        kwargs = {"type": _parse_day_argument if value_type is dt.date else value_type}
        if get_origin(annotation) is list:
            kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        parser.add_argument(
            option, default=parameter.default, help="default: %(default)s", **kwargs
        )


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse CLI arguments. Exits before Spark starts if an argument, such as a run date, is missing or malformed."""
    parser = argparse.ArgumentParser(prog="tallyband")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser.parse_args(argv)


def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a parsed command in an existing session."""
    kwargs = dict(vars(arguments))
    COMMANDS[kwargs.pop("command")](spark, **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    arguments = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyband").setLevel(logging.INFO)
    with start_session(f"tallyband {arguments.command}") as spark:
        run(spark, arguments)
