"""Expose functions as CLI commands: required parameters become positional arguments, and the rest become options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from chainsieve.session import build_session


def run_command(
    program: str,
    description: str,
    commands: Sequence[Callable],
    argv: Sequence[str] | None = None,
    name_choices: Mapping[Callable, Sequence[str]] | None = None,
) -> None:
    """Parse ``argv`` and run the selected command. ``name_choices`` maps commands to their allowed ``name`` values."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in commands:
        name = function.__name__.replace("_", "-")
        help_text = function.__doc__
        command_parser = subparsers.add_parser(
            name, help=help_text.partition("\n\n")[0], description=help_text
        )
        _add_arguments(command_parser, function, (name_choices or {}).get(function))
    options = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chainsieve").setLevel(logging.INFO)
    command = options.pop("command")
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = SparkSession.getActiveSession() or build_session()
    command(**options)


def _add_arguments(
    parser: argparse.ArgumentParser,
    command: Callable,
    name_choices: Sequence[str] | None,
) -> None:
    parser.set_defaults(command=command)
    parameters = [
        parameter
        for name, parameter in inspect.signature(command).parameters.items()
        if name != "spark"
    ]
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if parameter.name == "name":
            parser.add_argument(
                "name",
                choices=name_choices,
                metavar="name",
                help=", ".join(name_choices),
            )
        elif default is parameter.empty:
            parser.add_argument(parameter.name, type=parameter.annotation)
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        else:
            help_text = f"default: {default}" if default else None
            parser.add_argument(
                option, type=parameter.annotation, default=default, help=help_text
            )
