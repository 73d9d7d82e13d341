"""Command-line interface: ``python -m fundmill <command> <input directory> [options]``.

Each command's options are derived from its function signature.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from typing import get_args

import fundmill
from fundmill.commands import all_commands
from fundmill.session import build_session

_ARG_PARSERS = {
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _add_parameters(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add a CLI argument for each parameter after the SparkSession that can be parsed from a string."""
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        option = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=_ARG_PARSERS[param_type])
        elif param_type is bool:
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif param_type in _ARG_PARSERS:
            help_text = None if parameter.default is None else "default: %(default)s"
            parser.add_argument(
                option,
                type=_ARG_PARSERS[param_type],
                default=parameter.default,
                help=help_text,
            )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per registered command."""
    parser = argparse.ArgumentParser(prog="fundmill", description=fundmill.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in sorted(all_commands().items()):
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_parameters(subparser, function)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print without --save",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print or save the resulting DataFrame."""
    args = vars(build_parser().parse_args(argv))
    name, output_path, num_rows = (args.pop(key) for key in ("command", "save", "show"))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    result_df = all_commands()[name](build_session(f"fundmill {name}"), **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)
