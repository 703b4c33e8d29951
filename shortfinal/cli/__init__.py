"""Command-line interface with one subcommand per job."""

import argparse
import json
import logging
from collections.abc import Sequence

from shortfinal.cli.commands import COMMANDS
from shortfinal.cli.options import OPTIONS, Arguments


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="shortfinal",
        description="Landing approaches and their weather, on Apache Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        help_text = command.action.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for option in (*command.options, "--conf"):
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its report, if any, as JSON. Stages log to stderr."""
    parsed_args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shortfinal").setLevel(logging.INFO)
    report = COMMANDS[parsed_args.command].action(Arguments(parsed_args))
    if report is not None:
        print(json.dumps(report, indent=2))
