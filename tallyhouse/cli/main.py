"""CLI entry point: parse arguments, run the selected command and print its result."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any, get_args

from tallyhouse.catalog import get_public_functions
from tallyhouse.cli import jobs, streams, tables
from tallyhouse.errors import TallyhouseError
from tallyhouse.runtime.session import build_session

log = logging.getLogger("tallyhouse")

COMMANDS = get_public_functions(jobs, streams, tables)

# Extra add_argument() settings by parameter type. Unlisted types are parsed as strings.
ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}


def build_parser(
    program: str, description: str, commands: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--master",
        help="the Spark master, such as local[8]; by default spark-submit decides",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        help="how many rows of the result to print (default: 50)",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for name, command in commands.items():
        doc = inspect.getdoc(command)
        _add_options(
            subparsers.add_parser(
                name.replace("_", "-"), help=doc.splitlines()[0], description=doc
            ),
            command,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add an option for each command parameter except ``spark``. Parameters without a default are required."""
    parser.set_defaults(command=command)
    for parameter in inspect.signature(command).parameters.values():
        if parameter.name == "spark":
            continue
        param_type, help_text = get_args(parameter.annotation)
        kwargs = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            flag,
            help=help_text,
            **kwargs,
            **ARGPARSE_KWARGS_BY_TYPE.get(param_type, {}),
        )


def main(argv: Sequence[str] | None = None) -> int:
    return run_command(
        build_parser("tallyhouse", "Jobs of a retail lakehouse on Spark.", COMMANDS),
        argv,
    )


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    """Run a command and return its exit code: 1 if the job rejected its input or failed output verification."""
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    max_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = build_session(f"tallyhouse-{command.__name__}", master)
    try:
        result = command(**options)
    except (TallyhouseError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(max_rows, truncate=False)
    return 0
