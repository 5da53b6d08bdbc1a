"""CLI entry point for the text operators: ``python -m tallyhouse.llm --help``."""

import sys
from collections.abc import Sequence

from tallyhouse.catalog import get_public_functions
from tallyhouse.cli.main import build_parser, run_command
from tallyhouse.llm import commands


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser(
        "tallyhouse.llm",
        "Prepare text for training language models.",
        get_public_functions(commands),
    )
    return run_command(parser, argv)


if __name__ == "__main__":
    sys.exit(main())
