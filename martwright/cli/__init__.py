"""Command-line interface. See ``python -m martwright --help``."""

import logging
from collections.abc import Sequence

from martwright.cli.arguments import build_parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 1 if it reports rejected files or failed loads or checks, else 0."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    return int(bool(options.command(options)))
