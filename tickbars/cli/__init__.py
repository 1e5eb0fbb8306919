"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

import tickbars
from tickbars.cli import batch_commands, stream_commands
from tickbars.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. ``@FILE`` reads additional arguments from a file, one per line."""
    parser = argparse.ArgumentParser(
        prog="tickbars", description=tickbars.__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    stream_commands.command.add_all_to(subparsers)
    batch_commands.command.add_all_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(tickbars.__name__).setLevel(logging.INFO)
    args.run(build_session(f"tickbars {args.command}"), args)
