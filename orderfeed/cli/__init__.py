"""Command-line interface. See ``python -m orderfeed --help``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderfeed.cli import plan_commands, stream_commands, table_commands
from orderfeed.cli.options import key_value
from orderfeed.session import start_session

log = logging.getLogger("orderfeed")


def main(argv: Sequence[str] | None = None) -> int:
    return run_standalone(build_parser().parse_args(argv))


def run_standalone(args: argparse.Namespace) -> int:
    """Run a command in its own Spark session and return the exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = start_session(f"orderfeed {args.command}", dict(args.conf))
    try:
        return execute(spark, args)
    finally:
        spark.stop()


def execute(spark: SparkSession, args: argparse.Namespace) -> int:
    try:
        return args.run(spark, args) or 0
    except Exception:
        log.exception("%s failed", args.command)
        return 1


def build_parser() -> argparse.ArgumentParser:
    description = "Keep an order table current from a feed of JSON order events."
    parser, subparsers = create_base_parser("orderfeed", description)
    stream_commands.register(subparsers)
    table_commands.register(subparsers)
    plan_commands.register(subparsers)
    return parser


def create_base_parser(name: str, description: str):
    """Return a top-level parser with the Spark session options, along with its subparsers."""
    parser = argparse.ArgumentParser(
        prog=name,
        description=description,
        epilog="@FILE stands for the arguments in FILE, one on each line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--conf",
        type=key_value,
        action="append",
        default=[],
        help="a Spark setting, KEY=VALUE",
    )
    return parser, parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
