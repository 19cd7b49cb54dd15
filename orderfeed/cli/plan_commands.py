"""CLI command that runs a predefined plan on a directory of extracts."""

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from orderfeed.operators.reports import PREVIEW_ROWS
from orderfeed.plans import (
    commits,
    feed,
    merges,
    monitoring,
    reconciliation,
    reports,
    service,
    streams,
    tables,
)

_MODULES = (
    service,
    feed,
    merges,
    commits,
    tables,
    streams,
    reports,
    reconciliation,
    monitoring,
)

PLANS = [
    function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
]


def register(subparsers) -> None:
    command = subparsers.add_parser(
        "plan", help=run_plan.__doc__, description=run_plan.__doc__
    )
    plan_subparsers = command.add_subparsers(required=True, metavar="PLAN")
    for plan in PLANS:
        doc = inspect.getdoc(plan)
        parser = plan_subparsers.add_parser(
            plan.__name__, help=doc.splitlines()[0], description=doc
        )
        parser.add_argument("--data", required=True, help="folder of the extracts")
        parser.add_argument(
            "--to", help="save the result as Parquet in this new folder"
        )
        parser.add_argument(
            "--rows", type=int, default=PREVIEW_ROWS, help="rows to show otherwise"
        )
        parser.set_defaults(run=run_plan, plan=plan)


def run_plan(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined plan on a directory of Parquet extracts."""
    result = args.plan(spark, args.data)
    if args.to:
        result.write.parquet(args.to)
    else:
        result.show(args.rows)
