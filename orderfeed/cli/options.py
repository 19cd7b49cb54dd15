"""Shared CLI options and helpers that build objects from the parsed arguments."""

import argparse
import json
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from orderfeed.operators.offsets import (
    DEFAULT_BATCH_RECORDS,
    POSITIONS_SCHEMA,
    get_committed_positions,
)
from orderfeed.sources.archive import ArchivedTopic
from orderfeed.sources.folder_topic import DEFAULT_PARTITIONS, FolderTopic
from orderfeed.sources.kafka import DEFAULT_TOPIC, KafkaTopic
from orderfeed.sources.topic import EARLIEST, LATEST, ReadOptions
from orderfeed.streaming.job import MicroBatchJob
from orderfeed.tables.catalog_table import CatalogTable
from orderfeed.tables.order_table import OrderTable
from orderfeed.tables.warehouse import Warehouse


def add_command(
    subparsers, handler: Callable, by_name: bool = False
) -> argparse.ArgumentParser:
    """Add a subcommand with a --warehouse option, taking its name and help from ``handler``.

    Commands that need only the order table can set ``by_name`` to accept --catalog-table instead.
    """
    command = add_base_command(subparsers, handler)
    location_group = command.add_mutually_exclusive_group(required=True)
    location_group.add_argument("--warehouse", help="folder of the tables")
    if by_name:
        add_catalog_table_option(location_group)
    return command


def add_base_command(subparsers, handler: Callable) -> argparse.ArgumentParser:
    name = handler.__name__.replace("_", "-")
    command = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    command.set_defaults(run=handler, catalog_table=None)
    return command


def add_catalog_table_option(command) -> None:
    command.add_argument(
        "--catalog-table", help="the order table is this one of a Spark catalog"
    )


def open_order_table(
    spark: SparkSession, args: argparse.Namespace
) -> OrderTable | CatalogTable:
    if args.catalog_table:
        return CatalogTable(spark, args.catalog_table)
    return Warehouse(spark, args.warehouse).orders


def add_topic_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--topic",
        required=True,
        help="kafka://HOST:PORT[,...][/TOPIC], archive:PARQUET_PATH, or the path of a folder topic",
    )
    command.add_argument(
        "--kafka",
        type=key_value,
        action="append",
        default=[],
        help="a client setting, KEY=VALUE",
    )
    command.add_argument(
        "--partitions",
        type=int,
        help="of a folder topic, or of a Kafka topic if the given offsets leave some out",
    )


def add_run_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--checkpoint", required=True, help="folder for this job's progress"
    )
    stop_group = command.add_mutually_exclusive_group()
    stop_group.add_argument(
        "--catch-up", action="store_true", help="stop when nothing is left to read"
    )
    stop_group.add_argument(
        "--seconds", type=float, help="stop after this time (default: never)"
    )


def add_read_options(command: argparse.ArgumentParser) -> None:
    add_topic_options(command)
    add_run_options(command)
    command.add_argument(
        "--max-records",
        type=int,
        default=DEFAULT_BATCH_RECORDS,
        help="most records per batch from Kafka or an archive, 0 for any (default: %(default)s)",
    )
    command.add_argument(
        "--fail-on-data-loss",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="whether to stop if unread offsets are missing (default: stop)",
    )


def add_start_options(command: argparse.ArgumentParser) -> None:
    start_group = command.add_mutually_exclusive_group()
    start_group.add_argument(
        "--starting-offsets",
        default=LATEST,
        help='for a first start: latest (default), earliest, or JSON such as {"0": 120, "1": 7}',
    )
    start_group.add_argument(
        "--resume-from", help="start where this Parquet progress log ends"
    )


def open_topic(
    spark: SparkSession, args: argparse.Namespace
) -> KafkaTopic | ArchivedTopic | FolderTopic:
    if args.topic.startswith("kafka://"):
        servers, _, name = args.topic.removeprefix("kafka://").partition("/")
        client_config = dict(args.kafka)
        return KafkaTopic(
            spark, servers, name or DEFAULT_TOPIC, client_config, args.partitions or 1
        )
    if args.topic.startswith("archive:"):
        return ArchivedTopic(spark, args.topic.removeprefix("archive:"))
    return FolderTopic(
        spark, args.topic, args.partitions or DEFAULT_PARTITIONS
    ).create_if_absent()


def build_read_options(
    args: argparse.Namespace, start: str | DataFrame = LATEST
) -> ReadOptions:
    return ReadOptions(start, args.max_records or None, args.fail_on_data_loss)


def starting_offsets(spark: SparkSession, args: argparse.Namespace) -> str | DataFrame:
    if args.resume_from:
        return get_committed_positions(spark.read.parquet(args.resume_from))
    if args.starting_offsets in (EARLIEST, LATEST):
        return args.starting_offsets
    offsets = json.loads(args.starting_offsets)
    return spark.createDataFrame(
        [(int(p), int(o)) for p, o in offsets.items()], POSITIONS_SCHEMA
    )


def run_job(job: MicroBatchJob, args: argparse.Namespace) -> None:
    if args.catch_up:
        job.catch_up()
    else:
        job.run(args.seconds)


def key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
