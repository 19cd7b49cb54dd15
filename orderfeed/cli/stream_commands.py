"""CLI commands that consume from or publish to a topic."""

import time
from argparse import BooleanOptionalAction, Namespace
from functools import partial

from pyspark.sql import SparkSession

from orderfeed.cli import options
from orderfeed.operators.merge import DuplicatePolicy
from orderfeed.schema import GROUP_OFFSETS_SCHEMA
from orderfeed.sources.message_lines import read_message_lines
from orderfeed.streaming import trackers
from orderfeed.streaming.consumer import (
    TEXT_RECORD_SCHEMA,
    ConsumerGroup,
    BatchHandler,
    create_text_consumer,
)
from orderfeed.streaming.drills import run_acceptance_test
from orderfeed.streaming.publisher import (
    folder_watcher,
    load_orders,
    send_and_watch,
    send_as_they_are,
    send_load,
)
from orderfeed.streaming.service import (
    DAILY_SERVICE_OPTIONS,
    OrderService,
    ServiceOptions,
)
from orderfeed.tables.catalog_table import PARQUET, CatalogTable
from orderfeed.tables.maintenance import append_compacting
from orderfeed.tables.table import Table
from orderfeed.tables.warehouse import Warehouse

_TRACKERS = {
    "resends": trackers.resend_filter,
    "status": trackers.status_tracker,
    "categories": trackers.category_tracker,
    "traffic": trackers.traffic_monitor,
}


def register(subparsers) -> None:
    for handler, defaults in (
        (serve, ServiceOptions()),
        (serve_daily, DAILY_SERVICE_OPTIONS),
    ):
        command = options.add_command(subparsers, handler)
        options.add_read_options(command)
        options.add_start_options(command)
        _add_service_options(command, defaults)

    command = options.add_command(subparsers, publish)
    options.add_topic_options(command)
    command.add_argument(
        "--files", required=True, help="folder of JSON arrays of orders"
    )
    command.add_argument(
        "--watch",
        type=float,
        metavar="SECONDS",
        help="wait after each pass, then show new rows",
    )
    options.add_catalog_table_option(command)

    command = options.add_base_command(subparsers, send)
    options.add_topic_options(command)
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--lines", help="text files with one message on each line, and no keys"
    )
    source.add_argument(
        "--parquet", help="rows with msg_value and, unless --no-keys, msg_key"
    )
    command.add_argument(
        "--keys", action=BooleanOptionalAction, default=True, help="send the keys"
    )
    command.add_argument(
        "--order-by",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="order of each key's messages",
    )

    command = options.add_command(subparsers, watch_files)
    options.add_topic_options(command)
    options.add_run_options(command)
    command.add_argument(
        "--files", required=True, help="folder of JSON arrays of orders"
    )
    command.add_argument(
        "--files-per-send", type=int, help="default: all that are waiting"
    )

    command = options.add_command(subparsers, consume)
    options.add_read_options(command)
    command.add_argument("--group", required=True, help="id of the consumer group")
    command.add_argument("--output", required=True, help="table for the records")

    command = options.add_command(subparsers, replay)
    options.add_read_options(command)
    options.add_start_options(command)
    command.add_argument("--output", required=True, help="table for the records")

    command = options.add_command(subparsers, track)
    command.add_argument("tracker", choices=_TRACKERS)
    options.add_read_options(command)
    options.add_start_options(command)
    command.add_argument("--output", required=True, help="table for the result")

    command = options.add_command(subparsers, accept, by_name=True)
    options.add_topic_options(command)
    command.add_argument(
        "--orders", required=True, help="Parquet test orders, with seq_no"
    )
    command.add_argument(
        "--wait", type=float, default=20, help="seconds that the service may take"
    )


def serve(spark: SparkSession, args: Namespace) -> None:
    """Upsert the topic's records into the order table, partitioned by category."""
    service_options = ServiceOptions(
        name=args.name,
        layout=args.layout,
        trigger_seconds=args.trigger_seconds,
        output_mode=args.output_mode,
        duplicates=args.duplicates,
        quarantine=args.quarantine,
        wall_clock=args.wall_clock,
        settle_every=args.settle_every,
    )
    catalog_table = args.catalog_table and CatalogTable(
        spark, args.catalog_table, args.table_format
    )
    service = OrderService(
        Warehouse(spark, args.warehouse), service_options, catalog_table
    )
    read_options = options.build_read_options(
        args, options.starting_offsets(spark, args)
    )
    options.run_job(
        service.job(options.open_topic(spark, args), args.checkpoint, read_options),
        args,
    )
    if args.catch_up:
        service.settle()


def serve_daily(spark: SparkSession, args: Namespace) -> None:
    """Like serve, but partitioned by category and order date, with a three-second trigger."""
    serve(spark, args)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Generate load by publishing the orders in JSON files three times with random ids."""
    warehouse = Warehouse(spark, args.warehouse)
    orders = load_orders(spark, args.files, warehouse.table("rejected_files"))
    topic = options.open_topic(spark, args)
    if args.watch is None:
        send_load(orders, topic)
        return
    table = options.open_order_table(spark, args)
    for latest_df in send_and_watch(
        orders, topic, table, lambda: time.sleep(args.watch)
    ):
        latest_df.show()


def send(spark: SparkSession, args: Namespace) -> None:
    """Publish pre-serialized messages unchanged, with or without keys."""
    df = (
        read_message_lines(spark, args.lines)
        if args.lines
        else spark.read.parquet(args.parquet)
    )
    send_as_they_are(df, options.open_topic(spark, args), args.order_by, args.keys)


def watch_files(spark: SparkSession, args: Namespace) -> None:
    """Watch a directory and publish each file's orders once, with their original ids."""
    rejected = Warehouse(spark, args.warehouse).table("rejected_files")
    topic = options.open_topic(spark, args)
    watcher = folder_watcher(
        args.files, topic, args.checkpoint, rejected, args.files_per_send
    )
    options.run_job(watcher, args)


def consume(spark: SparkSession, args: Namespace) -> None:
    """Append topic records to a table as text, from a consumer group's committed offsets."""
    offsets_table = Warehouse(spark, args.warehouse).table("group_offsets")
    group = ConsumerGroup(
        args.group, offsets_table.create_if_absent(GROUP_OFFSETS_SCHEMA)
    )
    sink = _create_text_sink(spark, args)
    topic = options.open_topic(spark, args)
    options.run_job(
        group.job(topic, args.checkpoint, sink, options.build_read_options(args)), args
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Append topic records to a table as text, starting from the given offsets."""
    sink = _create_text_sink(spark, args)
    read_options = options.build_read_options(
        args, options.starting_offsets(spark, args)
    )
    topic = options.open_topic(spark, args)
    options.run_job(
        create_text_consumer(topic, args.checkpoint, sink, read_options), args
    )


def track(spark: SparkSession, args: Namespace) -> None:
    """Stream deduplicated messages, status changes, category totals or traffic into a table."""
    read_options = options.build_read_options(
        args, options.starting_offsets(spark, args)
    )
    topic = options.open_topic(spark, args)
    output = _open_output_table(spark, args)
    options.run_job(
        _TRACKERS[args.tracker](topic, args.checkpoint, output, read_options), args
    )


def accept(spark: SparkSession, args: Namespace) -> int:
    """Acceptance-test a running service: delete the test orders, publish them, verify the table."""
    checks = run_acceptance_test(
        spark.read.parquet(args.orders),
        options.open_topic(spark, args),
        options.open_order_table(spark, args),
        wait=lambda: time.sleep(args.wait),
    )
    checks.show()
    return 0 if checks.filter("failed > 0").isEmpty() else 1


def _open_output_table(spark: SparkSession, args: Namespace) -> Table:
    return Warehouse(spark, args.warehouse).table(args.output)


def _create_text_sink(spark: SparkSession, args: Namespace) -> BatchHandler:
    return partial(
        append_compacting,
        _open_output_table(spark, args).create_if_absent(TEXT_RECORD_SCHEMA),
    )


def _add_service_options(command, defaults: ServiceOptions) -> None:
    command.set_defaults(**vars(defaults))
    command.add_argument(
        "--name", help="prefix of the service's tables (default: %(default)s)"
    )
    command.add_argument(
        "--trigger-seconds", type=float, help="time from one batch to the next"
    )
    command.add_argument(
        "--duplicates",
        type=DuplicatePolicy,
        choices=DuplicatePolicy,
        help="for an id repeated in a batch",
    )
    command.add_argument(
        "--quarantine", action="store_true", help="divert messages without an id"
    )
    command.add_argument(
        "--wall-clock",
        action="store_true",
        help="date rows by their merge, not their arrival",
    )
    command.add_argument(
        "--settle-every",
        type=int,
        help="write merges into the partitions once so many are pending (default: %(default)s)",
    )
    options.add_catalog_table_option(command)
    command.add_argument(
        "--table-format",
        default=PARQUET,
        help="for creating that table (default: %(default)s)",
    )
