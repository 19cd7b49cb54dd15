"""CLI commands that query, modify or maintain the order table."""

from argparse import Namespace
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc, explode, lit

from orderfeed.cli.options import (
    add_command,
    add_topic_options,
    instant,
    open_order_table,
    open_topic,
)
from orderfeed.operators import reports
from orderfeed.operators.encode import encode
from orderfeed.operators.merge import DuplicatePolicy
from orderfeed.schema import BACKLOG_ORDER, BY_CATEGORY, BY_CATEGORY_AND_DAY
from orderfeed.sources.message_lines import write_message_lines
from orderfeed.tables import maintenance
from orderfeed.tables.backlog import with_batch_update_time
from orderfeed.tables.layout import PartitionFilter
from orderfeed.tables.warehouse import Warehouse

_LAYOUTS = {"category": BY_CATEGORY, "daily": BY_CATEGORY_AND_DAY}


def register(subparsers) -> None:
    command = add_command(subparsers, query, by_name=True)
    command.add_argument("--order-id", required=True)
    command.add_argument("--product-name", required=True)

    add_command(subparsers, lookup, by_name=True).add_argument(
        "ids", nargs="+", metavar="ORDER_ID"
    )

    command = add_command(subparsers, select, by_name=True)
    command.add_argument(
        "--category", action="append", help="may be given several times"
    )
    command.add_argument(
        "--no-category",
        action="append_const",
        dest="category",
        help="rows that have none",
    )
    command.add_argument(
        "--first-day", type=date.fromisoformat, help="earliest order date"
    )
    command.add_argument(
        "--last-day", type=date.fromisoformat, help="latest order date"
    )
    command.add_argument(
        "--rows", type=int, default=reports.PREVIEW_ROWS, help="rows to show"
    )

    command = add_command(subparsers, sql)
    command.add_argument("statement")
    command.add_argument(
        "--version", type=int, help="see the order table as this commit left it"
    )
    command.add_argument(
        "--rows", type=int, default=reports.PREVIEW_ROWS, help="rows to show"
    )

    command = add_command(subparsers, load)
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--parquet", help="path of the rows")
    source.add_argument(
        "--table", help="name of a table in one of the session's catalogs"
    )
    command.add_argument("--layout", choices=_LAYOUTS, default="category")

    command = add_command(subparsers, merge)
    command.add_argument(
        "--parquet", required=True, help="the order columns and seq_no"
    )
    command.add_argument(
        "--batch-time", type=instant, help="the rows' update time (default: now)"
    )
    command.add_argument(
        "--duplicates",
        type=DuplicatePolicy,
        choices=DuplicatePolicy,
        default=DuplicatePolicy.LATEST,
    )

    add_command(subparsers, backfill).add_argument(
        "--parquet",
        required=True,
        help="the order columns, batch_id, batch_time and seq_no",
    )

    delete_group = add_command(
        subparsers, delete, by_name=True
    ).add_mutually_exclusive_group(required=True)
    delete_group.add_argument("--ids", nargs="+", metavar="ORDER_ID")
    delete_group.add_argument(
        "--where", help="a SQL condition, such as \"order_status = 'Cancelled'\""
    )
    delete_group.add_argument("--parquet", help="a list with the column order_id")

    add_command(subparsers, export).add_argument(
        "--to", required=True, help="a new folder"
    )
    add_command(subparsers, compact).add_argument(
        "--target-bytes", type=int, default=maintenance.TARGET_FILE_BYTES
    )
    add_command(subparsers, migrate).add_argument(
        "--layout", choices=_LAYOUTS, required=True
    )
    add_command(subparsers, repair)
    add_topic_options(add_command(subparsers, mend))
    add_command(subparsers, history).add_argument(
        "--rows", type=int, default=reports.PREVIEW_ROWS
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Preview 20 rows of the order table and count all rows matching an id and product name."""
    orders = open_order_table(spark, args).read()
    reports.preview_and_count(orders, args.order_id, args.product_name).show()


def lookup(spark: SparkSession, args: Namespace) -> None:
    """Show the rows for the given order ids."""
    open_order_table(spark, args).lookup(args.ids).show(truncate=False)


def select(spark: SparkSession, args: Namespace) -> None:
    """Show orders filtered by category and date range, using partition pruning."""
    partition_filter = PartitionFilter(args.category, args.first_day, args.last_day)
    open_order_table(spark, args).select(partition_filter).show(args.rows)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query against the warehouse tables, such as orders."""
    Warehouse(spark, args.warehouse).sql(args.statement, args.version).show(args.rows)


def load(spark: SparkSession, args: Namespace) -> None:
    """Append existing order rows unchanged, creating the table if it does not exist."""
    df = spark.table(args.table) if args.table else spark.read.parquet(args.parquet)
    Warehouse(spark, args.warehouse).create_orders(_LAYOUTS[args.layout]).append(df)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge one decoded batch into the order table."""
    batch_time = lit(args.batch_time or datetime.now(UTC))
    changes = spark.read.parquet(args.parquet).withColumn("updated_time", batch_time)
    open_order_table(spark, args).merge(changes, ["seq_no"], duplicates=args.duplicates)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Merge a backlog of decoded batches in a single commit."""
    open_order_table(spark, args).merge(
        with_batch_update_time(spark.read.parquet(args.parquet)), BACKLOG_ORDER
    )


def delete(spark: SparkSession, args: Namespace) -> None:
    """Delete rows matching a predicate or a list of order ids."""
    orders = open_order_table(spark, args)
    if args.where:
        orders.delete_where(args.where)
    elif args.ids:
        orders.delete_orders(
            spark.range(1).select(explode(lit(args.ids)).alias("order_id"))
        )
    else:
        orders.delete_orders(spark.read.parquet(args.parquet))


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the order table as JSON Lines, one message per row."""
    write_message_lines(encode(open_order_table(spark, args).read()), args.to)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Apply pending changes to the table's data files and compact small files."""
    orders = open_order_table(spark, args)
    orders.settle()
    maintenance.compact(orders, args.target_bytes)


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the order table with the given partition layout."""
    maintenance.change_layout(open_order_table(spark, args), _LAYOUTS[args.layout])


def repair(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate by order id, moving duplicates and rows with a null id to removed_rows."""
    warehouse = Warehouse(spark, args.warehouse)
    maintenance.repair(warehouse.orders, warehouse.table("removed_rows"))


def mend(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the table with the topic: insert missing orders and update stale rows."""
    maintenance.mend(open_order_table(spark, args), open_topic(spark, args).records())


def history(spark: SparkSession, args: Namespace) -> None:
    """Show the latest commits to the order table with their changed row counts."""
    open_order_table(spark, args).accounts(args.rows).orderBy(desc("version")).show(
        args.rows
    )
