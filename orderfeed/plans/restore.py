"""Restore the tables, topics and directories that jobs need from Parquet extracts."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderfeed.schema import BY_CATEGORY
from orderfeed.scratch import scratch_path
from orderfeed.sources.archive import ArchivedTopic
from orderfeed.sources.extracts import extract_path, read_extract
from orderfeed.sources.folder_topic import FolderTopic
from orderfeed.sources.order_files import unpack_files
from orderfeed.sources.topic import EARLIEST, ReadOptions
from orderfeed.tables.warehouse import Warehouse

STAGED_BATCH_TIME = datetime(2025, 3, 7, 6, tzinfo=UTC)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def restore_warehouse(
    spark: SparkSession, data_dir: str, layout: Sequence[str] = BY_CATEGORY
) -> Warehouse:
    """Create a warehouse with ``stored_orders`` as its order table, partitioned by ``layout``."""
    warehouse = create_empty_warehouse(spark)
    warehouse.create_orders(layout).append(
        read_extract(spark, data_dir, "stored_orders")
    )
    return warehouse


def read_staged_changes(
    spark: SparkSession, data_dir: str, batch_time: datetime = STAGED_BATCH_TIME
) -> DataFrame:
    staged_df = read_extract(spark, data_dir, "staged_orders")
    return staged_df.withColumn("updated_time", lit(batch_time))


def restore_inbox(spark: SparkSession, data_dir: str) -> str:
    """Unpack ``order_files`` into a new directory and return its path."""
    inbox_dir = scratch_path(spark, "inbox")
    unpack_files(read_extract(spark, data_dir, "order_files"), inbox_dir)
    return inbox_dir


def open_order_topic(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> ArchivedTopic:
    """Open ``order_log`` as a topic, with ``now`` as the simulated stream start time."""
    return ArchivedTopic(spark, extract_path(data_dir, "order_log"), now)


def create_empty_topic(spark: SparkSession) -> FolderTopic:
    return FolderTopic(spark, scratch_path(spark, "topic")).create_if_absent()


def build_catch_up_options(
    start: str | DataFrame = EARLIEST, batch_records: int | None = None
) -> ReadOptions:
    """Build options to read a backlog in bulk, tolerating the known offset gaps in extracts.

    The service's default batch limit is meant for live traffic. Unless ``batch_records`` is set,
    the entire backlog is read in place as a single batch.
    """
    return ReadOptions(start, batch_records, fail_on_data_loss=False)


def new_checkpoint_path(spark: SparkSession) -> str:
    return scratch_path(spark, "checkpoint")
