"""Fault injection and acceptance tests that verify the service's guarantees in a deployment."""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit

from orderfeed.operators.encode import encode
from orderfeed.operators.reconcile import check_delivery, get_last_update_time
from orderfeed.sources.topic import WritableTopic
from orderfeed.streaming.job import MicroBatchJob
from orderfeed.tables.catalog_table import CatalogTable
from orderfeed.tables.commit_log import Batch
from orderfeed.tables.order_table import OrderTable


class PlannedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_before_checkpoint(job: MicroBatchJob, batch_id: int) -> None:
    """Run ``job`` and crash it after batch ``batch_id`` is handled but before it's checkpointed."""

    def handle_then_crash(batch_df: DataFrame, batch: Batch) -> None:
        job.handle(batch_df, batch)
        if batch.batch_id == batch_id:
            raise PlannedCrash(f"Planned crash after batch {batch_id}")

    try:
        replace(job, handle=handle_then_crash).catch_up()
    except StreamingQueryException as error:
        if PlannedCrash.__name__ not in str(error):
            raise


def run_acceptance_test(
    orders: DataFrame,
    topic: WritableTopic,
    table: OrderTable | CatalogTable,
    wait: Callable[[], object],
) -> DataFrame:
    """Delete ``orders`` from the table, publish them, and verify that they are written correctly.

    ``orders`` has the order columns and ``seq_no``. ``wait`` blocks until the service catches up.
    """
    table.delete_orders(orders)
    last_update_time = get_last_update_time(table.read())
    batch_time = greatest(
        lit(datetime.now(UTC)), last_update_time + timedelta(seconds=1)
    )
    topic.send(
        encode(orders, keyed=True).withColumn("arrived_at", batch_time), ["seq_no"]
    )
    wait()
    return check_delivery(orders, last_update_time, after=table.read())
