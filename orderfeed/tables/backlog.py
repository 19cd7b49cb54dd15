"""Commit a backlog of decoded batches one at a time, and time travel to the state after a batch."""

from collections.abc import Iterator, Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, unix_micros, when
from pyspark.sql.types import LongType, StructType

from orderfeed.schema import TABLE_SCHEMA, make_field
from orderfeed.scratch import materialize
from orderfeed.session import side_jobs
from orderfeed.tables.commit_log import Batch, Snapshot
from orderfeed.tables.order_table import OrderTable
from orderfeed.tables.table import Table
from orderfeed.tables.warehouse import Warehouse

DEFAULT_WRITER = "backlog"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_STAGED_SCHEMA = StructType(
    [*TABLE_SCHEMA, make_field("seq_no", LongType(), "Place in the batch")]
)


def with_batch_update_time(backlog: DataFrame) -> DataFrame:
    """Prepare the backlog for merging by using each row's ``batch_time`` as ``updated_time``."""
    return backlog.withColumnRenamed("batch_time", "updated_time")


def iter_batches(
    backlog: DataFrame, writer: str = DEFAULT_WRITER
) -> Iterator[tuple[Batch, DataFrame]]:
    """Yield each batch and its changes in ascending ``batch_id`` order.

    The backlog is first materialized, partitioned by ``batch_id``, to avoid a full scan per batch.
    """
    changes = materialize(
        with_batch_update_time(backlog), "backlog", partition_by=["batch_id"]
    )
    stats_df = changes.groupBy("batch_id").agg(
        unix_micros(F.min("updated_time")), count("*")
    )
    for batch_id, micros, row_count in sorted(stats_df.collect()):
        batch = Batch(
            writer, batch_id, _EPOCH + timedelta(microseconds=micros), row_count
        )
        yield batch, changes.filter(col("batch_id") == batch_id)


def merge_batch(table: OrderTable, batch: Batch, changes: DataFrame) -> Snapshot:
    """Merge one backlog batch, unless it or a later batch has already been committed."""
    return table.merge(changes, ["seq_no"], batch)


def merge_concurrently(warehouse: Warehouse, backlogs: Mapping[str, DataFrame]) -> None:
    """Run one merge job per named backlog concurrently against the same order table.

    The jobs share only storage, just as separate applications would. Each has its own staging
    table, and on a commit conflict it retries on top of the winning commit.
    """

    def merge_backlog(writer: str, backlog: DataFrame) -> None:
        job_warehouse = Warehouse(warehouse.spark, warehouse.path)
        layout = job_warehouse.orders.snapshot().partition_by
        staging = job_warehouse.create_staging(
            layout, f"{writer}_staging", _STAGED_SCHEMA
        )
        for batch, changes in iter_batches(backlog, writer):
            snapshot = staging.overwrite(changes)
            merge_batch(
                job_warehouse.orders,
                batch._replace(rows=snapshot.stored.rows),
                staging.read(snapshot),
            )

    with side_jobs(warehouse.spark, threads=len(backlogs)) as submit:
        for writer, backlog in backlogs.items():
            submit(merge_backlog, writer, backlog)


def snapshot_as_of(
    table: Table, timestamp: datetime, writer: str = DEFAULT_WRITER
) -> Snapshot:
    """Return the snapshot after ``writer``'s last batch at or before ``timestamp``, falling back
    to the snapshot before its first batch."""
    commits = table.history().filter(col("writer") == writer)
    as_of_version = F.max(when(col("batch_time") <= timestamp, col("version")))
    return table.snapshot(
        commits.agg(coalesce(as_of_version, F.min("version") - 1)).first()[0]
    )
