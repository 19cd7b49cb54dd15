"""The order service: reads the topic and merges every micro-batch into the order table."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from orderfeed.functions.rows import has_order_id
from orderfeed.operators.decode import decode_and_validate
from orderfeed.operators.merge import DuplicatePolicy
from orderfeed.operators.offsets import get_end_positions, max_positions
from orderfeed.schema import (
    ARRIVAL_ORDER,
    BY_CATEGORY,
    BY_CATEGORY_AND_DAY,
    ORDER_SCHEMA,
    PROGRESS_SCHEMA,
    QUARANTINE_SCHEMA,
    RECORD_SCHEMA,
)
from orderfeed.sources.topic import ReadOptions, Topic
from orderfeed.streaming.job import MicroBatchJob
from orderfeed.tables.catalog_table import CatalogTable
from orderfeed.tables.commit_log import Batch
from orderfeed.tables.maintenance import append_compacting
from orderfeed.tables.order_table import DELTA_COMPACTION_INTERVAL, OrderTable
from orderfeed.tables.warehouse import Warehouse

log = logging.getLogger(__name__)

_STAGING_SCHEMA = StructType(
    [*ORDER_SCHEMA, RECORD_SCHEMA["arrived_at"], *QUARANTINE_SCHEMA]
)


@dataclass(frozen=True)
class ServiceOptions:
    """Write options for the order service.

    ``name`` prefixes the staging and progress tables, so several services can share an order
    table. ``layout`` lists the partition columns for newly created tables. With ``quarantine``,
    messages without an order id are quarantined instead of merged. ``updated_time`` is the arrival
    time of a row's last message, which makes replays deterministic; with ``wall_clock`` it is the
    processing time of the batch. Once ``settle_every`` commits are pending, they are compacted
    into the partitions in the background.
    """

    name: str = "service"
    layout: tuple[str, ...] = BY_CATEGORY
    trigger_seconds: float | None = None
    output_mode: str = "append"
    duplicates: DuplicatePolicy = DuplicatePolicy.LATEST
    quarantine: bool = False
    wall_clock: bool = False
    settle_every: int = DELTA_COMPACTION_INTERVAL


DAILY_SERVICE_OPTIONS = ServiceOptions(
    name="daily", layout=BY_CATEGORY_AND_DAY, trigger_seconds=3, output_mode="update"
)


class OrderService:
    """Creates any missing service tables in ``warehouse`` and builds the job that populates them.

    If ``catalog_table`` is given, orders are written there instead of the warehouse's order table.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        options: ServiceOptions = ServiceOptions(),
        catalog_table: CatalogTable | None = None,
    ):
        name, layout = options.name, options.layout
        self.options = options
        create_orders = (
            catalog_table.create_if_absent if catalog_table else warehouse.create_orders
        )
        self.orders = create_orders(layout)
        self.staging = warehouse.create_staging(
            layout, f"{name}_staging", _STAGING_SCHEMA
        )
        self.progress = warehouse.table(f"{name}_progress").create_if_absent(
            PROGRESS_SCHEMA
        )
        self.quarantine = warehouse.create_quarantine() if options.quarantine else None

    def job(
        self, topic: Topic, checkpoint: str, read: ReadOptions = ReadOptions()
    ) -> MicroBatchJob:
        """Create a job streaming ``topic`` into the table. Each needs its own ``checkpoint``."""
        records = topic.stream(read, checkpoint, reached=self.positions())
        return MicroBatchJob(
            decode_and_validate(records).select(*_STAGING_SCHEMA.names),
            checkpoint,
            lambda messages, batch: self._process(
                messages, batch, read.given_positions
            ),
            self.options.trigger_seconds,
            self.options.output_mode,
            housekeeping=lambda: self.settle(self.options.settle_every),
        )

    def settle(self, least_commits: int = 1) -> None:
        """Compact pending merges into the partitions. Catalog tables never have pending merges."""
        if isinstance(self.orders, OrderTable):
            self.orders.settle(least_commits)

    def positions(self) -> DataFrame:
        """Return the next offset to process for each partition."""
        next_offset = F.max("end_offset").alias("next_offset")
        return self.progress.read().groupBy("partition_id").agg(next_offset)

    def _process(
        self, messages: DataFrame, batch: Batch, start_offsets: DataFrame | None
    ) -> None:
        """Stage and merge a batch. All steps use the staged data, so it is read and decoded once.

        Progress is committed last, so a batch recorded there is complete and can be skipped.
        """
        if self.progress.snapshot().includes(batch):
            log.info(
                "%s has already merged batch %d", self.options.name, batch.batch_id
            )
            return
        started_at = _now()
        snapshot = self.staging.overwrite(messages)
        batch = batch._replace(time=started_at, rows=snapshot.stored.rows)
        staged_df = accepted_df = self.staging.read(snapshot)
        if self.quarantine:
            append_compacting(self.quarantine, staged_df.filter(~has_order_id()), batch)
            accepted_df = staged_df.filter(has_order_id())
        updated_time = lit(started_at) if self.options.wall_clock else col("arrived_at")
        changes = accepted_df.withColumn("updated_time", updated_time)
        self.orders.merge(changes, ARRIVAL_ORDER, batch, self.options.duplicates)

        end_offsets = get_end_positions(staged_df)
        if batch.batch_id == 0 and start_offsets is not None:
            end_offsets = max_positions(end_offsets, start_offsets)
        finished_at = _now()
        progress = end_offsets.select(
            lit(batch.batch_id).alias("batch_id"),
            "partition_id",
            col("next_offset").alias("end_offset"),
            lit(started_at).alias("planned_at"),
            lit(finished_at).alias("committed_at"),
        )
        append_compacting(self.progress, progress, batch)
        log.info(
            "%s merged batch %d: %d records in %.0f ms",
            self.options.name,
            batch.batch_id,
            batch.rows,
            (finished_at - started_at).total_seconds() * 1000,
        )


def _now() -> datetime:
    return datetime.now(UTC)
