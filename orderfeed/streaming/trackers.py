"""Streaming jobs that derive outputs other than the order table from the topic.

Per-order state is kept in a table rather than Spark's state store, where a stateful function would
receive all of an order's messages in one task and a hot key would stall the batch.
Each batch commits its output first and its state last. A batch retried between the two therefore
reads the same state, and the output table skips it as already committed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType, TimestampType

from orderfeed.functions.rows import has_order_id
from orderfeed.operators.decode import decode
from orderfeed.operators.history import (
    build_status_changes,
    find_status_starts,
    drop_resends,
)
from orderfeed.operators.merge import merge, compute_net_changes
from orderfeed.operators.monitoring import hourly_traffic
from orderfeed.operators.totals import TOTALS_SCHEMA, apply_order_deltas
from orderfeed.schema import (
    ARRIVAL_ORDER,
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    RECORD_ID_COLUMNS,
    RECORD_SCHEMA,
    make_field,
)
from orderfeed.scratch import cached
from orderfeed.sources.topic import ReadOptions, Topic
from orderfeed.streaming.job import MicroBatchJob
from orderfeed.tables.commit_log import Batch
from orderfeed.tables.maintenance import append_compacting
from orderfeed.tables.order_table import DELTA_COMPACTION_INTERVAL, OrderTable
from orderfeed.tables.table import Table

Tracker = Callable[[Topic, str, Table, ReadOptions], MicroBatchJob]

_MESSAGE_SCHEMA = StructType([*RECORD_SCHEMA, *ORDER_SCHEMA])
_RECORD_ID_FIELDS = [RECORD_SCHEMA[name] for name in RECORD_ID_COLUMNS]

FORWARDED_SCHEMA = StructType([*_RECORD_ID_FIELDS, *ORDER_SCHEMA])
STATUS_CHANGE_SCHEMA = StructType(
    [
        *_RECORD_ID_FIELDS,
        ORDER_SCHEMA["order_id"],
        make_field(
            "old_status", StringType(), "Status in the order's previous message"
        ),
        make_field("new_status", StringType(), "Status in this message"),
        make_field(
            "old_since",
            TimestampType(),
            "Arrival of the message that set the old status",
        ),
        make_field("changed_at", TimestampType(), "Arrival of this message"),
    ]
)


def resend_filter(
    topic: Topic, checkpoint: str, output: Table, read: ReadOptions
) -> MicroBatchJob:
    """Append messages to ``output``, dropping consecutive duplicates for each order."""
    state_table = _create_state_table(
        topic, checkpoint, ORDER_COLUMNS, updated=ORDER_COLUMNS[1:]
    )
    output.create_if_absent(FORWARDED_SCHEMA)

    def deduplicate_batch(messages: DataFrame, batch: Batch) -> None:
        with cached(messages), cached(state_table.rows_of(messages)) as previous_state:
            append_compacting(output, drop_resends(messages, previous_state), batch)
            state_table.merge(messages.filter(has_order_id()), ARRIVAL_ORDER, batch)

    return _create_tracker_job(topic, checkpoint, read, deduplicate_batch, state_table)


def status_tracker(
    topic: Topic, checkpoint: str, output: Table, read: ReadOptions
) -> MicroBatchJob:
    """Append an event to ``output`` for every message that changes an order's status."""
    updated = ["order_status", "arrived_at"]
    state_table = _create_state_table(
        topic, checkpoint, ["order_id", *updated], updated
    )
    output.create_if_absent(STATUS_CHANGE_SCHEMA)

    def emit_status_changes(messages: DataFrame, batch: Batch) -> None:
        with (
            cached(messages),
            cached(state_table.rows_of(messages)) as previous_state,
            cached(find_status_starts(messages, previous_state)) as status_starts,
        ):
            append_compacting(output, build_status_changes(status_starts), batch)
            state_table.merge(status_starts.filter("is_new"), ARRIVAL_ORDER, batch)

    return _create_tracker_job(
        topic, checkpoint, read, emit_status_changes, state_table
    )


def category_tracker(
    topic: Topic, checkpoint: str, output: Table, read: ReadOptions
) -> MicroBatchJob:
    """Incrementally update totals per category and current status from each batch's orders."""
    updated = ["order_status"]
    fields = ["order_id", "category", "price", "quantity", *updated]
    state_table = _create_state_table(topic, checkpoint, fields, updated)
    output.create_if_absent(TOTALS_SCHEMA)

    def update_totals(messages: DataFrame, batch: Batch) -> None:
        with (
            cached(
                compute_net_changes(messages, fields, ARRIVAL_ORDER, updated)
            ) as changes,
            cached(state_table.rows_of(changes)) as previous_state,
        ):
            new_state = merge(previous_state, changes, order_by=[], updated=updated)
            output.overwrite(
                apply_order_deltas(output.read(), previous_state, new_state), batch
            )
            state_table.merge(changes, order_by=[], batch=batch)

    return _create_tracker_job(topic, checkpoint, read, update_totals, state_table)


def traffic_monitor(
    topic: Topic, checkpoint: str, output: Table, read: ReadOptions
) -> MicroBatchJob:
    """Aggregate hourly traffic into ``output``. No watermark is set, so late records are kept."""
    traffic_df = hourly_traffic(decode(topic.stream(read, checkpoint), ["order_id"]))
    output.create_if_absent(traffic_df.schema)
    return MicroBatchJob(
        traffic_df, checkpoint, output.overwrite, output_mode="complete"
    )


def _create_state_table(
    topic: Topic, checkpoint: str, columns: Sequence[str], updated: Sequence[str]
) -> OrderTable:
    """Create the per-order state table inside the checkpoint, since they share a lifecycle."""
    table = OrderTable(topic.spark, f"{checkpoint}/orders_seen", updated)
    return table.create_if_absent(
        StructType([_MESSAGE_SCHEMA[name] for name in columns])
    )


def _create_tracker_job(
    topic: Topic,
    checkpoint: str,
    read: ReadOptions,
    handler: Callable[[DataFrame, Batch], None],
    state_table: OrderTable,
) -> MicroBatchJob:
    """Create a job that decodes the fields of ``state_table`` and compacts it in the background."""
    fields = [
        name for name in state_table.snapshot().schema.names if name in ORDER_COLUMNS
    ]
    messages = decode(topic.stream(read, checkpoint), fields).select(
        *ARRIVAL_ORDER, *fields
    )
    return MicroBatchJob(
        messages,
        checkpoint,
        handler,
        housekeeping=lambda: state_table.settle(DELTA_COMPACTION_INTERVAL),
    )
