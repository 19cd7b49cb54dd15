"""Consume the topic as plain text records, from explicit offsets or as a consumer group."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import StringType, StructType

from orderfeed.functions.messages import message_text
from orderfeed.operators.offsets import (
    get_end_positions,
    max_positions,
    get_group_positions,
    resolve_positions,
)
from orderfeed.schema import RECORD_ID_COLUMNS, RECORD_SCHEMA, make_field
from orderfeed.scratch import materialize
from orderfeed.sources.topic import ReadOptions, Topic
from orderfeed.streaming.job import MicroBatchJob
from orderfeed.tables.commit_log import Batch
from orderfeed.tables.maintenance import append_compacting
from orderfeed.tables.table import Table

BatchHandler = Callable[[DataFrame, Batch], object]

TEXT_RECORD_SCHEMA = StructType(
    [
        *(RECORD_SCHEMA[name] for name in (*RECORD_ID_COLUMNS, "msg_key")),
        make_field("msg_text", StringType(), "The message as text"),
        RECORD_SCHEMA["arrived_at"],
    ]
)


def create_text_consumer(
    topic: Topic, checkpoint: str, handler: BatchHandler, read: ReadOptions
) -> MicroBatchJob:
    """Create a job that passes records to ``handler`` with key and value as unparsed text."""
    records = topic.stream(read, checkpoint).withColumn("msg_text", message_text())
    return MicroBatchJob(records.select(*TEXT_RECORD_SCHEMA.names), checkpoint, handler)


class ConsumerGroup:
    """A consumer group that commits its positions to ``offsets``, a table that groups can share."""

    def __init__(self, group_id: str, offsets: Table):
        self.group_id = group_id
        self._offsets = offsets

    def positions(self) -> DataFrame:
        group_offsets = self._offsets.read().filter(col("group_id") == self.group_id)
        return get_group_positions(group_offsets).drop("group_id")

    def job(
        self,
        topic: Topic,
        checkpoint: str,
        handler: BatchHandler,
        read: ReadOptions = ReadOptions(),
    ) -> MicroBatchJob:
        """Create a job that resumes from committed offsets and commits after handling each batch.

        Partitions with a missing or expired offset start at the latest offset.
        """
        start = materialize(
            resolve_positions(self.positions(), topic.records()), "group-start"
        )

        def handle_and_commit(records: DataFrame, batch: Batch) -> None:
            handler(records, batch)
            end_offsets = get_end_positions(records)
            self.save(
                (
                    max_positions(end_offsets, start)
                    if batch.batch_id == 0
                    else end_offsets
                ),
                batch,
            )

        resume_options = replace(read, starting_offsets=start, group_id=self.group_id)
        return create_text_consumer(
            topic, checkpoint, handle_and_commit, resume_options
        )

    def save(self, positions: DataFrame, batch: Batch | None = None) -> None:
        """Commit ``positions`` for this group. Committing earlier offsets rewinds the group."""
        commit_columns = {
            "group_id": lit(self.group_id),
            "committed_at": current_timestamp(),
        }
        append_compacting(self._offsets, positions.withColumns(commit_columns), batch)
