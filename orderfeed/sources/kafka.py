"""Kafka topic source and sink. Requires Spark's ``spark-sql-kafka-0-10`` package."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    current_timestamp,
    element_at,
    lit,
    map_entries,
    map_from_arrays,
    transform,
    when,
    xxhash64,
)

from orderfeed.sources.topic import ReadOptions

# The topic that producers publish order events to.
DEFAULT_TOPIC = "ODS_ORDER_LOG"

# Client settings: batch-sized polls, generous timeouts, and retries without loss or duplicates.
CONSUMER_SETTINGS = {
    "max.poll.records": "3000",
    "session.timeout.ms": "30000",
    "request.timeout.ms": "40000",
}
PRODUCER_SETTINGS = {"acks": "all", "enable.idempotence": "true"}

# Kafka's codes for a partition's earliest offset and for a producer-assigned timestamp.
_EARLIEST_OFFSET = -2
_TIMESTAMP_TYPE_CREATE_TIME = 0


class KafkaTopic:
    """Reads and writes the Kafka topic ``name`` on the brokers ``servers``.

    ``settings`` are passed to the Kafka clients, for example for authentication. Explicit starting
    offsets must cover every partition, so set ``partitions`` if they may omit the highest ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str = DEFAULT_TOPIC,
        settings: Mapping[str, str] | None = None,
        partitions: int = 1,
    ):
        self.spark = spark
        self.name = name
        self._settings = {"bootstrap.servers": servers, **(settings or {})}
        self._partitions = partitions

    def records(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self._read_options()).load()
        )

    def stream(
        self, options: ReadOptions, checkpoint: str, reached: DataFrame | None = None
    ) -> DataFrame:
        """Stream the topic. Spark's connector saves the starting offsets and detects data loss."""
        reader = self.spark.readStream.format("kafka").options(
            **self.stream_options(options)
        )
        return from_kafka(reader.load())

    def send(
        self,
        messages: DataFrame,
        order_by: Sequence[str] = (),
        send_id: str | None = None,
    ) -> None:
        """Publish ``messages`` at least once: retrying a task or ``send_id`` sends duplicates."""
        if order_by:
            # Kafka preserves per-key ordering only if one producer sends all of a key's messages.
            partition_key = coalesce("msg_key", xxhash64(*order_by).cast("string"))
            messages = messages.repartition(partition_key).sortWithinPartitions(
                *order_by
            )
        to_kafka(messages).write.save(
            format="kafka", mode="append", **self.send_options()
        )

    def stream_options(self, options: ReadOptions) -> dict[str, str]:
        limit = options.max_records_per_batch
        return {
            **self._read_options(),
            "startingOffsets": self._starting_offsets(options),
            "failOnDataLoss": str(options.fail_on_data_loss).lower(),
            **({} if limit is None else {"maxOffsetsPerTrigger": str(limit)}),
            **(
                {} if options.group_id is None else {"kafka.group.id": options.group_id}
            ),
        }

    def send_options(self) -> dict[str, str]:
        return {"topic": self.name, **self._client_options(PRODUCER_SETTINGS)}

    def _read_options(self) -> dict[str, str]:
        client_options = self._client_options(CONSUMER_SETTINGS)
        return {"subscribe": self.name, "includeHeaders": "true", **client_options}

    def _client_options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {
            f"kafka.{key}": value
            for key, value in {**defaults, **self._settings}.items()
        }

    def _starting_offsets(self, options: ReadOptions) -> str:
        if options.given_positions is None:
            return options.starting_offsets
        offsets = dict(
            options.given_positions.select("partition_id", "next_offset").collect()
        )
        partitions = range(max(self._partitions, max(offsets, default=0) + 1))
        return json.dumps(
            {self.name: {p: offsets.get(p, _EARLIEST_OFFSET) for p in partitions}}
        )


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the record schema.

    A Kafka record has one timestamp, set by the broker or the producer. Producer timestamps must
    not determine merge order, so in a stream such records use the micro-batch start time as
    ``arrived_at`` and are ordered by offset. Spark reuses that time when it replays a batch.
    """
    is_create_time = col("timestampType") == _TIMESTAMP_TYPE_CREATE_TIME
    batch_start = when(is_create_time & lit(df.isStreaming), current_timestamp())
    header_keys = array_distinct("headers.key")

    def get_last_value(key: Column) -> Column:
        values = F.filter("headers", lambda header: header["key"] == key)["value"]
        return element_at(values, -1).cast("string")

    return df.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("key").cast("string").alias("msg_key"),
        col("value").alias("msg_value"),
        when(is_create_time, col("timestamp")).alias("sent_at"),
        coalesce(batch_start, "timestamp").alias("arrived_at"),
        map_from_arrays(header_keys, transform(header_keys, get_last_value)).alias(
            "headers"
        ),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert encoded messages to the schema of Spark's Kafka sink."""
    return messages.select(
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        map_entries("headers")
        .cast("array<struct<key:string,value:binary>>")
        .alias("headers"),
    )
