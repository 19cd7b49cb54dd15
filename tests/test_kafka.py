"""Tests for Spark Kafka connector options and record conversion. No broker is required."""

import json
from orderfeed.schema import ARRIVAL_ORDER
from orderfeed.sources.kafka import KafkaTopic, from_kafka
from orderfeed.sources.topic import ReadOptions
from orderfeed.streaming.job import MicroBatchJob
from tests.build import make_df, at_minute, order, positions
from tests.compare import rows_of

SOURCE_SCHEMA = """
    key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,
    timestampType int, headers array<struct<key: string, value: binary>>
"""


def test_default_options(spark):
    topic = KafkaTopic(spark, "broker:9092", "orders")
    assert topic.stream_options(ReadOptions()) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "orders",
        "includeHeaders": "true",
        "startingOffsets": "latest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "3000",
        "kafka.max.poll.records": "3000",
        "kafka.session.timeout.ms": "30000",
        "kafka.request.timeout.ms": "40000",
    }
    assert topic.send_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "orders",
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }


def test_partitions_without_explicit_offset_start_from_earliest(spark):
    topic = KafkaTopic(
        spark, "broker:9092", "orders", {"max.poll.records": "7"}, partitions=3
    )
    options = topic.stream_options(
        ReadOptions(positions(spark, {1: 2**33}), None, False)
    )
    assert json.loads(options["startingOffsets"]) == {
        "orders": {"0": -2, "1": 2**33, "2": -2}
    }
    assert (options["failOnDataLoss"], options["kafka.max.poll.records"]) == (
        "false",
        "7",
    )
    assert "maxOffsetsPerTrigger" not in options


def test_stream_options_include_consumer_group_id(spark):
    options = KafkaTopic(spark, "broker:9092").stream_options(
        ReadOptions(group_id="billing")
    )
    assert options["kafka.group.id"] == "billing"


def test_producer_timestamps_do_not_affect_arrival_order(spark, tmp_path, checkpoint):
    out_of_order_records = [
        {"partition": 0, "offset": n, "timestamp": at_minute(-n), "timestampType": 0}
        for n in range(3)
    ]
    make_df(spark, out_of_order_records, SOURCE_SCHEMA).write.parquet(
        str(tmp_path / "source")
    )
    source_df = spark.readStream.schema(SOURCE_SCHEMA).parquet(str(tmp_path / "source"))
    received = []

    def collect_batch(batch_df, _batch):
        received.extend(
            rows_of(batch_df.orderBy(*ARRIVAL_ORDER).select("msg_offset", "sent_at"))
        )

    MicroBatchJob(from_kafka(source_df), checkpoint, collect_batch).catch_up()
    assert received == [{"msg_offset": n, "sent_at": at_minute(-n)} for n in range(3)]
