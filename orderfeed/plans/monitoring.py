"""Plans that monitor the topic and its consumers."""

from pyspark.sql import DataFrame, SparkSession

from orderfeed.operators import monitoring, offsets
from orderfeed.operators.decode import decode
from orderfeed.plans.restore import open_order_topic
from orderfeed.plans.sql import ARRIVAL_ASC, SAVED_OFFSETS_CTES
from orderfeed.sources.extracts import read_extract


def batch_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into batches of 3000 records and return their offset ranges per partition."""
    return offsets.assign_batches(read_extract(spark, data_dir, "order_log"))


BATCH_ASSIGNMENT_SQL = f"""
SELECT batch_no, partition_id, min(msg_offset) AS first_offset,
       max(msg_offset) + 1 AS end_offset, count(*) AS records
FROM (SELECT *, (row_number() OVER (ORDER BY {ARRIVAL_ASC}) - 1) // 3000 AS batch_no FROM order_log)
GROUP BY ALL
"""


def offset_gap_check(
    spark: SparkSession, data_dir: str, fail_if_ahead: bool = False
) -> DataFrame:
    """Find offset gaps and flag those still ahead of the stopped service's committed position."""
    records, progress = _read_log_and_progress(spark, data_dir)
    return offsets.find_offset_gaps(
        records, offsets.get_committed_positions(progress), fail_if_ahead
    )


OFFSET_GAP_CHECK_SQL = f"""
WITH {SAVED_OFFSETS_CTES},
steps AS (
    SELECT partition_id, next_offset, msg_offset - 1 AS last_missing,
           coalesce(lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) + 1,
                    next_offset) AS first_missing
    FROM order_log LEFT JOIN saved USING (partition_id))
SELECT partition_id, first_missing, last_missing, last_missing - first_missing + 1 AS missing,
       coalesce(last_missing >= next_offset, true) AS ahead
FROM steps WHERE first_missing <= last_missing
"""


def batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, bytes and processing time of each batch in the progress log."""
    return monitoring.batch_report(*_read_log_and_progress(spark, data_dir))


BATCH_PROGRESS_SQL = """
WITH assigned AS (
    SELECT min(batch_id) AS batch_id, any_value(octet_length(msg_value)) AS bytes
    FROM order_log r
    JOIN batch_offsets b ON b.partition_id = r.partition_id AND b.end_offset > r.msg_offset
    GROUP BY r.partition_id, r.msg_offset),
contents AS (SELECT batch_id, count(*) AS records, sum(bytes) AS bytes FROM assigned GROUP BY ALL)
SELECT batch_id, min(planned_at) AS planned_at, coalesce(any_value(records), 0) AS records,
       CAST(coalesce(any_value(bytes), 0) AS BIGINT) AS value_bytes,
       CASE WHEN count(committed_at) = count(*) THEN
           CAST(floor((epoch_us(max(committed_at)) - epoch_us(min(planned_at))) / 1000) AS BIGINT)
       END AS processing_ms
FROM batch_offsets LEFT JOIN contents USING (batch_id) GROUP BY batch_id
"""


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly statistics on the latency from topic arrival to batch commit."""
    return monitoring.hourly_latency(*_read_log_and_progress(spark, data_dir))


INGEST_LATENCY_SQL = """
WITH timed AS (
    SELECT arrived_at, (epoch_us(min(committed_at)) - epoch_us(arrived_at)) / 1e6 AS seconds
    FROM order_log r
    LEFT JOIN batch_offsets b ON b.partition_id = r.partition_id AND b.end_offset > r.msg_offset
    GROUP BY r.partition_id, r.msg_offset, arrived_at)
SELECT to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start, count(*) AS records,
       count(*) FILTER (seconds IS NULL) AS waiting, count(*) FILTER (seconds > 20) AS slow,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM timed GROUP BY ALL
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag per consumer group and partition, and whether the committed offset has expired."""
    positions = offsets.get_group_positions(
        read_extract(spark, data_dir, "group_offsets")
    )
    return offsets.compute_consumer_lag(
        read_extract(spark, data_dir, "order_log"), positions
    )


CONSUMER_LAG_SQL = """
WITH positions AS (
    SELECT group_id, partition_id,
           first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS next_offset
    FROM group_offsets GROUP BY ALL)
SELECT group_id, partition_id, next_offset,
       count(*) FILTER (msg_offset >= next_offset) AS unread,
       min(arrived_at) FILTER (msg_offset >= next_offset) AS oldest_unread,
       coalesce(next_offset < min(msg_offset), false) AS expired
FROM positions LEFT JOIN order_log USING (partition_id)
GROUP BY group_id, partition_id, next_offset
"""


def approx_daily_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the topic's distinct orders and buyers per day, for sizing merges."""
    records = open_order_topic(spark, data_dir).records_for_decoding()
    return monitoring.daily_distinct(decode(records, ["order_id", "user_id"]))


def approx_hot_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's hot order ids with their approximate message counts."""
    records = open_order_topic(spark, data_dir).records_for_decoding()
    return monitoring.find_hot_orders(decode(records, ["order_id"]))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the delay from producer to topic."""
    return monitoring.daily_delay_quantiles(read_extract(spark, data_dir, "order_log"))


def _read_log_and_progress(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    records = read_extract(spark, data_dir, "order_log")
    return records, read_extract(spark, data_dir, "batch_offsets")
