"""Plans for consumers of the order topic other than the order service.

``batch_records`` limits the micro-batch size and never affects the result.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from orderfeed.operators.offsets import get_positions_at
from orderfeed.plans.restore import (
    build_catch_up_options,
    create_empty_warehouse,
    new_checkpoint_path,
    open_order_topic,
)
from orderfeed.plans.sql import (
    ARRIVAL_ASC,
    STREAM_CHANGE_PROJECTION,
    DECODED_MESSAGES_CTES,
    EMPTY_TARGET_CTE,
    MERGED_ROWS_CTES,
    ORDER_COLUMNS_SQL,
)
from orderfeed.schema import GROUP_OFFSETS_SCHEMA
from orderfeed.sources.extracts import read_extract
from orderfeed.streaming import trackers
from orderfeed.streaming.consumer import (
    TEXT_RECORD_SCHEMA,
    ConsumerGroup,
    create_text_consumer,
)

GROUP_ID = "dispatch"
REPLAY_FROM = datetime(2025, 3, 5, tzinfo=UTC)

_TEXT_RECORD_PROJECTION = (
    "partition_id, msg_offset, msg_key, decode(msg_value) AS msg_text, arrived_at"
)


def consume_as_group(
    spark: SparkSession,
    data_dir: str,
    batch_records: int | None = None,
    group_id: str = GROUP_ID,
) -> DataFrame:
    """Return the records a consumer group receives when resuming from its committed offsets."""
    warehouse = create_empty_warehouse(spark)
    offsets_table = warehouse.table("group_offsets").create_if_absent(
        GROUP_OFFSETS_SCHEMA
    )
    offsets_table.append(read_extract(spark, data_dir, "group_offsets"))
    output_table = warehouse.table("delivered").create_if_absent(TEXT_RECORD_SCHEMA)
    topic = open_order_topic(spark, data_dir)
    read_options = build_catch_up_options(batch_records=batch_records)
    group = ConsumerGroup(group_id, offsets_table)
    group.job(
        topic, new_checkpoint_path(spark), output_table.append, read_options
    ).catch_up()
    return output_table.read()


CONSUME_AS_GROUP_SQL = f"""
WITH positions AS (
    SELECT partition_id,
           first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS next_offset
    FROM group_offsets WHERE group_id = '{GROUP_ID}' GROUP BY partition_id)
SELECT {_TEXT_RECORD_PROJECTION} FROM order_log JOIN positions USING (partition_id)
QUALIFY next_offset BETWEEN min(msg_offset) OVER (PARTITION BY partition_id) AND msg_offset
"""


def replay_from_offsets(
    spark: SparkSession,
    data_dir: str,
    batch_records: int | None = None,
    moment: datetime = REPLAY_FROM,
) -> DataFrame:
    """Replay the topic from the service's committed offsets as of ``moment``."""
    start_positions = get_positions_at(
        read_extract(spark, data_dir, "batch_offsets"), moment
    )
    output_table = (
        create_empty_warehouse(spark)
        .table("delivered")
        .create_if_absent(TEXT_RECORD_SCHEMA)
    )
    topic = open_order_topic(spark, data_dir)
    read_options = build_catch_up_options(start_positions, batch_records)
    create_text_consumer(
        topic, new_checkpoint_path(spark), output_table.append, read_options
    ).catch_up()
    return output_table.read()


REPLAY_FROM_OFFSETS_SQL = f"""
WITH positions AS (
    SELECT partition_id, max(end_offset) AS next_offset
    FROM batch_offsets WHERE committed_at <= TIMESTAMPTZ '{REPLAY_FROM}' GROUP BY partition_id)
SELECT {_TEXT_RECORD_PROJECTION} FROM order_log LEFT JOIN positions USING (partition_id)
WHERE coalesce(msg_offset >= next_offset, true)
"""


def stream_drop_resends(
    spark: SparkSession, data_dir: str, batch_records: int | None = None
) -> DataFrame:
    """Decode the topic and drop consecutive duplicate messages for each order."""
    return _run_tracker(trackers.resend_filter, spark, data_dir, batch_records)


STREAM_DROP_RESENDS_SQL = f"""
WITH {DECODED_MESSAGES_CTES}
SELECT partition_id, msg_offset, {ORDER_COLUMNS_SQL} FROM messages
QUALIFY order_id IS NULL OR row({ORDER_COLUMNS_SQL}) IS DISTINCT FROM
    lag(row({ORDER_COLUMNS_SQL})) OVER (PARTITION BY order_id ORDER BY {ARRIVAL_ASC})
"""


def stream_status_changes(
    spark: SparkSession, data_dir: str, batch_records: int | None = None
) -> DataFrame:
    """Return one event per status transition, with the previous status's start and end times."""
    return _run_tracker(trackers.status_tracker, spark, data_dir, batch_records)


STREAM_STATUS_CHANGES_SQL = f"""
WITH {DECODED_MESSAGES_CTES},
starts AS (
    FROM messages WHERE order_id IS NOT NULL
    WINDOW course AS (PARTITION BY order_id ORDER BY {ARRIVAL_ASC})
    QUALIFY row_number() OVER course = 1
         OR order_status IS DISTINCT FROM lag(order_status) OVER course)
SELECT partition_id, msg_offset, order_id, lag(order_status) OVER runs AS old_status,
       order_status AS new_status, lag(arrived_at) OVER runs AS old_since, arrived_at AS changed_at
FROM starts WINDOW runs AS (PARTITION BY order_id ORDER BY {ARRIVAL_ASC})
QUALIFY row_number() OVER runs > 1
"""


def stream_category_summary(
    spark: SparkSession, data_dir: str, batch_records: int | None = None
) -> DataFrame:
    """Incrementally aggregate order count, units and revenue by category and current status."""
    return _run_tracker(trackers.category_tracker, spark, data_dir, batch_records).drop(
        "parts"
    )


STREAM_CATEGORY_SUMMARY_SQL = f"""
WITH {DECODED_MESSAGES_CTES}, {EMPTY_TARGET_CTE},
changes AS (SELECT {STREAM_CHANGE_PROJECTION} FROM messages WHERE order_id IS NOT NULL),
{MERGED_ROWS_CTES}
SELECT category, order_status, count(*) AS order_count,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       coalesce(sum(price * quantity), 0) AS revenue
FROM merged GROUP BY ALL
"""


def stream_hourly_traffic(
    spark: SparkSession, data_dir: str, batch_records: int | None = None
) -> DataFrame:
    """Count all messages, messages without an order id and late messages per event-time hour."""
    return _run_tracker(trackers.traffic_monitor, spark, data_dir, batch_records)


STREAM_HOURLY_TRAFFIC_SQL = f"""
WITH {DECODED_MESSAGES_CTES}
SELECT to_timestamp(floor(epoch(coalesce(sent_at, arrived_at)) / 3600) * 3600) AS hour_start,
       count(*) AS messages, count(*) FILTER (order_id IS NULL) AS without_id,
       count(*) FILTER (epoch_us(arrived_at) - epoch_us(sent_at) > 3600e6) AS late
FROM messages GROUP BY ALL
"""


def _run_tracker(
    tracker: trackers.Tracker,
    spark: SparkSession,
    data_dir: str,
    batch_records: int | None,
) -> DataFrame:
    output_table = create_empty_warehouse(spark).table(tracker.__name__)
    read_options = build_catch_up_options(batch_records=batch_records)
    tracker(
        open_order_topic(spark, data_dir),
        new_checkpoint_path(spark),
        output_table,
        read_options,
    ).catch_up()
    return output_table.read()
