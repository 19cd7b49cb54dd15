"""End-to-end plans for the order service, covering startup, restarts and the publisher.

``batch_records`` limits the micro-batch size and never affects the result.
"""

import uuid
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderfeed.operators.offsets import get_committed_positions
from orderfeed.plans.restore import (
    build_catch_up_options,
    create_empty_topic,
    create_empty_warehouse,
    new_checkpoint_path,
    open_order_topic,
    restore_inbox,
    restore_warehouse,
)
from orderfeed.plans.sql import (
    STREAM_CHANGE_PROJECTION,
    DECODED_MESSAGES_CTES,
    EMPTY_TARGET_CTE,
    FILE_ORDERS_CTES,
    FINAL_TABLE,
    SAVED_OFFSETS_CTES,
    STORED_TARGET_CTE,
    TYPED_DATES,
)
from orderfeed.scratch import scratch_path
from orderfeed.sources.extracts import read_extract
from orderfeed.sources.topic import EARLIEST, LATEST, Topic
from orderfeed.streaming.drills import run_acceptance_test, crash_before_checkpoint
from orderfeed.streaming.publisher import folder_watcher, load_orders, send_and_watch
from orderfeed.streaming.service import (
    DAILY_SERVICE_OPTIONS,
    OrderService,
    ServiceOptions,
)
from orderfeed.tables.catalog_table import CatalogTable

FIRST_START = datetime(2025, 3, 10, tzinfo=UTC)
DELETE_TIME = datetime(2025, 3, 10, tzinfo=UTC)


def order_upsert_service(
    spark: SparkSession, data_dir: str, batch_records: int | None = None
) -> DataFrame:
    """Upsert the entire topic into the existing order table and return the table."""
    service = OrderService(restore_warehouse(spark, data_dir))
    return _catch_up_and_read_orders(
        service, open_order_topic(spark, data_dir), EARLIEST, batch_records
    )


ORDER_UPSERT_SERVICE_SQL = f"""
WITH {DECODED_MESSAGES_CTES}, {STORED_TARGET_CTE}, changes AS (SELECT {STREAM_CHANGE_PROJECTION} FROM messages),
{FINAL_TABLE}
"""


def order_upsert_daily_layout(
    spark: SparkSession, data_dir: str, batch_records: int | None = None
) -> DataFrame:
    """Upsert into an empty table partitioned by category and day, on a three-second trigger."""
    service = OrderService(create_empty_warehouse(spark), DAILY_SERVICE_OPTIONS)
    return _catch_up_and_read_orders(
        service, open_order_topic(spark, data_dir), EARLIEST, batch_records
    )


ORDER_UPSERT_DAILY_LAYOUT_SQL = f"""
WITH {DECODED_MESSAGES_CTES}, {EMPTY_TARGET_CTE}, changes AS (SELECT {STREAM_CHANGE_PROJECTION} FROM messages),
{FINAL_TABLE}
"""


def stream_upsert_quarantine(
    spark: SparkSession, data_dir: str, batch_records: int | None = None
) -> DataFrame:
    """Upsert into an empty table, quarantining messages without an order id."""
    service = OrderService(
        create_empty_warehouse(spark), ServiceOptions(quarantine=True)
    )
    return _catch_up_and_read_orders(
        service, open_order_topic(spark, data_dir), EARLIEST, batch_records
    )


STREAM_UPSERT_QUARANTINE_SQL = f"""
WITH {DECODED_MESSAGES_CTES}, {EMPTY_TARGET_CTE},
changes AS (SELECT {STREAM_CHANGE_PROJECTION} FROM messages WHERE order_id IS NOT NULL),
{FINAL_TABLE}
"""


def order_upsert_from_latest(
    spark: SparkSession,
    data_dir: str,
    batch_records: int | None = None,
    first_start: datetime = FIRST_START,
) -> DataFrame:
    """Start the service at the latest offsets as of ``first_start`` and merge later records."""
    service = OrderService(restore_warehouse(spark, data_dir))
    topic = open_order_topic(spark, data_dir, now=first_start)
    return _catch_up_and_read_orders(service, topic, LATEST, batch_records)


ORDER_UPSERT_FROM_LATEST_SQL = f"""
WITH {DECODED_MESSAGES_CTES}, {STORED_TARGET_CTE},
skipped AS (
    SELECT partition_id, max(msg_offset) AS last_skipped
    FROM order_log WHERE arrived_at < TIMESTAMPTZ '{FIRST_START}' GROUP BY partition_id),
changes AS (
    SELECT {STREAM_CHANGE_PROJECTION} FROM messages LEFT JOIN skipped USING (partition_id)
    WHERE coalesce(msg_offset > last_skipped, true)),
{FINAL_TABLE}
"""


def order_upsert_restart(
    spark: SparkSession, data_dir: str, batch_records: int | None = None
) -> DataFrame:
    """Crash the service between a commit and its checkpoint, then restart it twice.

    A batch never covers the entire topic here, so unread records remain at the time of the crash.
    """
    warehouse = restore_warehouse(spark, data_dir)
    topic = open_order_topic(spark, data_dir)
    read_options = build_catch_up_options(
        EARLIEST, batch_records or max(topic.records().count() * 3 // 4, 1)
    )
    checkpoint = new_checkpoint_path(spark)
    crash_before_checkpoint(
        OrderService(warehouse).job(topic, checkpoint, read_options), batch_id=0
    )
    for _ in range(2):
        OrderService(warehouse).job(topic, checkpoint, read_options).catch_up()
    return warehouse.orders.read(warehouse.orders.settle())


def order_upsert_resume(
    spark: SparkSession, data_dir: str, batch_records: int | None = None
) -> DataFrame:
    """Resume from a stopped service's offsets, reprocess its uncommitted batch and catch up."""
    service = OrderService(restore_warehouse(spark, data_dir))
    start_positions = get_committed_positions(
        read_extract(spark, data_dir, "batch_offsets")
    )
    return _catch_up_and_read_orders(
        service, open_order_topic(spark, data_dir), start_positions, batch_records
    )


ORDER_UPSERT_RESUME_SQL = f"""
WITH {DECODED_MESSAGES_CTES}, {STORED_TARGET_CTE}, {SAVED_OFFSETS_CTES},
changes AS (
    SELECT {STREAM_CHANGE_PROJECTION} FROM messages LEFT JOIN saved USING (partition_id)
    WHERE coalesce(msg_offset >= next_offset, true)),
{FINAL_TABLE}
"""


def catalog_table_jobs(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    delete_at: datetime = DELETE_TIME,
) -> DataFrame:
    """Run the service, a delete and a query against one catalog table, resolved only by name.

    Delete requests are applied after the records before ``delete_at`` are merged. The service
    then resumes, so a deleted order that is sent again is inserted as a new order.
    """
    name = name or f"orders_{uuid.uuid4().hex}"
    table = CatalogTable(
        spark, name, location=scratch_path(spark, "catalog")
    ).create_if_absent()
    table.append(read_extract(spark, data_dir, "stored_orders"))

    records = open_order_topic(spark, data_dir).records_for_decoding()
    topic = create_empty_topic(spark)
    service = OrderService(
        create_empty_warehouse(spark), catalog_table=CatalogTable(spark, name)
    )
    job = service.job(topic, new_checkpoint_path(spark), build_catch_up_options())
    topic.load(records.filter(col("arrived_at") < delete_at))
    job.catch_up()
    CatalogTable(spark, name).delete_orders(
        read_extract(spark, data_dir, "delete_requests")
    )
    topic.load(records.filter(col("arrived_at") >= delete_at))
    job.catch_up()
    return CatalogTable(spark, name).read()


CATALOG_TABLE_JOBS_SQL = f"""
WITH {DECODED_MESSAGES_CTES},
target AS (FROM stored_orders ANTI JOIN delete_requests USING (order_id)),
changes AS (
    SELECT {STREAM_CHANGE_PROJECTION} FROM messages m ANTI JOIN delete_requests d
    ON m.order_id = d.order_id AND arrived_at < TIMESTAMPTZ '{DELETE_TIME}'),
{FINAL_TABLE}
"""


def files_to_table(
    spark: SparkSession, data_dir: str, files_per_send: int | None = None
) -> DataFrame:
    """Watch a directory of order files, publish their orders, and merge the messages."""
    warehouse = restore_warehouse(spark, data_dir)
    topic = create_empty_topic(spark)
    inbox_dir = restore_inbox(spark, data_dir)
    rejected_table = warehouse.table("rejected_files")
    folder_watcher(
        inbox_dir, topic, new_checkpoint_path(spark), rejected_table, files_per_send
    ).catch_up()
    return _catch_up_and_read_orders(OrderService(warehouse), topic, EARLIEST)


FILES_TO_TABLE_SQL = f"""
WITH {FILE_ORDERS_CTES}, {STORED_TARGET_CTE},
changes AS (
    SELECT * REPLACE ({TYPED_DATES}), dropped_at AS updated_time,
           row_number() OVER (ORDER BY dropped_at, file_id, item_no) AS step
    FROM file_orders),
{FINAL_TABLE}
"""


def publish_and_watch_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to the running service and return the 20 latest rows after each ``round_no``."""
    warehouse = restore_warehouse(spark, data_dir)
    topic = create_empty_topic(spark)
    orders = load_orders(
        spark, restore_inbox(spark, data_dir), warehouse.table("rejected_files")
    )
    job = OrderService(warehouse).job(
        topic, new_checkpoint_path(spark), build_catch_up_options(LATEST)
    )
    with job.running() as query:
        round_results = list(
            send_and_watch(orders, topic, warehouse.orders, query.processAllAvailable)
        )
    return reduce(DataFrame.unionByName, round_results)


def acceptance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the staged orders from the table, send them through the service, and validate it."""
    service = OrderService(restore_warehouse(spark, data_dir))
    topic = create_empty_topic(spark)
    job = service.job(topic, new_checkpoint_path(spark), build_catch_up_options())
    staged_df = read_extract(spark, data_dir, "staged_orders")
    return run_acceptance_test(staged_df, topic, service.orders, wait=job.catch_up)


ACCEPTANCE_CHECKS_SQL = """
SELECT unnest(['stored', 'stored_once', 'status_follows', 'newest', 'fields_intact']) AS check_name,
       count(DISTINCT order_id) AS checked, CAST(0 AS BIGINT) AS failed,
       checked + count(*) FILTER (order_id IS NULL) + (
           SELECT count(*) FROM stored_orders ANTI JOIN staged_orders USING (order_id)
       ) AS table_rows
FROM staged_orders
"""


def _catch_up_and_read_orders(
    service: OrderService,
    topic: Topic,
    start: str | DataFrame,
    batch_records: int | None = None,
) -> DataFrame:
    read_options = build_catch_up_options(start, batch_records)
    service.job(topic, new_checkpoint_path(topic.spark), read_options).catch_up()
    service.settle()
    return service.orders.read()
