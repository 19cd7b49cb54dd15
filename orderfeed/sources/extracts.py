"""Read order pipeline extracts from a directory with one ``<name>.parquet`` per extract.

=================== ===========================================================================
``order_log``       records retained in the order topic
``stored_orders``   rows of the order table
``staged_orders``   one decoded batch pending merge
``order_changes``   a backlog of decoded batches pending merge
``order_files``     the publisher's JSON input files, one row per file
``delete_requests`` orders to delete
``batch_offsets``   the service's offset log for the topic
``group_offsets``   offsets committed by consumer groups
``table_snapshots`` the commit history of the order and staging tables of several warehouses
=================== ===========================================================================
"""

from pyspark.sql import DataFrame, SparkSession

from orderfeed.schema import (
    GROUP_OFFSETS_SCHEMA,
    ORDER_SCHEMA,
    PROGRESS_SCHEMA,
    RECORD_SCHEMA,
    TABLE_SCHEMA,
)

_ORDER_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in ORDER_SCHEMA
)

SCHEMAS = {
    "order_log": RECORD_SCHEMA,
    "stored_orders": TABLE_SCHEMA,
    "staged_orders": f"seq_no bigint, {_ORDER_DDL}",
    "order_changes": f"seq_no bigint, batch_id bigint, batch_time timestamp, {_ORDER_DDL}",
    "order_files": "file_id bigint, dropped_at timestamp, file_text string",
    "delete_requests": "order_id string, requested_at timestamp",
    "batch_offsets": PROGRESS_SCHEMA,
    "group_offsets": GROUP_OFFSETS_SCHEMA,
    "table_snapshots": """
        snapshot_id bigint, parent_id bigint, warehouse_name string, stored_table string,
        committed_at timestamp, commit_kind string, added_records bigint, deleted_records bigint,
        total_records bigint, total_files bigint, total_bytes bigint
    """,
}


def extract_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(extract_path(data_dir, name))
