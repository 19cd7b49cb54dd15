"""Plans that create, load and maintain the order table and query its commit history."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderfeed.functions.rows import or_zero
from orderfeed.operators.snapshots import compute_lineage, compute_merge_metrics
from orderfeed.plans.merges import STAGED_MERGE_CTES
from orderfeed.plans.restore import restore_warehouse, read_staged_changes
from orderfeed.plans.sql import NEWEST_FIRST
from orderfeed.schema import BY_CATEGORY_AND_DAY, ORDER_SCHEMA, TABLE_SCHEMA
from orderfeed.sources.extracts import read_extract
from orderfeed.tables.layout import PartitionFilter
from orderfeed.tables.maintenance import change_layout, repair
from orderfeed.tables.warehouse import describe_table

OLD_CANCELLATIONS = "order_status = 'Cancelled' AND order_date < DATE '2025-03-01'"
READ_FILTERS = {
    "one_day": PartitionFilter(["Garden"], date(2025, 3, 3), date(2025, 3, 3)),
    "one_week": PartitionFilter(first_day=date(2025, 2, 24), last_day=date(2025, 3, 2)),
    "one_category": PartitionFilter(["042"]),
    "empty_category": PartitionFilter([""]),
    "no_category": PartitionFilter([None]),
}

STORED_ORDERS_SQL = "FROM stored_orders"


def table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order and staging tables, retry creation with another layout, and describe them."""
    warehouse = restore_warehouse(spark, data_dir)
    warehouse.create_staging().overwrite(read_extract(spark, data_dir, "staged_orders"))
    orders_table = warehouse.create_orders(BY_CATEGORY_AND_DAY)
    staging_table = warehouse.create_staging(BY_CATEGORY_AND_DAY)
    return describe_table(orders_table).unionByName(describe_table(staging_table))


TABLE_LAYOUT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, {column_no} AS column_no,
           '{field.dataType.simpleString()}' AS data_type, column_name = 'category' AS is_partition,
           $${field.metadata["comment"]}$$ AS column_comment,
           count(*) - count({field.name}) AS null_rows
    FROM {extract}
    """
    for table, extract, schema in [
        ("orders", "stored_orders", TABLE_SCHEMA),
        ("orders_temp", "staged_orders", ORDER_SCHEMA),
    ]
    for column_no, field in enumerate(schema, start=1)
)


def table_load_and_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders into a table partitioned by category and run a full scan."""
    return restore_warehouse(spark, data_dir).orders.read()


def partition_reads(
    spark: SparkSession,
    data_dir: str,
    layout: Sequence[str] = BY_CATEGORY_AND_DAY,
    reads: Mapping[str, PartitionFilter] = READ_FILTERS,
) -> DataFrame:
    """Merge the staged batch, then read the selected categories and days with partition pruning."""
    orders_table = restore_warehouse(spark, data_dir, layout).orders
    orders_table.merge(read_staged_changes(spark, data_dir), ["seq_no"])
    orders_table.settle()
    results = (
        orders_table.select(partition_filter).select(lit(name).alias("read_name"), "*")
        for name, partition_filter in reads.items()
    )
    return reduce(DataFrame.union, results)


PARTITION_READS_SQL = f"""
WITH {STAGED_MERGE_CTES}
SELECT unnest(list_distinct([
           if(category = 'Garden' AND order_date = '2025-03-03', 'one_day', NULL),
           if(order_date BETWEEN '2025-02-24' AND '2025-03-02', 'one_week', NULL),
           if(category = '042', 'one_category', NULL),
           if(category = '', 'empty_category', NULL),
           if(category IS NULL, 'no_category', NULL)])) AS read_name,
       * EXCLUDE (merge_action)
FROM merged
"""


def delete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete all rows for the orders in ``delete_requests`` and return the table."""
    orders_table = restore_warehouse(spark, data_dir).orders
    return orders_table.read(
        orders_table.delete_orders(read_extract(spark, data_dir, "delete_requests"))
    )


DELETE_ORDERS_SQL = "FROM stored_orders ANTI JOIN delete_requests USING (order_id)"


def delete_by_condition(
    spark: SparkSession, data_dir: str, condition: str = OLD_CANCELLATIONS
) -> DataFrame:
    """Delete rows where the SQL ``condition`` is true (not false or null) and return the table."""
    orders_table = restore_warehouse(spark, data_dir).orders
    return orders_table.read(orders_table.delete_where(condition))


DELETE_BY_CONDITION_SQL = f"FROM stored_orders WHERE ({OLD_CANCELLATIONS}) IS NOT TRUE"


def table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the table and return one row per order with its count of removed duplicates."""
    warehouse = restore_warehouse(spark, data_dir)
    removed_table = warehouse.table("removed_rows")
    repaired_df = warehouse.orders.read(repair(warehouse.orders, removed_table))
    duplicate_counts = removed_table.read().groupBy("order_id").count()
    return repaired_df.join(duplicate_counts, "order_id", "left").select(
        *repaired_df.columns, or_zero("count").alias("removed_copies")
    )


TABLE_REPAIR_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY order_id) - 1 AS removed_copies
FROM stored_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {NEWEST_FIRST}) = 1
"""


def layout_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the table from category partitions to category and day partitions and return it."""
    orders_table = restore_warehouse(spark, data_dir).orders
    return orders_table.read(change_layout(orders_table, BY_CATEGORY_AND_DAY))


def snapshot_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows inserted, updated and copied unchanged by each merge in the commit history."""
    return compute_merge_metrics(read_extract(spark, data_dir, "table_snapshots"))


SNAPSHOT_ACCOUNTING_SQL = """
WITH commits AS (
    SELECT DISTINCT *, coalesce(added_records, 0) AS added, coalesce(deleted_records, 0) AS deleted
    FROM table_snapshots),
stagings AS (
    SELECT warehouse_name, committed_at, arg_max(added, snapshot_id) AS source_rows
    FROM commits WHERE stored_table = 'orders_temp' GROUP BY ALL)
SELECT snapshot_id, warehouse_name, source_rows, added - deleted AS inserted,
       source_rows - inserted AS updated, deleted - updated AS carried
FROM commits ASOF LEFT JOIN stagings USING (warehouse_name, committed_at)
WHERE stored_table = 'orders' AND commit_kind = 'overwrite'
"""


def snapshot_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's root, generation and whether it is in a table's current lineage."""
    return compute_lineage(read_extract(spark, data_dir, "table_snapshots"))
