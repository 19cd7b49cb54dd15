"""Plans that commit the backlog batch by batch: redelivery, snapshot reads, concurrent writes, time travel."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from orderfeed.operators.merge import ACTION_COLUMN, merge
from orderfeed.plans.restore import (
    STAGED_BATCH_TIME,
    create_empty_warehouse,
    restore_warehouse,
)
from orderfeed.plans.sql import (
    BATCH_CHANGE_PROJECTION,
    FINAL_TABLE,
    ORDER_COLUMNS_SQL,
    STORED_TARGET_CTE,
)
from orderfeed.session import side_jobs
from orderfeed.sources.extracts import read_extract
from orderfeed.tables.backlog import (
    with_batch_update_time,
    iter_batches,
    merge_batch,
    merge_concurrently,
    snapshot_as_of,
)
from orderfeed.tables.warehouse import SnapshotReader, Warehouse

AS_OF = datetime(2025, 3, 9, tzinfo=UTC)

_MAX_CONCURRENT_COUNTS = 2


def staging_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staging table with each batch in order, so only the last batch remains."""
    staging = create_empty_warehouse(spark).create_staging()
    for _, changes in iter_batches(read_extract(spark, data_dir, "order_changes")):
        staging.overwrite(changes)
    return staging.read()


STAGING_OVERWRITE_SQL = f"""
SELECT {ORDER_COLUMNS_SQL} FROM order_changes WHERE batch_id = (SELECT max(batch_id) FROM order_changes)
"""


def read_after_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per status using one long-lived reader that refreshes after each commit.

    The counts don't block the writer, and snapshot isolation keeps later commits out of them.
    """
    warehouse = restore_warehouse(spark, data_dir)
    reader = SnapshotReader(Warehouse(spark, warehouse.path).orders)
    counts_schema = StructType.fromDDL(
        "batch_id bigint, order_status string, row_count bigint"
    )
    counts_table = warehouse.table("status_counts").create_if_absent(counts_schema)

    def append_status_counts(df: DataFrame, batch_id: int) -> None:
        counts = df.groupBy("order_status").agg(count("*").alias("row_count"))
        counts_table.append(counts.withColumn("batch_id", lit(batch_id)))

    with side_jobs(spark, threads=_MAX_CONCURRENT_COUNTS) as submit:
        for batch, changes in iter_batches(
            read_extract(spark, data_dir, "order_changes")
        ):
            merge_batch(warehouse.orders, batch, changes)
            reader.refresh()
            submit(append_status_counts, reader.rows(), batch.batch_id)
    return counts_table.read()


# `commits`: the batch ids. `table_rows`: all final rows, where `since` is the batch that inserted each.
_ROWS_SINCE_CTE = """
commits AS (SELECT DISTINCT batch_id FROM order_changes),
table_rows AS (
    SELECT NULL AS since, order_id, order_status FROM stored_orders
    UNION ALL
    SELECT batch_id, NULL, order_status FROM order_changes WHERE order_id IS NULL
    UNION ALL
    SELECT min(batch_id), order_id, NULL FROM order_changes ANTI JOIN stored_orders USING (order_id)
    WHERE order_id IS NOT NULL GROUP BY order_id)
"""

READ_AFTER_COMMIT_SQL = f"""
WITH {_ROWS_SINCE_CTE},
last_changes AS (
    SELECT b.batch_id, c.order_id, c.order_status
    FROM commits b JOIN order_changes c ON c.batch_id <= b.batch_id
    QUALIFY row_number() OVER (
        PARTITION BY b.batch_id, c.order_id ORDER BY c.batch_id DESC, c.seq_no DESC) = 1)
SELECT b.batch_id, if(l.order_id IS NULL, r.order_status, l.order_status) AS order_status,
       count(*) AS row_count
FROM commits b JOIN table_rows r ON coalesce(r.since <= b.batch_id, true)
LEFT JOIN last_changes l ON l.batch_id = b.batch_id AND l.order_id = r.order_id
GROUP BY ALL
"""


def table_as_of_batch(
    spark: SparkSession, data_dir: str, moment: datetime = AS_OF
) -> DataFrame:
    """Commit all batches, then read the snapshot of the last batch at or before ``moment``."""
    orders = restore_warehouse(spark, data_dir).orders
    for batch, changes in iter_batches(read_extract(spark, data_dir, "order_changes")):
        merge_batch(orders, batch, changes)
    return orders.read(snapshot_as_of(orders, moment))


TABLE_AS_OF_BATCH_SQL = f"""
WITH {STORED_TARGET_CTE},
changes AS (
    SELECT {BATCH_CHANGE_PROJECTION} FROM order_changes
    WHERE batch_id <= (
        SELECT max(batch_id) FROM order_changes WHERE batch_time <= TIMESTAMPTZ '{AS_OF}')),
{FINAL_TABLE}
"""


def commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the table, merge each batch, apply the deletes, and return row metrics per commit.

    ``updated`` counts each target row once, however many changes in the batch matched it.
    """
    orders = restore_warehouse(spark, data_dir).orders
    for batch, changes in iter_batches(read_extract(spark, data_dir, "order_changes")):
        merge_batch(orders, batch, changes)
    orders.delete_orders(read_extract(spark, data_dir, "delete_requests"))
    commits = orders.accounts().filter("operation != 'create'")
    return commits.select(
        "operation", "batch_id", "inserted", "updated", "deleted", "table_rows"
    )


COMMIT_HISTORY_SQL = f"""
WITH {_ROWS_SINCE_CTE}, sent AS (SELECT DISTINCT batch_id, order_id FROM order_changes),
steps AS (
    SELECT unnest(['append', 'delete']) AS operation, NULL AS batch_id, NULL AS fate
    UNION ALL SELECT 'append', NULL, 'inserted' FROM stored_orders
    UNION ALL
    SELECT 'merge', b.batch_id,
           if(r.since = b.batch_id, 'inserted', if(s.order_id IS NULL, 'kept', 'updated'))
    FROM commits b JOIN table_rows r ON coalesce(r.since <= b.batch_id, true)
    LEFT JOIN sent s ON s.batch_id = b.batch_id AND s.order_id = r.order_id
    UNION ALL
    SELECT 'delete', NULL, if(order_id IN (SELECT order_id FROM delete_requests), 'deleted', 'kept')
    FROM table_rows)
SELECT operation, batch_id, count(*) FILTER (fate = 'inserted') AS inserted,
       count(*) FILTER (fate = 'updated') AS updated, count(*) FILTER (fate = 'deleted') AS deleted,
       count(fate) - deleted AS table_rows
FROM steps GROUP BY operation, batch_id
"""


def concurrent_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the backlog and the staged batch from two concurrent jobs and summarize the commits.

    Regardless of commit order, each batch is committed once with the rows from its own staging
    table, and ``final_rows`` is the same. ``rows_as_logged`` counts the final rows that match, in
    every column, a serial replay of the batches in commit log order. It must equal
    ``final_rows``.
    """
    warehouse = restore_warehouse(spark, data_dir)
    staged_batch_columns = {
        "batch_id": lit(0).cast("bigint"),
        "batch_time": lit(STAGED_BATCH_TIME),
    }
    backlogs = {
        "backlog": read_extract(spark, data_dir, "order_changes"),
        "staged": read_extract(spark, data_dir, "staged_orders").withColumns(
            staged_batch_columns
        ),
    }
    before = warehouse.orders.read()
    merge_concurrently(warehouse, backlogs)
    after = warehouse.orders.read()
    commits = warehouse.orders.history().dropna(subset="writer")

    changes_by_writer = (
        df.withColumn("writer", lit(writer)) for writer, df in backlogs.items()
    )
    changes = with_batch_update_time(reduce(DataFrame.unionByName, changes_by_writer))
    committed = changes.join(
        commits.select("writer", "batch_id", "version"), ["writer", "batch_id"]
    )
    replayed = merge(before, committed, ["version", "seq_no"]).drop(ACTION_COLUMN)
    totals = {
        "final_rows": after.count(),
        "rows_as_logged": after.intersectAll(replayed).count(),
    }
    return (
        commits.groupBy("writer", "batch_id")
        .agg(count("*").alias("commits"), F.sum("source_rows").alias("source_rows"))
        .withColumns(
            {name: lit(total).cast("bigint") for name, total in totals.items()}
        )
    )


CONCURRENT_WRITERS_SQL = """
WITH sent AS (
    SELECT 'backlog' AS writer, batch_id, order_id FROM order_changes
    UNION ALL
    SELECT 'staged', 0, order_id FROM staged_orders),
total AS (
    SELECT (SELECT count(*) FROM stored_orders) + count(DISTINCT order_id)
           + count(*) FILTER (order_id IS NULL)
    FROM sent ANTI JOIN stored_orders USING (order_id))
SELECT writer, batch_id, CAST(1 AS BIGINT) AS commits, count(*) AS source_rows,
       (FROM total) AS final_rows, (FROM total) AS rows_as_logged
FROM sent GROUP BY writer, batch_id
"""
