"""Plans that merge a staged batch or a full backlog in one job and audit the result."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from orderfeed.operators import merge_audit
from orderfeed.operators.history import build_status_versions
from orderfeed.operators.merge import (
    ACTION_COLUMN,
    DuplicatePolicy,
    MergeCardinalityError,
    find_cardinality_conflicts,
    merge,
    merge_keeping_duplicates,
    merge_with_deletes,
)
from orderfeed.plans.restore import (
    STAGED_BATCH_TIME,
    create_empty_warehouse,
    restore_warehouse,
    read_staged_changes,
)
from orderfeed.plans.sql import (
    BATCH_CHANGE_PROJECTION,
    FINAL_TABLE,
    MERGED_ROWS_CTES,
    INSERT_ONLY_COLUMNS_SQL,
    STORED_TARGET_CTE,
)
from orderfeed.schema import (
    BACKLOG_ORDER,
    BY_CATEGORY,
    INSERT_ONLY_COLUMNS,
    TABLE_SCHEMA,
    make_field,
)
from orderfeed.sources.extracts import read_extract
from orderfeed.tables.backlog import with_batch_update_time

_MERGE_AUDIT_SCHEMA = StructType(
    [
        *TABLE_SCHEMA,
        make_field(
            ACTION_COLUMN, StringType(), "What the merge did: inserted, updated or kept"
        ),
    ]
)

STAGED_MERGE_CTES = f"""
{STORED_TARGET_CTE},
changes AS (
    SELECT *, TIMESTAMPTZ '{STAGED_BATCH_TIME}' AS updated_time, seq_no AS step FROM staged_orders),
{MERGED_ROWS_CTES}
"""


def upsert_merge(
    spark: SparkSession, data_dir: str, batch_time: datetime = STAGED_BATCH_TIME
) -> DataFrame:
    """Upsert the staged batch, write the new table, and return each row with its merge action."""
    stored = read_extract(spark, data_dir, "stored_orders")
    merged = merge(stored, read_staged_changes(spark, data_dir, batch_time), ["seq_no"])
    orders = create_empty_warehouse(spark).orders.create_if_absent(
        _MERGE_AUDIT_SCHEMA, BY_CATEGORY
    )
    return orders.read(orders.overwrite(merged))


UPSERT_MERGE_SQL = f"WITH {STAGED_MERGE_CTES} FROM merged"


def merge_cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict merge of the staged batch and return any ids with cardinality violations."""
    orders = restore_warehouse(spark, data_dir).orders
    changes = read_staged_changes(spark, data_dir)
    before = orders.read()
    try:
        orders.merge(changes, ["seq_no"], duplicates=DuplicatePolicy.STRICT)
    except MergeCardinalityError as error:
        return error.conflicts
    return find_cardinality_conflicts(before, changes, "seq_no")


MERGE_CARDINALITY_CHECK_SQL = """
SELECT order_id, staged_rows, count(*) AS stored_rows, first_seq_no, last_seq_no
FROM stored_orders JOIN (
    SELECT order_id, count(*) AS staged_rows,
           min(seq_no) AS first_seq_no, max(seq_no) AS last_seq_no
    FROM staged_orders GROUP BY order_id HAVING count(*) > 1) USING (order_id)
GROUP BY ALL
"""


def merge_keep_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the backlog, inserting one row per duplicate when a new id repeats within a batch."""
    stored, changes = _read_stored_and_backlog(spark, data_dir)
    merged = merge_keeping_duplicates(
        stored, changes, BACKLOG_ORDER, batch_column="batch_id"
    )
    return merged.select(*stored.columns)


MERGE_KEEP_DUPLICATES_SQL = f"""
WITH backlog AS (
    SELECT {BATCH_CHANGE_PROJECTION},
           batch_id = min(batch_id) OVER (PARTITION BY order_id) AND NOT EXISTS (
               FROM stored_orders s WHERE s.order_id = c.order_id) AS inserts
    FROM order_changes c),
target AS (
    FROM stored_orders
    UNION ALL BY NAME
    SELECT * EXCLUDE (seq_no, batch_id, batch_time, step, inserts) FROM backlog WHERE inserts),
changes AS (FROM backlog WHERE NOT inserts),
{FINAL_TABLE}
"""


def merge_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows whose status or delivery date the staged batch would change."""
    stored = read_extract(spark, data_dir, "stored_orders")
    return merge_audit.compute_change_set(
        stored, read_staged_changes(spark, data_dir), ["seq_no"]
    )


MERGE_CHANGE_SET_SQL = f"""
WITH {STAGED_MERGE_CTES}
SELECT order_id, t.category, t.order_status AS old_status, l.order_status AS new_status,
       t.delivery_date AS old_delivery_date, l.delivery_date AS new_delivery_date
FROM target t JOIN lasts l USING (order_id)
WHERE t.order_status IS DISTINCT FROM l.order_status
   OR t.delivery_date IS DISTINCT FROM l.delivery_date
"""


def merge_ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backlog corrections that the merge ignores because they target insert-only columns."""
    return merge_audit.find_ignored_corrections(
        *_read_stored_and_backlog(spark, data_dir)
    )


MERGE_IGNORED_CHANGES_SQL = f"""
WITH kept AS (
    SELECT order_id, {INSERT_ONLY_COLUMNS_SQL} FROM stored_orders
    UNION ALL
    SELECT order_id, {INSERT_ONLY_COLUMNS_SQL} FROM order_changes ANTI JOIN stored_orders USING (order_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id, seq_no) = 1)
""" + " UNION ALL ".join(
    f"""
    SELECT seq_no, '{name}' AS column_name, batch_id, order_id FROM order_changes c
    WHERE order_id IS NOT NULL AND NOT EXISTS (
        FROM kept k WHERE k.order_id = c.order_id AND k.{name} IS NOT DISTINCT FROM c.{name})
    """ for name in INSERT_ONLY_COLUMNS
)


def merge_touched_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by merge action in each (category, day) partition affected by the staged batch."""
    stored = read_extract(spark, data_dir, "stored_orders")
    merged = merge(stored, read_staged_changes(spark, data_dir), ["seq_no"])
    return merge_audit.summarize_affected_partitions(merged)


MERGE_TOUCHED_PARTITIONS_SQL = f"""
WITH {STAGED_MERGE_CTES}
SELECT category, order_date,
       count(*) FILTER (merge_action = 'inserted') AS inserted,
       count(*) FILTER (merge_action = 'updated') AS updated,
       count(*) FILTER (merge_action = 'kept') AS unchanged
FROM merged GROUP BY ALL HAVING inserted + updated > 0
"""


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source, insert and update counts and the resulting table size per backlog batch."""
    return merge_audit.compute_batch_metrics(*_read_stored_and_backlog(spark, data_dir))


MERGE_METRICS_SQL = """
WITH classified AS (
    SELECT batch_id, order_id,
           order_id IS NULL OR (
               row_number() OVER (PARTITION BY order_id ORDER BY batch_id, seq_no) = 1
               AND NOT EXISTS (FROM stored_orders s WHERE s.order_id = c.order_id)) AS inserts
    FROM order_changes c)
SELECT batch_id, count(*) AS source_rows, count(*) FILTER (inserts) AS inserted,
       count(*) FILTER (NOT inserts) AS updated, count(*) FILTER (order_id IS NULL) AS null_ids,
       CAST((SELECT count(*) FROM stored_orders) + sum(inserted) OVER (ORDER BY batch_id) AS BIGINT)
           AS total_rows
FROM classified GROUP BY batch_id
"""


def upsert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full backlog in one job and one commit, equivalent to merging each batch in order."""
    stored, changes = _read_stored_and_backlog(spark, data_dir)
    return _write_and_read_back(spark, merge(stored, changes, BACKLOG_ORDER))


UPSERT_BACKFILL_SQL = f"""
WITH {STORED_TARGET_CTE}, changes AS (SELECT {BATCH_CHANGE_PROJECTION} FROM order_changes), {FINAL_TABLE}
"""


def upsert_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the backlog and delete requests in time order; a change after a delete reinserts the order."""
    stored, changes = _read_stored_and_backlog(spark, data_dir)
    deletes = read_extract(spark, data_dir, "delete_requests")
    return _write_and_read_back(
        spark, merge_with_deletes(stored, changes, deletes, BACKLOG_ORDER)
    )


UPSERT_WITH_DELETES_SQL = f"""
WITH target AS (FROM stored_orders ANTI JOIN delete_requests USING (order_id)),
changes AS (
    SELECT *, batch_time AS updated_time,
           row_number() OVER (ORDER BY batch_time, batch_id, seq_no) AS step
    FROM order_changes c
    WHERE NOT EXISTS (
        FROM delete_requests d WHERE d.order_id = c.order_id AND d.requested_at > c.batch_time)),
{FINAL_TABLE}
"""


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each order's status and delivery date from the backlog."""
    return build_status_versions(read_extract(spark, data_dir, "order_changes"))


ORDER_STATUS_HISTORY_SQL = """
WITH flagged AS (
    SELECT *, row_number() OVER course = 1
              OR order_status IS DISTINCT FROM lag(order_status) OVER course
              OR delivery_date IS DISTINCT FROM lag(delivery_date) OVER course AS starts
    FROM order_changes WHERE order_id IS NOT NULL
    WINDOW course AS (PARTITION BY order_id ORDER BY batch_id, seq_no)),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY order_id ORDER BY batch_id, seq_no)
              AS version_no
    FROM flagged),
versions AS (
    SELECT order_id, version_no, order_status, delivery_date,
           any_value(batch_time) FILTER (starts) AS valid_from, count(*) AS change_count
    FROM numbered GROUP BY ALL)
SELECT * EXCLUDE (change_count),
       lead(valid_from) OVER (PARTITION BY order_id ORDER BY version_no) AS valid_to, change_count
FROM versions
"""


def _read_stored_and_backlog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    stored = read_extract(spark, data_dir, "stored_orders")
    return stored, with_batch_update_time(
        read_extract(spark, data_dir, "order_changes")
    )


def _write_and_read_back(spark: SparkSession, rows: DataFrame) -> DataFrame:
    orders = create_empty_warehouse(spark).create_orders()
    return orders.read(orders.overwrite(rows))
