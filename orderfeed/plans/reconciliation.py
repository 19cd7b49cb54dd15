"""Plans that reconcile the order table against the topic and repair discrepancies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructType

from orderfeed.operators import reconcile
from orderfeed.operators.decode import decode
from orderfeed.plans.restore import create_empty_warehouse, open_order_topic
from orderfeed.plans.sql import (
    ARRIVAL_ASC,
    ARRIVAL_DESC,
    DECODED_MESSAGES_CTES,
    ORDER_COLUMNS_SQL,
)
from orderfeed.schema import (
    BY_CATEGORY,
    INSERT_ONLY_COLUMNS,
    STATE_COLUMNS,
    TABLE_SCHEMA,
    make_field,
)
from orderfeed.sources.extracts import read_extract
from orderfeed.tables.maintenance import mend

_REPAIR_AUDIT_SCHEMA = StructType(
    [
        *TABLE_SCHEMA,
        make_field(
            reconcile.REPAIR_ACTION_COLUMN, StringType(), "Inserted, corrected or kept"
        ),
    ]
)

_DUE_MESSAGES_CTES = f"""
{DECODED_MESSAGES_CTES},
due AS (
    FROM messages
    WHERE order_id IS NOT NULL AND arrived_at <= (SELECT max(updated_time) FROM stored_orders))
"""


def sent_not_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that arrived by the table's last update but are missing from it."""
    return reconcile.find_missing_orders(
        *_read_due_messages_and_orders(spark, data_dir, fields=())
    )


SENT_NOT_STORED_SQL = f"""
WITH {_DUE_MESSAGES_CTES}
SELECT order_id, count(*) AS messages,
       min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived
FROM due ANTI JOIN stored_orders USING (order_id) GROUP BY order_id
"""


def status_matches_last_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose status or delivery date differs from their order's latest due message."""
    return reconcile.find_stale_rows(
        *_read_due_messages_and_orders(spark, data_dir, STATE_COLUMNS)
    )


STATUS_MATCHES_LAST_EVENT_SQL = f"""
WITH {_DUE_MESSAGES_CTES},
lasts AS (FROM due QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {ARRIVAL_DESC}) = 1)
SELECT order_id, s.order_status AS stored_status, l.order_status AS sent_status,
       s.delivery_date AS stored_delivery_date, l.delivery_date AS sent_delivery_date,
       partition_id, msg_offset
FROM stored_orders s JOIN lasts l USING (order_id)
WHERE s.order_status IS DISTINCT FROM l.order_status
   OR s.delivery_date IS DISTINCT FROM l.delivery_date
"""


def mend_table_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing orders, correct stale rows, and return each row with its repair action."""
    orders = create_empty_warehouse(spark).orders.create_if_absent(
        _REPAIR_AUDIT_SCHEMA, BY_CATEGORY
    )
    stored = read_extract(spark, data_dir, "stored_orders")
    orders.append(stored.withColumn(reconcile.REPAIR_ACTION_COLUMN, lit("kept")))
    return orders.read(
        mend(orders, open_order_topic(spark, data_dir).records_for_decoding())
    )


REPAIR_TABLE_FROM_TOPIC_SQL = f"""
WITH {_DUE_MESSAGES_CTES}, cutoff AS (SELECT max(updated_time) FROM stored_orders),
firsts AS (FROM due QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {ARRIVAL_ASC}) = 1),
lasts AS (
    SELECT order_id, order_status AS status, delivery_date AS day, true AS sent
    FROM due QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {ARRIVAL_DESC}) = 1),
judged AS (
    SELECT {ORDER_COLUMNS_SQL}, updated_time, status, day,
           if(sent AND (order_status, delivery_date) IS DISTINCT FROM (status, day),
              'corrected', 'kept') AS mend_action
    FROM stored_orders LEFT JOIN lasts USING (order_id)
    UNION ALL
    SELECT {ORDER_COLUMNS_SQL}, NULL, status, day, 'inserted'
    FROM firsts JOIN lasts USING (order_id) ANTI JOIN stored_orders USING (order_id))
SELECT * EXCLUDE (status, day) REPLACE (
    if(mend_action = 'kept', order_status, status) AS order_status,
    if(mend_action = 'kept', delivery_date, day) AS delivery_date,
    if(mend_action = 'kept', updated_time, (FROM cutoff)) AS updated_time)
FROM judged
"""


def field_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values in insert-only columns that match none of their order's due messages."""
    return reconcile.find_unsent_values(
        *_read_due_messages_and_orders(spark, data_dir, INSERT_ONLY_COLUMNS)
    )


FIELD_INTEGRITY_SQL = f"""
WITH {_DUE_MESSAGES_CTES}, sent AS (SELECT order_id, count(*) AS messages FROM due GROUP BY order_id)
""" + " UNION ALL ".join(
    f"""
    SELECT order_id, '{name}' AS column_name, count(*) AS bad_rows, messages
    FROM stored_orders s JOIN sent USING (order_id)
    WHERE NOT EXISTS (
        FROM due d WHERE d.order_id = s.order_id AND d.{name} IS NOT DISTINCT FROM s.{name})
    GROUP BY ALL
    """ for name in INSERT_ONLY_COLUMNS
)


def late_update_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose final state comes from a late-arriving message that overwrote a newer one."""
    records = open_order_topic(spark, data_dir).records_for_decoding()
    return reconcile.find_out_of_sequence_orders(
        decode(records, ["order_id", "order_status"])
    )


LATE_UPDATE_WINS_SQL = f"""
WITH {DECODED_MESSAGES_CTES},
winners AS (
    FROM messages QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {ARRIVAL_DESC}) = 1),
newest AS (
    FROM messages WHERE sent_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, {ARRIVAL_DESC}) = 1)
SELECT order_id, w.order_status AS winning_status, w.sent_at AS winning_sent_at,
       n.order_status AS newest_status, n.sent_at AS newest_sent_at
FROM winners w JOIN newest n USING (order_id) WHERE w.sent_at < n.sent_at
"""


def _read_due_messages_and_orders(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    stored = read_extract(spark, data_dir, "stored_orders")
    due_records = reconcile.filter_due_records(
        open_order_topic(spark, data_dir).records_for_decoding(), stored
    )
    return decode(due_records, ["order_id", *fields]), stored
