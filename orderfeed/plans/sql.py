"""Shared DuckDB common table expressions (CTEs) for the plans' equivalent SQL queries."""

from orderfeed.schema import ORDER_COLUMNS, INSERT_ONLY_COLUMNS

ORDER_COLUMNS_SQL = ", ".join(ORDER_COLUMNS)
INSERT_ONLY_COLUMNS_SQL = ", ".join(INSERT_ONLY_COLUMNS)
ARRIVAL_ASC = "arrived_at, partition_id, msg_offset"
ARRIVAL_DESC = "arrived_at DESC, partition_id DESC, msg_offset DESC"
NEWEST_FIRST = ", ".join(
    f"{key} NULLS LAST" for key in ("updated_time DESC", *ORDER_COLUMNS)
)

# Aggregates that pivot the (key, value, type) rows of one JSON object into order columns.
_TEXT_FIELDS = """
    any_value(value ->> '$') FILTER (key = 'order_id') AS order_id,
    any_value(value ->> '$') FILTER (key = 'user_id') AS user_id,
    any_value(value ->> '$') FILTER (key = 'product_id') AS product_id,
    any_value(value ->> '$') FILTER (key = 'product_name') AS product_name,
    any_value(value ->> '$') FILTER (key = 'category') AS category,
    any_value(TRY_CAST(value ->> '$' AS DOUBLE)) FILTER (
        key = 'price' AND (type IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                           OR (value ->> '$') IN ('NaN', 'Infinity', '-Infinity'))) AS price,
    any_value(TRY_CAST(value ->> '$' AS INTEGER)) FILTER (
        key = 'quantity' AND type IN ('BIGINT', 'UBIGINT')) AS quantity,
    any_value(value ->> '$') FILTER (key = 'order_date') AS order_date,
    any_value(value ->> '$') FILTER (key = 'order_status') AS order_status,
    any_value(value ->> '$') FILTER (key = 'delivery_date') AS delivery_date
"""

_DATE_PATTERN = r"'^(\d{4}-\d\d-\d\d)($|[ T]\d\d?:\d\d)'"
TYPED_DATES = f"""
    TRY_CAST(regexp_extract(order_date, {_DATE_PATTERN}, 1) AS DATE) AS order_date,
    TRY_CAST(regexp_extract(delivery_date, {_DATE_PATTERN}, 1) AS DATE) AS delivery_date
"""

# `messages`: every order_log record with its decoded text and the ten parsed order columns.
DECODED_MESSAGES_CTES = f"""
texts AS (
    SELECT *, decode(msg_value) AS msg_text,
           CASE WHEN json_valid(msg_text) THEN json_type(msg_text) = 'OBJECT' ELSE false END
               AS is_object
    FROM order_log),
entries AS (
    SELECT partition_id, msg_offset, e.key, e.value, e.type
    FROM texts, json_each(CASE WHEN is_object THEN msg_text END) e
    QUALIFY e.id = max(e.id) OVER (PARTITION BY partition_id, msg_offset, e.key)),
fields AS (SELECT partition_id, msg_offset, {_TEXT_FIELDS} FROM entries GROUP BY ALL),
messages AS (
    SELECT * REPLACE ({TYPED_DATES})
    FROM texts LEFT JOIN fields USING (partition_id, msg_offset))
"""

# `file_orders`: orders from the files in order_files that are valid JSON arrays of objects.
FILE_ORDERS_CTES = f"""
arrays AS (
    SELECT file_id, dropped_at,
           CASE WHEN json_valid(file_text) THEN json_extract(file_text, '$[*]') END AS items
    FROM order_files),
items AS (
    SELECT file_id, dropped_at, unnest(items) AS item,
           CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_no
    FROM arrays WHERE list_bool_and([json_type(item) = 'OBJECT' FOR item IN items])),
item_entries AS (
    SELECT file_id, item_no, e.key, e.value, e.type FROM items, json_each(item) e
    QUALIFY e.id = max(e.id) OVER (PARTITION BY file_id, item_no, e.key)),
item_fields AS (SELECT file_id, item_no, {_TEXT_FIELDS} FROM item_entries GROUP BY ALL),
file_orders AS (
    SELECT * REPLACE (coalesce(price, 0) AS price, coalesce(quantity, 0) AS quantity)
    FROM items LEFT JOIN item_fields USING (file_id, item_no))
"""

# `saved`: each partition's end offset from the last committed batch in batch_offsets.
SAVED_OFFSETS_CTES = """
saved AS (
    SELECT partition_id, arg_max(end_offset, batch_id) AS next_offset
    FROM batch_offsets WHERE committed_at IS NOT NULL GROUP BY partition_id)
"""

# `merged`: `target` after upserting `changes` in `step` order, with a merge_action column.
MERGED_ROWS_CTES = f"""
firsts AS (
    FROM changes WHERE order_id IS NOT NULL QUALIFY step = min(step) OVER (PARTITION BY order_id)),
lasts AS (
    FROM changes WHERE order_id IS NOT NULL QUALIFY step = max(step) OVER (PARTITION BY order_id)),
touched AS (
    SELECT order_id, {INSERT_ONLY_COLUMNS_SQL}, 'updated' AS merge_action FROM target
    UNION ALL
    SELECT order_id, {INSERT_ONLY_COLUMNS_SQL}, 'inserted' FROM firsts ANTI JOIN target USING (order_id)),
merged AS (
    SELECT {ORDER_COLUMNS_SQL}, updated_time, 'kept' AS merge_action
    FROM target ANTI JOIN lasts USING (order_id)
    UNION ALL
    SELECT t.* EXCLUDE (merge_action), l.order_status, l.delivery_date, l.updated_time, merge_action
    FROM touched t JOIN lasts l ON t.order_id = l.order_id
    UNION ALL
    SELECT {ORDER_COLUMNS_SQL}, updated_time, 'inserted' FROM changes WHERE order_id IS NULL)
"""

STORED_TARGET_CTE = "target AS (FROM stored_orders)"
EMPTY_TARGET_CTE = "target AS (FROM stored_orders LIMIT 0)"
FINAL_TABLE = f"{MERGED_ROWS_CTES} SELECT * EXCLUDE (merge_action) FROM merged"

# Projections that build `changes` from decoded messages and from order_changes, respectively.
STREAM_CHANGE_PROJECTION = (
    f"*, arrived_at AS updated_time, row_number() OVER (ORDER BY {ARRIVAL_ASC}) AS step"
)
BATCH_CHANGE_PROJECTION = "*, batch_time AS updated_time, row_number() OVER (ORDER BY batch_id, seq_no) AS step"
