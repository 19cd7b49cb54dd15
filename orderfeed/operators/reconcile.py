"""Reconcile the order table against its source messages.

``messages`` are decoded topic records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from orderfeed.functions.rows import first_row, has_order_id, last_row
from orderfeed.operators.lookup import semi_join_orders, order_ids, left_join_orders
from orderfeed.operators.merge import compute_net_changes
from orderfeed.operators.skew import join_per_key
from orderfeed.schema import (
    ARRIVAL_ORDER,
    RECORD_ID_COLUMNS,
    INSERT_ONLY_COLUMNS,
    STATE_COLUMNS,
    TABLE_COLUMNS,
    UPDATED_COLUMNS,
)
from orderfeed.scratch import materialize

REPAIR_ACTION_COLUMN = "mend_action"

_IDENTITY_COLUMNS = ("order_id", *INSERT_ONLY_COLUMNS)


def get_last_update_time(stored: DataFrame) -> Column:
    """Return the table's latest update time as a literal, to allow predicate pushdown."""
    micros = stored.agg(unix_micros(F.max("updated_time"))).first()[0]
    return timestamp_micros(lit(micros).cast("bigint"))


def filter_due_records(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the records that arrived at or before the table's last update."""
    return records.filter(col("arrived_at") <= get_last_update_time(stored))


def find_missing_orders(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the orders that appear in the messages but not in the table."""
    sent_orders = (
        messages.filter(has_order_id())
        .groupBy("order_id")
        .agg(
            count("*").alias("messages"),
            F.min("arrived_at").alias("first_arrived"),
            F.max("arrived_at").alias("last_arrived"),
        )
    )
    return sent_orders.join(order_ids(stored), "order_id", "left_anti")


def find_stale_rows(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows whose status or delivery date differs from their order's latest message."""
    latest = last_row([*STATE_COLUMNS, *RECORD_ID_COLUMNS], ARRIVAL_ORDER).alias("sent")
    latest_messages = messages.filter(has_order_id()).groupBy("order_id").agg(latest)
    return join_state_mismatches(stored, latest_messages, "sent").select(
        "order_id",
        col("order_status").alias("stored_status"),
        col("sent.order_status").alias("sent_status"),
        col("delivery_date").alias("stored_delivery_date"),
        col("sent.delivery_date").alias("sent_delivery_date"),
        "sent.partition_id",
        "sent.msg_offset",
    )


def find_required_repairs(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the orders that are ``missing`` or have a stale row, with the expected row in ``sent``.

    ``messages`` must also include the ``updated_time`` to set on repaired rows.
    """
    net_changes = compute_net_changes(messages, TABLE_COLUMNS, ARRIVAL_ORDER)
    state = struct(*STATE_COLUMNS)
    states = stored.filter(has_order_id()).groupBy("order_id")
    states = states.agg(F.min(state).alias("least"), F.max(state).alias("greatest"))
    all_match = state.eqNullSafe(col("least")) & state.eqNullSafe(col("greatest"))
    is_missing = isnull("least").alias("missing")
    sent = struct(*net_changes.columns).alias("sent")
    return (
        net_changes.join(states, "order_id", "left")
        .filter(~all_match)
        .select("order_id", is_missing, sent)
    )


def apply_repairs(stored: DataFrame, repairs: DataFrame) -> DataFrame:
    """Apply ``find_required_repairs`` output and add ``mend_action``: inserted, corrected or kept.

    Unlike a merge, this updates only an order's stale rows and leaves its correct rows unchanged.
    """
    sent = col("sent")
    is_stale = sent.isNotNull() & _state_differs("sent")
    values = {
        name: when(is_stale, sent[name]).otherwise(col(name))
        for name in UPDATED_COLUMNS
    }
    values[REPAIR_ACTION_COLUMN] = when(is_stale, "corrected").otherwise("kept")
    inserted = repairs.filter("missing").select(
        "sent.*", lit("inserted").alias(REPAIR_ACTION_COLUMN)
    )
    return inserted.union(
        left_join_orders(stored, repairs).withColumns(values)[inserted.columns]
    )


def find_unsent_values(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Count rows per order and insert-only column whose value is in none of the order's messages."""
    sent = materialize(
        messages.filter(has_order_id()).groupBy(*_IDENTITY_COLUMNS).count(),
        "sent-values",
    )
    message_counts = sent.groupBy("order_id").agg(F.sum("count").alias("messages"))
    return (
        find_unmatched_values(
            semi_join_orders(stored.select(*_IDENTITY_COLUMNS), sent), sent
        )
        .groupBy("order_id", "column_name")
        .agg(count("*").alias("bad_rows"))
        .join(message_counts, "order_id")
    )


def find_out_of_sequence_orders(messages: DataFrame) -> DataFrame:
    """Return the orders whose last message to arrive, which the merge keeps, was not sent last."""
    report_columns = ["order_status", "sent_at"]
    return (
        messages.filter(has_order_id())
        .groupBy("order_id")
        .agg(
            last_row(report_columns, ARRIVAL_ORDER).alias("winner"),
            last_row(report_columns, ["sent_at", *ARRIVAL_ORDER]).alias("newest"),
        )
        .filter(col("winner.sent_at") < col("newest.sent_at"))
        .select(
            "order_id",
            col("winner.order_status").alias("winning_status"),
            col("winner.sent_at").alias("winning_sent_at"),
            col("newest.order_status").alias("newest_status"),
            col("newest.sent_at").alias("newest_sent_at"),
        )
    )


def check_delivery(sent: DataFrame, since: Column, after: DataFrame) -> DataFrame:
    """Verify that the ``sent`` orders, sequenced by ``seq_no``, reached the table.

    Returns one row for each of five checks. ``after`` is the table after delivery, and ``since`` is
    the result of ``get_last_update_time`` before the orders were sent.
    """
    expected = (
        sent.filter(has_order_id())
        .groupBy("order_id")
        .agg(
            first_row(INSERT_ONLY_COLUMNS, ["seq_no"]).alias("sent_fields"),
            last_row(STATE_COLUMNS, ["seq_no"]).alias("sent_state"),
        )
    )
    updated_time = col("updated_time")
    is_fresh = updated_time.isNotNull() & coalesce(updated_time > since, lit(True))
    conditions = {
        "stored": count("*") >= 1,
        "stored_once": count("*") == 1,
        "status_follows": bool_and(struct(*STATE_COLUMNS) == col("sent_state")),
        "newest": bool_and(is_fresh),
        "fields_intact": bool_and(struct(*INSERT_ONLY_COLUMNS) == col("sent_fields")),
    }
    # Only the rows under test are shuffled. A broadcast would put all sent orders into every task.
    order_results = (
        join_per_key(
            semi_join_orders(after, sent), expected.hint("merge"), ["order_id"], "inner"
        )
        .groupBy("order_id")
        .agg(*(condition.alias(name) for name, condition in conditions.items()))
    )
    totals = order_results.agg(
        lit(order_ids(sent).count()).cast("bigint").alias("checked"),
        lit(after.count()).cast("bigint").alias("table_rows"),
        *(count_if(name).alias(name) for name in conditions),
    )
    checks = totals.unpivot(
        ["checked", "table_rows"], list(conditions), "check_name", "passed"
    )
    return checks.selectExpr(
        "check_name", "checked", "checked - passed AS failed", "table_rows"
    )


def join_state_mismatches(
    stored: DataFrame, lookup: DataFrame, struct_column: str
) -> DataFrame:
    """Join a one-row-per-order lookup, keeping rows whose state differs from ``struct_column``."""
    joined = join_per_key(stored.filter(has_order_id()), lookup, ["order_id"], "inner")
    return joined.filter(_state_differs(struct_column))


def find_unmatched_values(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Return each row's insert-only columns whose value matches no ``reference`` row of its order.

    Nearly all rows match a reference row in every column. These are filtered out first, so only the
    remaining rows are unpivoted.
    """
    reference = reference.filter(has_order_id()).select(*_IDENTITY_COLUMNS)
    candidates = join_per_key(
        df.filter(has_order_id()), reference.distinct(), _IDENTITY_COLUMNS, "left_anti"
    )
    candidates = materialize(candidates, "suspects")
    known_values = _unpivot_set_once_columns(
        semi_join_orders(reference, candidates)
    ).distinct()
    unmatched = join_per_key(
        _unpivot_set_once_columns(candidates),
        known_values,
        known_values.columns,
        "left_anti",
    )
    return unmatched.drop("value")


def _state_differs(struct_column: str) -> Column:
    return struct(*STATE_COLUMNS) != struct(
        *(f"{struct_column}.{name}" for name in STATE_COLUMNS)
    )


def _unpivot_set_once_columns(df: DataFrame) -> DataFrame:
    # Adding zero normalizes a price of -0.0 to 0.0, so equal numbers cast to equal strings.
    stringified = df.withColumn("price", col("price") + 0.0).withColumns(
        {name: col(name).cast("string") for name in INSERT_ONLY_COLUMNS}
    )
    id_columns = [name for name in df.columns if name not in INSERT_ONLY_COLUMNS]
    return stringified.unpivot(
        id_columns, list(INSERT_ONLY_COLUMNS), "column_name", "value"
    )
