"""Read-only previews and audits of merge results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from orderfeed.functions.rows import first_row, has_order_id, last_row
from orderfeed.operators.lookup import semi_join_orders, order_ids
from orderfeed.operators.merge import ACTION_COLUMN
from orderfeed.operators.reconcile import find_unmatched_values, join_state_mismatches
from orderfeed.operators.timeline import sum_before, with_running_aggregates
from orderfeed.schema import (
    BACKLOG_ORDER,
    BY_CATEGORY_AND_DAY,
    INSERT_ONLY_COLUMNS,
    STATE_COLUMNS,
)
from orderfeed.scratch import materialize


def compute_change_set(
    stored: DataFrame, changes: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return old and new values for the stored rows whose status or delivery date would change."""
    new_state = last_row(STATE_COLUMNS, order_by).alias("new")
    latest_states = changes.filter(has_order_id()).groupBy("order_id").agg(new_state)
    return join_state_mismatches(stored, latest_states, "new").select(
        "order_id",
        "category",
        col("order_status").alias("old_status"),
        col("new.order_status").alias("new_status"),
        col("delivery_date").alias("old_delivery_date"),
        col("new.delivery_date").alias("new_delivery_date"),
    )


def find_ignored_corrections(stored: DataFrame, backlog: DataFrame) -> DataFrame:
    """Return one row per change and insert-only column whose value the merge would discard."""
    first_changes = (
        backlog.filter(has_order_id())
        .groupBy("order_id")
        .agg(first_row(INSERT_ONLY_COLUMNS, BACKLOG_ORDER).alias("first"))
        .select("order_id", "first.*")
    )
    identity_columns = first_changes.columns
    matched = materialize(
        semi_join_orders(stored.select(*identity_columns), backlog), "matched"
    )
    inserted = first_changes.join(order_ids(matched), "order_id", "left_anti")
    retained = matched.unionByName(materialize(inserted, "inserted"))
    changes = backlog.select(*BACKLOG_ORDER, *identity_columns)
    return find_unmatched_values(changes, retained).select(
        "seq_no", "column_name", "batch_id", "order_id"
    )


def summarize_affected_partitions(
    merged: DataFrame, partition_by: Sequence[str] = BY_CATEGORY_AND_DAY
) -> DataFrame:
    """Count inserted, updated and unchanged rows in each partition that a merge modifies."""
    action = col(ACTION_COLUMN)
    return (
        merged.groupBy(*partition_by)
        .agg(
            count_if(action == "inserted").alias("inserted"),
            count_if(action == "updated").alias("updated"),
            count_if(action == "kept").alias("unchanged"),
        )
        .filter(col("inserted") + col("updated") > 0)
    )


def compute_batch_metrics(stored: DataFrame, backlog: DataFrame) -> DataFrame:
    """Return each batch's insert and update counts and the resulting table row count.

    No merge is needed, because a new id is always inserted by the first batch that contains it.
    """
    new_ids = (
        backlog.filter(has_order_id())
        .groupBy("order_id")
        .agg(F.min("batch_id").alias("batch_id"))
        .join(order_ids(stored), "order_id", "left_anti")
    )
    combined = backlog.select(
        "batch_id", lit(True).alias("is_change"), "order_id"
    ).unionByName(new_ids.withColumn("is_change", lit(False)))
    batch_counts = combined.groupBy("batch_id").agg(
        count_if("is_change").alias("source_rows"),
        count_if(~col("is_change") | ~has_order_id()).alias("inserted"),
        count_if(~has_order_id()).alias("null_ids"),
    )
    batch_counts = materialize(batch_counts, "batch-metrics")
    running_totals = with_running_aggregates(
        batch_counts, [], ["batch_id"], earlier=sum_before(col("inserted"))
    )
    return running_totals.select(
        "batch_id",
        "source_rows",
        "inserted",
        (col("source_rows") - col("inserted")).alias("updated"),
        "null_ids",
        (stored.count() + col("earlier") + col("inserted")).alias("total_rows"),
    )
