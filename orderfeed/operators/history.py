"""Build the change history of each order, which a merge would overwrite."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from orderfeed.functions.rows import has_order_id
from orderfeed.operators.timeline import (
    following,
    previous,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from orderfeed.schema import (
    ARRIVAL_ORDER,
    BACKLOG_ORDER,
    ORDER_COLUMNS,
    RECORD_ID_COLUMNS,
    STATE_COLUMNS,
)
from orderfeed.scratch import materialize

# An order's stored state sorts before all of its new messages.
_STATE_FIRST_ORDER = ("is_new", *ARRIVAL_ORDER)


def build_status_versions(backlog: DataFrame) -> DataFrame:
    """Return an SCD Type 2 row per run of order changes with the same status and delivery date."""
    columns = ["order_id", *BACKLOG_ORDER, "batch_time", *STATE_COLUMNS]
    changes = backlog.filter(has_order_id()).select(*columns)
    state = struct(*STATE_COLUMNS)
    remaining_count = sum_after(lit(1))
    lagged = with_running_aggregates(
        changes,
        ["order_id"],
        BACKLOG_ORDER,
        before=previous(state),
        changes_after=remaining_count,
    )
    starts = lagged.filter(~state.eqNullSafe(col("before"))).drop("before")
    versions = with_running_aggregates(
        materialize(starts, "version-starts"),
        ["order_id"],
        BACKLOG_ORDER,
        next_start=following(struct("batch_time", "changes_after")),
        versions_before=sum_before(lit(1)),
    )
    change_count = col("changes_after") - coalesce("next_start.changes_after", lit(-1))
    return versions.select(
        "order_id",
        (col("versions_before") + 1).alias("version_no"),
        *STATE_COLUMNS,
        col("batch_time").alias("valid_from"),
        col("next_start.batch_time").alias("valid_to"),
        change_count.alias("change_count"),
    )


def drop_resends(messages: DataFrame, last_seen: DataFrame) -> DataFrame:
    """Drop decoded ``messages`` that duplicate the previous message for the same order.

    ``last_seen`` holds the order columns of each order's latest message before this batch. Messages
    without an order id are always kept.
    """
    timeline = _union_with_state(
        last_seen,
        messages.filter(has_order_id()).select(*ARRIVAL_ORDER, *ORDER_COLUMNS),
    )
    payload = struct(*ORDER_COLUMNS)
    lagged = with_running_aggregates(
        timeline, ["order_id"], _STATE_FIRST_ORDER, before=previous(payload)
    )
    changed = lagged.filter(col("is_new") & ~payload.eqNullSafe(col("before")))
    columns = [*RECORD_ID_COLUMNS, *ORDER_COLUMNS]
    return changed.select(*columns).unionByName(
        messages.filter(~has_order_id()).select(*columns)
    )


def find_status_starts(messages: DataFrame, current_state: DataFrame) -> DataFrame:
    """Return the first row of each run of consecutive equal statuses per order.

    ``current_state`` holds each known order's ``order_status`` and the ``arrived_at`` of the
    message that set it. Those rows are included in the result; rows from the decoded ``messages``
    are flagged with ``is_new``.
    """
    updates = messages.filter(has_order_id()).select(
        *ARRIVAL_ORDER, "order_id", "order_status"
    )
    timeline = _union_with_state(current_state, updates)
    status = struct("order_status")
    lagged = with_running_aggregates(
        timeline, ["order_id"], _STATE_FIRST_ORDER, before=previous(status)
    )
    return lagged.filter(~status.eqNullSafe(col("before"))).select(*timeline.columns)


def build_status_changes(starts: DataFrame) -> DataFrame:
    """Convert ``find_status_starts`` output to change events with the old status's time range."""
    old_state = previous(struct("order_status", "arrived_at"))
    lagged = with_running_aggregates(
        starts, ["order_id"], _STATE_FIRST_ORDER, before=old_state
    )
    return lagged.filter(col("before").isNotNull()).select(
        *RECORD_ID_COLUMNS,
        "order_id",
        col("before.order_status").alias("old_status"),
        col("order_status").alias("new_status"),
        col("before.arrived_at").alias("old_since"),
        col("arrived_at").alias("changed_at"),
    )


def _union_with_state(state: DataFrame, messages: DataFrame) -> DataFrame:
    return messages.withColumn("is_new", lit(True)).unionByName(
        state.withColumn("is_new", lit(False)), allowMissingColumns=True
    )
