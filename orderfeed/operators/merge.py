"""Upsert order changes into the stored order rows.

Merge semantics for a single change: if its order id is stored, every row with that id gets the
change's status, delivery date and update time, including nulls, and keeps its other columns. Any
other change is inserted as a new row; a null id never matches. These functions apply any number of
changes in one pass by aggregating them per id before the join.

``changes`` has the columns of ``stored`` plus the ``order_by`` columns, which define the order in
which changes are applied. An empty ``order_by`` requires that each id has at most one change.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from orderfeed.functions.rows import first_row, has_order_id, last_row
from orderfeed.operators.lookup import (
    find_hot_ids,
    semi_join_orders,
    order_ids,
    left_join_orders,
    anti_join_orders,
)
from orderfeed.operators.skew import join_per_key
from orderfeed.schema import UPDATED_COLUMNS

ACTION_COLUMN = "merge_action"


class DuplicatePolicy(StrEnum):
    """How a merge handles duplicate order ids within a batch."""

    LATEST = "latest"  # equivalent to applying the changes sequentially
    KEEP = "keep"  # insert all duplicates of a new id; apply the last change to a stored id
    STRICT = "strict"  # like SQL MERGE: insert all duplicates of a new id; fail on a stored id


class MergeCardinalityError(ValueError):
    """A strict merge found a cardinality violation. ``conflicts`` lists the offending order ids."""

    def __init__(self, conflicts: DataFrame, example_id: str):
        super().__init__(
            f"Several changes in the batch match the stored order {example_id!r}"
        )
        self.conflicts = conflicts


def compute_net_changes(
    changes: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    updated: Sequence[str] = UPDATED_COLUMNS,
) -> DataFrame:
    """Aggregate each order's changes into one equivalent change, excluding null ids."""
    keyed_changes = changes.filter(has_order_id())
    if not order_by:
        return keyed_changes.select(*columns)
    insert_only = [name for name in columns if name not in ("order_id", *updated)]
    first_and_last = keyed_changes.groupBy("order_id").agg(
        first_row(insert_only, order_by).alias("first"),
        last_row(updated, order_by).alias("last"),
    )
    return first_and_last.select("order_id", "first.*", "last.*").select(*columns)


def compact_changes(
    changes: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    updated: Sequence[str] = UPDATED_COLUMNS,
) -> DataFrame:
    """Return the net changes plus those with null ids. The result can be applied in any order."""
    null_id_changes = changes.filter(~has_order_id()).select(*columns)
    return compute_net_changes(changes, columns, order_by, updated).unionByName(
        null_id_changes
    )


def compact_matched_changes(
    stored: DataFrame, changes: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return one net change per stored id, passing all other changes through."""
    matched_ids = _matched_ids(stored, order_ids(changes))
    net_changes = compute_net_changes(
        semi_join_orders(changes, matched_ids), stored.columns, order_by
    )
    return net_changes.unionByName(
        anti_join_orders(changes, matched_ids).select(*stored.columns)
    )


def merge(
    stored: DataFrame,
    changes: DataFrame,
    order_by: Sequence[str],
    updated: Sequence[str] = UPDATED_COLUMNS,
    broadcast: bool = False,
    among: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``changes`` into ``stored`` and add ``merge_action``: inserted, updated or kept.

    Uses a left join and an anti join, since a full outer join could neither broadcast a small batch
    nor split a hot key. Set ``broadcast`` only after checking the size of the changes; otherwise
    Spark decides. If ``stored`` is a subset of ``among``, ids found in ``among`` are not inserted.
    """
    net_changes = compute_net_changes(changes, stored.columns, order_by, updated)
    updates = _as_updates(net_changes, updated)
    if broadcast:
        updates = F.broadcast(updates)
        existing_rows = _updated(stored.join(updates, "order_id", "left"), updated)
    else:
        existing_rows = _updated(left_join_orders(stored, updates), updated)
    new_rows = net_changes.join(
        _matched_ids(among or stored, updates), "order_id", "left_anti"
    )
    return _with_inserts(existing_rows, new_rows, changes)


def merge_in_bulk(
    stored: DataFrame,
    changes: DataFrame,
    order_by: Sequence[str],
    updated: Sequence[str] = UPDATED_COLUMNS,
    deleted: DataFrame | None = None,
) -> DataFrame:
    """Merge changes too large to broadcast, first removing the stored orders in ``deleted``.

    A single full outer join shuffles each side once, whereas each join in ``merge`` would shuffle
    both. It can't split a skewed key, so hot ids are detected eagerly and merged by broadcast join.
    """
    is_hot = has_order_id() & col("order_id").isin(hot_ids := find_hot_ids(stored))
    regular_rows = stored.filter(has_order_id() & ~is_hot)
    hot_rows = stored.filter(is_hot)
    if deleted is not None:
        regular_rows = regular_rows.join(deleted.hint("merge"), "order_id", "left_anti")
        hot_rows = hot_rows.join(
            F.broadcast(deleted.filter(is_hot)), "order_id", "left_anti"
        )

    net_changes = compute_net_changes(
        changes.filter(~is_hot), stored.columns, order_by, updated
    )
    null_id_rows = stored.filter(~has_order_id()).withColumn(ACTION_COLUMN, lit("kept"))
    merged = _upsert(regular_rows, net_changes, updated).unionByName(null_id_rows)
    if hot_ids:
        hot_rows = merge(
            hot_rows, changes.filter(is_hot), order_by, updated, broadcast=True
        )
        merged = merged.unionByName(hot_rows)
    return _with_inserts(merged, net_changes.limit(0), changes)


def merge_keeping_duplicates(
    stored: DataFrame,
    changes: DataFrame,
    order_by: Sequence[str],
    batch_column: str | None = None,
    updated: Sequence[str] = UPDATED_COLUMNS,
) -> DataFrame:
    """Like ``merge``, but match each batch against the table state before that batch.

    A new id that appears three times in a batch inserts three rows, and later batches update all
    of them. ``batch_column`` must be first in ``order_by``; if omitted, ``changes`` is one batch.
    """
    batch = col(batch_column) if batch_column else lit(0)
    keyed_changes = changes.filter(has_order_id())
    batch_ranges = keyed_changes.groupBy("order_id").agg(
        F.min(batch).alias("_first_batch"),
        F.max(batch).alias("_last_batch"),
        last_row(updated, order_by).alias("_update"),
    )
    updates = batch_ranges.select("order_id", "_update")
    existing_rows = _updated(left_join_orders(stored, updates), updated)

    has_later_batch = col("_last_batch") > col("_first_batch")
    new_id_ranges = batch_ranges.join(
        _matched_ids(stored, batch_ranges), "order_id", "left_anti"
    ).withColumn("_update", when(has_later_batch, col("_update")))
    new_rows = join_per_key(
        keyed_changes.withColumn("_first_batch", batch),
        new_id_ranges,
        ["order_id", "_first_batch"],
        "inner",
    )
    return _with_inserts(
        existing_rows, _updated(new_rows, updated).select(*stored.columns), changes
    )


def merge_with_deletes(
    stored: DataFrame, changes: DataFrame, deletes: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Apply ``changes`` (at ``updated_time``) and ``deletes`` (at ``requested_at``) in time order.

    On ties, deletes apply first, then changes by ``order_by``. Only an order's last delete
    matters: it discards all earlier state, and the next change reinserts the order.
    """
    last_deletes = (
        deletes.filter(has_order_id())
        .groupBy("order_id")
        .agg(F.max("requested_at").alias("_deleted_at"))
    )
    never_deleted = col("_deleted_at").isNull()
    effective_changes = join_per_key(
        changes.filter(has_order_id()), last_deletes, ["order_id"], "left"
    ).filter(never_deleted | (col("_deleted_at") <= col("updated_time")))
    net_changes = compute_net_changes(
        effective_changes, stored.columns, ["updated_time", *order_by]
    )

    # Apply deletes and updates in one join so that the stored rows are shuffled at most once.
    operations = _as_updates(net_changes, UPDATED_COLUMNS).join(
        last_deletes, "order_id", "full"
    )
    retained_rows = left_join_orders(stored, operations).filter(never_deleted)
    retained_ids = order_ids(stored).join(last_deletes, "order_id", "left_anti")
    new_rows = net_changes.join(retained_ids, "order_id", "left_anti")
    return _with_inserts(
        _updated(retained_rows.drop("_deleted_at"), UPDATED_COLUMNS), new_rows, changes
    )


def find_cardinality_conflicts(
    stored: DataFrame, changes: DataFrame, sequence: str
) -> DataFrame:
    """Return stored ids with multiple changes in the batch, which SQL ``MERGE`` would reject."""
    duplicate_ids = (
        changes.filter(has_order_id())
        .groupBy("order_id")
        .agg(
            count("*").alias("staged_rows"),
            F.min(sequence).alias(f"first_{sequence}"),
            F.max(sequence).alias(f"last_{sequence}"),
        )
        .filter(col("staged_rows") > 1)
    )
    stored_counts = (
        semi_join_orders(stored, duplicate_ids)
        .groupBy("order_id")
        .agg(count("*").alias("stored_rows"))
    )
    return duplicate_ids.join(stored_counts, "order_id").select(
        "order_id",
        "staged_rows",
        "stored_rows",
        f"first_{sequence}",
        f"last_{sequence}",
    )


def validate_cardinality(stored: DataFrame, changes: DataFrame, sequence: str) -> None:
    """Raise ``MergeCardinalityError`` if ``find_cardinality_conflicts`` returns any rows."""
    conflicts = find_cardinality_conflicts(stored, changes, sequence)
    if first_conflict := conflicts.first():
        raise MergeCardinalityError(conflicts, first_conflict.order_id)


def _matched_ids(stored: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return ids in both inputs. For a small batch, Spark filters stored ids before the shuffle."""
    return order_ids(stored).join(lookup, "order_id", "left_semi")


def _as_updates(net_changes: DataFrame, updated: Sequence[str]) -> DataFrame:
    return net_changes.select("order_id", struct(*updated).alias("_update"))


def _updated(df: DataFrame, updated: Sequence[str]) -> DataFrame:
    """Overwrite the ``updated`` columns from the ``_update`` struct where it is not null."""
    has_update = col("_update").isNotNull()
    values = {
        name: when(has_update, col("_update")[name]).otherwise(col(name))
        for name in updated
    }
    action = when(has_update, "updated").otherwise("kept")
    return df.withColumns({**values, ACTION_COLUMN: action}).drop("_update")


def _upsert(
    stored: DataFrame, net_changes: DataFrame, updated: Sequence[str]
) -> DataFrame:
    """Upsert ``net_changes`` using a full outer join. Neither input may contain null ids."""
    source_columns = {name: col(f"_sent_{name}") for name in net_changes.columns}
    source = net_changes.toDF(*(f"_sent_{name}" for name in net_changes.columns))
    is_new = ~has_order_id()
    has_change = source_columns["order_id"].isNotNull()
    values = (
        when(has_change if name in updated else is_new, value)
        .otherwise(col(name))
        .alias(name)
        for name, value in source_columns.items()
    )
    action = when(is_new, "inserted").when(has_change, "updated").otherwise("kept")
    joined = stored.join(source, col("order_id") == source_columns["order_id"], "full")
    return joined.select(*values, action.alias(ACTION_COLUMN))


def _with_inserts(
    existing_rows: DataFrame, new_rows: DataFrame, changes: DataFrame
) -> DataFrame:
    inserts = new_rows.unionByName(
        changes.filter(~has_order_id()).select(*new_rows.columns)
    )
    return existing_rows.unionByName(inserts.withColumn(ACTION_COLUMN, lit("inserted")))
