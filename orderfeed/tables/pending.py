"""Merge-on-read deltas: committed merges and deletes not yet compacted into the base files."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    find_in_set,
    lag,
    lit,
    octet_length,
    when,
)
from pyspark.sql.types import StringType, StructField

from orderfeed.functions.rows import has_order_id, or_zero
from orderfeed.operators.lookup import semi_join_orders, anti_join_orders
from orderfeed.operators.merge import merge, merge_in_bulk
from orderfeed.operators.skew import join_per_key
from orderfeed.tables.commit_log import Snapshot
from orderfeed.tables.table import Table, folder_path

Transform = Callable[[DataFrame], DataFrame]

# Prefix of delete folders, which contain ids. Merge folders contain one change per id.
DELETED_PREFIX = "deleted-"

# Broadcast pending changes up to this measured size to avoid shuffling the table.
MAX_BROADCAST_BYTES = 128 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64
_COLUMN_BYTES = 16


def estimate_row_bytes(fields: Sequence[StructField]) -> Column:
    """Estimate the bytes per row that a join needs to hold ``fields`` in memory."""
    concatenated = concat_ws(
        "", *(field.name for field in fields if field.dataType == StringType())
    )
    return octet_length(concatenated) + (
        _ROW_OVERHEAD_BYTES + _COLUMN_BYTES * len(fields)
    )


class Pending:
    """A snapshot's pending commits (at least one). Merges overwrite the ``updated`` columns."""

    def __init__(self, table: Table, snapshot: Snapshot, updated: Sequence[str]):
        self._table = table
        self._schema = snapshot.schema
        self._updated = updated
        self._folders = snapshot.pending.paths
        self._deletes = [
            folder for folder in self._folders if folder.startswith(DELETED_PREFIX)
        ]
        self._merges = [
            folder for folder in self._folders if not folder.startswith(DELETED_PREFIX)
        ]
        self._is_small = snapshot.pending.weight <= MAX_BROADCAST_BYTES

    def concerned(self, stored_df: DataFrame) -> DataFrame:
        """Return the rows of ``stored_df`` that a pending commit updates or deletes."""
        return semi_join_orders(stored_df, self._hinted(self._events(self._folders)))

    def applied(
        self,
        stored_df: DataFrame,
        id_filter: Transform = lambda df: df,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Apply all pending commits and return the orders that ``id_filter`` selects by id.

        If ``stored_df`` is a subset of the table, ``among`` must be the full table.
        """
        stored_df, deletes_df = id_filter(stored_df), None
        if self._deletes:
            deletes_df = id_filter(self._events(self._deletes)).groupBy("order_id")
            deletes_df = self._hinted(deletes_df.agg(F.max("step").alias("deleted_in")))
        if not self._merges:
            return self._without(stored_df, deletes_df)
        changes_df = id_filter(self._events(self._merges))
        if self._deletes:
            is_after_last_delete = col("step") > or_zero("deleted_in")
            changes_df = join_per_key(
                changes_df, deletes_df, ["order_id"], "left"
            ).filter(is_after_last_delete)
        # A single commit has one change per id, so no ordering is needed.
        order_by = ["step"] if len(self._merges) > 1 else []
        if not self._is_small and among is None:
            return merge_in_bulk(
                stored_df, changes_df, order_by, self._updated, deletes_df
            ).to(self._schema)
        stored_df = self._without(stored_df, deletes_df)
        among = among and self._without(among, deletes_df)
        merged_df = merge(
            stored_df, changes_df, order_by, self._updated, self._is_small, among
        )
        return merged_df.to(self._schema)

    def accounts(self, stored_df: DataFrame) -> DataFrame:
        """Count inserted, updated and deleted rows per commit, keyed by its ``changes`` folder."""
        events_df = self._events(self._folders)
        stored_counts_df = self.concerned(stored_df).groupBy("order_id").count()
        order_window = Window.partitionBy("order_id").orderBy("step")
        is_delete = col("changes").startswith(DELETED_PREFIX)
        prev_is_delete = lag(is_delete).over(order_window)
        has_prior_delete = F.max(is_delete).over(
            order_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        match_count = (
            when(prev_is_delete.isNull(), or_zero("count"))
            .when(prev_is_delete, 0)
            .when(has_prior_delete, 1)
            .otherwise(coalesce("count", lit(1)))
        )
        keyed_df = events_df.filter(has_order_id()).join(
            stored_counts_df, "order_id", "left"
        )
        return (
            keyed_df.select("changes", match_count.alias("found"))
            .union(events_df.filter(~has_order_id()).select("changes", lit(0)))
            .groupBy("changes")
            .agg(
                count_if(~is_delete & (col("found") == 0)).alias("inserted"),
                F.sum(when(is_delete, 0).otherwise(col("found"))).alias("updated"),
                F.sum(when(is_delete, col("found")).otherwise(0)).alias("deleted"),
            )
        )

    def _events(self, folders: Sequence[str]) -> DataFrame:
        """Read ``folders``, adding ``changes`` (the folder) and ``step`` (1-based commit order)."""
        df = self._table.scan(folders, self._schema).withColumn(
            "changes", folder_path()
        )
        return df.withColumn(
            "step", find_in_set("changes", lit(",".join(self._folders)))
        )

    def _without(self, df: DataFrame, deletes_df: DataFrame | None) -> DataFrame:
        if deletes_df is None:
            return df
        if self._is_small:
            return df.join(deletes_df, "order_id", "left_anti")
        return anti_join_orders(df, deletes_df)

    def _hinted(self, df: DataFrame) -> DataFrame:
        return broadcast(df) if self._is_small else df
