"""A merge-on-read table keyed by order id, where merge and delete cost scales with the input."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, struct

from orderfeed.functions.rows import or_zero
from orderfeed.operators.lookup import (
    build_id_range_filter,
    semi_join_orders,
    order_ids,
    filter_by_ids,
)
from orderfeed.operators.merge import (
    DuplicatePolicy,
    compact_changes,
    merge_keeping_duplicates,
    validate_cardinality,
)
from orderfeed.schema import UPDATED_COLUMNS
from orderfeed.tables.commit_log import Batch, Change, Parts, Snapshot
from orderfeed.tables.layout import PartitionFilter
from orderfeed.tables.pending import (
    DELETED_PREFIX,
    Pending,
    Transform,
    estimate_row_bytes,
)
from orderfeed.tables.table import Table, folder_path

DELTA_COMPACTION_INTERVAL = 100
COMMIT_METRICS_LIMIT = 1000

_ROW_COUNT_METRICS = ("inserted", "updated", "deleted")


class OrderTable(Table):
    """A table that upserts by ``order_id``, overwriting the ``updated`` columns on a match.

    A merge of any size commits its net changes and a delete commits its ids, without reading the
    table. Readers merge in these deltas until ``settle`` compacts them into the affected folders.
    Compaction is a separate commit that changes no data and can run alongside other writers.
    """

    sort_by = ("order_id",)

    def __init__(
        self, spark: SparkSession, path: str, updated: Sequence[str] = UPDATED_COLUMNS
    ):
        super().__init__(spark, path)
        self._updated = updated

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        return self._read(snapshot or self.snapshot(), lambda df: df)

    def lookup(self, ids: Iterable[str]) -> DataFrame:
        """Return the rows for a small set of order ids, pushing the filter down to every scan."""
        ids = list(ids)
        return self._read(self.snapshot(), lambda df: filter_by_ids(df, ids))

    def rows_of(self, ids_df: DataFrame) -> DataFrame:
        """Return the rows for any number of order ids, using id ranges to skip Parquet pages."""
        range_filter = build_id_range_filter(ids_df)
        return self._read(
            self.snapshot(),
            lambda df: semi_join_orders(df.filter(range_filter), ids_df),
        )

    def select(self, partition_filter: PartitionFilter) -> DataFrame:
        """Return the rows for the given categories and days, using partition pruning.

        While changes are pending, ids are also read from the pruned folders. They are needed to
        distinguish an insert from an update to an order in another partition.
        """
        snapshot = self.snapshot()
        df = self.scan(
            [*filter(partition_filter.may_match, snapshot.stored.paths)],
            snapshot.schema,
        )
        if snapshot.pending.paths:
            df = Pending(self, snapshot, self._updated).applied(
                df, among=super().read(snapshot)
            )
        return df.filter(partition_filter.condition())

    def merge(
        self,
        changes: DataFrame,
        order_by: Sequence[str],
        batch: Batch | None = None,
        duplicates: DuplicatePolicy = DuplicatePolicy.LATEST,
    ) -> Snapshot:
        """Upsert ``changes`` in one commit, applying them in ``order_by`` order.

        Policies that insert every duplicate of a new id need the stored ids, so use copy-on-write.
        """
        if (snapshot := self.snapshot()).includes(batch):
            return snapshot
        if duplicates == DuplicatePolicy.LATEST:
            net_changes_df = compact_changes(
                changes, snapshot.schema.names, order_by, self._updated
            ).to(snapshot.schema)
            return self._add_pending(
                "merge", net_changes_df, ["order_id", *self._updated], batch
            )

        def apply_changes(stored_df: DataFrame) -> DataFrame:
            if duplicates == DuplicatePolicy.STRICT:
                validate_cardinality(stored_df, changes, sequence=order_by[-1])
            return merge_keeping_duplicates(
                stored_df, changes, order_by, updated=self._updated
            )

        def prepare_merge(snapshot: Snapshot) -> Change:
            match_counts = self.rows_per_folder(
                snapshot, lambda df: semi_join_orders(df, changes)
            )
            return self.rewritten(
                "merge", snapshot, match_counts, apply_changes, "updated"
            )

        return self.commit(prepare_merge, batch, settled=True)

    def delete_orders(self, ids_df: DataFrame) -> Snapshot:
        """Delete every row whose order id is in ``ids_df``, in one commit."""
        return self._add_pending(
            "delete", order_ids(ids_df), ["order_id"], prefix=DELETED_PREFIX
        )

    def delete_where(self, condition: str) -> Snapshot:
        """Delete the rows matching the SQL ``condition`` in one commit, treating null as false."""

        def prepare_delete(snapshot: Snapshot) -> Change | None:
            if not (
                match_counts := self.rows_per_folder(
                    snapshot, lambda df: df.filter(condition)
                )
            ):
                return None
            keep_condition = ~coalesce(expr(condition), lit(False))
            return self.rewritten(
                "delete",
                snapshot,
                match_counts,
                lambda df: df.filter(keep_condition),
                "deleted",
            )

        return self.commit(prepare_delete, settled=True)

    def settle(self, least_commits: int = 1) -> Snapshot:
        """Compact pending commits into the base files if there are at least ``least_commits``."""

        def prepare_compaction(snapshot: Snapshot) -> Change | None:
            if len(snapshot.pending.paths) < max(least_commits, 1):
                return None
            pending = Pending(self, snapshot, self._updated)
            match_counts = self.rows_per_folder(snapshot, pending.concerned)
            return self.rewritten(
                "settle",
                replace(snapshot, pending=Parts()),
                match_counts,
                pending.applied,
            )

        return self.commit(prepare_compaction)

    def accounts(self, last: int = COMMIT_METRICS_LIMIT) -> DataFrame:
        """Return insert, update and delete counts and ``table_rows`` for the ``last`` commits.

        Merges and deletes don't read the table, so their metrics are computed here from their
        changes and the ids stored before each commit.
        """
        commits_df = self.history().filter(
            col("version") > self.snapshot().version - last
        )
        metrics_dfs = [commits_df.select("changes", *_ROW_COUNT_METRICS).limit(0)]
        seen_folders = set()
        for version, folders in sorted(
            commits_df.select("version", "pending").collect()
        )[::-1]:
            if unseen_folders := set(folders) - seen_folders:
                snapshot = self.snapshot(version)
                metrics_df = Pending(self, snapshot, self._updated).accounts(
                    super().read(snapshot)
                )
                metrics_dfs.append(
                    metrics_df.filter(col("changes").isin(unseen_folders))
                )
                seen_folders |= unseen_folders
        metrics_df = reduce(DataFrame.union, metrics_dfs).select(
            "changes", struct(*_ROW_COUNT_METRICS).alias("late")
        )
        growth_df = (
            commits_df.select("version", explode("pending").alias("changes"))
            .join(metrics_df, "changes")
            .groupBy("version")
            .agg(F.sum(col("late.inserted") - col("late.deleted")).alias("growth"))
        )
        return (
            commits_df.join(metrics_df, "changes", "left")
            .join(growth_df, "version", "left")
            .withColumns(
                {
                    name: or_zero(coalesce(name, f"late.{name}"))
                    for name in _ROW_COUNT_METRICS
                }
            )
            .withColumn("table_rows", col("stored_rows") + or_zero("growth"))
            .drop("changes", "pending", "stored_rows", "late", "growth")
        )

    def rows_per_folder(
        self, snapshot: Snapshot, row_filter: Transform
    ) -> dict[str, int]:
        """Count the rows matching ``row_filter`` per stored folder, omitting folders with none."""
        if not snapshot.stored.paths:
            return {}
        df = self.scan(snapshot.stored.paths, snapshot.schema).select("*", "_metadata")
        return dict(row_filter(df).groupBy(folder_path()).count().collect())

    def rewritten(
        self,
        operation: str,
        snapshot: Snapshot,
        match_counts: Mapping[str, int],
        transform: Transform,
        match_metric: str | None = None,
    ) -> Change:
        """Rewrite the folders in ``match_counts`` with ``transform``; return the change to commit.

        Matched rows are counted under ``match_metric`` ("updated" or "deleted"). If it is omitted,
        the rewrite is recorded as changing no data.
        """
        affected_df, remaining_parts = self.take_out(snapshot, match_counts)
        stored_parts = remaining_parts + self.write(transform(affected_df), snapshot)
        metrics = Counter(
            {match_metric: sum(match_counts.values())} if match_metric else {}
        )
        metrics["carried"] = (
            snapshot.stored.rows - remaining_parts.rows - metrics.total()
        )
        metrics["inserted"] = (
            stored_parts.rows - snapshot.stored.rows + metrics["deleted"]
            if match_metric
            else 0
        )
        return Change(
            operation,
            replace(snapshot, stored=stored_parts),
            metrics,
            keeps_rows=not match_metric,
        )

    def _read(self, snapshot: Snapshot, id_filter: Transform) -> DataFrame:
        stored_df = super().read(snapshot)
        if not snapshot.pending.paths:
            return id_filter(stored_df)
        return Pending(self, snapshot, self._updated).applied(stored_df, id_filter)

    def _add_pending(
        self,
        operation: str,
        df: DataFrame,
        broadcast_cols: Sequence[str],
        batch: Batch | None = None,
        prefix: str = "",
    ) -> Snapshot:
        """Commit ``df`` as a delta. It is independent of table state, so retries reuse it."""
        row_bytes = estimate_row_bytes([df.schema[name] for name in broadcast_cols])
        new_parts = self.write_tasks(df, row_weight=row_bytes, prefix=prefix)
        metadata = {"changes": min(new_parts.paths, default=None)}
        return self.commit(
            lambda snapshot: Change(
                operation,
                replace(snapshot, pending=snapshot.pending + new_parts),
                metadata,
            ),
            batch,
        )
