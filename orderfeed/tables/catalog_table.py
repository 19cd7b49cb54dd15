"""The order table registered in a Spark catalog, so jobs and users can access it by name."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    lit,
)

from orderfeed.operators.lookup import (
    semi_join_orders,
    order_ids,
    filter_by_ids,
    anti_join_orders,
)
from orderfeed.operators.merge import (
    DuplicatePolicy,
    compact_changes,
    compact_matched_changes,
    merge,
    merge_in_bulk,
    validate_cardinality,
)
from orderfeed.schema import BY_CATEGORY, TABLE_COLUMNS, TABLE_SCHEMA, UPDATED_COLUMNS
from orderfeed.scratch import cached
from orderfeed.tables.commit_log import Batch
from orderfeed.tables.layout import PartitionFilter, build_partition_labels

PARQUET = "parquet"

# Above roughly this row count Spark won't broadcast a batch, so the table has to be shuffled.
BULK_ROWS = 100_000
# Each task may write one file per partition. Above this many partitions, rebalance the rows first.
MAX_FILES_PER_TASK = 24


class CatalogTable:
    """The catalog table ``name``, e.g. ``lake.orders``. Format and location only apply on creation.

    Formats such as Iceberg or Delta support merge and delete natively. Plain Parquet doesn't, so
    the affected partitions are rewritten and their catalog locations updated one by one, which is
    only safe with a single writer. Parquet tables are partitioned by encoded labels of the
    partition columns, since the catalog can't distinguish an empty category from null.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        table_format: str = PARQUET,
        location: str = "",
    ):
        self.spark = spark
        self.name = name
        self._format = table_format
        self._location = location

    def create_if_absent(self, partition_by: Sequence[str] = BY_CATEGORY) -> Self:
        """Create the table with its column comments. An existing table is left unchanged."""
        if self._format == PARQUET:
            labels = build_partition_labels(TABLE_SCHEMA, partition_by)
            partition_by = [
                f"{name} string COMMENT 'Names the partition'" for name in labels
            ]
        self._sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({TABLE_SCHEMA.toDDL()}) "
            f"USING `{self._format}` PARTITIONED BY ({', '.join(partition_by)})"
            + (self._location and f" LOCATION {self._location!r}")
        )
        return self

    def read(self) -> DataFrame:
        """Read the latest committed state of the table."""
        return self._refreshed().select(*TABLE_COLUMNS)

    def lookup(self, ids: Iterable[str]) -> DataFrame:
        return filter_by_ids(self.read(), ids)

    def select(self, partition_filter: PartitionFilter) -> DataFrame:
        """Read the rows matching ``partition_filter``, with partition pruning."""
        if not self._is_plain:
            return self.read().filter(partition_filter.condition())
        return self._rows_in(
            filter(partition_filter.may_match, self._partitions())
        ).filter(partition_filter.condition())

    def append(self, df: DataFrame) -> None:
        df = df.select(*TABLE_COLUMNS)
        if self._is_plain:
            df = self._for_writing(df, self._partitions_of(df))
        df.write.insertInto(self.name)

    def merge(
        self,
        changes: DataFrame,
        order_by: Sequence[str],
        batch: Batch | None = None,
        duplicates: DuplicatePolicy = DuplicatePolicy.LATEST,
    ) -> None:
        """Upsert ``changes``, applying them in ``order_by`` order.

        The table doesn't record ``batch``. Replaying a batch is idempotent for rows with an order
        id, but duplicates rows without one; use a quarantine to exclude those.
        """
        source = self.merge_source(changes, order_by, duplicates)
        if not self._is_plain:
            renamed = source.toDF(*(f"new_{name}" for name in source.columns))
            statement = renamed.mergeInto(
                self.name, col("order_id") == col("new_order_id")
            )
            statement = statement.whenMatched().update(
                _build_update_assignments(UPDATED_COLUMNS)
            )
            statement.whenNotMatched().insert(
                _build_update_assignments(TABLE_COLUMNS)
            ).merge()
            return
        if duplicates == DuplicatePolicy.STRICT:
            validate_cardinality(self.read(), changes, sequence=order_by[-1])
        with cached(source):
            # The source's partitions are rewritten anyway, so only scan the others for matches.
            affected_partitions = self._partitions_of(source)
            if other_partitions := self._partitions() - affected_partitions:
                affected_partitions |= self._partitions_of(
                    semi_join_orders(self._rows_in(other_partitions), source)
                )
            merge_fn = merge_in_bulk if source.count() > BULK_ROWS else merge
            self._rewrite(
                affected_partitions, lambda df: merge_fn(df, source, order_by=[])
            )

    def merge_source(
        self, changes: DataFrame, order_by: Sequence[str], duplicates: DuplicatePolicy
    ) -> DataFrame:
        """Build the source rows so that a standard, strict ``MERGE`` honors ``duplicates``."""
        if duplicates == DuplicatePolicy.LATEST:
            return compact_changes(changes, TABLE_COLUMNS, order_by)
        if duplicates == DuplicatePolicy.KEEP:
            return compact_matched_changes(self.read(), changes, order_by)
        return changes.select(*TABLE_COLUMNS)

    def delete_orders(self, orders: DataFrame) -> None:
        """Delete every row whose order id is in ``orders``."""
        if self._is_plain:
            affected_partitions = self._partitions_of(
                semi_join_orders(self.read(), orders)
            )
            self._rewrite(affected_partitions, lambda df: anti_join_orders(df, orders))
            return
        ids_to_delete = order_ids(orders).toDF("doomed_id")
        statement = ids_to_delete.mergeInto(
            self.name, col("order_id") == col("doomed_id")
        )
        statement.whenMatched().delete().merge()

    def delete_where(self, condition: str) -> None:
        """Delete the rows for which the SQL ``condition`` is true. Null counts as false."""
        if self._is_plain:
            keep_condition = ~coalesce(expr(condition), lit(False))
            affected_partitions = self._partitions_of(self.read().filter(condition))
            self._rewrite(affected_partitions, lambda df: df.filter(keep_condition))
        else:
            self._sql(f"DELETE FROM IDENTIFIER(:name) WHERE {condition}")

    def _partitions_of(self, df: DataFrame) -> set[str]:
        labeled_df = df.withColumns(self._labels)
        return set(labeled_df.agg(collect_set(self._partition_path())).first()[0])

    def _for_writing(self, df: DataFrame, partitions: set[str]) -> DataFrame:
        """Add partition labels, rebalancing only if a task could write too many files."""
        df = df.select(*TABLE_COLUMNS).withColumns(self._labels)
        if len(partitions) > MAX_FILES_PER_TASK:
            return df.hint("rebalance", *self._labels)
        return df

    def _rewrite(
        self, partitions: set[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite ``partitions`` with ``transform``, keeping old files for concurrent readers."""
        if not partitions:
            return
        root = f"{self._details['Location']}/rewrite-{uuid.uuid4().hex}"
        df = self._for_writing(transform(self._rows_in(partitions)), partitions)
        df = df.sortWithinPartitions(*self._labels, "order_id")
        df.write.partitionBy(*self._labels).parquet(root)
        existing = self._partitions()
        for path in partitions:
            spec = ", ".join(
                "{}={!r}".format(*segment.split("=")) for segment in path.split("/")
            )
            action = (
                f"PARTITION ({spec}) SET"
                if path in existing
                else f"ADD PARTITION ({spec})"
            )
            self._sql(
                f"ALTER TABLE IDENTIFIER(:name) {action} LOCATION {root + '/' + path!r}"
            )

    def _rows_in(self, partitions: Iterable[str]) -> DataFrame:
        return self._refreshed().filter(self._partition_path().isin([*partitions]))[
            [*TABLE_COLUMNS]
        ]

    def _partition_path(self) -> Column:
        return concat_ws("/", *(concat(lit(f"{name}="), name) for name in self._labels))

    def _partitions(self) -> set[str]:
        return {
            path for (path,) in self._sql("SHOW PARTITIONS IDENTIFIER(:name)").collect()
        }

    def _refreshed(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _sql(self, statement: str) -> DataFrame:
        return self.spark.sql(statement, args={"name": self.name})

    @cached_property
    def _details(self) -> dict[str, str]:
        return dict(
            row[:2]
            for row in self._sql("DESCRIBE EXTENDED IDENTIFIER(:name)").collect()
        )

    @cached_property
    def _labels(self) -> dict[str, Column]:
        labels = (
            name
            for name in self.spark.table(self.name).columns
            if name.endswith("_part")
        )
        return build_partition_labels(
            TABLE_SCHEMA, [name.removesuffix("_part") for name in labels]
        )

    @property
    def _is_plain(self) -> bool:
        return bool(self._labels)


def _build_update_assignments(columns: Sequence[str]) -> dict[str, Column]:
    return {name: col(f"new_{name}") for name in columns}
