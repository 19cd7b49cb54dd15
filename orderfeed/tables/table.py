"""A partitioned Parquet table with atomic commits and snapshot isolation for readers."""

from __future__ import annotations

import logging
import random
import time
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    concat,
    concat_ws,
    count,
    left,
    length,
    lit,
    spark_partition_id,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from orderfeed.paths import SharedPath
from orderfeed.tables.commit_log import Batch, Change, CommitLog, Parts, Snapshot
from orderfeed.tables.layout import build_partition_labels

log = logging.getLogger(__name__)

MAX_FILE_ROWS = 5_000_000
MAX_COMMIT_ATTEMPTS = 100

# Name of the optional column that splits a partition's rows across several folders.
PIECE = "piece"

_HISTORY_SCHEMA = """
    version bigint, committed_at timestamp, operation string,
    writer string, batch_id bigint, batch_time timestamp,
    source_rows bigint, inserted bigint, updated bigint, deleted bigint, carried bigint,
    stored_rows bigint, changes string, pending array<string>
"""


class CommitConflictError(RuntimeError):
    """Raised when every commit attempt conflicts with a concurrent writer."""


class Table:
    """A versioned table stored at ``path``. All earlier versions remain readable."""

    # Folders and files are range-clustered by these columns, so a few keys touch only a few files.
    sort_by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._log = CommitLog(SharedPath(spark, f"{self.path}/commits"))

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def create_if_absent(
        self, schema: StructType, partition_by: Sequence[str] = ()
    ) -> Self:
        """Create an empty table. An existing table keeps its data, schema and partitioning."""
        if not self._log.has(0):
            empty_snapshot = Snapshot(-1, schema.toNullable(), tuple(partition_by))
            self._log.try_commit(
                empty_snapshot, Change("create", empty_snapshot), batch=None
            )
        return self

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version`` (default: the latest commit)."""
        return self._log.snapshot(version)

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read ``snapshot`` (default: the latest). Later commits don't affect the result."""
        snapshot = snapshot or self.snapshot()
        return self.scan(snapshot.stored.paths, snapshot.schema)

    def history(self) -> DataFrame:
        """Return one row per commit, with the metadata recorded at commit time."""
        reader = self.spark.read.schema(_HISTORY_SCHEMA)
        return reader.json(str(self._log.folder), recursiveFileLookup=True)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> Snapshot:
        def prepare_append(snapshot: Snapshot) -> Change:
            new_parts = self.write(rows, snapshot)
            result = replace(snapshot, stored=snapshot.stored + new_parts)
            return Change("append", result, {"inserted": new_parts.rows})

        return self.commit(prepare_append, batch, settled=True)

    def overwrite(self, rows: DataFrame, batch: Batch | None = None) -> Snapshot:
        """Overwrite all partitions, preserving the partitioning and column comments."""

        def prepare_overwrite(snapshot: Snapshot) -> Change:
            new_parts = self.write(rows, snapshot)
            result = replace(snapshot, stored=new_parts, pending=Parts())
            return Change("overwrite", result, {"inserted": new_parts.rows})

        return self.commit(prepare_overwrite, batch)

    def settle(self) -> Snapshot:
        """Return the latest snapshot. Subclasses with pending changes compact them first."""
        return self.snapshot()

    def commit(
        self,
        prepare: Callable[[Snapshot], Change | None],
        batch: Batch | None = None,
        settled: bool = False,
    ) -> Snapshot:
        """Commit the change that ``prepare`` builds from the latest snapshot and return the result.

        Uses optimistic concurrency: each version builds on the previous one, so a conflicting
        change is rebased or prepared again. With ``settled``, it is only prepared from a snapshot
        with no pending changes. This is a no-op if ``batch`` is already committed.
        """
        for attempt in range(MAX_COMMIT_ATTEMPTS):
            parent = self.settle() if settled else self.snapshot()
            if parent.includes(batch):
                log.info("%s already includes batch %d", self.name, batch.batch_id)
                return parent
            if settled and parent.pending.paths:
                continue
            if not (change := prepare(parent)):
                return parent
            while change:
                if committed := self._log.try_commit(parent, change, batch):
                    return committed
                log.info(
                    "%s got version %d from another writer",
                    self.name,
                    parent.version + 1,
                )
                latest = self.snapshot()
                parent, change = latest, _rebase_change(change, parent, latest)
            time.sleep(random.uniform(0, 0.05 * attempt))
        raise CommitConflictError(
            f"No commit to {self.path} in {MAX_COMMIT_ATTEMPTS} attempts"
        )

    def scan(self, folders: Collection[str], schema: StructType) -> DataFrame:
        """Read the given data folders. Use ``folder_path()`` to get each row's source folder."""
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema)
        return reader.parquet(*map(self.data_path, folders), recursiveFileLookup=True)

    def write(self, rows: DataFrame, layout: Snapshot) -> Parts:
        """Write ``rows`` to new folders using ``layout``. They are not visible until committed.

        Both shuffle strategies write a small partition as one file and split a large one by task.
        """
        rows = rows.selectExpr(*layout.schema.names).to(layout.schema)
        if self.sort_by:
            range_keys = *layout.partition_by, *self.sort_by, xxhash64(*rows.columns)
            rows = rows.repartitionByRange(*range_keys).withColumn(
                PIECE, spark_partition_id()
            )
        elif layout.partition_by:
            rows = rows.hint("rebalance", *layout.partition_by)
        return self.write_tasks(rows, layout.partition_by)

    def write_tasks(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        max_file_rows: int = MAX_FILE_ROWS,
        row_weight: Column | int = 0,
        prefix: str = "",
    ) -> Parts:
        """Write ``rows`` without a shuffle: each task writes a file per output folder."""
        root = prefix + uuid.uuid4().hex
        observation = Observation()
        labels = build_partition_labels(rows.schema, partition_by)
        partition_cols = [*labels, PIECE] if PIECE in rows.columns else [*labels]
        if partition_cols or self.sort_by:
            rows = rows.withColumns(labels).sortWithinPartitions(
                *partition_cols, *self.sort_by
            )
        folder = concat(
            lit(root),
            *(part for name in partition_cols for part in (lit(f"/{name}="), name)),
        )
        # Collect metrics in the write stage, where Spark counts a retried task only once.
        observed_df = rows.observe(
            observation,
            concat_ws(" ", collect_set(folder)).alias("folders"),
            count("*").alias("rows"),
            F.sum(lit(row_weight)).alias("weight"),
        )
        writer = observed_df.write.partitionBy(*partition_cols).option(
            "maxRecordsPerFile", max_file_rows
        )
        writer.parquet(self.data_path(root))
        metrics = observation.get
        return Parts(
            tuple(sorted(metrics["folders"].split())),
            metrics["rows"],
            metrics["weight"] or 0,
        )

    def take_out(
        self, snapshot: Snapshot, folders: Collection[str]
    ) -> tuple[DataFrame, Parts]:
        """Return the rows in ``folders`` and the snapshot's remaining stored parts."""
        selected_df = self.scan(folders, snapshot.schema)
        selected_paths = set(folders)
        remaining_paths = tuple(
            path for path in snapshot.stored.paths if path not in selected_paths
        )
        return selected_df, (
            Parts(remaining_paths, snapshot.stored.rows - selected_df.count())
            if remaining_paths
            else Parts()
        )

    def data_path(self, path: str) -> str:
        return f"{self.path}/data/{path}"


class StagingTable(Table):
    """A table that holds one batch at a time. Earlier versions are not retained."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._own_roots: set[str] = set()

    def overwrite(self, rows: DataFrame, batch: Batch | None = None) -> Snapshot:
        """Overwrite all rows and delete the files of earlier batches written by this instance."""
        snapshot = super().overwrite(rows, batch)
        for root in self._own_roots - _get_root_folders(snapshot.stored):
            SharedPath(self.spark, self.data_path(root)).remove()
            self._own_roots.remove(root)
        return snapshot

    def write(self, rows: DataFrame, layout: Snapshot) -> Parts:
        new_parts = super().write(rows, layout)
        self._own_roots |= _get_root_folders(new_parts)
        return new_parts


def file_path() -> Column:
    """Return the file path of a ``Table.scan`` row, relative to the data folder."""
    return substring_index("_metadata.file_path", "/data/", -1)


def folder_path() -> Column:
    """Return the folder of a ``Table.scan`` row, as recorded in the snapshot."""
    return left(file_path(), length(file_path()) - length("_metadata.file_name") - 1)


def _get_root_folders(parts: Parts) -> set[str]:
    return {path.partition("/")[0] for path in parts.paths}


def _rebase_change(change: Change, parent: Snapshot, latest: Snapshot) -> Change | None:
    """Rebase a data-preserving change if concurrent commits only added folders, as merges do."""
    added_stored = latest.stored.since(parent.stored)
    added_pending = latest.pending.since(parent.pending)
    same_layout = latest.partition_by == parent.partition_by
    if not (change.keeps_rows and same_layout) or None in (added_stored, added_pending):
        return None
    stored = change.result.stored + added_stored
    pending = change.result.pending + added_pending
    return replace(
        change, result=replace(change.result, stored=stored, pending=pending)
    )
