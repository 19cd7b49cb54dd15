"""Table maintenance jobs. Each replaces folders in one atomic commit, without blocking readers."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    lit,
    min_by,
    regexp_extract,
    struct,
)

from orderfeed.functions.rows import has_order_id
from orderfeed.operators.decode import decode
from orderfeed.operators.lookup import semi_join_orders
from orderfeed.operators.reconcile import (
    get_last_update_time,
    apply_repairs,
    find_required_repairs,
    join_state_mismatches,
)
from orderfeed.operators.reports import latest_first_sort_key
from orderfeed.operators.skew import join_per_key
from orderfeed.scratch import materialize
from orderfeed.tables.commit_log import Batch, Change, Snapshot
from orderfeed.tables.order_table import OrderTable
from orderfeed.tables.table import PIECE, Table, file_path, folder_path

TARGET_FILE_BYTES = 128 * 1024 * 1024
COMPACT_EVERY = 200


class RowCountError(RuntimeError):
    """Raised when a rewrite produces an unexpected row count. The rewrite is not committed."""


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> Snapshot:
    """Compact the small files of each partition into files of about ``target_bytes``.

    Rows are repartitioned by output file, so a large partition is spread across tasks.
    Folders whose files are already large enough are not read.
    """

    def prepare_compaction(now: Snapshot) -> Change | None:
        folders, num_output_files = _find_compaction_candidates(
            table, now, target_bytes
        )
        if not folders:
            return None
        cumulative_bytes = F.sum("length").over(
            Window.partitionBy("partition").orderBy("file")
        )
        file_group = floor((cumulative_bytes - col("length") / 2) / target_bytes).alias(
            PIECE
        )
        small_files_df, remaining_parts = table.take_out(now, folders)
        compacted_df = (
            small_files_df.withColumn("file", file_path())
            .join(_list_data_files(table, folders).select("file", file_group), "file")
            .repartition(num_output_files, *now.partition_by, PIECE)
            .select(*now.schema.names, PIECE)
        )
        new_parts = table.write_tasks(compacted_df, now.partition_by, max_file_rows=0)
        result = replace(now, stored=remaining_parts + new_parts)
        _validate_row_count(table, expected=now.stored.rows, found=result.stored.rows)
        return Change("compact", result, {"carried": new_parts.rows}, keeps_rows=True)

    return table.commit(prepare_compaction)


def append_compacting(
    table: Table, rows: DataFrame, batch: Batch | None = None
) -> None:
    """Append a micro-batch and compact small files every ``COMPACT_EVERY`` versions."""
    if table.append(rows, batch).version % COMPACT_EVERY == 0:
        compact(table)


def compaction_report(table: Table, before: Snapshot, after: Snapshot) -> DataFrame:
    """Report each partition's final row and order counts, and its file counts before and after."""

    def count_files(snapshot: Snapshot, alias: str) -> DataFrame:
        file_col = file_path() if snapshot.stored.rows else lit(None)
        df = table.scan(snapshot.stored.paths, snapshot.schema).withColumn(
            "file", file_col
        )
        return df.groupBy(*partition_cols).agg(count_distinct("file").alias(alias))

    partition_cols = after.partition_by
    report_df = (
        table.read(after)
        .groupBy(*partition_cols)
        .agg(
            count("*").alias("row_count"), count_distinct("order_id").alias("order_ids")
        )
    )
    for file_counts_df in (
        count_files(before, "files_before"),
        count_files(after, "files_after"),
    ):
        report_df = join_per_key(report_df, file_counts_df, partition_cols, "left")
    return report_df


def change_layout(table: Table, partition_by: Sequence[str]) -> Snapshot:
    """Rewrite the table with new partition columns, committing only if the row count matches."""

    def prepare_rewrite(now: Snapshot) -> Change | None:
        new_layout = replace(now, partition_by=tuple(partition_by))
        if new_layout == now:
            return None
        new_parts = table.write(table.scan(now.stored.paths, now.schema), new_layout)
        actual_count = table.scan(new_parts.paths, now.schema).count()
        _validate_row_count(table, expected=now.stored.rows, found=actual_count)
        result = replace(new_layout, stored=new_parts)
        return Change(
            "change_layout", result, {"carried": new_parts.rows}, keeps_rows=True
        )

    return table.commit(prepare_rewrite)


def repair(table: OrderTable, removed_rows: Table) -> Snapshot:
    """Keep the latest row per order, moving duplicates and rows with no id to ``removed_rows``.

    Rows are archived before they are deleted from the table, so a crash cannot lose them.
    """
    archive = removed_rows.create_if_absent(table.snapshot().schema).snapshot()
    # Exact duplicates can only be distinguished by their file and row index.
    position = struct(
        folder_path().alias("folder"), "_metadata.file_name", "_metadata.row_index"
    )

    def prepare_deduplication(now: Snapshot) -> Change | None:
        if not now.stored.rows:
            return None
        surplus_df = materialize(
            _find_surplus_rows(table.read(now).withColumn("_place", position)),
            "surplus",
        )
        if not (
            match_counts := dict(surplus_df.groupBy("_place.folder").count().collect())
        ):
            return None
        # Build on the initial snapshot to discard rows archived by an attempt that hit a conflict.
        new_archive = replace(
            archive, stored=archive.stored + removed_rows.write(surplus_df, archive)
        )
        batch = Batch(f"repair of {table.name}", now.version)
        removed_rows.commit(lambda _: Change("set_aside", new_archive), batch)

        def drop_surplus_rows(rows: DataFrame) -> DataFrame:
            return rows.withColumn("_place", position).join(
                surplus_df, "_place", "left_anti"
            )

        change = table.rewritten(
            "repair", now, match_counts, drop_surplus_rows, "deleted"
        )
        _validate_row_count(
            table,
            now.stored.rows - sum(match_counts.values()),
            change.result.stored.rows,
        )
        return change

    return table.commit(prepare_deduplication, settled=True)


def mend(table: OrderTable, records: DataFrame) -> Snapshot:
    """Backfill missing orders and update stale rows from the topic's ``records`` in one commit.

    The table's last update time is both the cutoff for ``records`` and the timestamp given to
    repaired rows. The cutoff therefore does not advance, which makes the operation idempotent.
    """

    def prepare_reconciliation(now: Snapshot) -> Change | None:
        stored_df = table.read(now)
        cutoff = get_last_update_time(stored_df)
        source_df = decode(records.filter(col("arrived_at") <= cutoff))
        repairs_df = materialize(
            find_required_repairs(
                source_df.withColumn("updated_time", cutoff), stored_df
            ),
            "mends",
        )
        if repairs_df.isEmpty():
            return None
        stale_counts = table.rows_per_folder(
            now, lambda rows: join_state_mismatches(rows, repairs_df, "sent")
        )
        return table.rewritten(
            "mend",
            now,
            stale_counts,
            lambda rows: apply_repairs(rows, repairs_df),
            "updated",
        )

    return table.commit(prepare_reconciliation, settled=True)


def _find_surplus_rows(rows: DataFrame) -> DataFrame:
    keyed_df = rows.filter(has_order_id())
    duplicate_ids_df = keyed_df.groupBy("order_id").count().filter(col("count") > 1)
    duplicates_df = semi_join_orders(
        keyed_df, materialize(duplicate_ids_df, "repeated-ids")
    )
    latest_df = duplicates_df.groupBy("order_id").agg(
        min_by("_place", struct(latest_first_sort_key(), "_place")).alias("_place")
    )
    surplus_df = duplicates_df.join(latest_df, "_place", "left_anti")
    return surplus_df.unionByName(rows.filter(~has_order_id()))


def _list_data_files(table: Table, folders: Sequence[str]) -> DataFrame:
    """List each ``file`` with its ``folder``, ``partition`` and ``length``, without opening it."""
    paths = [table.data_path(folder) for folder in folders]
    return table.spark.read.load(paths, "binaryFile", recursiveFileLookup=True).select(
        file_path().alias("file"),
        folder_path().alias("folder"),
        regexp_extract(folder_path(), r"(/\w+_part=[^/]*)+", 0).alias("partition"),
        "length",
    )


def _find_compaction_candidates(
    table: Table, now: Snapshot, target_bytes: int
) -> tuple[list[str], int]:
    """Return the folders worth compacting and the expected number of output files."""
    if not now.stored.paths:
        return [], 0
    stats_by_partition = defaultdict(list)
    grouped_files = _list_data_files(table, now.stored.paths).groupBy(
        "partition", "folder"
    )
    for row in grouped_files.agg(
        F.sum("length").alias("bytes"), count("*").alias("files")
    ).collect():
        stats_by_partition[row.partition].append(row)
    candidates, num_output_files = [], 0
    for folder_stats in stats_by_partition.values():
        if sum(row.bytes for row in folder_stats) > target_bytes:
            folder_stats = [
                row for row in folder_stats if 2 * row.bytes <= row.files * target_bytes
            ]
        target_file_count = math.ceil(
            sum(row.bytes for row in folder_stats) / target_bytes
        )
        if target_file_count < sum(row.files for row in folder_stats):
            candidates += [row.folder for row in folder_stats]
            num_output_files += target_file_count
    return candidates, num_output_files


def _validate_row_count(table: Table, expected: int, found: int) -> None:
    if found != expected:
        raise RowCountError(
            f"Rewriting {table.path} gave {found} rows instead of {expected}"
        )
