"""Replay a topic from a static archive."""

from __future__ import annotations

import math
import time
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, unix_micros

from orderfeed.operators.offsets import get_end_positions, filter_from_positions
from orderfeed.operators.timeline import previous, sum_before, with_running_aggregates
from orderfeed.paths import SharedPath
from orderfeed.schema import ARRIVAL_ORDER, RECORD_ID_COLUMNS, RECORD_SCHEMA
from orderfeed.sources.topic import RECORD_CODEC, FileTopic

_MIN_RECORDS_PER_TASK = 10_000
# Up to this many batches, one scan per batch is cheaper than shuffling the messages.
_MAX_SCANS = 8


class ArchivedTopic(FileTopic):
    """A topic backed by unordered records in Parquet.

    ``now`` is the simulated stream start time and defaults to after the last record. ``latest``
    resolves to the topic's end offsets as of that time.
    """

    def __init__(self, spark: SparkSession, path: str, now: datetime | None = None):
        super().__init__(spark, path)
        self._now = now

    def records_for_decoding(self) -> DataFrame:
        return self._on_all_cores(self.records())

    def latest_positions(self) -> DataFrame:
        if self._now is None:
            return super().latest_positions()
        return get_end_positions(self.records().filter(col("arrived_at") < self._now))

    def file_stream(
        self, limit: int | None, start: DataFrame, checkpoint: SharedPath
    ) -> DataFrame:
        """Stream the archive, reading it in place as a single batch if there is no limit.

        Archive files can't be consumed incrementally, so with a limit the unread records are first
        copied into the checkpoint in arrival order. Restarts reuse the first run's batching.
        """
        batches_dir = checkpoint / "in_arrival_order"
        if limit is not None and not (
            batches_dir.exists() or (checkpoint / "offsets").exists()
        ):
            self._cut_into_batches(
                filter_from_positions(self.records(), start), limit, batches_dir
            )
        if batches_dir.exists():
            files_per_batch = max(batches_dir.count("batch=0/*/*.parquet"), 1)
            reader = self.spark.readStream.schema(RECORD_SCHEMA).option(
                "maxFilesPerTrigger", files_per_batch
            )
            return reader.parquet(str(batches_dir), recursiveFileLookup=True)

        # The file source only accepts a single file via a glob, so use one matching just this path.
        parent_dir, separator, name = self.path.rpartition("/")
        reader = self.spark.readStream.schema(RECORD_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return self._on_all_cores(reader.parquet(f"{parent_dir}{separator}{{{name}}}"))

    def _on_all_cores(self, records: DataFrame) -> DataFrame:
        """Repartition the records if the archive has too few input splits to use all cores.

        Messages are highly compressed, so even a few megabytes take a single task seconds to parse.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        if 2 * self.records().rdd.getNumPartitions() > num_cores:
            return records
        return records.repartition(num_cores, *RECORD_ID_COLUMNS)

    def _cut_into_batches(
        self, records: DataFrame, batch_size: int, output_dir: SharedPath
    ) -> None:
        """Write one directory per batch of ``batch_size`` records, in arrival order.

        The file source batches by file count, so all directories but the last have equal counts.
        """
        staging_dir = output_dir.parent.new_draft()
        if filters := _build_batch_filters(records, batch_size):
            source_df = (
                self._on_all_cores(records)
                if batch_size > _MIN_RECORDS_PER_TASK
                else records
            )
            _write_batches_sequentially(
                [source_df.filter(batch_filter) for batch_filter in filters],
                staging_dir,
            )
        else:
            _write_batches_with_shuffle(records, batch_size, staging_dir)
        # The file source orders files only by modification time.
        now_ms = round(time.time() * 1000)
        for file in staging_dir.glob("batch=*/*/*.parquet"):
            (staging_dir / file).set_modified(
                now_ms + int(file.partition("/")[0].removeprefix("batch="))
            )
        if (
            min(staging_dir.glob("batch=0/*/*.parquet").values(), default=now_ms)
            != now_ms
        ):
            raise OSError(
                f"{output_dir} is on a file system that doesn't keep modification times as set"
            )
        staging_dir.publish_as(output_dir)


def _build_batch_filters(records: DataFrame, batch_size: int) -> list[Column] | None:
    """Build one filter per batch from the arrival sort key, without reading message payloads.

    Return None if there are too many batches, or if a boundary falls between duplicates, which no
    filter can separate. Empty input yields one empty batch so a job can save its starting offsets.
    """
    arrival_micros = unix_micros("arrived_at").alias("arrived_at")
    arrivals = records.select(arrival_micros, *RECORD_ID_COLUMNS)
    sort_key = struct(*ARRIVAL_ORDER)
    if arrivals.count() > batch_size * _MAX_SCANS:
        return None
    numbered_df = with_running_aggregates(
        arrivals,
        [],
        ARRIVAL_ORDER,
        number=sum_before(lit(1)),
        before=previous(sort_key),
    )
    is_batch_start = (col("number") > 0) & (col("number") % batch_size == 0)
    boundaries, batch_id_col = numbered_df.filter(is_batch_start).select(
        sort_key, "before"
    ).collect(), lit(0)
    for start_key, previous_key in boundaries:
        if start_key == previous_key:
            return None
        lower_bound = struct(
            *(lit(start_key[name]).cast("bigint").alias(name) for name in ARRIVAL_ORDER)
        )
        batch_id_col += (
            struct(arrival_micros, *RECORD_ID_COLUMNS) >= lower_bound
        ).cast("int")
    return [batch_id_col == batch_id for batch_id in range(len(boundaries) + 1)]


def _write_batches_sequentially(
    batches: list[DataFrame], output_dir: SharedPath
) -> None:
    """Write each batch without repartitioning, padding with empty files to equalize file counts."""
    batch_dirs = [output_dir / f"batch={batch_id}" for batch_id in range(len(batches))]
    for batch_df, batch_dir in zip(batches, batch_dirs):
        batch_df.write.parquet(str(batch_dir / "lane=0"), compression=RECORD_CODEC)
    file_counts = [batch_dir.count("*/*.parquet") for batch_dir in batch_dirs]
    for batch_dir, file_count in zip(batch_dirs[:-1], file_counts):
        for file_index in range(file_count, max(file_counts)):
            batches[0].limit(0).write.parquet(str(batch_dir / f"lane={file_index}"))


def _write_batches_with_shuffle(
    records: DataFrame, batch_size: int, output_dir: SharedPath
) -> None:
    """Write all batches in a single job, splitting each into at most one file per core."""
    num_cores = records.sparkSession.sparkContext.defaultParallelism
    files_per_batch = min(num_cores, math.ceil(batch_size / _MIN_RECORDS_PER_TASK))
    numbered_df = with_running_aggregates(
        records, [], ARRIVAL_ORDER, number=sum_before(lit(1))
    )
    partition_cols = {
        "batch": expr(f"number div {batch_size}"),
        "lane": col("number") % files_per_batch,
    }
    partitioned_df = (
        numbered_df.withColumns(partition_cols)
        .drop("number")
        .repartition(*partition_cols)
    )
    writer = partitioned_df.write.partitionBy(*partition_cols).option(
        "maxRecordsPerFile", 0
    )
    writer.parquet(str(output_dir), compression=RECORD_CODEC)
