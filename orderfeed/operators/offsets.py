"""Consumer positions, offset gaps and consumer lag for a topic.

``positions`` DataFrames have one row per partition: ``partition_id`` and ``next_offset``, the first
unread offset. ``progress`` is the service's batch progress log.
"""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    get,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
)

from orderfeed.operators.skew import join_per_key
from orderfeed.operators.timeline import (
    min_after,
    previous,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from orderfeed.schema import ARRIVAL_ORDER
from orderfeed.scratch import materialize

DEFAULT_BATCH_RECORDS = 3000
POSITIONS_SCHEMA = "partition_id bigint, next_offset bigint"

_MAX_LITERAL_BOUNDS = 32
_WORD_BITS = 64
_LAG_BLOCK_SIZE = 1024


class DataLossError(RuntimeError):
    """Raised when unread offsets are missing from the topic."""


def get_end_positions(records: DataFrame) -> DataFrame:
    """Return each partition's end offset, one past its last record."""
    return records.groupBy("partition_id").agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def max_positions(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the highest position for each partition in either input."""
    combined = left.unionByName(right)
    return combined.groupBy("partition_id").agg(
        F.max("next_offset").alias("next_offset")
    )


def get_committed_positions(progress: DataFrame) -> DataFrame:
    """Return each partition's last committed end offset. Uncommitted batches must be replayed."""
    committed = progress.filter(col("committed_at").isNotNull())
    last_end_offset = max_by("end_offset", "batch_id")
    return committed.groupBy("partition_id").agg(last_end_offset.alias("next_offset"))


def get_positions_at(progress: DataFrame, as_of: datetime) -> DataFrame:
    """Return the positions reached by batches committed at or before ``as_of``."""
    committed = progress.filter(col("committed_at") <= as_of)
    return committed.groupBy("partition_id").agg(
        F.max("end_offset").alias("next_offset")
    )


def get_group_positions(group_offsets: DataFrame) -> DataFrame:
    """Return each consumer group's most recently committed positions, so rewinds are respected."""
    latest_offset = F.max(struct("committed_at", "next_offset"))["next_offset"]
    return group_offsets.groupBy("group_id", "partition_id").agg(
        latest_offset.alias("next_offset")
    )


def resolve_positions(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Return a position per partition, resetting missing or expired ones to the end offset."""
    retained_ranges = records.groupBy("partition_id").agg(
        F.min("msg_offset").alias("oldest"), (F.max("msg_offset") + 1).alias("latest")
    )
    valid_offset = when(col("next_offset") >= col("oldest"), col("next_offset"))
    return retained_ranges.join(positions, "partition_id", "left").select(
        "partition_id", coalesce(valid_offset, "latest").alias("next_offset")
    )


def filter_from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Filter batch or streaming records to those at or after their partition's position.

    Partitions without a position are kept in full. A join can't skip files, so partitions with
    similar positions are first filtered by a shared literal lower bound.
    """
    starts = sorted(positions.select("next_offset", "partition_id").dropna().collect())
    chunk_size = max(1, math.ceil(len(starts) / _MAX_LITERAL_BOUNDS))
    for index in range(0, len(starts), chunk_size):
        offsets, partitions = zip(*starts[index : index + chunk_size], strict=True)
        is_below_bound = col("partition_id").isin(*partitions) & (
            col("msg_offset") < offsets[0]
        )
        records = records.filter(~is_below_bound)
    return (
        join_per_key(records, positions, ["partition_id"], "left")
        .filter(col("next_offset").isNull() | (col("msg_offset") >= col("next_offset")))
        .drop("next_offset")
    )


def assign_batches(
    records: DataFrame, max_records: int = DEFAULT_BATCH_RECORDS
) -> DataFrame:
    """Batch the records in arrival order and return each batch's offset range per partition."""
    arrivals = records.select(*ARRIVAL_ORDER)
    numbered = with_running_aggregates(
        arrivals, [], ARRIVAL_ORDER, number=sum_before(lit(1))
    )
    batch_no = call_function("div", col("number"), lit(max_records))
    return numbered.groupBy(batch_no.alias("batch_no"), "partition_id").agg(
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
        count("*").alias("records"),
    )


def find_offset_gaps(
    records: DataFrame, positions: DataFrame, fail_if_ahead: bool = False
) -> DataFrame:
    """Return the ranges of missing offsets, flagging those ahead of a consumer at ``positions``.

    A position below the oldest record means offsets expired unread, which also counts as a gap.
    """
    bitmaps = materialize(_build_offset_bitmaps(records), "offset-words")
    with_previous = with_running_aggregates(
        bitmaps, ["partition_id"], ["word"], last_seen=previous(col("highest"))
    )
    expected_offset = coalesce(col("last_seen") + 1, least("next_offset", "lowest"))
    has_gaps = bit_count("bits") < col("highest") - expected_offset + 1
    present_offsets = F.filter(
        sequence("lowest", "highest"),
        lambda offset: bit_get("bits", pmod(offset, _WORD_BITS).cast("int")) == 1,
    )
    first_missing = coalesce(get("present", col("place") - 1) + 1, "expected")
    last_missing = col("offset") - 1
    gaps = (
        join_per_key(with_previous, positions, ["partition_id"], "left")
        .filter(has_gaps)
        .select(
            "partition_id",
            "next_offset",
            expected_offset.alias("expected"),
            present_offsets.alias("present"),
        )
        .select("*", posexplode("present").alias("place", "offset"))
        .filter(first_missing <= last_missing)
        .select(
            "partition_id",
            first_missing.alias("first_missing"),
            last_missing.alias("last_missing"),
            (last_missing - first_missing + 1).alias("missing"),
            coalesce(last_missing >= col("next_offset"), lit(True)).alias("ahead"),
        )
    )
    if fail_if_ahead and (gap := gaps.filter("ahead").first()):
        raise DataLossError(
            f"Offsets {gap.first_missing} to {gap.last_missing} of partition {gap.partition_id} "
            "are missing and have not been read"
        )
    return gaps


def compute_consumer_lag(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the unread record count and expiry status for each row of ``get_group_positions``.

    Positions are unioned with the records and lag is computed with running aggregates in offset
    order, which avoids joining each record to every consumer group.
    """
    position_rows = positions.select("*", col("next_offset").alias("msg_offset"))
    timeline = _aggregate_offset_blocks(records, positions).unionByName(
        position_rows, allowMissingColumns=True
    )
    timeline = materialize(timeline, "lag")
    # Position rows have a null count, so they sort before the record at the same offset.
    with_lag = with_running_aggregates(
        timeline,
        ["partition_id"],
        ["msg_offset", "records"],
        read=sum_before(col("records")),
        unread=sum_after(col("records")),
        oldest_unread=min_after(col("arrived_at")),
        next_record=min_after(when(col("records") > 0, col("msg_offset"))),
    )
    is_expired = (col("read") == 0) & (col("next_record") > col("next_offset"))
    return with_lag.filter(col("records").isNull()).select(
        *positions.columns,
        "unread",
        "oldest_unread",
        coalesce(is_expired, lit(False)).alias("expired"),
    )


def with_first_covering_progress(
    records: DataFrame, progress: DataFrame, value_column: str, keep: Sequence[str]
) -> DataFrame:
    """Return each record's ``keep`` columns and the minimum ``value_column`` of covering batches.

    A batch covers a record if its end offset in that partition exceeds the record's offset. This
    range join is implemented as a union followed by a running minimum in offset order.
    """
    by_end_offset = progress.groupBy(
        "partition_id", col("end_offset").alias("msg_offset")
    )
    batch_ends = by_end_offset.agg(F.min(value_column).alias(value_column))
    timeline = records.select(
        "partition_id", "msg_offset", lit(True).alias("is_record"), *keep
    )
    timeline = timeline.unionByName(
        batch_ends.withColumn("is_record", lit(False)), allowMissingColumns=True
    )
    with_minimum = with_running_aggregates(
        timeline,
        ["partition_id"],
        ["msg_offset", "is_record"],
        least=min_after(col(value_column)),
    )
    return with_minimum.filter("is_record").select(
        *keep, col("least").alias(value_column)
    )


def _build_offset_bitmaps(records: DataFrame) -> DataFrame:
    """Pack offsets into 64-bit bitmaps so that up to 64 times fewer rows are shuffled."""
    offset = col("msg_offset")
    bit_index = pmod(offset, _WORD_BITS)
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
    return records.groupBy("partition_id", (offset - bit_index).alias("word")).agg(
        bit_or(bit_mask).alias("bits"),
        F.min(offset).alias("lowest"),
        F.max(offset).alias("highest"),
    )


def _aggregate_offset_blocks(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Aggregate records by offset block, or by offset within blocks that contain a position."""

    def with_block(df: DataFrame, offset_column: str) -> DataFrame:
        return df.withColumn(
            "block", col(offset_column) - pmod(offset_column, _LAG_BLOCK_SIZE)
        )

    block_keys = ["partition_id", "block"]
    position_blocks = with_block(positions, "next_offset").select(
        *block_keys, lit(True).alias("entered")
    )
    flagged = with_block(records, "msg_offset").join(
        position_blocks.distinct(), block_keys, "left"
    )
    offset_key = when(col("entered"), col("msg_offset"))
    return (
        flagged.groupBy(*block_keys, offset_key.alias("run"))
        .agg(
            F.min("msg_offset").alias("msg_offset"),
            count("*").alias("records"),
            F.min("arrived_at").alias("arrived_at"),
        )
        .drop("block", "run")
    )
