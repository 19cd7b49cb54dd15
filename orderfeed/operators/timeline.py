"""Skew-resistant running aggregates over the ordered rows of each key.

``Window.partitionBy(key)`` sends all rows of a hot order or topic partition to a single task.
This module range-partitions the rows into slices of roughly equal size. Windows run within a slice,
and for the few keys that span a boundary, each slice's total is carried into the following slices.
Boundaries are sampled, but they only affect how work is distributed: results are exact.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    from_json,
    get,
    last,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, TimestampType

from orderfeed.functions.rows import or_zero
from orderfeed.session import get_target_parallelism

SLICE_COLUMN = "slice_no"
MIN_SLICE_ROWS = 5_000
MAX_SLICES = 16_000
_KEY_HASH = "_key_hash"
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 64


class SliceBoundaries:
    """Range boundaries on ``order_by`` that split ``row_count`` rows into about ``num_slices`` slices."""

    def __init__(
        self, rows: DataFrame, order_by: Sequence[str], row_count: int, num_slices: int
    ):
        # Use microseconds: boundaries become a JSON literal, which truncates timestamps to milliseconds.
        self._position = struct(
            *(
                (
                    unix_micros(n).alias(n)
                    if rows.schema[n].dataType == TimestampType()
                    else n
                )
                for n in order_by
            )
        )
        positions = rows.select(self._position.alias("position"))
        self._type = ArrayType(positions.schema["position"].dataType)
        self.cuts = _sample_boundaries(
            positions, row_count, min(num_slices, MAX_SLICES)
        )

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Add each row's zero-based slice index: the number of boundaries at or before it.

        The binary search is unrolled so that Spark can compile it. Each step determines one more
        bit of the index.
        """
        rows = rows.withColumn(SLICE_COLUMN, lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = from_json(
                lit(json.dumps(self.cuts[2**bit - 1 :: 2 << bit])), self._type
            )
            in_upper_half = coalesce(
                self._position >= get(midpoints, col(SLICE_COLUMN)), lit(False)
            )
            rows = rows.withColumn(
                SLICE_COLUMN, 2 * col(SLICE_COLUMN) + in_upper_half.cast("int")
            )
        return rows


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding (or following) rows with the same key.

    ``combine`` merges the result within a slice with the column holding the other slices' result.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, str], Column]
    backwards: bool = False

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        sort_columns = [
            desc(name) if self.backwards else asc(name) for name in order_by
        ]
        window = Window.partitionBy(*partition_by).orderBy(*sort_columns)
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def total(self, order_by: Sequence[str]) -> Column:
        """Return the aggregate of a whole slice for ``groupBy``, where row order is not guaranteed."""
        if self.aggregate is not _last_non_null:
            return self.aggregate(self.value)
        sort_key = when(self.value.isNotNull(), struct(*order_by))
        return (
            min_by(self.value, sort_key)
            if self.backwards
            else max_by(self.value, sort_key)
        )


def previous(value: Column) -> RunningAggregate:
    """Return the last non-null ``value`` before the row. Wrap it in a struct to include nulls."""
    return RunningAggregate(value, _last_non_null, coalesce)


def following(value: Column) -> RunningAggregate:
    """Return the first non-null ``value`` after the row."""
    return RunningAggregate(value, _last_non_null, coalesce, backwards=True)


def sum_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, _null_safe_add)


def sum_after(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, _null_safe_add, backwards=True)


def min_after(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least, backwards=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    /,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add the named running aggregates, partitioned by ``keys`` and ordered by ``order_by``.

    Keys must not be null. ``rows`` are read more than once, so cache or materialize them if they
    are expensive to compute.
    """
    hashed = rows.withColumn(_KEY_HASH, xxhash64(*keys) if keys else lit(0))
    row_count = rows.count()
    slice_limit = _SLICES_PER_TASK * get_target_parallelism(rows.sparkSession)
    num_slices = min(math.ceil(row_count / MIN_SLICE_ROWS), slice_limit)
    boundaries = SliceBoundaries(hashed, [_KEY_HASH, *order_by], row_count, num_slices)
    sliced = boundaries.numbered(hashed)
    group_keys = [_KEY_HASH, *keys, SLICE_COLUMN]

    # At most two keys per slice touch a boundary, so MAX_SLICES bounds these totals and the broadcast.
    slice_totals = (
        sliced.filter(
            col(_KEY_HASH).isin({boundary[_KEY_HASH] for boundary in boundaries.cuts})
        )
        .groupBy(*group_keys)
        .agg(*(agg.total(order_by).alias(name) for name, agg in aggregates.items()))
    )
    carryover_columns = (
        agg.over(col(name), keys, [SLICE_COLUMN]).alias(name)
        for name, agg in aggregates.items()
    )
    carryover = broadcast(
        slice_totals.select(*group_keys, struct(*carryover_columns).alias("_carried"))
    )
    result_columns = {
        name: agg.combine(agg.over(agg.value, group_keys, order_by), f"_carried.{name}")
        for name, agg in aggregates.items()
    }
    return (
        sliced.join(carryover, group_keys, "left")
        .withColumns(result_columns)
        .select(*rows.columns, *aggregates)
    )


def _sample_boundaries(
    positions: DataFrame, row_count: int, num_slices: int
) -> list[dict]:
    if num_slices <= 1:
        return []
    sample_size = min(row_count, num_slices * _SAMPLES_PER_SLICE)
    stride = math.ceil(sample_size / num_slices)
    sorted_sample = sort_array(collect_list("position"))
    boundaries_expr = F.filter(
        sorted_sample, lambda _, index: (index > 0) & (index % stride == 0)
    )
    boundaries = (
        positions.sample(sample_size / row_count, seed=0)
        .agg(boundaries_expr)
        .first()[0]
    )
    return [boundary.asDict() for boundary in boundaries]


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _null_safe_add(left: Column, right: str) -> Column:
    return or_zero(left) + or_zero(right)
