"""Split documents into shards balanced by bytes, tokens and rows, using vector bin packing.

Identical texts form a group whose demand is a vector of those three loads. Groups are assigned
largest first, each to the shard whose residual capacity has the highest weighted dot product with
its demand.

To parallelize the packing, groups are bucketed into tiers by order of magnitude, and each tier is
hashed into partitions (``lot``) of a fixed target size. Each partition fills its share of the
capacity left by the larger tiers. Only the shard loads are collected between tiers.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from orderfeed.llm.columns import first_per_key, text_hash, text_or_empty, word_count
from orderfeed.operators.skew import join_per_key
from orderfeed.operators.timeline import sum_before, with_running_aggregates
from orderfeed.scratch import materialize

GROUPS_PER_PARTITION = 20_000
_LOAD_COLUMNS = ("size", "tokens", "rows")
# Rows get a low weight: the small groups assigned last balance them at almost no cost in bytes.
_LOAD_WEIGHTS = np.array([1.0, 1.0, 0.1])
# To allow that, bytes may deviate by the median group size, capped at this fraction of a shard.
_MAX_TOLERANCE = 0.01
# Maximum byte gap between a shard and the emptiest one, as a multiple of the current group's size.
_MAX_LEAD = 3
_TIER_RATIO = 512
_PARTS_PER_SHARD = 64


def assign_shards(
    docs: DataFrame, num_shards: int, lot_groups: int = GROUPS_PER_PARTITION
) -> DataFrame:
    """Return the shard manifest, with one row per row of ``docs``.

    The columns are ``doc_id``, ``key`` (text hash), ``size`` (UTF-8 bytes plus one for a
    separator), ``tokens`` (word count), ``text_crc32``, and the zero-based ``shard`` and ``slot``
    (position within the shard).

    Byte balance takes priority: a shard is skipped if it lacks capacity or is far fuller than the
    emptiest. A group is split only if its bytes exceed a shard's capacity and it has at least one
    row per shard. Slots are ordered by hash, which randomizes the order within a shard. The result
    does not depend on the input partitioning.

    Null text is treated as empty. Duplicate rows and rows with a null id each get a slot. Other
    columns are ignored, and empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    text = text_or_empty()
    rows = docs.select(
        "doc_id",
        text_hash(text).alias("key"),
        (octet_length(text).cast("long") + 1).alias("size"),
        word_count(text).alias("tokens"),
        crc32(text).alias("text_crc32"),
    )
    manifest_columns = rows.columns
    rows = materialize(rows.withColumn("order", xxhash64("doc_id", "key")), "measured")
    rows = _split_oversized_groups(rows, num_shards)
    groups = rows.withColumn("rows", lit(1)).groupBy("key", "part")
    groups = materialize(groups.agg(*_sum_loads()), "groups")
    assigned = join_per_key(
        rows, _assign_groups(groups, num_shards, lot_groups), ["key", "part"], "inner"
    )
    assigned = materialize(assigned, "placed")
    numbered = with_running_aggregates(
        assigned, ["shard"], ["order", "part"], slot=sum_before(lit(1))
    )
    return numbered.select(*manifest_columns, "shard", "slot")


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write ``slot``, ``doc_id`` and ``text`` to a new Parquet dataset partitioned by ``shard``."""
    texts = docs.select(
        text_hash(text_or_empty()).alias("key"), text_or_empty().alias("text")
    )
    rows = join_per_key(
        manifest, first_per_key(texts, "key", col("key")), ["key"], "inner"
    )
    rows = rows.select("shard", "slot", "doc_id", "text").repartitionByRange(
        "shard", "slot"
    )
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def fill_shards(demands: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Return a shard for each row of ``demands``, reducing its ``residual`` capacity in place."""
    assignments = np.zeros(len(demands), np.int32)
    weighted = demands * _LOAD_WEIGHTS
    sizes, free_space = demands[:, 0], residual[:, 0]
    tolerance = min(np.median(sizes), _MAX_TOLERANCE * free_space.mean())
    for group in np.argsort(-weighted.sum(axis=1), stable=True):
        max_free = free_space.max()
        required = (
            min(max(sizes[group], max_free - _MAX_LEAD * sizes[group]), max_free)
            - tolerance
        )
        assignments[group] = np.where(
            free_space >= required, residual @ weighted[group], -np.inf
        ).argmax()
        residual[assignments[group]] -= demands[group]
    return assignments


def _sum_loads() -> list[Column]:
    return [F.sum(name).alias(name) for name in _LOAD_COLUMNS]


def _split_oversized_groups(rows: DataFrame, num_shards: int) -> DataFrame:
    """Add ``part``, which is 0 except in oversized groups (always fewer than ``num_shards``)."""
    bytes_per_shard = (rows.agg(F.sum("size")).first()[0] or 0) / num_shards
    is_oversized = (
        (F.sum("size") > bytes_per_shard) & (F.count("*") >= num_shards)
    ).alias("oversized")
    keys = [
        group.key
        for group in rows.groupBy("key").agg(is_oversized).filter("oversized").collect()
    ]
    unsplit = rows.filter(~col("key").isin(keys)).withColumn("part", lit(0))
    if not keys:
        return unsplit
    # Splitting by row number also separates rows that are identical in every column.
    oversized = rows.filter(col("key").isin(keys))
    oversized = materialize(
        oversized.withColumn("row_no", monotonically_increasing_id()), "oversized"
    )
    numbered = with_running_aggregates(
        oversized, ["key"], ["order", "row_no"], place=sum_before(lit(1))
    )
    part = col("place") % (num_shards * _PARTS_PER_SHARD)
    return unsplit.union(numbered.select(*rows.columns, part.alias("part")))


def _assign_groups(groups: DataFrame, num_shards: int, lot_groups: int) -> DataFrame:
    """Assign groups to shards tier by tier, returning ``key``, ``part`` and ``shard``."""
    totals = np.array([total or 1 for total in groups.agg(*_sum_loads()).first()])
    shares = (
        col(name) / int(total)
        for name, total in zip(_LOAD_COLUMNS, totals, strict=True)
    )
    groups = groups.withColumn(
        "tier", floor(-log(float(_TIER_RATIO), greatest(*shares)))
    )
    residual = np.tile(totals / num_shards, (num_shards, 1))
    assignments = [groups.select("key", "part", lit(0).alias("shard")).limit(0)]
    for tier, count in sorted(groups.groupBy("tier").count().collect()):
        tier_groups = groups.filter(col("tier") == tier)
        num_partitions = math.ceil(count / lot_groups)
        assigned = materialize(
            _assign_tier(tier_groups, num_partitions, residual, totals), "tier"
        )
        for shard, *load in assigned.groupBy("shard").agg(*_sum_loads()).collect():
            residual[shard] -= load
        assignments.append(assigned.select("key", "part", "shard"))
    return reduce(lambda acc, df: acc.union(df), assignments)


def _assign_tier(
    groups: DataFrame, num_partitions: int, residual: np.ndarray, totals: np.ndarray
) -> DataFrame:
    residual = residual.clip(min=np.finfo(float).eps)
    proportions = residual / residual.sum(axis=0)

    def assign_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("part", "ascending")])
        demands = np.column_stack([table[name] for name in _LOAD_COLUMNS]) / totals
        return table.append_column(
            "shard", [fill_shards(demands, proportions * demands.sum(axis=0))]
        )

    partitioned = groups.withColumn(
        "lot", pmod(xxhash64("key", "part"), lit(num_partitions))
    )
    return partitioned.groupBy("lot").applyInArrow(
        assign_partition, f"{partitioned.schema.toDDL()}, shard int"
    )
