"""Sequence packing of document chunks, using best-fit decreasing vector bin packing.

A training sequence has three capacity limits: tokens, documents and attention cost (the sum of
squared lengths, assuming no cross-document attention). Chunks are placed longest first. Among the
sequences where a chunk fits all three limits, it goes to the one left with the smallest weighted
residual norm.

To parallelize this, the sorted chunks are assigned round-robin to fixed-size partitions (the
``lot`` column), so each has the same length distribution. A task packs a partition using only the
lengths, without the token IDs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from orderfeed.llm.columns import unwrap_rows, wrap_rows
from orderfeed.operators.timeline import sum_before, with_running_aggregates
from orderfeed.scratch import materialize

PIECES_PER_PARTITION = 20_000


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits. ``attention`` is a fraction of the cost of one full-length chunk.

    ``weights`` scales unused token, document and attention capacity in the residual norm. Unused
    tokens become padding, so by default the other two only break near ties.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-5, 1e-5)

    def __post_init__(self):
        if (
            min(self.tokens, self.documents, self.attention) <= 0
            or min(self.weights) < 0
        ):
            raise ValueError(f"Out of range: {self}")


def pack(
    chunks: DataFrame,
    capacity: Capacity = Capacity(),
    lot_pieces: int = PIECES_PER_PARTITION,
) -> DataFrame:
    """Pack rows by ``length``, adding ``sequence_id`` and the token ``offset`` in that sequence.

    Every row is placed exactly once, including duplicates. Ties on length are broken by a hash of
    the full row, so the result is independent of input order and partitioning. A null length counts
    as 0, and a length above the token capacity raises ``ValueError``. A chunk that exceeds the
    attention limit by itself gets its own sequence. Other columns are preserved unless an output
    column of the same name overwrites them. Empty input produces empty output.
    """
    length = coalesce(col("length").cast("long"), lit(0))
    df = wrap_rows(chunks, length=length, row_no=monotonically_increasing_id())
    # Materialize so the generated row IDs stay stable across task retries.
    df = materialize(
        df.withColumn("mark", xxhash64(col("row").cast("string"))), "pieces"
    )
    is_invalid = ~col("length").between(0, capacity.tokens)
    row_count, invalid_count = df.agg(count("*"), count_if(is_invalid)).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} pieces don't have 0 to {capacity.tokens} tokens"
        )
    placements = _compute_placements(
        df.drop("row"), capacity, lots=max(1, math.ceil(row_count / lot_pieces))
    )
    return unwrap_rows(df.join(placements, "row_no"), "sequence_id", "offset")


def _compute_placements(chunks: DataFrame, capacity: Capacity, lots: int) -> DataFrame:
    """Return the ``sequence_id`` and ``offset`` for each ``row_no``."""

    def pack_partition(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("rank", "descending")])
        local_ids, offsets = pack_best_fit(table["length"].to_numpy(), capacity)
        sequence_ids = local_ids * lots + key[0].as_py()
        return pa.table(
            {"row_no": table["row_no"], "sequence_id": sequence_ids, "offset": offsets}
        )

    ranked = with_running_aggregates(
        chunks, [], ["length", "mark", "row_no"], rank=sum_before(lit(1))
    )
    partitioned = ranked.select(
        "row_no", "length", "rank", (col("rank") % lots).alias("lot")
    )
    return partitioned.groupBy("lot").applyInArrow(
        pack_partition, "row_no long, sequence_id long, offset long"
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: Capacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in input order and return each one's zero-based sequence ID and offset."""
    limits = np.array(
        [capacity.tokens, capacity.documents, capacity.attention * capacity.tokens**2]
    )
    weights = np.array(capacity.weights) / limits**2
    demands = np.column_stack([lengths, np.ones(len(lengths)), lengths**2])
    residual = np.tile(limits.astype(float)[:, None], len(lengths))
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    num_sequences = 0
    for idx, demand in enumerate(demands):
        (candidates,) = (residual[0, :num_sequences] >= demand[0]).nonzero()
        remaining = residual[:, candidates] - demand[:, None]
        (feasible,) = (remaining >= 0).all(axis=0).nonzero()
        if len(feasible):
            sequence_id = candidates[
                feasible[np.argmin(weights @ remaining[:, feasible] ** 2)]
            ]
        else:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        sequence_ids[idx], offsets[idx] = (
            sequence_id,
            capacity.tokens - residual[0, sequence_id],
        )
        residual[:, sequence_id] -= demand
    return sequence_ids, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group packed ``tokenize_documents`` rows into ``ids``, ``doc_ids`` and ``offsets`` per sequence."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
