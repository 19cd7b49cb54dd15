"""Skew-resistant exact deduplication of documents, ignoring whitespace.

Misra-Gries summaries identify candidate hot digests, and an exact pass counts them and picks the
row to keep for each. That small table is broadcast, so their rows are resolved without a shuffle.
Any other digest has at most 1 / (``counters`` + 1) of the rows and goes through a regular shuffle.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
)

from orderfeed.llm.columns import (
    WHITESPACE,
    first_per_key,
    doc_id_sort_key,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from orderfeed.scratch import materialize

HEAVY_HITTER_COUNTERS = 10_000


def mark_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Texts are compared with ASCII whitespace removed; ``digest`` is the SHA-256 of that normalized
    text. Null text is treated as empty. The longest text in each group is kept, with ties broken by
    the smallest ID (nulls last). Exactly one row per group is marked ``kept``, even among identical
    rows. Other columns are ignored, and empty input produces empty output.
    """
    digests = _compute_digests(docs)
    joined_df = digests.join(
        broadcast(_aggregate_hot_digests(digests, counters)), "digest", "left"
    )
    window = Window.partitionBy("digest")
    non_hot_df = joined_df.filter(isnull("winner")).withColumns(
        {"winner": F.min("entry").over(window), "group_size": count("*").over(window)}
    )
    return non_hot_df.union(joined_df.filter(isnotnull("winner"))).select(
        col("entry.rank.id.doc_id").alias("doc_id"),
        col("winner.rank.id.doc_id").alias("keep_id"),
        "group_size",
        (col("entry.row_no") == col("winner.row_no")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with all their original columns."""
    hot_digests = broadcast(_aggregate_hot_digests(_compute_digests(docs), counters))
    joined_df = wrap_rows(docs, digest=_text_digest(), rank=_dedup_sort_key()).join(
        hot_digests, "digest", "left"
    )
    candidates = joined_df.filter(
        isnull("winner") | (col("rank") == col("winner.rank"))
    )
    return unwrap_rows(first_per_key(candidates, "digest", col("rank")))


def misra_gries(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``counters`` digests, each undercounted by at most rows / (``counters`` + 1)."""
    digests = pa.array([], pa.binary())
    counts = np.zeros(0, np.int64)
    for batch in batches:
        encoded = pa.concat_arrays(
            [digests, batch["digest"].cast(pa.binary())]
        ).dictionary_encode()
        weights = np.append(counts, np.ones(len(batch)))
        counts = np.bincount(encoded.indices.to_numpy(), weights).astype(np.int64)
        if len(counts) > counters:
            counts -= np.partition(counts, -counters - 1)[-counters - 1]
        digests = encoded.dictionary.filter(counts > 0)
        counts = counts[counts > 0]
    yield pa.record_batch({"digest": digests, "seen": counts})


def _text_digest() -> Column:
    normalized = reduce(
        lambda acc, char: replace(acc, lit(char)), WHITESPACE, text_or_empty()
    )
    return unhex(sha2(normalized, 256))


def _dedup_sort_key() -> Column:
    """Return a sort key that puts the row to keep first: longest text, then smallest ID."""
    return struct(
        (-length(text_or_empty())).alias("shortness"), doc_id_sort_key().alias("id")
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Hash the texts in one scan. Materializing keeps the tie-breaking row numbers stable."""
    entry = struct(
        _dedup_sort_key().alias("rank"), monotonically_increasing_id().alias("row_no")
    )
    return materialize(
        docs.select(_text_digest().alias("digest"), entry.alias("entry")), "digests"
    )


def _aggregate_hot_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Compute the exact ``winner`` and ``group_size`` for at most ``counters`` hot digests."""
    summaries = digests.select("digest").mapInArrow(
        partial(misra_gries, counters=counters), "digest binary, seen long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("seen").alias("seen"))
    candidates = merged.orderBy(desc("seen"), "digest").limit(counters)
    exact_stats = (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("entry").alias("winner"), count("*").alias("group_size"))
    )
    # The summaries depend on row order, so materialize to give every consumer the same result.
    return materialize(exact_stats.filter("group_size > 1"), "frequent")
