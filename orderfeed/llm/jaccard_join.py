"""Near-duplicate detection with a self-join on the Jaccard similarity of word shingles.

1. Identical texts are deduplicated into one shingle set, so they cost the same as one document.
2. Chosen Path search groups potentially similar sets into candidate buckets (``chosen_path.py``).
3. Sketches within each bucket are compared pairwise, in tiles of bounded size (``tiling.py``). Each
   pair is assigned to the first bucket that contains both sets.
4. Only sets with a candidate match are joined back to their text for exact verification.
5. Each tile emits one row per set, with its match count and one set it is connected to. Pairs are
   never shuffled; the clusters are the connected components of these rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from orderfeed.llm import tiling
from orderfeed.llm.arrays import (
    to_byte_buffer,
    rows_as_binary,
    find_runs,
    splitmix64,
    split_text_blocks,
    rebatch_by_key,
)
from orderfeed.llm.chosen_path import PathSearch, build_candidate_buckets
from orderfeed.llm.columns import (
    first_per_key,
    doc_id_sort_key,
    text_hash,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from orderfeed.llm.components import connected_components, find_local_roots
from orderfeed.llm.shingles import (
    BLOCK_BYTES,
    NUM_MIN_HASHES,
    count_signature_matches,
    compute_minhash_signatures,
    intersection_sizes,
    shingle_hashes,
    shingle_sets,
)
from orderfeed.operators.skew import join_per_key
from orderfeed.scratch import materialize
from orderfeed.session import get_target_parallelism

Batches = Iterator[pa.RecordBatch]


def cluster_near_duplicates(
    docs: DataFrame, words: int = 5, config: PathSearch = PathSearch()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster ID) and ``n_links`` for each row of ``docs``.

    Two rows are linked if their sets of ``words``-word shingles meet the similarity threshold in
    ``config``. Every link is verified on the full texts. A cluster is a connected component,
    identified by its smallest ID. ``n_links`` counts the other rows linked to a row, including
    exact duplicates.

    Null text is treated as empty. A text shorter than ``words`` words is a single shingle, so it
    only matches texts with the same words. Repeated rows count as exact duplicates. ``class_id`` is
    null only if the cluster has no non-null ID. Other columns are ignored, and empty input produces
    empty output.
    """
    join = _SimilarityJoin(docs, words, config)
    keyed_df = docs.select("doc_id", text_hash(text_or_empty()).alias("key"))
    return join_per_key(
        keyed_df, _build_clusters(join.sets, join.all_links()), ["key"], "left"
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, config: PathSearch = PathSearch()
) -> DataFrame:
    """Keep one full row with the smallest ID per cluster (see ``cluster_near_duplicates``)."""
    join = _SimilarityJoin(docs, words, config)
    duplicates = _build_clusters(join.sets, join.connecting_links()).filter(
        ~col("leads")
    )
    keyed_df = wrap_rows(docs, key=text_hash(text_or_empty()), order=doc_id_sort_key())
    return unwrap_rows(
        first_per_key(keyed_df, "key", col("order")).join(
            duplicates, "key", "left_anti"
        )
    )


class _SimilarityJoin:
    """Self-join state: distinct shingle ``sets``, regular ``buckets`` and any hot ones (``crowds``)."""

    def __init__(self, docs: DataFrame, words: int, config: PathSearch):
        if words < 1:
            raise ValueError("A shingle needs at least one word")
        self._words, self._search = words, config
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        self._texts = texts.withColumn("key", text_hash(col("text")))
        self.sets = materialize(_build_distinct_sets(self._texts, words), "sets")
        buckets = build_candidate_buckets(self.sets, config)
        hot_buckets = buckets.filter(tiling.is_hot_bucket())
        self.buckets = buckets.filter(~tiling.is_hot_bucket())
        self.crowds = (
            None if hot_buckets.isEmpty() else tiling.merge_hot_buckets(hot_buckets)
        )

    def all_links(self) -> DataFrame:
        buckets = self.buckets.unionByName(self.crowds) if self.crowds else self.buckets
        return self._compare(tiling.block_all_pairs(buckets))

    def connecting_links(self) -> DataFrame:
        """Return enough links to produce the same clusters as ``all_links``.

        In a hot bucket, each set is first compared with a fixed-size sample, which connects almost
        all near duplicates. Only the remaining sets are compared with the whole bucket.
        """
        if not self.crowds:
            return self.all_links()
        links = self._compare(
            tiling.block_all_pairs(self.buckets).union(
                tiling.block_sampled_pairs(self.crowds)
            )
        )
        components = connected_components(links.select("node", "root"))
        unconnected = materialize(
            tiling.block_unconnected_pairs(self.crowds, components), "unconnected"
        )
        return (
            links if unconnected.isEmpty() else links.union(self._compare(unconnected))
        )

    def _compare(self, blocks: DataFrame) -> DataFrame:
        """Return ``node``, a connected ``root`` and the ``links`` count per tile and matched set."""
        tiled = tiling.build_tiles(
            blocks, self.sets.select("node", "key", "copies", "sketch")
        )
        prefilter = partial(
            _filter_candidates, least_agreement=self._search.least_agreement
        )
        candidates = _repartition_by_tile(tiled).mapInArrow(
            prefilter, tiled.drop("sketch").schema
        )
        texts = first_per_key(self._texts, "key", col("doc_id"))
        verify = partial(
            _verify_candidates, words=self._words, threshold=self._search.threshold
        )
        with_text = _repartition_by_tile(
            candidates.join(texts, "key").drop("key", "doc_id")
        )
        verified_links = with_text.mapInArrow(
            verify, "node long, root long, links long"
        )
        return materialize(verified_links, "links")


def _build_distinct_sets(texts: DataFrame, words: int) -> DataFrame:
    schema = texts.select("doc_id", "key").schema.toDDL()
    schema += ", shingles long, sketch binary, tokens binary"
    sketches = texts.mapInArrow(partial(_compute_sketches, words=words), schema)
    sets = sketches.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        tiling.shingle_set_weight(first("shingles")).alias("weight"),
        first("sketch").alias("sketch"),
        first("tokens").alias("tokens"),
    )
    return sets.withColumns(
        {"node": monotonically_increasing_id(), "mark": xxhash64("key")}
    )


def _compute_sketches(batches: Batches, words: int) -> Batches:
    for batch in batches:
        for block in split_text_blocks(batch["text"], BLOCK_BYTES):
            hashes, counts = shingle_hashes(batch["text"][block], words)
            signatures = compute_minhash_signatures(hashes, counts)
            # The high bits of a MinHash value are mostly zero, so use only the low five bytes.
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][block],
                    "key": batch["key"][block],
                    "shingles": counts.astype(np.int64),
                    "sketch": rows_as_binary(signatures.astype(np.uint8)),
                    "tokens": rows_as_binary((signatures >> 8).astype(np.uint32)),
                }
            )


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    """Use a fixed partition count: tiles are CPU-heavy, so Spark must not coalesce them by size."""
    num_partitions = get_target_parallelism(df.sparkSession)
    return df.repartition(num_partitions, "tile").sortWithinPartitions("tile", "node")


class _TileBatch:
    """Splits a batch into tiles and determines which row pairs are assigned to each tile."""

    def __init__(self, batch: pa.RecordBatch):
        self._spans = find_runs(batch["tile"].to_numpy())
        self._sides = batch["side"].to_numpy()
        self._earlier = batch["earlier"].to_numpy(zero_copy_only=False)

    def __iter__(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each tile's row slice and the tile-relative indices of its two blocks."""
        for tile in self._spans:
            sides = self._sides[tile]
            left = np.flatnonzero(sides <= 0)
            right = np.flatnonzero(sides >= 0)
            if len(left) and len(right):
                yield tile, left, right

    def own_pairs(
        self, tile: slice, left: np.ndarray, right: np.ndarray, is_match: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct pairs in ``is_match``, excluding those that share an earlier bucket."""
        if not self._sides[tile.start]:
            is_match &= left[:, None] < right
        if is_match.any():
            is_match &= intersection_sizes(self._earlier[tile], left, right) == 0
        left_idx, right_idx = is_match.nonzero()
        return left[left_idx], right[right_idx]


def _filter_candidates(batches: Batches, least_agreement: int) -> Batches:
    """Keep rows with a candidate match and assign each connected component its own tile."""
    for batch in rebatch_by_key(batches, "tile"):
        tiles = _TileBatch(batch)
        sketches = to_byte_buffer(batch["sketch"])[0].reshape(-1, NUM_MIN_HASHES)
        is_candidate = np.zeros(len(batch), bool)
        clusters = np.zeros(len(batch), np.uint64)
        for tile, left, right in tiles:
            is_match = (
                count_signature_matches(sketches[tile][left], sketches[tile][right])
                >= least_agreement
            )
            src, dst = tiles.own_pairs(tile, left, right, is_match)
            if len(src):
                is_candidate[tile][src] = is_candidate[tile][dst] = True
                clusters[tile] = find_local_roots(tile.stop - tile.start, src, dst)
        tile_ids = pa.array(
            batch["tile"].to_numpy() ^ splitmix64(clusters).view(np.int64)
        )
        yield batch.set_column(0, "tile", tile_ids).drop_columns("sketch").filter(
            is_candidate
        )


def _verify_candidates(batches: Batches, words: int, threshold: float) -> Batches:
    """Check exact Jaccard similarity per tile; yield each matched row's root and match count."""
    for batch in rebatch_by_key(batches, "tile"):
        tiles = _TileBatch(batch)
        sets = shingle_sets(batch["text"], words)
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        sizes = np.array(list(map(len, sets)))
        roots = nodes.copy()
        link_counts = np.zeros(len(batch), np.int64)
        for tile, left, right in tiles:
            overlap = intersection_sizes(sets[tile], left, right)
            is_match = (
                overlap / (sizes[tile][left, None] + sizes[tile][right] - overlap)
                >= threshold
            )
            src, dst = tiles.own_pairs(tile, left, right, is_match)
            np.add.at(link_counts[tile], src, copies[tile][dst])
            np.add.at(link_counts[tile], dst, copies[tile][src])
            roots[tile] = nodes[tile][
                find_local_roots(tile.stop - tile.start, src, dst)
            ]
        yield pa.record_batch(
            {"node": nodes, "root": roots, "links": link_counts}
        ).filter(link_counts > 0)


def _build_clusters(sets: DataFrame, verified_links: DataFrame) -> DataFrame:
    """Return ``key``, ``class_id``, ``n_links`` and ``leads`` per text with exact or near duplicates.

    ``leads`` marks the cluster's representative.
    """
    link_counts = verified_links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(verified_links.select("node", "root"))
    linked = (
        sets.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "key",
            doc_id_sort_key().alias("order"),
            coalesce("component", "node").alias("component"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    linked = materialize(linked, "linked")
    representatives = linked.groupBy("component").agg(
        F.min(struct("order", "key")).alias("leader")
    )
    return join_per_key(linked, representatives, ["component"], "inner").select(
        "key",
        col("leader.order.doc_id").alias("class_id"),
        "n_links",
        (col("key") == col("leader.key")).alias("leads"),
    )
