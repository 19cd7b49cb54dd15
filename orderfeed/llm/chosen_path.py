"""Generate candidate buckets for a set similarity join by splitting on sampled tokens.

Implements the search from Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join"
(2018). A set's tokens are its MinHash values. Each run starts with all sets in one bucket. Every
bucket independently samples 1 / threshold token positions on average, and sets that share the token
at a sampled position move to a new bucket. A similar pair is therefore expected to collide on at
least one path, while other pairs quickly separate. Splitting stops when a bucket is small or its
sets are too similar for a split to shrink it. Runs are repeated until the target recall is reached.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from orderfeed.llm.shingles import NUM_MIN_HASHES
from orderfeed.operators.skew import join_per_key
from orderfeed.scratch import materialize

# Depth assumed when planning runs. More runs are added if the search goes deeper.
_EXPECTED_DEPTH = 4
# Sets are considered too similar to split at or above this fraction of the threshold.
_UNSPLITTABLE_SIMILARITY = 0.9
# Fraction of the false-negative budget allocated to sketch comparison.
_SKETCH_MISS_RATE = 0.01


@dataclass(frozen=True)
class PathSearch:
    """Settings for finding pairs with a Jaccard similarity of at least ``threshold``.

    ``recall`` is the minimum probability of finding a pair exactly at the threshold; it is higher
    for more similar pairs. Buckets of up to ``small_bucket`` sets are compared by brute force.
    """

    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 2000
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.small_bucket >= 2
        ):
            raise ValueError(f"Out of range: {self}")

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching tokens for a pair to qualify for exact comparison."""
        max_miss_rate = _SKETCH_MISS_RATE * (1 - self.recall)
        return int(np.searchsorted(np.cumsum(self._agreement_odds()), max_miss_rate))

    def recall_of(self, depths: Sequence[int]) -> float:
        """Return the probability that a pair at the threshold survives any run of these depths."""
        match_rate = np.arange(NUM_MIN_HASHES + 1) / NUM_MIN_HASHES
        extra_prob, min_branches = math.modf(1 / self.threshold)
        miss_prob = np.ones_like(match_rate)
        for depth in depths:
            survival_prob = np.ones_like(match_rate)
            for _ in range(depth):
                split_prob = 1 - match_rate * survival_prob
                survival_prob = 1 - split_prob**min_branches * (
                    1 - extra_prob + extra_prob * split_prob
                )
            miss_prob *= 1 - survival_prob
        return float(
            (self._agreement_odds() * (1 - miss_prob))[self.least_agreement :].sum()
        )

    def runs_lacking(self, depths: Sequence[int]) -> int:
        extra_runs = 0
        while self.recall_of([*depths, *[_EXPECTED_DEPTH] * extra_runs]) < self.recall:
            extra_runs += 1
        return extra_runs

    def _agreement_odds(self) -> np.ndarray:
        n, p = NUM_MIN_HASHES, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )


def build_candidate_buckets(sets: DataFrame, config: PathSearch) -> DataFrame:
    """Return the leaf buckets that contain at least two sets, with one row per member.

    ``sets`` has a numeric ID ``node``, a content hash ``mark``, a ``weight``, and the tokens in two
    parts: one byte of each in ``sketch`` and four more in ``tokens``. The result has the first three
    columns plus ``bucket`` (ID), ``members`` (bucket size) and ``load`` (total weight). Buckets with
    the same members get the same ID, regardless of the paths that produced them.
    """
    depths: dict[int, int] = {}
    levels = []
    while extra_runs := config.runs_lacking(list(depths.values())):
        run_ids = range(len(depths), len(depths) + extra_runs)
        for depth, (level, active_runs) in enumerate(
            _iter_levels(sets, run_ids, config), 1
        ):
            depths |= dict.fromkeys(active_runs, depth)
            levels.append(level.filter("final").drop("run", "path", "sketch", "final"))
    return functools.reduce(lambda acc, df: acc.union(df), levels)


def _iter_levels(
    sets: DataFrame, active_runs: Sequence[int], config: PathSearch
) -> Iterator[tuple[DataFrame, Sequence[int]]]:
    """Execute the runs together, yielding each level's buckets and the runs that reached it."""
    roots = sets.withColumn("run", explode(lit(list(active_runs))))
    roots = roots.withColumn("path", xxhash64(lit(config.seed), "run"))
    # Most sets land in singleton buckets after the first split, so drop sketches before its shuffle.
    paths = _extend_paths(roots, config, sketch=1, tokens=4).drop("sketch")
    while active_runs:
        level = materialize(_with_bucket_stats(paths, config), "paths")
        yield level, active_runs
        to_split = level.filter(~col("final"))
        active_runs = to_split.agg(collect_set("run")).first()[0]
        if "sketch" not in level.columns:
            to_split = to_split.join(sets.select("node", "sketch"), "node")
        paths = _extend_paths(to_split, config, sketch=1)


def _extend_paths(df: DataFrame, config: PathSearch, **token_bytes: int) -> DataFrame:
    """Extend each row's path with the tokens at the positions sampled for its bucket."""
    uniform = pmod(xxhash64("path"), lit(1 << 20)) / (1 << 20)
    branch = explode(sequence(lit(1), floor(uniform + 1 / config.threshold)))
    position = pmod(xxhash64("path", "branch"), lit(NUM_MIN_HASHES)).cast("int")
    token_parts = (
        substring(name, position * size + 1, size) for name, size in token_bytes.items()
    )
    path = xxhash64("path", "branch", *token_parts).alias("path")
    return df.withColumn("branch", branch).select(
        "node", "mark", "weight", "sketch", "run", path
    )


def _with_bucket_stats(df: DataFrame, config: PathSearch) -> DataFrame:
    """Add bucket totals and the ``final`` flag to each row, dropping singleton buckets.

    Two randomly sampled members decide whether a bucket is worth splitting. They are as likely to
    be similar as any of its pairs, so the expected cost of stopping early is the number of similar
    pairs.
    """
    is_final = count("*") <= config.small_bucket
    if "sketch" in df.columns:
        sample_key = xxhash64("path", "mark")
        matches = _count_sketch_matches(
            min_by("sketch", sample_key), max_by("sketch", sample_key)
        )
        is_final |= (
            matches >= _UNSPLITTABLE_SIMILARITY * config.threshold * NUM_MIN_HASHES
        )
    buckets = df.groupBy("path").agg(
        bit_xor("mark").alias("bucket"),
        count("*").alias("members"),
        F.sum("weight").alias("load"),
        is_final.alias("final"),
    )
    return join_per_key(df, buckets.filter("members > 1"), ["path"], "inner")


def _count_sketch_matches(left: Column, right: Column) -> Column:
    positions = sequence(lit(1), lit(NUM_MIN_HASHES))
    return F.size(
        F.filter(positions, lambda k: substring(left, k, 1) == substring(right, k, 1))
    )
