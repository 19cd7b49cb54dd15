"""Split the pairwise comparisons within buckets into bounded-size tiles to distribute over tasks.

A bucket is split into blocks, and a tile pairs a block with itself or with another. Each member
belongs to one ``block`` and is compared with the first ``faces`` blocks of its bucket. A hot bucket
has many blocks and results from a large cluster of near-duplicates. Its tile count grows
quadratically with its size, so these functions provide ways to reduce it.

Input buckets have the schema returned by ``chosen_path.build_candidate_buckets``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from orderfeed.operators.skew import join_per_key
from orderfeed.scratch import materialize

# A block holds about this many shingles or sets, whichever is reached first.
BLOCK_SHINGLES = 1_000_000
BLOCK_SETS = 1_000
_HOT_BUCKET_BLOCKS = 4
_SAMPLING_ROUNDS = 2


def shingle_set_weight(shingle_count: Column) -> Column:
    return greatest(shingle_count, lit(BLOCK_SHINGLES // BLOCK_SETS))


def is_hot_bucket() -> Column:
    return _block_count("load", "members") > _HOT_BUCKET_BLOCKS


def merge_hot_buckets(hot_buckets: DataFrame) -> DataFrame:
    """Merge the nearly identical hot buckets produced by repeated hashing runs.

    An entire bucket is merged into the one that is the largest hot bucket for a majority of its
    members.
    """
    targets = hot_buckets.groupBy("node").agg(
        F.max(struct("members", "bucket")).bucket.alias("home")
    )
    votes = (
        hot_buckets.join(targets, "node").groupBy("bucket", "members", "home").count()
    )
    bucket_mapping = votes.filter("2 * count > members").select("bucket", "home")
    merged = join_per_key(hot_buckets, bucket_mapping, ["bucket"], "left")
    merged = merged.select(
        "node", "mark", "weight", coalesce("home", "bucket").alias("bucket")
    )
    merged = merged.distinct()
    totals = count("*").alias("members"), F.sum("weight").alias("load")
    with_totals = join_per_key(
        merged, merged.groupBy("bucket").agg(*totals), ["bucket"], "inner"
    )
    return materialize(with_totals, "crowds")


def block_all_pairs(buckets: DataFrame) -> DataFrame:
    """Assign blocks so that every pair of members in a bucket is compared."""
    num_blocks = _block_count("load", "members")
    return _assign_blocks(buckets, pmod("mark", num_blocks), faces=num_blocks)


def block_sampled_pairs(hot_buckets: DataFrame) -> DataFrame:
    """Hash each hot bucket into single-block buckets, over several rounds so that they overlap."""
    replicated = hot_buckets.withColumn(
        "deal", explode(lit(list(range(_SAMPLING_ROUNDS))))
    )
    salt = pmod(xxhash64("mark", "deal"), _block_count("load", "members"))
    sub_buckets = replicated.withColumn("bucket", xxhash64("bucket", "deal", salt))
    return _assign_blocks(sub_buckets, lit(0), faces=lit(1))


def block_unconnected_pairs(hot_buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Assign blocks covering all pairs except those in a bucket's largest connected component."""
    rows = hot_buckets.join(components, "node", "left")
    rows = rows.withColumn("component", coalesce("component", "node"))
    sizes = rows.groupBy("bucket", "component").agg(F.sum("weight").alias("load"))
    largest = sizes.groupBy("bucket").agg(
        F.max(struct("load", "component")).alias("main")
    )
    main_blocks = _block_count("main.load", "members")
    other_blocks = _block_count(col("load") - col("main.load"), "members")
    in_main = col("component") == col("main.component")
    return _assign_blocks(
        join_per_key(rows, largest, ["bucket"], "inner").filter(other_blocks > 0),
        when(in_main, other_blocks + pmod("mark", main_blocks)).otherwise(
            pmod("mark", other_blocks)
        ),
        faces=when(in_main, other_blocks).otherwise(other_blocks + main_blocks),
    )


def build_tiles(blocks: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one row per ``tile`` and member, with its ``sets`` columns and ``earlier`` buckets.

    ``side`` is -1 or 1 in a two-block tile, and 0 when a block is compared with itself. Larger
    buckets are ranked first, which leaves most smaller ones with no new pairs to compare.
    """
    memberships = sort_array(
        collect_set(struct("members", "bucket", "block", "faces")), asc=False
    )
    members = blocks.groupBy("node").agg(memberships.alias("own")).join(sets, "node")
    members = members.select("*", posexplode("own").alias("rank", "this"))
    members = members.withColumn(
        "facing", explode(sequence(lit(0), col("this.faces") - 1))
    )
    block_pair = col("this.block"), col("facing")
    return members.select(
        xxhash64("this.bucket", least(*block_pair), greatest(*block_pair)).alias(
            "tile"
        ),
        signum(block_pair[0] - block_pair[1]).cast("byte").alias("side"),
        F.slice("own.bucket", 1, col("rank")).alias("earlier"),
        *sets.columns,
    )


def _block_count(load: Column | str, member_count_col: str) -> Column:
    return least(ceil(try_divide(load, lit(BLOCK_SHINGLES))), member_count_col)


def _assign_blocks(buckets: DataFrame, block: Column, faces: Column) -> DataFrame:
    return buckets.select(
        "node", "bucket", "members", block.alias("block"), faces.alias("faces")
    )
