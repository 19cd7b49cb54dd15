"""A skew-tolerant join that stays parallel when a hot key has a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, xxhash64


def join_per_key(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup``, which must have at most one row per key.

    The join is null-safe, so exclude null keys from ``lookup`` if they should not match.

    Spark broadcasts ``lookup`` if it is small enough. Otherwise adaptive query execution (AQE)
    splits the skewed partitions of ``df``, but only if both sides come directly from a shuffle. The
    output of a ``groupBy`` on the same keys would reuse its partitioning, leaving the whole hot key
    in one task. Packing the join keys into a struct forces a separate shuffle. Their hash comes
    first because Spark sorts on an eight-byte prefix, which order ids have in common.
    """
    join_columns = {"_hash": xxhash64(*keys), "_keys": struct(*keys)}
    keyed_lookup = lookup.withColumns(join_columns).drop(*keys)
    return (
        df.withColumns(join_columns)
        .join(keyed_lookup, list(join_columns), how)
        .drop(*join_columns)
    )
