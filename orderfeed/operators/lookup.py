"""Filter and join rows by order id. Ids are compared exactly, and a null id matches nothing."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, left, lit, sequence, size

from orderfeed.functions.rows import has_order_id
from orderfeed.operators.skew import join_per_key
from orderfeed.operators.timeline import previous, with_running_aggregates
from orderfeed.scratch import cached

_MAX_ID_RANGES = 32
# Maximum prefix length compared when measuring the similarity of two ids.
_ID_PREFIX_LENGTH = 40

# An id with about this many rows is a hot key: the task that receives them becomes a straggler.
HOT_ID_ROWS = 100_000
_SAMPLES_PER_HOT_ID = 50
_MAX_HOT_IDS = 10_000


def order_ids(rows: DataFrame) -> DataFrame:
    """Return the distinct order ids in ``rows``."""
    return rows.filter(has_order_id()).select("order_id").distinct()


def filter_by_ids(rows: DataFrame, ids: Iterable[str]) -> DataFrame:
    """Filter to a small set of order ids. The predicate is pushed down to the Parquet scan."""
    return rows.filter(col("order_id").isin(list(ids)))


def semi_join_orders(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the ``rows`` whose order id is in ``lookup_df``."""
    return join_per_key(
        rows.filter(has_order_id()), order_ids(lookup_df), ["order_id"], "left_semi"
    )


def anti_join_orders(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the ``rows`` whose order id is null or not in ``lookup_df``."""
    return _join_bypassing_null_ids(rows, order_ids(lookup_df), "left_anti")


def left_join_orders(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join ``rows`` on order id to ``lookup_df``, which has at most one row per order."""
    return _join_bypassing_null_ids(rows, lookup_df, "left")


def find_hot_ids(rows: DataFrame) -> list[str]:
    """Find ids with too many rows for one task. The result is sampled; use it only for routing."""
    sample = (
        rows.filter(has_order_id())
        .select("order_id")
        .sample(_SAMPLES_PER_HOT_ID / HOT_ID_ROWS, 0)
    )
    hot_ids = (
        sample.groupBy("order_id").count().filter(col("count") >= _SAMPLES_PER_HOT_ID)
    )
    return [row.order_id for row in hot_ids.orderBy(desc("count")).take(_MAX_HOT_IDS)]


def build_id_range_filter(lookup_df: DataFrame) -> Column:
    """Build a range predicate that covers every order id in ``lookup_df``.

    Unlike a join, the predicate lets Parquet skip pages. The sorted ids are split into a few ranges
    where adjacent ids have the shortest common prefix.
    """

    def prefix_matches(length: Column) -> Column:
        return left("order_id", length) == left("before", length)

    similarity = size(
        F.filter(sequence(lit(0), lit(_ID_PREFIX_LENGTH)), prefix_matches)
    )
    with cached(order_ids(lookup_df)) as ids:
        lagged = with_running_aggregates(
            ids, [], ["order_id"], before=previous(col("order_id"))
        )
        starts = sorted(lagged.orderBy(similarity, "order_id").take(_MAX_ID_RANGES))
        ends = [
            *(start.before for start in starts[1:]),
            ids.agg(F.max("order_id")).first()[0],
        ]
    ranges = (
        col("order_id").between(start.order_id, end) for start, end in zip(starts, ends)
    )
    return reduce(operator.or_, ranges, lit(False))


def _join_bypassing_null_ids(
    rows: DataFrame, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Join on order id. Null ids are common and never match, so they skip the join and shuffle."""
    joined = join_per_key(rows.filter(has_order_id()), lookup_df, ["order_id"], how)
    return joined.unionByName(rows.filter(~has_order_id()), allowMissingColumns=True)
