"""Reporting queries on the order table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_distinct,
    desc_nulls_last,
    lit,
    posexplode,
    sort_array,
    struct,
    unix_micros,
)

from orderfeed.functions.rows import has_order_id, or_zero, revenue
from orderfeed.operators.lookup import filter_by_ids
from orderfeed.schema import BY_CATEGORY_AND_DAY, ORDER_COLUMNS

PREVIEW_ROWS = 20


def count_orders(orders: DataFrame) -> DataFrame:
    return orders.agg(count("*").alias("order_count"))


def preview_and_count(orders: DataFrame, order_id: str, product_name: str) -> DataFrame:
    """Print up to 20 arbitrary rows. Count the rows shown and those matching the id and product."""
    preview = orders.limit(PREVIEW_ROWS)
    preview.show(PREVIEW_ROWS)
    matching = filter_by_ids(orders, [order_id]).filter(
        col("product_name") == product_name
    )
    rows_shown = lit(len(orders.select(lit(1)).take(PREVIEW_ROWS))).cast("bigint")
    return count_orders(matching).withColumn("rows_shown", rows_shown)


def get_latest_orders(orders: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most recently updated rows, latest first.

    Rows in a batch share an update time, so the other columns break ties deterministically.
    """
    tiebreakers = (
        asc_nulls_last(name) for name in ORDER_COLUMNS if name in orders.columns
    )
    return orders.orderBy(desc_nulls_last("updated_time"), *tiebreakers).limit(limit)


def rank_latest_orders(orders: DataFrame, limit: int) -> DataFrame:
    """Add a 1-based rank, ``place``, to ``get_latest_orders``, collecting only ``limit`` rows."""
    sortable_row = struct(
        latest_first_sort_key(orders.columns), struct("*").alias("row")
    )
    collected = get_latest_orders(orders, limit).agg(
        sort_array(collect_list(sortable_row))["row"].alias("rows")
    )
    ranked = collected.select(posexplode("rows").alias("before", "row"))
    return ranked.select((col("before") + 1).alias("place"), "row.*")


def latest_first_sort_key(columns: Sequence[str] = ORDER_COLUMNS) -> Column:
    """Build a struct sort key for aggregates whose ascending order matches ``get_latest_orders``."""
    tiebreakers = (col(name) for name in ORDER_COLUMNS if name in columns)
    values = [-unix_micros("updated_time"), *tiebreakers]
    return struct(*(part for value in values for part in (value.isNull(), value)))


def summarize_partitions(
    orders: DataFrame, partition_by: Sequence[str] = BY_CATEGORY_AND_DAY
) -> DataFrame:
    """Report rows, distinct orders and last update per partition to show skew and activity."""
    return orders.groupBy(*partition_by).agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("order_ids"),
        F.max("updated_time").alias("last_updated"),
    )


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Return duplicate order ids. ``variants`` is 1 if all rows with that id are identical."""
    variants = orders.filter(has_order_id()).groupBy(*orders.columns).count()
    return (
        variants.groupBy("order_id")
        .agg(F.sum("count").alias("row_count"), count("*").alias("variants"))
        .filter(col("row_count") > 1)
    )


def summarize_categories(orders: DataFrame) -> DataFrame:
    """Report rows, units, revenue and buyers per category and status, excluding null order ids."""
    return (
        orders.filter(has_order_id())
        .groupBy("category", "order_status")
        .agg(
            count("*").alias("row_count"),
            or_zero(F.sum("quantity")).alias("units"),
            or_zero(F.sum(revenue())).alias("revenue"),
            count_distinct("user_id").alias("buyers"),
        )
    )
