"""Lookups, counts and summaries of the order table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderfeed.functions.rows import has_order_id
from orderfeed.operators import reports
from orderfeed.operators.delivery_model import DeliveryModel, actual_days
from orderfeed.operators.lookup import filter_by_ids
from orderfeed.plans.sql import NEWEST_FIRST
from orderfeed.sources.extracts import read_extract

LOOKUP_ID = "SO-1000000007"
LISTED_IDS = ("SO-1000000002", "SO-1000000005")
REPORT_ID = "SO-0000731905"
REPORT_PRODUCT = "Orvane Reed Lantern"
FORECAST_FROM = date(2025, 2, 20)


def point_lookup(
    spark: SparkSession, data_dir: str, order_id: str = LOOKUP_ID
) -> DataFrame:
    """Return the status of each row matching ``order_id``."""
    return filter_by_ids(_read_stored_orders(spark, data_dir), [order_id]).select(
        "order_status"
    )


POINT_LOOKUP_SQL = (
    f"SELECT order_status FROM stored_orders WHERE order_id = '{LOOKUP_ID}'"
)


def count_in_list(
    spark: SparkSession, data_dir: str, ids: Sequence[str] = LISTED_IDS
) -> DataFrame:
    """Count the rows whose order id is in ``ids``."""
    return reports.count_orders(
        filter_by_ids(_read_stored_orders(spark, data_dir), ids)
    )


COUNT_IN_LIST_SQL = f"""
SELECT count(*) AS order_count FROM stored_orders WHERE order_id IN {LISTED_IDS}
"""


def count_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all rows in the table."""
    return reports.count_orders(_read_stored_orders(spark, data_dir))


COUNT_ALL_SQL = "SELECT count(*) AS order_count FROM stored_orders"


def query_orders_report(
    spark: SparkSession,
    data_dir: str,
    order_id: str = REPORT_ID,
    product_name: str = REPORT_PRODUCT,
) -> DataFrame:
    """Print a preview of the table and count the rows matching ``order_id`` and ``product_name``."""
    return reports.preview_and_count(
        _read_stored_orders(spark, data_dir), order_id, product_name
    )


QUERY_ORDERS_REPORT_SQL = f"""
SELECT count(*) FILTER (order_id = '{REPORT_ID}' AND product_name = '{REPORT_PRODUCT}')
           AS order_count,
       least(count(*), 20) AS rows_shown
FROM stored_orders
"""


def latest_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently updated rows."""
    return reports.get_latest_orders(_read_stored_orders(spark, data_dir), 20)


LATEST_20_SQL = f"FROM stored_orders ORDER BY {NEWEST_FIRST} LIMIT 20"


def latest_2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank and order id of the two most recently updated rows."""
    updates = _read_stored_orders(spark, data_dir).select("order_id", "updated_time")
    return reports.rank_latest_orders(updates, 2).select("place", "order_id")


LATEST_2_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {NEWEST_FIRST}) AS INTEGER) AS place, order_id
FROM stored_orders QUALIFY place <= 2
"""


def partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct order count and last update per (category, day) partition."""
    return reports.summarize_partitions(_read_stored_orders(spark, data_dir))


PARTITION_COUNTS_SQL = """
SELECT category, order_date, count(*) AS row_count, count(DISTINCT order_id) AS order_ids,
       max(updated_time) AS last_updated
FROM stored_orders GROUP BY ALL
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order ids with their total and distinct row counts."""
    return reports.find_duplicate_orders(_read_stored_orders(spark, data_dir))


DUPLICATE_KEYS_SQL = """
SELECT order_id, count(*) AS row_count, count(DISTINCT s) AS variants
FROM stored_orders s WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, units, revenue and distinct buyers per category and status."""
    return reports.summarize_categories(_read_stored_orders(spark, data_dir))


CATEGORY_SUMMARY_SQL = """
SELECT category, order_status, count(*) AS row_count,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       coalesce(sum(price * quantity), 0) AS revenue, count(DISTINCT user_id) AS buyers
FROM stored_orders WHERE order_id IS NOT NULL GROUP BY ALL
"""


def delivery_days_model(
    spark: SparkSession, data_dir: str, split: date = FORECAST_FROM
) -> DataFrame:
    """Train on orders placed before ``split`` and predict delivery times for those on or after it."""
    orders = _read_stored_orders(spark, data_dir).filter(has_order_id())
    model = DeliveryModel.fit(orders.filter(col("order_date") < split))
    return model.predict(orders.filter(col("order_date") >= split)).select(
        "order_id",
        "category",
        "quantity",
        "order_date",
        actual_days().alias("actual_days"),
        "predicted_days",
    )


def _read_stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "stored_orders")
