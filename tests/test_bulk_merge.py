"""Tests for reading a table whose pending changes are too large to broadcast."""

import pytest
from pyspark.sql.functions import col, when

from orderfeed.operators import lookup
from tests.build import make_changes_df, order, table_rows, values
from tests.test_scaling import get_executed_plan


@pytest.fixture
def orders(warehouse, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("orderfeed.tables.pending.MAX_BROADCAST_BYTES", 0)
    return warehouse.create_orders()


def test_read_shuffles_table_and_changes_once_each(spark, orders):
    orders.append(table_rows(spark, *map(order, "ABC")))
    for status in ("Shipped", "Completed"):
        orders.merge(
            make_changes_df(spark, order("A", status), order("D", status)), ["seq_no"]
        )
    result_df = orders.read().select("order_status")
    assert values(result_df, "order_status") == [
        "Completed",
        "Completed",
        "Pending",
        "Pending",
    ]
    assert get_executed_plan(result_df).count("Exchange") == 2


@pytest.mark.parametrize("copies", [2, 50])
def test_merge_handles_duplicate_deleted_and_null_ids(
    spark, orders, monkeypatch, copies
):
    monkeypatch.setattr(lookup, "HOT_ID_ROWS", 50)
    orders.append(table_rows(spark, *map(order, "ABC" * copies + "D"), order(None)))
    first_batch = (
        order("A", None, category="Toys"),
        order("E"),
        order("F"),
        order(None, "Sent"),
    )
    orders.merge(make_changes_df(spark, *first_batch), ["seq_no"])
    orders.delete_orders(table_rows(spark, *map(order, "BCF"), order(None)))
    orders.merge(
        make_changes_df(spark, *(order(i, "Sent", category="Toys") for i in "BE")),
        ["seq_no"],
    )
    assert values(orders.read(), "order_id", "category", "order_status") == [
        *[("A", "Garden", None)] * copies,
        ("B", "Toys", "Sent"),
        ("D", "Garden", "Pending"),
        ("E", "Garden", "Sent"),
        (None, "Garden", "Pending"),
        (None, "Garden", "Sent"),
    ]
    assert ("BroadcastHashJoin" in get_executed_plan(orders.read())) == (copies == 50)


def test_find_hot_ids_returns_only_skewed_non_null_keys(spark):
    row_id = col("id")
    order_id = when(row_id % 3 == 0, "hot").when(row_id % 3 == 1, row_id.cast("string"))
    assert lookup.find_hot_ids(
        spark.range(900_000).select(order_id.alias("order_id"))
    ) == ["hot"]
