"""Tests for the orders table in the Spark session catalog."""

import uuid
from datetime import date

import pytest
from pyspark.errors import PySparkException

from orderfeed.operators.merge import DuplicatePolicy, MergeCardinalityError
from orderfeed.schema import BY_CATEGORY_AND_DAY, TABLE_SCHEMA
from orderfeed.tables.catalog_table import CatalogTable
from orderfeed.tables.layout import PartitionFilter
from tests.build import (
    make_changes_df,
    order,
    records,
    collect_statuses,
    table_rows,
    values,
)


def make_catalog_table(spark, table_format: str = "parquet") -> CatalogTable:
    return CatalogTable(spark, f"default.orders_{uuid.uuid4().hex}", table_format)


@pytest.fixture(scope="module")
def table(spark):
    table = make_catalog_table(spark).create_if_absent()
    table.append(table_rows(spark, order("A")))
    return table


def test_create_if_absent_preserves_rows_partitioning_and_comments(spark, table):
    table.create_if_absent(BY_CATEGORY_AND_DAY)
    columns = spark.catalog.listColumns(table.name)
    assert {
        column.name: column.description for column in columns if not column.isPartition
    } == {field.name: field.metadata["comment"] for field in TABLE_SCHEMA}
    assert [column.name for column in columns if column.isPartition] == [
        "category_part"
    ]
    assert collect_statuses(table.read()) == [("A", "Pending")]


def test_parquet_table_overwrites_only_affected_partitions(spark):
    table = make_catalog_table(spark).create_if_absent(BY_CATEGORY_AND_DAY)
    day = date(2025, 3, 1)
    categories = {"A": "", "B": None, "C": "042", "D": "Toys"}
    table.append(
        table_rows(spark, *(order(i, category=c) for i, c in categories.items()))
    )
    files_before = set(table.read().inputFiles())
    changes_df = make_changes_df(
        spark, order("A", "Sent"), *[order("E", order_date=day)] * 2, order(None, None)
    )
    table.merge(changes_df, ["seq_no"], duplicates=DuplicatePolicy.KEEP)
    table.delete_orders(table_rows(spark, order("D"), order(None)))
    table.delete_where("category = '042'")
    with pytest.raises(MergeCardinalityError):
        table.merge(changes_df, ["seq_no"], duplicates=DuplicatePolicy.STRICT)

    assert values(spark.table(table.name), "order_id", "category", "order_status") == [
        ("A", "", "Sent"),
        ("B", None, "Pending"),
        *[("E", "Garden", "Pending")] * 2,
        (None, "Garden", None),
    ]
    assert len(files_before.intersection(table.read().inputFiles())) == 1
    assert values(table.select(PartitionFilter(["", None])), "order_id") == ["A", "B"]
    assert values(table.select(PartitionFilter(first_day=day)), "order_id") == [
        "E",
        "E",
    ]


@pytest.mark.parametrize(
    ("duplicates", "expected"),
    [
        (DuplicatePolicy.LATEST, ["a2", "b2", "x", "y"]),
        (DuplicatePolicy.KEEP, ["a2", "b1", "b2", "x", "y"]),
        (DuplicatePolicy.STRICT, ["a1", "a2", "b1", "b2", "x", "y"]),
    ],
)
def test_merge_source_applies_duplicate_policy(spark, table, duplicates, expected):
    id_by_status = {"a1": "A", "a2": "A", "b1": "B", "b2": "B", "x": None, "y": None}
    batch_df = make_changes_df(
        spark, *(order(order_id, status) for status, order_id in id_by_status.items())
    )
    assert (
        values(table.merge_source(batch_df, ["seq_no"], duplicates), "order_status")
        == expected
    )


def test_non_parquet_table_delegates_merge_and_delete_to_format(spark):
    """No built-in Spark format supports MERGE, so this only checks that the statements resolve."""
    table = make_catalog_table(spark, "orc").create_if_absent()
    changes_df = make_changes_df(spark, order("A"))
    with pytest.raises(PySparkException, match="support MERGE INTO"):
        table.merge(changes_df, ["seq_no"])
    with pytest.raises(PySparkException, match="support MERGE INTO"):
        table.delete_orders(changes_df)
    with pytest.raises(PySparkException, match="support DELETE"):
        table.delete_where("price > 1")


def test_large_merge_shuffles_table_once_and_small_delete_avoids_shuffle(
    spark, monkeypatch, written_plans
):
    monkeypatch.setattr("orderfeed.tables.catalog_table.BULK_ROWS", 1, raising=False)
    table = make_catalog_table(spark).create_if_absent()
    table.append(
        table_rows(spark, *[order("A", category="")] * 2, order("B"), order(None))
    )
    table.merge(
        make_changes_df(spark, order("A", None), order("C"), order(None, "Sent")),
        ["seq_no"],
    )
    table.delete_orders(table_rows(spark, order("B")))
    assert values(table.read(), "order_id", "category", "order_status") == [
        *[("A", "", None)] * 2,
        ("C", "Garden", "Pending"),
        (None, "Garden", "Pending"),
        (None, "Garden", "Sent"),
    ]
    merge_plan, delete_plan = written_plans
    assert merge_plan.count("Join") == 1
    assert (
        "REBALANCE" not in merge_plan + delete_plan
        and "SortMergeJoin" not in delete_plan
    )
