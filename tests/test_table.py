"""Tests for table commits: snapshot isolation, durability across restarts and concurrent writes."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, udf

from orderfeed.schema import BY_CATEGORY, BY_CATEGORY_AND_DAY, TABLE_SCHEMA
from orderfeed.tables.table import Table
from orderfeed.tables.warehouse import SnapshotReader
from tests.awkward import CATEGORIES
from tests.build import order, table_rows, values


@pytest.fixture
def table(warehouse):
    return warehouse.table("rows").create_if_absent(TABLE_SCHEMA, BY_CATEGORY)


def reopen_table(table: Table) -> Table:
    return Table(table.spark, table.path)


def ids(table: Table, version: int | None = None) -> list:
    return values(table.read(table.snapshot(version)), "order_id")


def test_each_category_round_trips_through_its_own_partition_directory(spark, table):
    categories = [*sorted(CATEGORIES), None]
    table.append(
        table_rows(spark, *(order("A", category=category) for category in categories))
    )
    assert values(table.read(), "category") == categories
    assert len(list(Path(table.path).glob("data/*/category_part=*"))) == len(categories)


def test_table_path_supports_special_characters(spark, tmp_path):
    table = Table(spark, str(tmp_path / "my data/data/é")).create_if_absent(
        TABLE_SCHEMA
    )
    table.append(table_rows(spark, order("A")))
    assert ids(table) == ["A"]
    assert values(table.history(), "version", "operation") == [
        (0, "create"),
        (1, "append"),
    ]


def test_create_if_absent_preserves_existing_rows_partitioning_and_schema(spark, table):
    table.append(table_rows(spark, order("A")))
    reopened = reopen_table(table).create_if_absent(
        TABLE_SCHEMA[:2], BY_CATEGORY_AND_DAY
    )
    assert ids(reopened) == ["A"]
    assert reopened.snapshot().partition_by == BY_CATEGORY
    assert reopened.read().schema == TABLE_SCHEMA


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="No table version 0"):
        warehouse.table("absent").read()


def test_earlier_versions_stay_readable(spark, table):
    table.append(table_rows(spark, order("A", category="Toys")))
    table.overwrite(table_rows(spark, order("B")))
    assert [ids(reopen_table(table), version) for version in range(3)] == [
        [],
        ["A"],
        ["B"],
    ]


def test_reader_is_pinned_to_snapshot_until_refresh(spark, table):
    reader = SnapshotReader(reopen_table(table))
    table.append(table_rows(spark, order("A")))
    assert reader.rows().isEmpty()
    reader.refresh()
    assert values(reader.rows(), "order_id") == ["A"]


def test_failed_write_leaves_snapshot_unchanged(spark, table):
    snapshot_before = table.append(table_rows(spark, order("A")))
    with pytest.raises(PySparkException, match="bad row"):
        table.overwrite(
            table.read().withColumn("user_id", raise_error("bad row").cast("string"))
        )
    assert reopen_table(table).snapshot() == snapshot_before


def test_retried_task_writes_and_counts_rows_exactly_once(spark, warehouse):
    @udf("bigint")
    def fail_on_first_attempt(row_id):
        if row_id == 49_999 and TaskContext.get().attemptNumber() == 0:
            raise OSError("machine is gone")
        return row_id

    df = spark.range(0, 50_000, numPartitions=2).select(
        fail_on_first_attempt("id").alias("id")
    )
    table = warehouse.table("numbers").create_if_absent(df.schema)
    assert table.append(df).stored.rows == 50_000
    assert values(table.read(), "id") == list(range(50_000))


def test_staging_deletes_only_its_own_superseded_batches(spark, warehouse):
    initial_snapshot = warehouse.create_staging().overwrite(
        table_rows(spark, order("A"))
    )
    staging = warehouse.create_staging()
    for order_id in "BCD":
        latest_snapshot = staging.overwrite(
            table_rows(spark, order(order_id, category=order_id))
        )
    assert ids(staging) == ["D"]
    data_dirs = {data_dir.name for data_dir in Path(staging.path, "data").iterdir()}
    assert data_dirs == {
        path.split("/")[0]
        for path in (initial_snapshot.stored + latest_snapshot.stored).paths
    }
