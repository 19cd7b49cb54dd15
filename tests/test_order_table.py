"""Tests for merge and delete commits on the order table."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import col, floor, lit

from orderfeed.operators.merge import DuplicatePolicy, MergeCardinalityError
from orderfeed.schema import BY_CATEGORY, BY_CATEGORY_AND_DAY
from orderfeed.tables.backlog import merge_concurrently
from orderfeed.tables.layout import PartitionFilter
from orderfeed.tables.order_table import OrderTable
from tests.build import (
    make_changes_df,
    at_minute,
    order,
    collect_statuses,
    table_rows,
    values,
)


@pytest.fixture
def orders(spark, warehouse):
    """Return an order table with A and B in one data file and C in another."""
    orders_df = table_rows(spark, order("A"), order("B"), order("C", category="Toys"))
    warehouse.create_orders().append(orders_df)
    return warehouse.orders


@pytest.fixture
def overtake(orders, monkeypatch):
    """Return a function that injects a concurrent write just before ``orders`` next commits."""

    def inject_write(concurrent_write) -> None:
        original_try_commit = orders._log.try_commit

        def try_commit_after_write(*args):
            monkeypatch.setattr(orders._log, "try_commit", original_try_commit)
            concurrent_write(OrderTable(orders.spark, orders.path))
            return original_try_commit(*args)

        monkeypatch.setattr(orders._log, "try_commit", try_commit_after_write)

    return inject_write


def merge(table: OrderTable, *batch_rows: dict, **options):
    return table.merge(make_changes_df(table.spark, *batch_rows), ["seq_no"], **options)


def delete(table: OrderTable, *ids: str | None):
    return table.delete_orders(table_rows(table.spark, *map(order, ids)))


def get_last_commit_metrics(table: OrderTable, *columns: str) -> tuple:
    return values(table.accounts(last=1), *columns)[0]


def test_compacting_narrow_id_range_rewrites_few_files(spark, configure, warehouse):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    orders = warehouse.create_orders()
    orders.append(table_rows(spark, *(order(f"{n * 7 % 800:03d}") for n in range(800))))
    files_before = set(orders.read().inputFiles())
    merge(orders, *(order(str(n), "Shipped") for n in range(440, 460)))
    files_after = orders.read(orders.settle()).inputFiles()
    assert len(files_before) == 8 and len(files_before.intersection(files_after)) >= 6


def test_pending_changes_are_visible_before_and_after_compaction(orders):
    base_files = orders.snapshot().stored
    merge(orders, order("A", "Shipped"), order("D", price=1.0), order(None))
    snapshot = merge(orders, order("A", None), order("D", "Completed", price=2.0))
    assert snapshot.stored == base_files and orders.settle(least_commits=3) == snapshot

    expected = [("A", None), ("B", "Pending"), ("C", "Pending"), ("D", "Completed")]
    assert collect_statuses(orders.read()) == [*expected, (None, "Pending")]
    assert values(orders.lookup(["D", "unknown"]), "price") == [1.0]
    assert not orders.settle().pending.paths
    assert collect_statuses(orders.read()) == collect_statuses(orders.read(snapshot))


def test_rows_and_commit_metrics_match_reference_model_at_each_version(spark, orders):
    orders.append(table_rows(spark, order("A"), order(None)))
    rng, expected_metrics = random.Random(3), []
    expected_rows = [(order_id, "Pending", None) for order_id in [*"AABC", None]]
    for step, action in enumerate("mmdmmsdmdmm"):
        ids, counts = rng.sample([*"ABCDE", None], 3), (0, 0, 0)
        matched = [row for row in expected_rows if row[0] and row[0] in ids]
        if action == "m":
            snapshot = merge(
                orders, *(order(i, f"s{step}", quantity=step) for i in ids)
            )
            inserted = [
                (i, None, step) for i in ids if i not in {row[0] for row in matched}
            ]
            upserted = [
                (i, f"s{step}", quantity) for i, _, quantity in matched + inserted
            ]
            expected_rows = [
                row for row in expected_rows if row not in matched
            ] + upserted
            counts = len(inserted), len(matched), 0
        elif action == "d":
            snapshot = delete(orders, *ids)
            expected_rows, counts = [
                row for row in expected_rows if row not in matched
            ], (0, 0, len(matched))
        else:
            snapshot = orders.settle()
        actual_rows = values(orders.read(), "order_id", "order_status", "quantity")
        assert sorted(actual_rows, key=repr) == sorted(expected_rows, key=repr)
        expected_metrics.append((snapshot.version, *counts, len(expected_rows)))
    metrics_df = orders.accounts(last=len(expected_metrics))
    assert (
        values(metrics_df, "version", "inserted", "updated", "deleted", "table_rows")
        == expected_metrics
    )


def test_earlier_changes_do_not_apply_to_appended_rows(spark, orders):
    merge(orders, order("A", "Shipped"))
    orders.append(table_rows(spark, order("A", "Loaded")))
    assert collect_statuses(orders.lookup("A")) == [("A", "Loaded"), ("A", "Shipped")]


@pytest.mark.parametrize("duplicates", [DuplicatePolicy.LATEST, DuplicatePolicy.KEEP])
@pytest.mark.parametrize("others", [0, 50])
def test_conflicting_merge_applies_after_concurrent_commit(
    orders, overtake, duplicates, others
):
    overtake(lambda other_writer: merge(other_writer, order("X", "first", price=1.0)))
    batch_rows = [
        order("X", "second", price=2.0),
        *(order(f"N{n}") for n in range(others)),
    ]
    merge(orders, *batch_rows, duplicates=duplicates)
    assert values(orders.lookup("X"), "price", "order_status") == [(1.0, "second")]
    assert collect_statuses(orders.read(orders.snapshot(2)))[3:] == [("X", "first")]


@pytest.mark.parametrize(
    "delete_a",
    [
        lambda table: delete(table, "A"),
        lambda table: table.delete_where("order_id = 'A'"),
    ],
)
def test_conflicting_delete_applies_after_concurrent_commit(orders, overtake, delete_a):
    overtake(lambda other_writer: merge(other_writer, order("A", "Shipped")))
    delete_a(orders)
    assert collect_statuses(orders.read(orders.snapshot(2)))[0] == ("A", "Shipped")
    assert values(orders.read(), "order_id") == ["B", "C"]


def test_compaction_succeeds_despite_concurrent_commits(orders, overtake):
    merge(orders, order("A", "Shipped"), order("D", price=1.0))
    overtake(
        lambda other_writer: (
            merge(other_writer, order("D", "Completed")),
            delete(other_writer, "A"),
        )
    )
    compacted = orders.settle()
    assert (compacted.version, len(compacted.pending.paths)) == (5, 2)
    assert values(orders.lookup("AD"), "price", "order_status") == [(1.0, "Completed")]


def test_concurrent_compactions_apply_each_change_once(orders, overtake):
    merge(orders, order(None))
    overtake(
        lambda other_writer: (other_writer.settle(), merge(other_writer, order(None)))
    )
    assert values(orders.read(orders.settle()), "order_id") == [*"ABC", None, None]


def test_keep_policy_inserts_all_duplicates_of_new_id(orders):
    duplicate_rows = [
        order("A", "one"),
        order("A", "two"),
        order("D", "one"),
        order("D", "two"),
    ]
    merge(orders, *duplicate_rows, duplicates=DuplicatePolicy.KEEP)
    assert collect_statuses(orders.lookup("AD")) == [
        ("A", "two"),
        ("D", "one"),
        ("D", "two"),
    ]
    assert get_last_commit_metrics(
        orders, "inserted", "updated", "carried", "table_rows"
    ) == (2, 1, 1, 5)


def test_strict_merge_is_atomic(orders):
    snapshot_before = orders.snapshot()
    with pytest.raises(MergeCardinalityError, match="'A'"):
        merge(
            orders,
            order("D"),
            order("A"),
            order("A"),
            duplicates=DuplicatePolicy.STRICT,
        )
    assert orders.snapshot() == snapshot_before
    merge(
        orders,
        order("D"),
        order("D"),
        order("A", "Shipped"),
        duplicates=DuplicatePolicy.STRICT,
    )
    assert collect_statuses(orders.lookup("AD")) == [
        ("A", "Shipped"),
        ("D", "Pending"),
        ("D", "Pending"),
    ]


def test_delete_applies_to_pending_changes_and_ignores_null_ids(orders):
    merge(orders, order("D"), order(None))
    for _ in range(2):
        delete(orders, "A", "A", "D", "b", None)
        assert values(orders.read(), "order_id") == ["B", "C", None]
    assert values(orders.read(orders.settle()), "order_id") == ["B", "C", None]


def test_delete_where_keeps_rows_when_predicate_is_null(orders):
    merge(orders, order("A", None))
    orders.delete_where("order_status = 'Pending'")
    assert collect_statuses(orders.read()) == [("A", None)]
    assert get_last_commit_metrics(orders, "deleted", "carried", "table_rows") == (
        2,
        1,
        1,
    )


def test_id_range_filter_returns_all_requested_orders(spark, orders):
    ids = [
        "",
        "A",
        "C",
        "～",
        "😀",
        "x" * 99,
        "x" * 100,
        *(f"{n}-{n}" for n in range(100)),
    ]
    merge(orders, *map(order, ids))
    assert values(
        orders.rows_of(table_rows(spark, *map(order, ids))), "order_id"
    ) == sorted(ids)
    assert orders.rows_of(table_rows(spark, order(None))).isEmpty()


@pytest.mark.parametrize("layout", [BY_CATEGORY, BY_CATEGORY_AND_DAY])
def test_select_prunes_partitions(spark, warehouse, layout):
    categories = ["", "042", "42", "Décor", "null", None]
    days = [date(2025, 3, n) for n in (1, 2, 3)]
    rows = [
        order("A", category=c, order_date=day)
        for c in categories
        for day in [*days, None]
    ]
    orders = warehouse.create_orders(layout)
    partitioned_by_day = "order_date" in layout
    orders.append(table_rows(spark, *rows))
    for category in categories:
        result_df = orders.select(PartitionFilter([category], days[1], days[1]))
        assert values(result_df, "category", "order_date") == [(category, days[1])]
        assert len(result_df.inputFiles()) == 1
    for partition_filter, row_count, file_count in [
        (PartitionFilter(["", None]), 8, 8 if partitioned_by_day else 2),
        (PartitionFilter(first_day=days[1]), 12, 12 if partitioned_by_day else 6),
        (PartitionFilter(last_day=days[0]), 6, 6),
        (PartitionFilter(["absent"]), 0, 0),
    ]:
        result_df = orders.select(partition_filter)
        assert (result_df.count(), len(result_df.inputFiles())) == (
            row_count,
            file_count,
        )


def test_select_returns_pending_update_under_stored_category(orders):
    merge(
        orders,
        order("C", "Shipped"),
        *(order(i, "Sent", category="Toys") for i in "AD"),
    )
    delete(orders, "B")
    merge(orders, order("B", "Again", category="Toys"))
    statuses = collect_statuses(orders.select(PartitionFilter(["Toys"])))
    assert statuses == [("B", "Again"), ("C", "Shipped"), ("D", "Sent")]


def test_concurrent_writers_commit_all_batches_and_insert_shared_orders_once(
    spark, warehouse, orders
):
    def make_backlog_df(writer: str):
        rows = [
            order(order_id, writer)
            for n in range(3)
            for order_id in (f"{writer}{n}", f"S{n}")
        ]
        batch_columns = {
            "batch_id": floor(col("seq_no") / 2),
            "batch_time": lit(at_minute(0)),
        }
        return (
            make_changes_df(spark, *rows)
            .drop("updated_time")
            .withColumns(batch_columns)
        )

    merge_concurrently(warehouse, {writer: make_backlog_df(writer) for writer in "xyz"})
    commits = values(
        orders.history().filter("writer IS NOT NULL"), "version", "batch_id", "writer"
    )
    last_writers = {f"S{batch_id}": writer for _, batch_id, writer in commits}
    per_writer_orders = [(f"{writer}{n}", writer) for writer in "xyz" for n in range(3)]
    assert len(commits) == 9
    assert (
        collect_statuses(orders.read())[3:]
        == sorted(last_writers.items()) + per_writer_orders
    )
