from pathlib import Path
from urllib.parse import urlparse

import pytest

from orderfeed.schema import BY_CATEGORY, BY_CATEGORY_AND_DAY, TABLE_SCHEMA
from orderfeed.tables import maintenance
from orderfeed.tables.maintenance import (
    RowCountError,
    change_layout,
    compact,
    mend,
    repair,
)
from tests.build import (
    make_changes_df,
    at_minute,
    order,
    records,
    collect_statuses,
    table_rows,
    values,
)
from tests.compare import assert_same_rows, rows_of


@pytest.fixture
def fragmented(spark, warehouse):
    """Create a table with four files each for the empty and null categories, and one for Toys."""
    orders = warehouse.create_orders()
    for n in range(4):
        categories = ["", None, "Toys"] if n == 0 else ["", None]
        orders.append(
            table_rows(spark, *(order(f"A{n % 3}", category=c) for c in categories))
        )
    return orders


def test_compaction_leaves_one_file_per_small_partition_and_preserves_rows(fragmented):
    before = fragmented.snapshot()
    after = compact(fragmented)
    report_df = maintenance.compaction_report(fragmented, before, after)
    assert values(report_df, *report_df.columns) == [
        ("", 4, 3, 4, 1),
        ("Toys", 1, 1, 1, 1),
        (None, 4, 3, 4, 1),
    ]
    assert_same_rows(rows_of(fragmented.read(after)), rows_of(fragmented.read(before)))
    assert after.version == before.version + 1
    assert compact(fragmented) == after


def test_compaction_respects_target_file_size(fragmented):
    max_file_bytes = max(
        Path(urlparse(f).path).stat().st_size for f in fragmented.read().inputFiles()
    )
    assert compact(fragmented, target_bytes=max_file_bytes) == fragmented.snapshot(4)
    compact(fragmented, target_bytes=2 * max_file_bytes)
    assert len(fragmented.read().inputFiles()) == 5


def test_compaction_preserves_pending_changes(spark, fragmented):
    fragmented.merge(make_changes_df(spark, order("A1", "Shipped")), ["seq_no"])
    assert compact(fragmented).pending.rows == 1
    assert collect_statuses(fragmented.lookup(["A1"])) == [("A1", "Shipped")] * 2


def test_append_compacting_limits_file_count(spark, warehouse, monkeypatch):
    monkeypatch.setattr(maintenance, "COMPACT_EVERY", 3)
    table = warehouse.table("events").create_if_absent(TABLE_SCHEMA)
    for order_id in "ABC":
        maintenance.append_compacting(table, table_rows(spark, order(order_id)))
    assert values(table.read(), "order_id") == ["A", "B", "C"]
    assert len(table.read().inputFiles()) == 1


def test_change_layout_commits_once_and_preserves_rows_and_comments(fragmented):
    before = fragmented.snapshot()
    after = change_layout(fragmented, BY_CATEGORY_AND_DAY)
    assert (after.version, after.partition_by) == (
        before.version + 1,
        BY_CATEGORY_AND_DAY,
    )
    assert all("/order_date_part=" in file for file in fragmented.read().inputFiles())
    assert fragmented.read().schema == TABLE_SCHEMA
    assert_same_rows(rows_of(fragmented.read(after)), rows_of(fragmented.read(before)))
    assert change_layout(fragmented, BY_CATEGORY_AND_DAY) == after


def test_rewrite_with_missing_rows_is_not_committed(spark, warehouse, monkeypatch):
    orders = warehouse.create_orders()
    orders.append(table_rows(spark, order("A"), order("B")))
    original_write = orders.write
    monkeypatch.setattr(
        orders, "write", lambda df, layout: original_write(df.limit(1), layout)
    )
    with pytest.raises(RowCountError):
        change_layout(orders, BY_CATEGORY_AND_DAY)
    assert orders.snapshot().partition_by == BY_CATEGORY


def test_repair_keeps_latest_row_and_quarantines_duplicates_and_null_ids(
    spark, warehouse
):
    orders = warehouse.create_orders()
    quarantine = warehouse.table("removed_rows")
    old = order("A", "old", updated_time=at_minute(1))
    new = order("A", "new", updated_time=at_minute(2))
    orders.append(
        table_rows(spark, old, new, new, order("A", "undated"), order(""), order(None))
    )
    repaired = repair(orders, quarantine)
    assert collect_statuses(orders.read()) == [("", "Pending"), ("A", "new")]
    assert collect_statuses(quarantine.read()) == [
        ("A", "new"),
        ("A", "old"),
        ("A", "undated"),
        (None, "Pending"),
    ]
    assert repair(orders, quarantine) == repaired


def test_repair_retry_quarantines_each_row_once(spark, warehouse, monkeypatch):
    orders = warehouse.create_orders()
    quarantine = warehouse.table("removed_rows")
    orders.append(table_rows(spark, order("A"), order("A")))
    original_write = orders.write

    def write_with_concurrent_commit(*args):
        monkeypatch.setattr(orders, "write", original_write)
        orders.merge(make_changes_df(spark, order(None)), ["seq_no"])
        return original_write(*args)

    monkeypatch.setattr(orders, "write", write_with_concurrent_commit)
    assert values(orders.read(repair(orders, quarantine)), "order_id") == ["A"]
    assert values(quarantine.read(), "order_id") == ["A", None]


def test_mend_commits_once_and_is_idempotent(spark, warehouse):
    orders = warehouse.create_orders()
    before = orders.append(table_rows(spark, order("A", updated_time=at_minute(1))))
    messages_df = records(spark, order("A", None), order("B"), order("too late"))
    after = mend(orders, messages_df)
    assert collect_statuses(orders.read()) == [("A", None), ("B", "Pending")]
    assert after.version == before.version + 1
    assert mend(orders, messages_df) == after
