"""Tests for audit and monitoring plans, using a small synthetic dataset and hand-computed results."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderfeed.plans import merges, monitoring, reconciliation, tables
from tests.awkward import EXTRACT_TYPES
from tests.build import at_minute, order, values


def make_record(offset, arrival_minute, message, sent=None):
    metadata = {
        "partition_id": 0,
        "msg_offset": offset,
        "arrived_at": at_minute(arrival_minute),
    }
    return metadata | {
        "msg_value": json.dumps(message).encode(),
        "sent_at": sent and at_minute(sent),
    }


def make_change(batch_id, seq_no, row):
    return row | {
        "batch_id": batch_id,
        "seq_no": seq_no,
        "batch_time": at_minute(100 + batch_id),
    }


def progress(batch_id, end_offset, commit_minute):
    timestamps = {
        "planned_at": at_minute(0),
        "committed_at": commit_minute and at_minute(commit_minute),
    }
    return {
        "batch_id": batch_id,
        "partition_id": 0,
        "end_offset": end_offset,
    } | timestamps


def position(group_id, next_offset, commit_minute):
    partition_offset = {"partition_id": 0, "next_offset": next_offset}
    return partition_offset | {
        "group_id": group_id,
        "committed_at": at_minute(commit_minute),
    }


def snapshot(snapshot_id, table_name, added, deleted=None, commit_kind="overwrite"):
    metadata = {
        "warehouse_name": "north",
        "stored_table": table_name,
        "commit_kind": commit_kind,
    }
    counts = {"added_records": added, "deleted_records": deleted}
    return (
        metadata
        | counts
        | {"snapshot_id": snapshot_id, "committed_at": at_minute(snapshot_id)}
    )


EXTRACTS = {
    "stored_orders": [
        order("A", "Pending", price=1.0, updated_time=at_minute(1)),
        order("A", "Shipped", price=7.0, updated_time=at_minute(2)),
        order("B", "Pending", category="Toys", updated_time=at_minute(5)),
        order(None, None, category=None),
    ],
    "order_log": [
        make_record(10, 1, order("A", "Pending", price=1.0), sent=1),
        make_record(11, 2, order("A", "Shipped", price=1.0), sent=2),
        make_record(13, 3, order("C", "Completed", price=3.0), sent=3),
        make_record(14, 5, order("C", "Pending", price=4.0), sent=2),
        make_record(15, 61, order("D")),
    ],
    "staged_orders": [
        order("A", "Lost", category="Toys", seq_no=1),
        order("A", "Shipped", category="Toys", seq_no=2),
        order("N", category="Toys", seq_no=3),
        order("N", category="Books", seq_no=4),
        order(None, category="", seq_no=5),
    ],
    "order_changes": [
        make_change(1, 1, order("A", "Shipped", price=7.0)),
        make_change(1, 2, order("N", "Pending", price=2.0)),
        make_change(1, 3, order("N", "Pending", price=2.5)),
        make_change(2, 4, order("N", "Shipped", price=2.0, category="Toys")),
        make_change(2, 5, order(None)),
    ],
    "batch_offsets": [
        progress(0, 12, 2.25),
        progress(1, 15, 5.25),
        progress(2, 16, None),
    ],
    "group_offsets": [position("a", 15, 1), position("a", 12, 2), position("b", 3, 1)],
    "table_snapshots": [
        snapshot(1, "orders", 6),
        snapshot(2, "orders_temp", 5),
        snapshot(3, "orders", 9, 6),
        snapshot(4, "orders", 1, 2, "delete"),
    ],
}

EXPECTED = {
    monitoring.ingest_latency: (
        "hour_start records waiting slow mean_seconds max_seconds",
        [(at_minute(0), 4, 0, 2, 60.0, 135.0), (at_minute(60), 1, 1, 0, None, None)],
    ),
    monitoring.consumer_lag: (
        "group_id next_offset unread oldest_unread expired",
        [("a", 12, 3, at_minute(3), False), ("b", 3, 5, at_minute(1), True)],
    ),
    tables.snapshot_accounting: (
        "snapshot_id source_rows inserted updated carried",
        [(1, None, 6, None, None), (3, 5, 3, 2, 4)],
    ),
    merges.merge_change_set: (
        "order_id category old_status new_status",
        [("A", "Garden", "Pending", "Shipped")],
    ),
    merges.merge_ignored_changes: (
        "seq_no column_name batch_id order_id",
        [(3, "price", 1, "N"), (4, "category", 2, "N")],
    ),
    merges.merge_touched_partitions: (
        "category inserted updated unchanged",
        [("", 1, 0, 0), ("Garden", 0, 2, 0), ("Toys", 1, 0, 1)],
    ),
    merges.merge_metrics: (
        "batch_id source_rows inserted updated null_ids total_rows",
        [(1, 3, 1, 2, 0, 5), (2, 2, 1, 1, 1, 6)],
    ),
    merges.order_status_history: (
        "order_id version_no order_status valid_from valid_to change_count",
        [
            ("A", 1, "Shipped", at_minute(101), None, 1),
            ("N", 1, "Pending", at_minute(101), at_minute(102), 2),
            ("N", 2, "Shipped", at_minute(102), None, 1),
        ],
    ),
    reconciliation.sent_not_stored: (
        "order_id messages first_arrived last_arrived",
        [("C", 2, at_minute(3), at_minute(5))],
    ),
    reconciliation.status_matches_last_event: (
        "order_id stored_status sent_status msg_offset",
        [("A", "Pending", "Shipped", 11)],
    ),
    reconciliation.field_integrity: (
        "order_id column_name bad_rows messages",
        [("A", "price", 1, 2)],
    ),
    reconciliation.late_update_wins: (
        "order_id winning_status winning_sent_at newest_status newest_sent_at",
        [("C", "Pending", at_minute(2), "Completed", at_minute(3))],
    ),
    reconciliation.mend_table_from_topic: (
        "order_id price order_status updated_time mend_action",
        [
            ("A", 1.0, "Shipped", at_minute(5), "corrected"),
            ("A", 7.0, "Shipped", at_minute(2), "kept"),
            ("B", None, "Pending", at_minute(5), "kept"),
            ("C", 3.0, "Pending", at_minute(5), "inserted"),
            (None, None, None, None, "kept"),
        ],
    ),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("example")
    for name, column_types in EXTRACT_TYPES.items():
        arrow_table = pa.Table.from_pylist(
            EXTRACTS.get(name, []), pa.schema(column_types)
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("plan", EXPECTED)
def test_plan_matches_hand_computed_result(spark, example_dir, plan):
    columns, expected_rows = EXPECTED[plan]
    assert values(plan(spark, example_dir), *columns.split()) == expected_rows
