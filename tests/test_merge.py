"""Tests for the single-pass merges against a sequential reference implementation."""

from datetime import date
from itertools import groupby
from operator import itemgetter

import pytest

from orderfeed.operators.merge import (
    ACTION_COLUMN,
    find_cardinality_conflicts,
    merge,
    merge_keeping_duplicates,
    merge_with_deletes,
)
from orderfeed.schema import BACKLOG_ORDER, TABLE_COLUMNS
from orderfeed.sources.extracts import read_extract
from orderfeed.tables.backlog import with_batch_update_time
from tests.awkward import write_extracts
from tests.build import make_changes_df, at_minute, order, table_rows, values
from tests.compare import assert_same_rows, rows_of

backlog_sort_key = itemgetter(*BACKLOG_ORDER)


def apply_change(table: list[dict], change: dict, visible: list[dict]) -> None:
    """Upsert a change: update ``visible`` rows with its order ID, or insert it into ``table``."""
    matches = [
        row for row in visible if row["order_id"] == change["order_id"] is not None
    ]
    for row in matches:
        for column in ("order_status", "delivery_date", "updated_time"):
            row[column] = change[column]
    if not matches:
        table.append({column: change[column] for column in TABLE_COLUMNS})


@pytest.fixture(scope="module", params=[1, 2])
def inputs(request, spark, tmp_path_factory):
    data_dir = write_extracts(tmp_path_factory.mktemp("merge"), seed=request.param)
    names = ("stored_orders", "order_changes", "delete_requests")
    stored_df, backlog_df, deletes_df = (
        read_extract(spark, data_dir, name) for name in names
    )
    return stored_df, with_batch_update_time(backlog_df), deletes_df


def test_merge_matches_sequential_upserts(inputs):
    stored_df, backlog_df, _ = inputs
    expected = rows_of(stored_df)
    for change in sorted(rows_of(backlog_df), key=backlog_sort_key):
        apply_change(expected, change, visible=expected)
    assert_same_rows(
        rows_of(merge(stored_df, backlog_df, BACKLOG_ORDER).drop(ACTION_COLUMN)),
        expected,
    )


def test_merge_keeping_duplicates_matches_sequential_batches(inputs):
    stored_df, backlog_df, _ = inputs
    expected = rows_of(stored_df)
    for _, batch in groupby(
        sorted(rows_of(backlog_df), key=backlog_sort_key), itemgetter("batch_id")
    ):
        rows_before_batch = list(expected)
        for change in batch:
            apply_change(expected, change, visible=rows_before_batch)
    merged_df = merge_keeping_duplicates(
        stored_df, backlog_df, BACKLOG_ORDER, batch_column="batch_id"
    )
    assert_same_rows(rows_of(merged_df.drop(ACTION_COLUMN)), expected)


def test_merge_with_deletes_matches_sequential_events(inputs):
    stored_df, backlog_df, deletes_df = inputs
    events = [((row["requested_at"], 0), row) for row in rows_of(deletes_df)]
    events += [
        ((row["updated_time"], 1, backlog_sort_key(row)), row)
        for row in rows_of(backlog_df)
    ]
    expected = rows_of(stored_df)
    for _, event in sorted(events, key=itemgetter(0)):
        if "requested_at" not in event:
            apply_change(expected, event, visible=expected)
        elif event["order_id"] is not None:
            expected = [row for row in expected if row["order_id"] != event["order_id"]]
    merged_df = merge_with_deletes(stored_df, backlog_df, deletes_df, BACKLOG_ORDER)
    assert_same_rows(rows_of(merged_df.drop(ACTION_COLUMN)), expected)


def test_update_overwrites_only_mutable_columns_even_with_nulls(spark):
    stored_df = table_rows(spark, order("A", price=5.0, delivery_date=date(2025, 3, 4)))
    batch_df = make_changes_df(
        spark, order("A", None, price=9.0, category="Toys", updated_time=at_minute(1))
    )
    columns = [
        "category",
        "price",
        "order_status",
        "delivery_date",
        "updated_time",
        ACTION_COLUMN,
    ]
    assert values(merge(stored_df, batch_df, ["seq_no"]), *columns) == [
        ("Garden", 5.0, None, None, at_minute(1), "updated")
    ]


def test_merge_keys_match_exactly_and_nulls_never_match(spark):
    stored_df = table_rows(spark, order("A"), order(""), order(None))
    batch_df = make_changes_df(
        spark, order("a"), order("A "), order(""), order(None), order(None)
    )
    assert values(
        merge(stored_df, batch_df, ["seq_no"]), "order_id", ACTION_COLUMN
    ) == [
        ("", "updated"),
        ("A", "kept"),
        ("A ", "inserted"),
        ("a", "inserted"),
        (None, "inserted"),
        (None, "inserted"),
        (None, "kept"),
    ]


def test_cardinality_conflict_requires_stored_id_duplicated_in_batch(spark):
    stored_df = table_rows(
        spark, *map(order, ["both", "both", "stored", "stored", None])
    )
    batch_df = make_changes_df(
        spark, *map(order, ["both", "stored", "new", "new", None, None, "both"])
    )
    conflicts_df = find_cardinality_conflicts(stored_df, batch_df, "seq_no")
    assert values(conflicts_df, *conflicts_df.columns) == [("both", 2, 2, 0, 6)]
