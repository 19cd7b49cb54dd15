"""End-to-end service tests, from topic to table. The malformed messages are synthetic test data."""

import logging
import os
import signal
import threading

import pytest
from orderfeed.operators.monitoring import batch_report
from orderfeed.operators.reconcile import check_delivery, get_last_update_time
from orderfeed.operators.reports import rank_latest_orders
from orderfeed.sources.topic import EARLIEST, ReadOptions
from tests.build import (
    make_changes_df,
    at_minute,
    order,
    positions,
    records,
    table_rows,
    values,
)

READ_FROM_EARLIEST = ReadOptions(EARLIEST, fail_on_data_loss=False)
READ_SINGLE_RECORD_BATCHES = ReadOptions(
    EARLIEST, max_records_per_batch=1, fail_on_data_loss=False
)


def test_each_delivery_check_detects_its_violation(spark):
    def make_stored_order(order_id, minute=2, **overrides):
        return order(order_id, updated_time=at_minute(minute), **overrides)

    unchanged_row = make_stored_order("untouched", minute=1)
    invalid_rows = [
        make_stored_order("twice"),
        make_stored_order("twice"),
        make_stored_order("stale", status=None),
        make_stored_order("old", minute=1),
    ]
    checks_df = check_delivery(
        sent=make_changes_df(
            spark, *map(order, ["right", "lost", "twice", "stale", "old", "altered"])
        ),
        since=get_last_update_time(table_rows(spark, unchanged_row)),
        after=table_rows(
            spark,
            unchanged_row,
            make_stored_order("right"),
            make_stored_order("altered", price=1.0),
            *invalid_rows
        ),
    )
    assert set(values(checks_df, "checked", "table_rows")) == {(6, 7)}
    assert dict(values(checks_df, "check_name", "failed")) == {
        "stored": 1,
        **dict.fromkeys(
            ["stored_once", "status_follows", "newest", "fields_intact"], 2
        ),
    }
