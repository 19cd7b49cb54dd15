"""Tests for order files and the publisher. The malformed files are synthetic test data."""

import json

import pytest

from orderfeed.operators.decode import decode
from orderfeed.plans.service import publish_and_watch_newest
from tests.build import order, values
from tests.compare import rows_of


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    (inbox_dir / "good one.json").write_text(
        json.dumps([order("A"), order("B", price=2.5)], indent=2)
    )
    (inbox_dir / "cut.json").write_text('[{"order_id": "C"}, {"ord')
    return inbox_dir


def test_each_live_table_read_returns_latest_published_batch(spark, awkward_dir):
    result_df = publish_and_watch_newest(spark, awkward_dir)
    assert values(result_df, "round_no", "place") == [
        (n, rank) for n in range(3) for rank in range(1, 21)
    ]
    assert all(order_id.isdigit() for order_id in values(result_df, "order_id"))
    update_times = [
        ts for _, ts in sorted(set(values(result_df, "round_no", "updated_time")))
    ]
    assert (
        len(update_times) == 3 and update_times[0] < update_times[1] < update_times[2]
    )
