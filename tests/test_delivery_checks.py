"""Tests for the reconciliation checks that verify published orders reached the table."""

import re

from pyspark.sql.functions import lit

from orderfeed.operators.reconcile import check_delivery
from tests.build import make_changes_df, at_minute, order, table_rows, values
from tests.test_scaling import get_executed_plan


def test_counts_failures_and_broadcasts_only_published_ids(spark):
    recent_update = {"updated_time": at_minute(2)}
    stored_df = table_rows(
        spark,
        order("A", **recent_update),
        *[order("B", **recent_update)] * 2,
        order("C", "Shipped", category="Toys", updated_time=at_minute(1)),
        order("Z"),
        order(None),
    )
    checks_df = check_delivery(
        make_changes_df(spark, *map(order, "ABCD")), lit(at_minute(1)), stored_df
    )
    assert values(checks_df, *checks_df.columns) == [
        ("fields_intact", 4, 2, 6),
        ("newest", 4, 2, 6),
        ("status_follows", 4, 2, 6),
        ("stored", 4, 1, 6),
        ("stored_once", 4, 2, 6),
    ]
    broadcast_joins = re.findall("BroadcastHashJoin.*", get_executed_plan(checks_df))
    assert all("LeftSemi" in join for join in broadcast_joins)
