"""Tests for snapshot lineage against a reference implementation that traverses parent links."""

import pytest
from pyspark.sql.functions import col, lit, pmod, timestamp_seconds

from orderfeed.operators.snapshots import compute_lineage
from orderfeed.plans.tables import snapshot_lineage
from orderfeed.sources.extracts import read_extract
from tests.build import values
from tests.compare import rows_of


def reference_lineage(snapshots: list[dict]) -> list[tuple]:
    parents = {row["snapshot_id"]: row["parent_id"] for row in snapshots}

    def get_ancestry(snapshot_id: int) -> list[int]:
        seen = {}
        while snapshot_id in parents and snapshot_id not in seen:
            seen[snapshot_id] = snapshot_id = parents[snapshot_id]
        return list(seen)

    by_time = sorted(
        snapshots, key=lambda row: (row["committed_at"], row["snapshot_id"])
    )
    head_by_table = {
        (row["warehouse_name"], row["stored_table"]): row["snapshot_id"]
        for row in by_time
    }
    current_ancestors = {
        ancestor for head in head_by_table.values() for ancestor in get_ancestry(head)
    }
    rows = []
    for snapshot_id in sorted(parents):
        path = get_ancestry(snapshot_id)
        root_and_depth = (
            (None, None) if parents[path[-1]] in parents else (path[-1], len(path) - 1)
        )
        rows.append((snapshot_id, *root_and_depth, snapshot_id in current_ancestors))
    return rows


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_lineage_handles_branches_expired_parents_and_cycles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lineage_df = snapshot_lineage(spark, data_dir)
    snapshots = rows_of(read_extract(spark, data_dir, "table_snapshots"))
    assert values(lineage_df, *lineage_df.columns) == reference_lineage(snapshots)


@pytest.mark.parametrize("closed", [False, True])
def test_lineage_handles_long_chains_and_cycles(spark, closed):
    parent_id = col("id") - 1
    chain_df = spark.range(5000).select(
        col("id").alias("snapshot_id"),
        (pmod(parent_id, 5000) if closed else parent_id).alias("parent_id"),
        lit("north").alias("warehouse_name"),
        lit("orders").alias("stored_table"),
        timestamp_seconds("id").alias("committed_at"),
    )
    lineage_df = compute_lineage(chain_df)
    expected = [
        (n, None, None, True) if closed else (n, 0, n, True) for n in range(5000)
    ]
    assert values(lineage_df, *lineage_df.columns) == expected


def test_lineage_iterations_do_not_broadcast_history(spark, written_plans):
    chain_df = spark.range(5).selectExpr(
        "id AS snapshot_id",
        "id - 1 AS parent_id",
        "'north' AS warehouse_name",
        "'orders' AS stored_table",
        "timestamp_seconds(id) AS committed_at",
    )
    assert values(compute_lineage(chain_df), "generation") == [0, 1, 2, 3, 4]
    assert len(written_plans) > 1
    assert not any("BroadcastExchange" in plan for plan in written_plans)
