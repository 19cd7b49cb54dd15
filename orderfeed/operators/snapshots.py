"""Merge metrics and snapshot lineage from the commit histories of order and staging tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from orderfeed.functions.rows import or_zero
from orderfeed.operators.skew import join_per_key
from orderfeed.operators.timeline import previous, with_running_aggregates
from orderfeed.scratch import materialize


def compute_merge_metrics(
    snapshots: DataFrame,
    order_table: str = "orders",
    staging_table: str = "orders_temp",
) -> DataFrame:
    """Count the rows each merge inserted, updated, and copied unchanged when rewriting files.

    A merge's source is the preceding staging commit in its warehouse. Inserts are the net row
    growth, the remaining source rows are updates, and the remaining deleted rows were carried over.
    """
    is_staging = col("stored_table") == staging_table
    is_merge = (col("stored_table") == order_table) & (
        col("commit_kind") == "overwrite"
    )
    commits = snapshots.filter(is_staging | is_merge).select(
        "snapshot_id",
        "warehouse_name",
        "committed_at",
        is_merge.alias("is_merge"),
        or_zero("added_records").alias("added"),
        or_zero("deleted_records").alias("deleted"),
    )
    commits = materialize(commits.distinct(), "commits")
    merges = with_running_aggregates(
        commits,
        ["warehouse_name"],
        ["committed_at", "is_merge", "snapshot_id"],
        source_rows=previous(when(~col("is_merge"), col("added"))),
    ).filter("is_merge")
    inserted = col("added") - col("deleted")
    updated = col("source_rows") - inserted
    return merges.select(
        "snapshot_id",
        "warehouse_name",
        "source_rows",
        inserted.alias("inserted"),
        updated.alias("updated"),
        (col("deleted") - updated).alias("carried"),
    )


def compute_lineage(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's root and depth, and whether it is in a table's current lineage.

    Uses pointer jumping: each iteration replaces a snapshot's ancestor pointer with that ancestor's
    pointer, doubling the distance covered, so a chain of a million commits takes twenty iterations.
    Snapshots whose ancestry contains a cycle never reach a root.

    Both sides of every join grow with the history, so all joins use a sort-merge hint. Otherwise,
    based on file sizes, Spark would broadcast the whole history via the driver in each iteration.
    """
    nodes = materialize(_init_parent_pointers(snapshots), "lineage")
    previous_counts = None
    while True:
        # Root and lineage flags propagate without gaps, so unchanged counts mean convergence.
        counts = nodes.agg(
            count_if(~col("at_root")), count_if("in_current_line")
        ).first()
        if counts[0] == 0 or counts == previous_counts:
            break
        nodes = materialize(_jump_pointers(nodes), "lineage")
        previous_counts = counts
    return nodes.select(
        "snapshot_id",
        when(col("at_root"), col("ancestor")).alias("root_id"),
        when(col("at_root"), col("links")).alias("generation"),
        "in_current_line",
    )


def _init_parent_pointers(snapshots: DataFrame) -> DataFrame:
    """Point each snapshot at its parent (itself if a root) and flag each table's current one."""
    edges = snapshots.select("snapshot_id", "parent_id").distinct()
    parents = edges.select(
        col("snapshot_id").alias("parent_id"), lit(True).alias("present")
    )
    latest_snapshot_id = F.max(struct("committed_at", "snapshot_id"))["snapshot_id"]
    current_snapshots = (
        snapshots.groupBy("warehouse_name", "stored_table")
        .agg(latest_snapshot_id.alias("snapshot_id"))
        .select("snapshot_id", lit(True).alias("current"))
    )
    is_root = col("present").isNull()
    return (
        join_per_key(edges, parents.hint("merge"), ["parent_id"], "left")
        .join(current_snapshots.hint("merge"), "snapshot_id", "left")
        .select(
            "snapshot_id",
            when(is_root, col("snapshot_id"))
            .otherwise(col("parent_id"))
            .alias("ancestor"),
            when(is_root, 0).otherwise(1).cast("bigint").alias("links"),
            is_root.alias("at_root"),
            col("current").isNotNull().alias("in_current_line"),
        )
    )


def _jump_pointers(nodes: DataFrame) -> DataFrame:
    """Run one iteration: propagate lineage flags to ancestors and advance unresolved pointers."""
    next_pointers = nodes.select(
        col("snapshot_id").alias("ancestor"),
        struct("ancestor", "links", "at_root").alias("next"),
    ).hint("merge")
    flagged_ancestors = nodes.filter("in_current_line").select(
        col("ancestor").alias("snapshot_id"), lit(True).alias("marked")
    )
    advanced = join_per_key(
        nodes.filter(~col("at_root")), next_pointers, ["ancestor"], "inner"
    ).select(
        "snapshot_id",
        "next.ancestor",
        (col("links") + col("next.links")).alias("links"),
        "next.at_root",
        "in_current_line",
    )
    return (
        advanced.unionByName(nodes.filter("at_root"))
        .join(flagged_ancestors.distinct().hint("merge"), "snapshot_id", "left")
        .withColumn(
            "in_current_line", col("in_current_line") | col("marked").isNotNull()
        )
        .drop("marked")
    )
