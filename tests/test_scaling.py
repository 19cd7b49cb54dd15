"""Tests for the physical plan properties that the jobs need to scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import col, count_distinct, format_string, md5, when
from orderfeed.operators.lookup import build_id_range_filter
from orderfeed.operators.merge import merge
from orderfeed.operators.offsets import filter_from_positions
from orderfeed.plans import merges, monitoring, reconciliation, reports
from orderfeed.plans.restore import build_catch_up_options, open_order_topic
from orderfeed.scratch import materialize
from orderfeed.sources.extracts import read_extract
from orderfeed.streaming.service import OrderService
from orderfeed.tables.table import file_path
from tests.build import make_changes_df, order, positions, table_rows, values


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "100000"})


def test_point_lookup_pushes_down_filter_and_prunes_columns(spark, sample_dir):
    plan = get_executed_plan(reports.point_lookup(spark, sample_dir, "A"))
    assert "EqualTo(order_id,A)" in plan
    assert "ReadSchema: struct<order_id:string,order_status:string>" in plan
    assert "Exchange" not in plan


def test_latest_orders_query_avoids_global_sort(spark, sample_dir):
    plan = get_executed_plan(reports.latest_20(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_reconciliation_parses_json_once_and_pushes_down_arrival_filter(
    spark, sample_dir
):
    plan = get_executed_plan(reconciliation.sent_not_stored(spark, sample_dir))
    assert plan.count("from_json") == 1
    assert "LessThanOrEqual(arrived_at" in plan


@pytest.mark.parametrize(
    "plan",
    [
        merges.merge_keep_duplicates,
        merges.order_status_history,
        monitoring.batch_progress,
        monitoring.ingest_latency,
        monitoring.consumer_lag,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(
    spark, sample_dir, small_slices, plan
):
    executed_plan = get_executed_plan(plan(spark, sample_dir))
    assert not re.search(
        "Python|InPandas|Cartesian|NestedLoop|SinglePartition", executed_plan
    )


def test_batch_assignment_shuffles_only_slice_totals_to_single_partition(
    spark, sample_dir, small_slices
):
    plan = get_executed_plan(monitoring.batch_assignment(spark, sample_dir))
    [exchange_child] = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert re.search(r"HashAggregate\(keys=\[0#\d+, slice_no#\d+\]", exchange_child)
    assert not re.search("Python|InPandas|Cartesian|NestedLoop", plan)


def test_small_batch_merge_uses_broadcast_join(spark, sample_dir):
    target_df = read_extract(spark, sample_dir, "stored_orders")
    plan = get_executed_plan(
        merge(target_df, make_changes_df(spark, order(reports.LOOKUP_ID)), ["seq_no"])
    )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(("status_length", "broadcast"), [(10, True), (10_000, False)])
def test_pending_changes_are_broadcast_only_within_size_threshold(
    spark, configure, monkeypatch, warehouse, status_length, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("orderfeed.tables.pending.MAX_BROADCAST_BYTES", 5_000)
    orders = warehouse.create_orders()
    orders.append(table_rows(spark, *map(order, "ABCD")))
    orders.merge(make_changes_df(spark, order("A", "x" * status_length)), ["seq_no"])
    plan = get_executed_plan(orders.read())
    assert ("LeftOuter, BuildRight" in plan, "BroadcastExchange" in plan) == (
        broadcast,
        broadcast,
    )


@pytest.mark.parametrize("hot_id", ["hot", None])
def test_non_broadcast_merge_splits_skewed_key_and_excludes_null_keys(
    spark, configure, hot_id
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    id_col = col("id")
    skewed_df = spark.range(90_000).select(
        when(id_col % 3 == 0, hot_id)
        .otherwise(id_col.cast("string"))
        .alias("order_id"),
        md5(id_col.cast("string")).alias("user_id"),
        id_col.alias("version"),
    )
    plan = get_executed_plan(
        merge(skewed_df, skewed_df, ["version"], updated=["version"])
    )
    assert ("skew=true" in plan) == (hot_id is not None)


def test_id_range_filter_is_pushed_down_and_skips_gaps_between_clusters(spark):
    ids_df = spark.range(100_000).select(
        format_string("SO-%06d", "id").alias("order_id")
    )
    lookup_ids = [
        f"SO-{n:06d}" for n in (7, *range(50_000, 50_300, 3), *range(99_000, 99_300, 3))
    ]
    filtered_df = materialize(ids_df, "ids").where(
        build_id_range_filter(table_rows(spark, *map(order, lookup_ids)))
    )
    assert (
        set(lookup_ids) <= set(values(filtered_df, "order_id"))
        and filtered_df.count() <= 601
    )
    assert "GreaterThanOrEqual(order_id,SO-099000)" in get_executed_plan(filtered_df)


def test_skewed_category_in_micro_batch_is_written_by_multiple_tasks(
    spark, configure, warehouse, sample_dir, checkpoint
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"})
    service = OrderService(warehouse)
    service.job(
        open_order_topic(spark, sample_dir), checkpoint, build_catch_up_options()
    ).catch_up()
    file_counts_df = (
        service.staging.read()
        .groupBy("category")
        .agg(count_distinct(file_path()).alias("n"))
    )
    files_per_category = dict(values(file_counts_df, "category", "n"))
    assert files_per_category["Garden"] >= 3
    assert min(files_per_category.values()) == 1


def test_starting_offset_filter_is_pushed_down(spark, sample_dir):
    records_df = open_order_topic(spark, sample_dir).records()
    plan = get_executed_plan(
        filter_from_positions(records_df, positions(spark, {0: 1234, 1: 2**33}))
    )
    [pushed_filters] = re.findall(
        r"PushedFilters: \[(.*msg_offset.*)\], ReadSchema", plan
    )
    assert "GreaterThanOrEqual(msg_offset,1234)" in pushed_filters
    assert f"GreaterThanOrEqual(msg_offset,{2**33})" in pushed_filters
