"""Tests that results are unchanged when Spark recomputes partitions, e.g. after executor loss."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from orderfeed.plans import merges, monitoring, service, streams, tables
from tests.compare import assert_matches_sql

PLANS = {
    service.order_upsert_service: service.ORDER_UPSERT_SERVICE_SQL,
    service.files_to_table: service.FILES_TO_TABLE_SQL,
    streams.stream_status_changes: streams.STREAM_STATUS_CHANGES_SQL,
    merges.order_status_history: merges.ORDER_STATUS_HISTORY_SQL,
    monitoring.batch_assignment: monitoring.BATCH_ASSIGNMENT_SQL,
    tables.table_repair: tables.TABLE_REPAIR_SQL,
}


@contextmanager
def losing_work(spark):
    """Simulate worker loss after each new shuffle, dropping shuffle output and cached blocks."""
    jsc = spark.sparkContext._jsc
    stop_event = threading.Event()
    map_output_tracker = jsc.env().mapOutputTracker()
    block_manager = jsc.env().blockManager()

    def get_shuffle_ids() -> set[int]:
        return set(
            map(int, map_output_tracker.shuffleStatuses().keys().mkString(" ").split())
        )

    def is_shuffle_complete(shuffle_id: int) -> bool:
        missing = map_output_tracker.findMissingPartitions(shuffle_id)
        return missing.isDefined() and missing.get().isEmpty()

    def inject_failures(seen_ids: set[int]) -> int:
        failure_count = 0
        while not stop_event.wait(0.01):
            if completed_ids := set(
                filter(is_shuffle_complete, get_shuffle_ids() - seen_ids)
            ):
                seen_ids = seen_ids | completed_ids
                failure_count = failure_count + 1
                jsc.sc().dagScheduler().workerRemoved(
                    "", block_manager.blockManagerId().host(), ""
                )
                for rdd_id in list(jsc.getPersistentRDDs()):
                    block_manager.removeRdd(rdd_id)
        return failure_count

    with ThreadPoolExecutor(1) as pool:
        failure_count_future = pool.submit(inject_failures, get_shuffle_ids())
        try:
            yield
        finally:
            stop_event.set()
    assert failure_count_future.result() > 0


@pytest.mark.parametrize("plan", PLANS)
def test_results_are_unchanged_after_shuffle_and_cache_loss(
    spark, sample_dir, small_slices, plan
):
    with losing_work(spark):
        assert_matches_sql(plan(spark, sample_dir), PLANS[plan], sample_dir)
