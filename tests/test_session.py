import threading
from types import SimpleNamespace

import pytest

from orderfeed.scratch import SHARED_DIR_CONFIG_KEY, materialize, scratch_path
from orderfeed.session import in_background, side_jobs


def test_materialize_writes_to_shared_directory(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert all(spark.conf.get(SHARED_DIR_CONFIG_KEY) in file for file in files)


def test_scratch_path_requires_shared_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONFIG_KEY):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "anything")


def test_background_task_skips_overlapping_runs_and_propagates_errors():
    started = threading.Event()
    can_finish = threading.Event()
    runs = []

    def failing_task():
        runs.append(started.set())
        can_finish.wait()
        raise OSError("storage is away")

    with pytest.raises(OSError, match="is away"), in_background(failing_task) as start:
        start()
        assert started.wait(10)
        start()
        can_finish.set()
    assert len(runs) == 1


def test_side_jobs_all_finish_and_propagate_errors(spark):
    counts = []
    with pytest.raises(ZeroDivisionError), side_jobs(spark, threads=2) as submit:
        submit(lambda: 1 / 0)
        submit(lambda size: counts.append(spark.range(size).count()), 3)
    assert counts == [3]
