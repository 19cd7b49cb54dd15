import os

import pytest
from pyspark.sql import DataFrameWriter

from orderfeed.session import start_session
from orderfeed.tables.warehouse import Warehouse
from tests.awkward import EXTRACT_TYPES, write_extracts

# The tests run thousands of tiny jobs, so runtime is dominated by compilation and by the
# subprocesses Hadoop spawns for each local file and its checksum.
SMALL_JOB_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Some tests inject task and stage failures, so allow retries for both.
        "spark.master": "local[*, 2]",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone; an unusual offset exposes any that do.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = start_session("orderfeed tests", settings | SMALL_JOB_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def small_slices(monkeypatch):
    """Split small inputs into many slices to simulate a large input on a cluster."""
    monkeypatch.setattr("orderfeed.operators.timeline.MIN_SLICE_ROWS", 10)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame the test writes as Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("awkward"), seed=7)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("empty"), seed=0, empty=tuple(EXTRACT_TYPES)
    )
