"""Materialize and cache intermediate results in a way that tolerates executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the directory shared by all cluster nodes."""
    return f"{_get_shared_dir(spark).rstrip('/')}/orderfeed-{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to shared storage and reread them to truncate lineage and get size stats."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        # Populate the cache eagerly so that downstream joins have size statistics.
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach"
        )
    return Path(_get_local_temp_dir().name).as_uri()


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback for the shared directory. It is removed on process exit."""
    return tempfile.TemporaryDirectory(prefix="orderfeed-")
